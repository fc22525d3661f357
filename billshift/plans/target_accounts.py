"""Loading subscribers straight into the target's tables, and checking them afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.functions.money import MONEY
from billshift.operators.accounts import account_status, fill_password, suffix_duplicate_logins
from billshift.operators.ledger import temporary_credit
from billshift.plans.common import table


def source_accounts(users: DataFrame, pays: DataFrame) -> DataFrame:
    """Every exportable subscriber with its record_key, status, temporary credit and net balance (sum)."""
    keys = suffix_duplicate_logins(users).select("id", "record_key")
    status = account_status(users).drop("state")
    money = temporary_credit(users, pays).select("id", "credit", "sum")
    return keys.join(users, "id").join(status, "id").join(money, "id")


def new_subscribers(users: DataFrame, pays: DataFrame, target_users: DataFrame, target_bills: DataFrame) -> DataFrame:
    """Target rows, one per subscriber whose record key no target user has as its login.

    New uid and bill ids are the source ids moved above every number that the
    target uses, so they need no global order. Once the rows are loaded, a
    second run finds nobody to add.
    """
    taken = target_users.select(F.greatest("uid", "bill_id").alias("n")).union(target_bills.select(F.greatest("uid", "id")))
    above = taken.agg(F.greatest(F.coalesce(F.max("n"), F.lit(0)), F.lit(0))).scalar()
    lowest = users.agg(F.min("id")).scalar()
    known = target_users.select(F.col("id").alias("record_key")).distinct()
    found = source_accounts(users, pays).join(known, "record_key", "left_anti")
    found = found.withColumn("uid", (F.col("id") - lowest + above + 1).cast("long"))
    registration = F.when(F.col("contract_date") != 0, F.date_from_unix_date(F.floor(F.col("contract_date") / 86400).cast("int")))
    return found.select(
        F.col("id").alias("source_id"),
        "uid",
        F.col("uid").alias("bill_id"),
        F.col("record_key").alias("login"),
        fill_password("passwd").alias("password"),
        F.col("grp").alias("gid"),
        F.col("discount").alias("reduction"),
        "disable",
        "deleted",
        "credit",
        F.coalesce("sum", F.lit(0)).cast(MONEY).alias("deposit"),
        registration.alias("registration"),
    )


def target_rows(loaded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of :func:`new_subscribers` as rows for the target's users table and its bills table."""
    users = loaded.select("uid", F.col("login").alias("id"), "bill_id", F.lit(0).cast("long").alias("company_id"), "gid", "credit", "disable", "registration")
    return users, loaded.select(F.col("bill_id").alias("id"), "uid", "deposit", "registration")


def load_new_subscribers_job(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers that the target lacks, as new target accounts."""
    return new_subscribers(*(table(spark, base, name) for name in ("users", "pays", "target_users", "target_bills")))


def loaded_accounts_audit(users: DataFrame, pays: DataFrame, target_users: DataFrame, target_bills: DataFrame) -> DataFrame:
    """(id, record_key, uid, item, source, target) for every subscriber that is missing in the target or differs there."""
    bills = target_bills.select(F.col("id").alias("bill_id"), "deposit")
    target = target_users.select(
        F.col("id").alias("record_key"), "uid", "bill_id", F.col("gid").alias("_gid"), F.col("disable").alias("_disable"), F.col("credit").alias("_credit")
    )
    both = source_accounts(users, pays).join(target.join(bills, "bill_id", "left"), "record_key", "left")

    def item(name: str, source: str | None = None, found: str | None = None):
        text = lambda c: (F.col(c) if c else F.lit(None)).cast("string")
        return F.struct(F.lit(name).alias("item"), text(source).alias("source"), text(found).alias("target"))

    compared = F.array(item("gid", "grp", "_gid"), item("disable", "disable", "_disable"), item("credit", "credit", "_credit"), item("deposit", "sum", "deposit"))
    differing = F.filter(compared, lambda x: ~x["source"].eqNullSafe(x["target"]))
    items = F.when(F.col("uid").isNull(), F.array(item("missing"))).otherwise(differing)
    return both.select("id", "record_key", "uid", F.inline(items))


def loaded_accounts_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """What is missing or differs in the target after a load."""
    return loaded_accounts_audit(*(table(spark, base, name) for name in ("users", "pays", "target_users", "target_bills")))


SOURCE_ACCOUNTS_SQL = r"""
l AS (SELECT *, regexp_replace(name, '\s', '', 'g') AS login FROM users WHERE name IS NOT NULL AND name <> '' AND name <> '0'),
r AS (SELECT *, row_number() OVER (PARTITION BY login ORDER BY id) AS rank FROM l WHERE login <> ''),
c AS (SELECT mid, sum(cash) AS credit FROM (SELECT DISTINCT id, mid, cash FROM pays WHERE category = 1000 AND type = 20) GROUP BY mid),
s AS (
  SELECT r.*, CASE WHEN rank = 1 THEN login ELSE login || '__' || rank::VARCHAR END AS record_key,
    CASE state WHEN 1 THEN 4 WHEN 2 THEN 3 ELSE 0 END::INTEGER AS disable, CASE state WHEN 3 THEN 1 ELSE 0 END::INTEGER AS deleted,
    CAST(coalesce(c.credit, 0) AS DECIMAL(20,6)) AS credit, CAST(balance - coalesce(c.credit, 0) AS DECIMAL(20,6)) AS sum
  FROM r LEFT JOIN c ON c.mid = r.id)
"""

LOAD_NEW_SUBSCRIBERS_SQL = f"""
WITH {SOURCE_ACCOUNTS_SQL},
n AS (SELECT greatest(0, (SELECT max(greatest(uid, bill_id)) FROM target_users), (SELECT max(greatest(uid, id)) FROM target_bills))
        - (SELECT min(id) FROM users) + 1 AS shift)
SELECT id AS source_id, (id + shift)::BIGINT AS uid, (id + shift)::BIGINT AS bill_id, record_key AS login,
  CASE WHEN passwd IS NULL OR passwd IN ('', '0') THEN '-' ELSE passwd END AS password, grp AS gid, discount AS reduction, disable, deleted,
  credit, CAST(coalesce(sum, 0) AS DECIMAL(20,6)) AS deposit,
  CASE WHEN contract_date <> 0 THEN DATE '1970-01-01' + CAST(floor(contract_date / 86400) AS INTEGER) END AS registration
FROM s, n WHERE record_key NOT IN (SELECT id FROM target_users WHERE id IS NOT NULL)
"""

LOADED_ACCOUNTS_AUDIT_SQL = f"""
WITH {SOURCE_ACCOUNTS_SQL},
b AS (
  SELECT s.id, s.record_key, t.uid, s.grp::VARCHAR AS g1, t.gid::VARCHAR AS g2, s.disable::VARCHAR AS d1, t.disable::VARCHAR AS d2,
    s.credit::VARCHAR AS c1, t.credit::VARCHAR AS c2, s.sum::VARCHAR AS s1, tb.deposit::VARCHAR AS s2
  FROM s LEFT JOIN target_users t ON t.id = s.record_key LEFT JOIN target_bills tb ON tb.id = t.bill_id)
SELECT id, record_key, uid, 'missing' AS item, NULL::VARCHAR AS source, NULL::VARCHAR AS target FROM b WHERE uid IS NULL
UNION ALL SELECT id, record_key, uid, 'gid', g1, g2 FROM b WHERE uid IS NOT NULL AND g1 IS DISTINCT FROM g2
UNION ALL SELECT id, record_key, uid, 'disable', d1, d2 FROM b WHERE uid IS NOT NULL AND d1 IS DISTINCT FROM d2
UNION ALL SELECT id, record_key, uid, 'credit', c1, c2 FROM b WHERE uid IS NOT NULL AND c1 IS DISTINCT FROM c2
UNION ALL SELECT id, record_key, uid, 'deposit', s1, s2 FROM b WHERE uid IS NOT NULL AND s1 IS DISTINCT FROM s2
"""
