"""Moving money into the target system: ledger payments and opening balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.functions.money import MONEY
from billshift.operators.accounts import resolve_logins
from billshift.operators.ledger import distinct_ledger, payment_rows
from billshift.plans.common import DEFAULT_LOAD_TIME, table

LOOPBACK_IP = 2130706433  # 127.0.0.1 as an integer
MIGRATION_ADMIN = 2
MIGRATION_NOTE = "Migration"
EXT_ID_PREFIX = "migrate: "


def payments_with_login(pays: DataFrame, users: DataFrame, target_users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """(ext_id, login, uid, bill_id, sum, date, matched) for each real payment of a known subscriber.

    The subscriber side is resolved to (id, uid, bill_id) first, so the ledger
    joins a table with one row per subscriber; a subscriber owning a large
    share of the ledger is split across tasks by adaptive skew-join handling.
    With ``existing`` (target payments with an ext_id column), payments
    already loaded are left out, so a rerun adds nothing.
    """
    owners = resolve_logins(users, target_users).select(F.col("id").alias("_mid"), F.col("name").alias("login"), "target_uid", "bill_id", "matched")
    rows = distinct_ledger(payment_rows(pays), ["mid", "cash", "time"])
    joined = rows.join(owners, rows["mid"] == owners["_mid"], "inner")
    out = joined.select(
        F.concat(F.lit(EXT_ID_PREFIX), F.col("id").cast("string")).alias("ext_id"),
        "login",
        F.col("target_uid").alias("uid"),
        "bill_id",
        F.col("cash").cast(MONEY).alias("sum"),
        F.timestamp_seconds("time").alias("date"),
        "matched",
    )
    if existing is not None:
        out = out.join(existing.select("ext_id").distinct(), "ext_id", "left_anti")
    return out


def migrate_payments(pays: DataFrame, users: DataFrame, target_users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Target payment rows of :func:`payments_with_login`, without the login."""
    return payments_with_login(pays, users, target_users, existing).drop("login")


def migrate_payments_job(spark: SparkSession, base: str) -> DataFrame:
    """Source ledger payments as target payments, by login."""
    return migrate_payments(table(spark, base, "pays"), table(spark, base, "users"), table(spark, base, "target_users"))


MIGRATE_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT id, mid, cash, time FROM pays WHERE cash <> 0 AND type NOT IN (1, 2, 9, 20, 21, 22))
SELECT 'migrate: ' || p.id::VARCHAR AS ext_id, coalesce(t.uid, 0) AS uid, coalesce(t.bill_id, 0) AS bill_id,
  p.cash AS sum, to_timestamp(p.time) AS date, t.id IS NOT NULL AS matched
FROM p JOIN users u ON u.id = p.mid LEFT JOIN target_users t ON t.id = u.name
"""


def mikbill_payments(pays: DataFrame, users: DataFrame, target_users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Payments of active MikBill users; blocked, frozen and deleted ones live in other state tables and are left out."""
    active = users.filter(F.col("state_table") == "users").select(F.col("uid").alias("id"), F.col("user").alias("name"))
    return payments_with_login(pays, active, target_users, existing)


def mikbill_payments_job(spark: SparkSession, base: str) -> DataFrame:
    """Payments of a MikBill-style source as target payments, by login."""
    return mikbill_payments(table(spark, base, "pays"), table(spark, base, "mikbill_users"), table(spark, base, "target_users"))


MIKBILL_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT id, mid, cash, time FROM pays WHERE cash <> 0 AND type NOT IN (1, 2, 9, 20, 21, 22))
SELECT 'migrate: ' || p.id::VARCHAR AS ext_id, m."user" AS login, coalesce(t.uid, 0) AS uid, coalesce(t.bill_id, 0) AS bill_id,
  p.cash AS sum, to_timestamp(p.time) AS date, t.id IS NOT NULL AS matched
FROM p JOIN mikbill_users m ON m.uid = p.mid AND m.state_table = 'users' LEFT JOIN target_users t ON t.id = m."user"
"""


def migration_money_check(payments: DataFrame) -> DataFrame:
    """(matched, payments, total) for both values of matched, from migrated payments."""
    spark = payments.sparkSession
    per = payments.groupBy("matched").agg(F.count(F.lit(1)).alias("payments"), F.sum("sum").alias("total"))
    both = spark.createDataFrame([(True,), (False,)], "matched boolean")
    out = both.join(per, "matched", "left")
    return out.select(
        "matched",
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
        F.coalesce("total", F.lit(0)).cast(MONEY).alias("total"),
    )


def migration_money_check_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows and cash of migrated payments, split by login match."""
    return migration_money_check(migrate_payments_job(spark, base))


MIGRATION_MONEY_CHECK_SQL = (
    "WITH m AS ("
    + MIGRATE_PAYMENTS_SQL
    + """), b(matched) AS (VALUES (true), (false))
SELECT b.matched, count(m.ext_id) AS payments, CAST(coalesce(sum(m.sum), 0) AS DECIMAL(20,6)) AS total
FROM b LEFT JOIN m ON m.matched = b.matched GROUP BY b.matched
"""
)


def opening_payments(users: DataFrame, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """One opening payment per subscriber carrying its stored balance."""
    return users.filter(F.col("balance").isNotNull()).select(
        F.col("id").alias("uid"),
        F.col("balance").cast(MONEY).alias("sum"),
        F.lit(load_time).cast("timestamp").alias("date"),
        F.lit(LOOPBACK_IP).cast("long").alias("ip"),
        F.lit(MIGRATION_ADMIN).cast("int").alias("aid"),
        F.lit(MIGRATION_NOTE).alias("inner_describe"),
    )


def opening_payments_job(spark: SparkSession, base: str, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Opening payments for every subscriber with a balance."""
    return opening_payments(table(spark, base, "users"), load_time)


OPENING_PAYMENTS_SQL = """
SELECT id AS uid, balance AS sum, TIMESTAMPTZ '2026-10-01 00:00:00+00' AS date, 2130706433::BIGINT AS ip, 2::INTEGER AS aid,
  'Migration' AS inner_describe
FROM users WHERE balance IS NOT NULL
"""
