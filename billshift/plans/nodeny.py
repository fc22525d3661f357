"""Whole NoDeny-style migration jobs: account records, the import file and its review page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.operators.accounts import suffix_duplicate_logins
from billshift.plans.common import DEFAULT_AS_OF, table
from billshift.sinks.html import to_html_rows
from billshift.sinks.import_lines import to_import_lines
from billshift.sources.landing import read_tariff_map
from billshift.sources.tables import read_tables
from billshift.sources.vendors.nodeny import extract_nodeny, nodeny_account_records

NODENY_TABLES = ("users", "dopvalues", "pays", "plans2", "plans3", "user_grp", "p_street")


def nodeny_account_records_job(spark: SparkSession, base: str) -> DataFrame:
    """One account record per subscriber of the NoDeny-style source."""
    return nodeny_account_records(read_tables(spark, base, NODENY_TABLES))


def keyed_accounts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """NoDeny account frame with a record key: repeated logins keep their own rows as login__n."""
    tables = read_tables(spark, base, NODENY_TABLES)
    accounts = extract_nodeny(tables, as_of)
    keys = suffix_duplicate_logins(tables["users"]).select("id", "record_key")
    return accounts.join(keys, accounts["`1.UID`"] == keys["id"].cast("string"), "inner").drop("id")


def nodeny_import_file_job(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Import lines of every exportable subscriber, tariff ids remapped by the tariff map."""
    accounts = keyed_accounts(spark, base, as_of)
    tariff_map = read_tariff_map(table(spark, base, "landing_lines"))
    return to_import_lines(accounts, key="record_key", tariff_map=tariff_map)


def html_review_job(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Review page of the NoDeny export, as ordered HTML pieces."""
    return to_html_rows(keyed_accounts(spark, base, as_of), key="record_key")


NODENY_ACCOUNT_RECORDS_SQL = r"""
WITH l AS (
  SELECT parent_id, dopfield_id, arg_max(field_value, line_id) AS v FROM dopvalues
  WHERE dopfield_id IN (4, 5, 6, 8, 9, 19) GROUP BY parent_id, dopfield_id),
w AS (
  SELECT parent_id,
    max(v) FILTER (WHERE dopfield_id = 4) AS cid, max(v) FILTER (WHERE dopfield_id = 5) AS s5,
    max(v) FILTER (WHERE dopfield_id = 6) AS build, max(v) FILTER (WHERE dopfield_id = 8) AS flat,
    max(v) FILTER (WHERE dopfield_id = 9) AS phone, max(v) FILTER (WHERE dopfield_id = 19) AS email
  FROM l GROUP BY parent_id),
c AS (
  SELECT mid, sum(cash) AS credit, max(time) AS last
  FROM (SELECT DISTINCT id, mid, cash, time FROM pays WHERE type = 20 AND category = 1000) GROUP BY mid)
SELECT u.id AS uid, u.name AS login, u.passwd AS password, u.grp AS gid, g.grp_name AS gid_name, u.discount AS reduction,
  u.contract AS contract_id, strftime(DATE '1970-01-01' + to_days(CAST(floor(u.contract_date / 86400) AS INTEGER)), '%Y-%m-%d') AS contract_date,
  u.fio, u.comment AS comments,
  CASE WHEN u.ip IS NULL THEN NULL ELSE
    concat_ws('.', ((u.ip % 4294967296 + 4294967296) % 4294967296 // 16777216)::VARCHAR,
                   ((u.ip % 4294967296 + 4294967296) % 4294967296 // 65536 % 256)::VARCHAR,
                   ((u.ip % 4294967296 + 4294967296) % 4294967296 // 256 % 256)::VARCHAR,
                   ((u.ip % 4294967296 + 4294967296) % 4294967296 % 256)::VARCHAR) END AS ip,
  p2.name AS tp_name, p3.name AS iptv_tp_name,
  CAST(coalesce(c.credit, 0) AS DECIMAL(20,6)) AS credit, to_timestamp(c.last) AS credit_date,
  CAST(u.balance - coalesce(c.credit, 0) AS DECIMAL(20,6)) AS sum, u.balance AS sum1,
  w.cid, s.name_street AS street, w.build, w.flat, w.phone, w.email
FROM users u
LEFT JOIN user_grp g ON g.grp_id = u.grp
LEFT JOIN plans2 p2 ON p2.id = u.paket
LEFT JOIN plans3 p3 ON p3.id = u.paket3
LEFT JOIN c ON c.mid = u.id
LEFT JOIN w ON w.parent_id = u.id
LEFT JOIN p_street s ON s.street = CASE WHEN regexp_full_match(regexp_replace(w.s5, '^\s+|\s+$', '', 'g'), '[0-9]+')
                                        THEN TRY_CAST(regexp_replace(w.s5, '^\s+|\s+$', '', 'g') AS BIGINT) END
"""
