"""Jobs over the money ledger and tariff history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.operators import ledger, tariffs, timeline
from billshift.plans.common import DEFAULT_AS_OF, sql_timestamp, table
from billshift.sources.landing import read_tariff_map


def ledger_balance_job(spark: SparkSession, base: str) -> DataFrame:
    """Per subscriber, the sum of its ledger cash (each ledger id once)."""
    return ledger.ledger_balance(table(spark, base, "users"), table(spark, base, "pays"))


LEDGER_BALANCE_SQL = """
WITH p AS (SELECT DISTINCT id, mid, cash FROM pays), s AS (SELECT mid, sum(cash) AS s FROM p GROUP BY mid)
SELECT u.id, CAST(coalesce(s.s, 0) AS DECIMAL(20,6)) AS balance FROM users u LEFT JOIN s ON s.mid = u.id
"""


def temporary_credit_job(spark: SparkSession, base: str, require_type: bool = True) -> DataFrame:
    """Temporary credit, its latest date and the balance net of it."""
    return ledger.temporary_credit(table(spark, base, "users"), table(spark, base, "pays"), require_type)


TEMPORARY_CREDIT_SQL = """
WITH p AS (SELECT DISTINCT id, mid, cash, time FROM pays WHERE category = 1000 AND type = 20),
c AS (SELECT mid, sum(cash) AS credit, max(time) AS last FROM p GROUP BY mid)
SELECT u.id, CAST(coalesce(c.credit, 0) AS DECIMAL(20,6)) AS credit, to_timestamp(c.last) AS credit_date,
  u.balance, CAST(u.balance - coalesce(c.credit, 0) AS DECIMAL(20,6)) AS sum
FROM users u LEFT JOIN c ON c.mid = u.id
"""


def balance_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers whose stored balance differs from their ledger sum."""
    return ledger.balance_reconciliation(table(spark, base, "users"), table(spark, base, "pays"))


BALANCE_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT id, mid, cash FROM pays), s AS (SELECT mid, sum(cash) AS s FROM p GROUP BY mid),
r AS (SELECT u.id, u.balance, CAST(coalesce(s.s, 0) AS DECIMAL(20,6)) AS ledger FROM users u LEFT JOIN s ON s.mid = u.id)
SELECT id, balance, ledger, CAST(balance - ledger AS DECIMAL(20,6)) AS diff FROM r WHERE balance IS NULL OR balance <> ledger
"""


def approx_monthly_payers_job(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct paying subscribers per calendar month."""
    return ledger.approx_monthly_payers(table(spark, base, "pays"))


def current_tariff_job(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The tariff in force at as_of per subscriber."""
    return tariffs.current_tariff(table(spark, base, "users"), table(spark, base, "tariff_log"), table(spark, base, "plans2"), as_of)


CURRENT_TARIFF_SQL = f"""
WITH c AS (
  SELECT t.account_id, t.tarif_id, p.name, t.datetime,
         row_number() OVER (PARTITION BY t.account_id ORDER BY t.datetime DESC, t.id ASC) AS rn
  FROM tariff_log t JOIN plans2 p ON p.id = t.tarif_id
  WHERE t.datetime < TIMESTAMPTZ '{sql_timestamp(DEFAULT_AS_OF)}+00')
SELECT u.id, c.tarif_id AS tp_id, c.name AS tp_name, c.datetime AS since FROM users u JOIN c ON c.account_id = u.id AND c.rn = 1
"""


def next_tariff_job(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The next scheduled tariff after as_of per subscriber."""
    return tariffs.next_tariff(table(spark, base, "users"), table(spark, base, "tariff_log"), table(spark, base, "plans2"), as_of)


NEXT_TARIFF_SQL = f"""
WITH c AS (
  SELECT t.account_id, t.tarif_id, t.datetime,
         row_number() OVER (PARTITION BY t.account_id ORDER BY t.datetime ASC, t.id ASC) AS rn
  FROM tariff_log t WHERE t.datetime > TIMESTAMPTZ '{sql_timestamp(DEFAULT_AS_OF)}+00')
SELECT u.id, c.tarif_id AS change_tp_id, p.name AS change_tp_name, c.datetime AS change_tp_date
FROM users u JOIN c ON c.account_id = u.id AND c.rn = 1 LEFT JOIN plans2 p ON p.id = c.tarif_id
"""


def scheduled_tariff_change_job(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scheduled internet tariff change per subscriber, from next_paket or a ledger note."""
    return tariffs.scheduled_tariff_change(table(spark, base, "users"), table(spark, base, "pays"), table(spark, base, "plans2"), as_of)


SCHEDULED_TARIFF_CHANGE_SQL = f"""
WITH planned AS (
  SELECT u.id, '{tariffs.next_month_start(DEFAULT_AS_OF)}' AS date, p.name AS tp_name, 'next_paket' AS source
  FROM users u LEFT JOIN plans2 p ON p.id = u.next_paket WHERE u.next_paket > 0),
notes AS (
  SELECT mid, arg_min(reason, id) AS reason FROM pays WHERE category = 431 AND contains(reason, ':') GROUP BY mid),
noted AS (
  SELECT u.id, split_part(n.reason, ':', 1) AS date,
         TRY_CAST(reverse(split_part(reverse(n.reason), ':', 1)) AS BIGINT) AS plan_id
  FROM users u JOIN notes n ON n.mid = u.id WHERE NOT coalesce(u.next_paket > 0, false))
SELECT * FROM planned
UNION ALL
SELECT n.id, n.date, p.name AS tp_name, 'ledger' AS source FROM noted n LEFT JOIN plans2 p ON p.id = n.plan_id
"""


def current_tariff_summary_job(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscribers per current tariff, with a NULL row for those without one."""
    return tariffs.current_tariff_summary(table(spark, base, "users"), table(spark, base, "tariff_log"), table(spark, base, "plans2"), as_of)


CURRENT_TARIFF_SUMMARY_SQL = f"""
WITH c AS (
  SELECT t.account_id, t.tarif_id, p.name,
         row_number() OVER (PARTITION BY t.account_id ORDER BY t.datetime DESC, t.id ASC) AS rn
  FROM tariff_log t JOIN plans2 p ON p.id = t.tarif_id
  WHERE t.datetime < TIMESTAMPTZ '{sql_timestamp(DEFAULT_AS_OF)}+00'),
per AS (SELECT c.tarif_id AS tp_id, c.name AS tp_name FROM users u LEFT JOIN c ON c.account_id = u.id AND c.rn = 1)
SELECT tp_id, max(tp_name) AS tp_name, count(*) AS subscribers FROM per GROUP BY tp_id
UNION ALL
SELECT NULL, NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM per WHERE tp_id IS NULL)
"""


def tariff_map_job(spark: SparkSession, base: str) -> DataFrame:
    """The tariff migration map, later lines winning."""
    return read_tariff_map(table(spark, base, "landing_lines"))


TARIFF_MAP_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(decode(line), '\r$', '') AS t FROM landing_lines WHERE kind = 'tariff_map'),
p AS (
  SELECT file_name, line_no,
    CASE WHEN strpos(t, '=') > 0 THEN substr(t, 1, strpos(t, '=') - 1) ELSE t END AS old,
    CASE WHEN strpos(t, '=') > 0 THEN substr(t, strpos(t, '=') + 1) END AS new
  FROM l)
SELECT old, arg_max_null(new, (file_name, line_no)) AS new FROM p GROUP BY old
"""


def remap_tariffs_job(spark: SparkSession, base: str) -> DataFrame:
    """Each subscriber's tariff id replaced by the map's target id where the map gives one."""
    return tariffs.remap_tariffs(table(spark, base, "users"), read_tariff_map(table(spark, base, "landing_lines")))


REMAP_TARIFFS_SQL = (
    "WITH m AS ("
    + TARIFF_MAP_SQL.replace("WITH l AS (", "WITH l0 AS (", 1).replace("FROM l)", "FROM l0)", 1)
    + """), g AS (SELECT old, new FROM m WHERE new IS NOT NULL AND new <> '' AND new <> '0')
SELECT u.id, u.paket::VARCHAR AS tp_id, coalesce(g.new, u.paket::VARCHAR) AS new_tp_id, g.new IS NOT NULL AS remapped
FROM users u LEFT JOIN g ON g.old = u.paket::VARCHAR
"""
)


def tariff_map_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """Per tariff in use: holders and whether the map covers it."""
    return tariffs.tariff_map_coverage(table(spark, base, "users"), table(spark, base, "plans2"), read_tariff_map(table(spark, base, "landing_lines")))


TARIFF_MAP_COVERAGE_SQL = (
    "WITH m AS ("
    + TARIFF_MAP_SQL.replace("WITH l AS (", "WITH l0 AS (", 1).replace("FROM l)", "FROM l0)", 1)
    + """), g AS (SELECT old, new FROM m WHERE new IS NOT NULL AND new <> '' AND new <> '0'),
used AS (SELECT paket AS tp_id, count(*) AS subscribers FROM users GROUP BY paket)
SELECT used.tp_id, p.name AS tp_name, used.subscribers, g.new AS new_tp_id, g.new IS NOT NULL AS mapped
FROM used LEFT JOIN plans2 p ON p.id = used.tp_id LEFT JOIN g ON g.old = used.tp_id::VARCHAR
"""
)


def orphan_ledger_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows whose subscriber is missing, which no payment migration can place."""
    return ledger.orphan_ledger_rows(table(spark, base, "users"), table(spark, base, "pays"))


ORPHAN_LEDGER_ROWS_SQL = """
SELECT DISTINCT p.id, p.mid, p.cash, p.type, p.time FROM pays p WHERE p.mid NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
"""


def ledger_monthly_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Ledger rows and cash per month and type, to reconcile source and target month by month."""
    return ledger.ledger_monthly_totals(table(spark, base, "pays"))


LEDGER_MONTHLY_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT id, cash, type, time FROM pays)
SELECT strftime(to_timestamp(time) AT TIME ZONE 'UTC', '%Y-%m') AS month, type, count(*) AS rows, CAST(sum(cash) AS DECIMAL(20,6)) AS cash
FROM p GROUP BY 1, 2
"""


def tariff_history_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that got different tariffs at the same instant."""
    return tariffs.tariff_history_conflicts(table(spark, base, "tariff_log"))


TARIFF_HISTORY_CONFLICTS_SQL = """
SELECT account_id, datetime, count(*) AS n, list_sort(list(DISTINCT tarif_id)) AS tariffs
FROM tariff_log GROUP BY account_id, datetime HAVING count(DISTINCT tarif_id) > 1
"""


def payment_tariffs_job(spark: SparkSession, base: str) -> DataFrame:
    """Every ledger row with the tariff its subscriber had at that moment."""
    return timeline.tariff_at_each_payment(table(spark, base, "pays"), table(spark, base, "tariff_log"), table(spark, base, "plans2"))


PAYMENT_TARIFFS_SQL = """
WITH p AS (SELECT DISTINCT id, mid, cash, to_timestamp(time) AS time FROM pays),
t AS (SELECT l.id, l.account_id, l.tarif_id, l.datetime, n.name FROM tariff_log l JOIN plans2 n ON n.id = l.tarif_id),
c AS (
  SELECT p.id, t.tarif_id, t.name, t.datetime, row_number() OVER (PARTITION BY p.id ORDER BY t.datetime DESC, t.id) AS rn
  FROM p JOIN t ON t.account_id = p.mid AND t.datetime < p.time)
SELECT p.id, p.mid, p.cash, p.time, c.tarif_id AS tp_id, c.name AS tp_name, c.datetime AS since
FROM p LEFT JOIN c ON c.id = p.id AND c.rn = 1
"""


def revenue_by_tariff_job(spark: SparkSession, base: str, types=(10,)) -> DataFrame:
    """Payments received per month and tariff in force when they came in, to compare revenue before and after a migration."""
    return timeline.revenue_by_tariff(table(spark, base, "pays"), table(spark, base, "tariff_log"), table(spark, base, "plans2"), types)


REVENUE_BY_TARIFF_SQL = (
    "WITH j AS ("
    + PAYMENT_TARIFFS_SQL
    + """), k AS (SELECT DISTINCT id FROM pays WHERE type = 10)
SELECT strftime(j.time, '%Y-%m') AS month, j.tp_id, j.tp_name, count(*) AS payments, count(DISTINCT j.mid) AS payers, CAST(sum(j.cash) AS DECIMAL(20,6)) AS cash
FROM j JOIN k ON k.id = j.id GROUP BY ALL
"""
)
