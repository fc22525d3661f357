"""Jobs over the subscriber table alone: identity, status, logins and field rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.functions.dates import epoch_to_iso_date
from billshift.functions.masks import set_bit_positions
from billshift.functions.net import int_to_ip
from billshift.functions.text import single_line
from billshift.operators import accounts
from billshift.plans.common import DEFAULT_TRIAL_SIZE, table


def _users(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "users")


def ints_to_ips_job(spark: SparkSession, base: str) -> DataFrame:
    """Each subscriber's integer IP (signed or unsigned) as a dotted quad."""
    u = _users(spark, base)
    return u.select("id", "ip", int_to_ip("ip").alias("ip_text"))


INTS_TO_IPS_SQL = """
SELECT id, ip,
  CASE WHEN ip IS NULL OR ip < -2147483648 OR ip > 4294967295 THEN NULL ELSE
    concat_ws('.', ((ip % 4294967296 + 4294967296) % 4294967296 // 16777216)::VARCHAR,
                   ((ip % 4294967296 + 4294967296) % 4294967296 // 65536 % 256)::VARCHAR,
                   ((ip % 4294967296 + 4294967296) % 4294967296 // 256 % 256)::VARCHAR,
                   ((ip % 4294967296 + 4294967296) % 4294967296 % 256)::VARCHAR) END AS ip_text
FROM users
"""


def decode_service_mask_job(spark: SparkSession, base: str) -> DataFrame:
    """Each subscriber's extra-service bit mask as the comma list of set bit positions."""
    u = _users(spark, base)
    return u.select("id", "srvs", set_bit_positions("srvs").alias("tp_names"))


DECODE_SERVICE_MASK_SQL = """
SELECT id, srvs,
  NULLIF((SELECT string_agg(p::VARCHAR, ',' ORDER BY p DESC) FROM range(1, 64) t(p)
          WHERE (srvs >> (p - 1)) & 1 = 1), '') AS tp_names
FROM users
"""


def epoch_to_dates_job(spark: SparkSession, base: str) -> DataFrame:
    """Contract dates stored as epoch seconds, as ISO UTC dates."""
    u = _users(spark, base)
    return u.select("id", "contract_date", epoch_to_iso_date("contract_date").alias("contract_day"))


EPOCH_TO_DATES_SQL = """
SELECT id, contract_date, strftime(DATE '1970-01-01' + to_days(CAST(floor(contract_date / 86400) AS INTEGER)), '%Y-%m-%d') AS contract_day
FROM users
"""


def clean_comments_job(spark: SparkSession, base: str) -> DataFrame:
    """Subscriber comments made single-line."""
    u = _users(spark, base)
    return u.select("id", "comment", single_line("comment").alias("clean"))


CLEAN_COMMENTS_SQL = r"""
SELECT id, comment, regexp_replace(comment, '[\r\n]+', ' ', 'g') AS clean FROM users
"""


def select_migration_batch_job(spark: SparkSession, base: str, **selectors) -> DataFrame:
    """Subscribers of one migration batch; without a selector, everyone."""
    return accounts.select_accounts(_users(spark, base), **selectors)


SELECT_MIGRATION_BATCH_SQL = """
SELECT * FROM users
"""


def invalid_logins_job(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Subscribers whose login cannot be exported, with the reason."""
    return accounts.invalid_logins(_users(spark, base), strict=strict)


INVALID_LOGINS_SQL = """
SELECT id, name, 'falsy' AS reason FROM users WHERE name IS NULL OR name = '' OR name = '0'
"""


def export_identity_job(spark: SparkSession, base: str, default_password: str = accounts.DEFAULT_PASSWORD) -> DataFrame:
    """Login, password and uid exactly as the import file writes them."""
    return accounts.export_identity(_users(spark, base), default_password)


EXPORT_IDENTITY_SQL = r"""
SELECT id, regexp_replace(name, '\s', '', 'g') AS login,
  CASE WHEN passwd IS NULL OR passwd = '' OR passwd = '0' THEN '-' ELSE passwd END AS password,
  CASE WHEN id = 0 THEN regexp_replace(name, '\s', '', 'g') ELSE id::VARCHAR END AS uid
FROM users
WHERE name IS NOT NULL AND name <> '' AND name <> '0' AND regexp_replace(name, '\s', '', 'g') <> ''
"""


def account_status_job(spark: SparkSession, base: str) -> DataFrame:
    """Target status code and deleted flag per subscriber state."""
    return accounts.account_status(_users(spark, base))


ACCOUNT_STATUS_SQL = """
SELECT id, state,
  CASE state WHEN 1 THEN 4 WHEN 2 THEN 3 ELSE 0 END::INTEGER AS disable,
  CASE state WHEN 3 THEN 1 ELSE 0 END::INTEGER AS deleted
FROM users
"""


def duplicate_logins_job(spark: SparkSession, base: str) -> DataFrame:
    """Logins held by more than one subscriber, with their ids."""
    return accounts.duplicate_logins(_users(spark, base))


DUPLICATE_LOGINS_SQL = r"""
WITH l AS (
  SELECT id, regexp_replace(name, '\s', '', 'g') AS login FROM users
  WHERE name IS NOT NULL AND name <> '' AND name <> '0')
SELECT login, count(*) AS n, list(id ORDER BY id) AS ids FROM l WHERE login <> ''
GROUP BY login HAVING count(*) > 1
"""


def suffix_duplicate_logins_job(spark: SparkSession, base: str) -> DataFrame:
    """A record key per subscriber: login, then login__2, login__3 for later holders."""
    return accounts.suffix_duplicate_logins(_users(spark, base))


SUFFIX_DUPLICATE_LOGINS_SQL = r"""
WITH l AS (
  SELECT id, regexp_replace(name, '\s', '', 'g') AS login FROM users
  WHERE name IS NOT NULL AND name <> '' AND name <> '0'),
r AS (SELECT id, login, (row_number() OVER (PARTITION BY login ORDER BY id))::INTEGER AS rank FROM l WHERE login <> '')
SELECT id, login, rank, CASE WHEN rank = 1 THEN login ELSE login || '__' || rank::VARCHAR END AS record_key FROM r
"""


def limit_accounts_job(spark: SparkSession, base: str, n: int = DEFAULT_TRIAL_SIZE) -> DataFrame:
    """Trial batch: the first n subscribers by id."""
    return accounts.limit_accounts(_users(spark, base).select("id", "name", "grp", "paket"), n)


LIMIT_ACCOUNTS_SQL = f"""
SELECT id, name, grp, paket FROM users ORDER BY id LIMIT {DEFAULT_TRIAL_SIZE}
"""


def used_fields_job(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the subscriber table that some row carries, in byte order."""
    return accounts.used_fields(_users(spark, base))


def export_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows in, rows an export writes, and whether the export is empty."""
    return accounts.export_summary(_users(spark, base))


EXPORT_SUMMARY_SQL = r"""
SELECT count(*) AS total,
  count(*) FILTER (WHERE name IS NOT NULL AND name <> '' AND name <> '0' AND regexp_replace(name, '\s', '', 'g') <> '') AS exported,
  count(*) FILTER (WHERE name IS NOT NULL AND name <> '' AND name <> '0' AND regexp_replace(name, '\s', '', 'g') <> '') = 0 AS empty
FROM users
"""


def resolve_logins_job(spark: SparkSession, base: str) -> DataFrame:
    """Target uid and bill id per source subscriber by exact login."""
    return accounts.resolve_logins(_users(spark, base), table(spark, base, "target_users"))


RESOLVE_LOGINS_SQL = """
SELECT u.id, u.name, coalesce(t.uid, 0) AS target_uid, coalesce(t.bill_id, 0) AS bill_id, t.id IS NOT NULL AS matched
FROM users u LEFT JOIN target_users t ON t.id = u.name
"""


def login_match_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Counts of subscribers matching a target login exactly, after cleaning, or not at all."""
    return accounts.login_match_report(_users(spark, base), table(spark, base, "target_users"))


LOGIN_MATCH_REPORT_SQL = r"""
WITH o AS (
  SELECT CASE
    WHEN u.name IS NULL OR u.name = '' OR u.name = '0' THEN 'no_login'
    WHEN EXISTS (SELECT 1 FROM target_users t WHERE t.id = u.name) THEN 'exact'
    WHEN EXISTS (SELECT 1 FROM target_users t WHERE lower(t.id) = lower(regexp_replace(u.name, '\s', '', 'g'))) THEN 'after_cleaning'
    ELSE 'none' END AS outcome
  FROM users u),
labels(outcome) AS (VALUES ('no_login'), ('exact'), ('after_cleaning'), ('none'))
SELECT l.outcome, count(o.outcome) AS subscribers FROM labels l LEFT JOIN o ON o.outcome = l.outcome GROUP BY l.outcome
"""


def target_users_without_source_job(spark: SparkSession, base: str) -> DataFrame:
    """Target users that no source subscriber maps to by exact login."""
    return accounts.target_users_without_source(_users(spark, base), table(spark, base, "target_users"))


TARGET_USERS_WITHOUT_SOURCE_SQL = """
SELECT t.uid, t.id, t.bill_id FROM target_users t WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.name = t.id)
"""


USED_FIELDS_SQL = """
WITH c AS (SELECT count(COLUMNS(*)) FROM users),
u AS (UNPIVOT c ON COLUMNS(*) INTO NAME field VALUE n)
SELECT field, (row_number() OVER (ORDER BY field))::INTEGER AS position FROM u WHERE n > 0
"""
