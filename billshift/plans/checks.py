"""Pre-migration conflict and data-quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.operators import checks
from billshift.plans.common import table


def ip_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    """IPv4 addresses assigned to more than one subscriber."""
    return checks.ip_conflicts(table(spark, base, "users"))


IP_CONFLICTS_SQL = """
WITH i AS (
  SELECT id, concat_ws('.', ((ip % 4294967296 + 4294967296) % 4294967296 // 16777216)::VARCHAR,
                   ((ip % 4294967296 + 4294967296) % 4294967296 // 65536 % 256)::VARCHAR,
                   ((ip % 4294967296 + 4294967296) % 4294967296 // 256 % 256)::VARCHAR,
                   ((ip % 4294967296 + 4294967296) % 4294967296 % 256)::VARCHAR) AS ip_text
  FROM users WHERE ip IS NOT NULL AND ip <> 0 AND ip >= -2147483648 AND ip <= 4294967295)
SELECT ip_text, count(*) AS n, list(id ORDER BY id) AS ids FROM i GROUP BY ip_text HAVING count(*) > 1
"""


def mac_conflicts_job(spark: SparkSession, base: str) -> DataFrame:
    """Normalised MAC addresses held by more than one owner."""
    return checks.mac_conflicts(table(spark, base, "dopvalues"))


def account_quality_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Counts of subscribers failing each pre-migration check."""
    return checks.account_quality_report(table(spark, base, "users"), table(spark, base, "dopvalues"), table(spark, base, "p_street"))


_LATEST_MAC_SQL = r"""
SELECT parent_id,
  CASE
    WHEN v IS NULL OR v = '' OR v = '0' THEN '00:00:00:00:00:00'
    WHEN regexp_matches(v, '[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}') THEN
      array_to_string(regexp_extract_all(replace(regexp_extract(v, '[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}'), '.', ''), '..'), ':')
    WHEN regexp_full_match(v, '[0-9A-Fa-f]{10}') THEN '00:' || array_to_string(regexp_extract_all(v, '..'), ':')
    WHEN regexp_matches(v, '[0-9A-Fa-f]{12}') THEN array_to_string(regexp_extract_all(regexp_extract(v, '[0-9A-Fa-f]{12}'), '..'), ':')
    ELSE translate(v, '.-', '::')
  END AS cid
FROM (SELECT parent_id, arg_max(field_value, line_id) AS v FROM dopvalues WHERE dopfield_id = 4 GROUP BY parent_id)
"""

MAC_CONFLICTS_SQL = (
    "WITH m AS ("
    + _LATEST_MAC_SQL
    + r""")
SELECT lower(cid) AS mac, count(*) AS n, list(parent_id ORDER BY parent_id) AS owners FROM m
WHERE lower(cid) <> '00:00:00:00:00:00' AND regexp_full_match(lower(cid), '[0-9a-f]{2}(:[0-9a-f]{2}){5}')
GROUP BY lower(cid) HAVING count(*) > 1
"""
)

ACCOUNT_QUALITY_REPORT_SQL = (
    "WITH m AS ("
    + _LATEST_MAC_SQL
    + r"""),
lg AS (SELECT id, regexp_replace(name, '\s', '', 'g') AS login FROM users WHERE name IS NOT NULL AND name <> '' AND name <> '0'),
dup AS (SELECT login FROM lg WHERE login <> '' GROUP BY login HAVING count(*) > 1),
ipt AS (SELECT id, ip, concat_ws('.', ((ip % 4294967296 + 4294967296) % 4294967296 // 16777216)::VARCHAR,
                   ((ip % 4294967296 + 4294967296) % 4294967296 // 65536 % 256)::VARCHAR,
                   ((ip % 4294967296 + 4294967296) % 4294967296 // 256 % 256)::VARCHAR,
                   ((ip % 4294967296 + 4294967296) % 4294967296 % 256)::VARCHAR) AS ip_text FROM users WHERE ip IS NOT NULL AND ip <> 0),
ipc AS (SELECT ip_text FROM ipt GROUP BY ip_text HAVING count(*) > 1),
s5 AS (SELECT parent_id, arg_max(field_value, line_id) AS v FROM dopvalues WHERE dopfield_id = 5 GROUP BY parent_id),
st AS (SELECT s5.parent_id, p.name_street FROM s5 LEFT JOIN p_street p ON p.street =
       CASE WHEN regexp_full_match(regexp_replace(s5.v, '^\s+|\s+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(s5.v, '^\s+|\s+$', '', 'g') AS BIGINT) END),
f AS (
  SELECT
    (u.name IS NULL OR u.name = '' OR u.name = '0') AS login_falsy,
    lg.login IN (SELECT login FROM dup) AS login_duplicate,
    (u.passwd IS NULL OR u.passwd = '' OR u.passwd = '0') AS password_missing,
    (u.ip IS NULL OR u.ip = 0) AS ip_missing,
    ipt.ip_text IN (SELECT ip_text FROM ipc) AS ip_conflict,
    (m.parent_id IS NULL OR m.cid = '00:00:00:00:00:00') AS mac_missing,
    (st.parent_id IS NOT NULL AND st.name_street IS NULL) AS street_unknown
  FROM users u LEFT JOIN lg ON lg.id = u.id LEFT JOIN ipt ON ipt.id = u.id LEFT JOIN m ON m.parent_id = u.id LEFT JOIN st ON st.parent_id = u.id)
SELECT 'login_falsy' AS "check", count(*) FILTER (WHERE login_falsy) AS subscribers FROM f
UNION ALL SELECT 'login_duplicate', count(*) FILTER (WHERE login_duplicate) FROM f
UNION ALL SELECT 'password_missing', count(*) FILTER (WHERE password_missing) FROM f
UNION ALL SELECT 'ip_missing', count(*) FILTER (WHERE ip_missing) FROM f
UNION ALL SELECT 'ip_conflict', count(*) FILTER (WHERE ip_conflict) FROM f
UNION ALL SELECT 'mac_missing', count(*) FILTER (WHERE mac_missing) FROM f
UNION ALL SELECT 'street_unknown', count(*) FILTER (WHERE street_unknown) FROM f
"""
)
