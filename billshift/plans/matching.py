"""Jobs that find what belongs together before a load: mistyped logins, streets in free text, conflicting subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.operators import conflict_groups, near_matches
from billshift.plans.common import table


def misspelt_login_matches_job(spark: SparkSession, base: str) -> DataFrame:
    """Target users that an unmatched subscriber probably is, its login being mistyped."""
    return near_matches.misspelt_login_matches(table(spark, base, "users"), table(spark, base, "target_users"))


def registration_street_matches_job(spark: SparkSession, base: str) -> DataFrame:
    """The streets of the dictionary that fit each registration address best."""
    return near_matches.registration_street_matches(table(spark, base, "dopvalues"), table(spark, base, "p_street"))


REGISTRATION_STREET_MATCHES_SQL = r"""
WITH a AS (
  SELECT parent_id, arg_max(field_value, line_id) AS address FROM dopvalues WHERE dopfield_id = 17 GROUP BY parent_id),
w AS (
  SELECT parent_id, address, regexp_extract_all(lower(address), '[\p{L}\p{Nd}]+') AS words FROM a),
s AS (
  SELECT street, list_filter(list_distinct(regexp_extract_all(lower(name_street), '[\p{L}\p{Nd}]+')),
                             lambda x: x NOT IN ('вул', 'вулиця', 'пров', 'просп', 'м', 'с')) AS words FROM p_street),
f AS (
  SELECT w.parent_id, s.street, rank() OVER (PARTITION BY w.parent_id ORDER BY len(s.words) DESC) AS r
  FROM w JOIN s ON len(s.words) > 0 AND list_has_all(w.words, s.words))
SELECT w.parent_id, w.address, coalesce(list(f.street ORDER BY f.street) FILTER (f.street IS NOT NULL), []) AS street_ids
FROM w LEFT JOIN f ON f.parent_id = w.parent_id AND f.r = 1 GROUP BY w.parent_id, w.address
"""


def load_conflict_groups_job(spark: SparkSession, base: str) -> DataFrame:
    """Subscribers that block each other's load through shared logins, addresses or MACs, group by group."""
    return conflict_groups.load_conflict_groups(table(spark, base, "users"), table(spark, base, "dopvalues"))
