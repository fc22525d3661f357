"""Jobs over the versioned attribute rows: latest values, wide rows and per-field cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.functions.net import normalize_mac
from billshift.operators import address
from billshift.operators.attributes import attach_attributes, blank_attribute_values, latest_attribute_version, pivot_attributes
from billshift.plans.common import table

# Named columns of the wide subscriber row, by attribute id.
WIDE_ATTRIBUTES = {
    1: "speed_in",
    2: "speed_out",
    4: "cid",
    5: "field_5",
    6: "build",
    8: "flat",
    9: "phone",
    15: "passport_num",
    17: "reg_address",
    19: "email",
    23: "phone2",
    38: "speed_connect",
}

LATEST_SQL = """
SELECT parent_id, dopfield_id, max(line_id) AS line_id, arg_max(field_value, line_id) AS field_value
FROM dopvalues GROUP BY parent_id, dopfield_id
"""


def _eav(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "dopvalues")


def latest_attribute_version_job(spark: SparkSession, base: str) -> DataFrame:
    """The newest row per (owner, attribute)."""
    return latest_attribute_version(_eav(spark, base)).select("parent_id", "dopfield_id", "line_id", "field_value")


LATEST_ATTRIBUTE_VERSION_SQL = LATEST_SQL


def pivot_attributes_job(spark: SparkSession, base: str) -> DataFrame:
    """One wide row per subscriber with its latest attribute values as named columns."""
    users = table(spark, base, "users").select("id")
    wide = pivot_attributes(_eav(spark, base), WIDE_ATTRIBUTES)
    out = attach_attributes(users, wide)
    return out.select("id", *WIDE_ATTRIBUTES.values())


PIVOT_ATTRIBUTES_SQL = (
    "WITH l AS ("
    + LATEST_SQL
    + ") SELECT u.id, "
    + ", ".join(f"max(l.field_value) FILTER (WHERE l.dopfield_id = {k}) AS {v}" for k, v in WIDE_ATTRIBUTES.items())
    + " FROM users u LEFT JOIN l ON l.parent_id = u.id GROUP BY u.id"
)


def _latest_one(spark: SparkSession, base: str, attr_id: int) -> DataFrame:
    return latest_attribute_version(_eav(spark, base), attr_ids=[attr_id])


def normalize_macs_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest MAC attribute per owner, normalised to colon-separated pairs."""
    latest = _latest_one(spark, base, address.ATTR_MAC)
    return latest.select("parent_id", F.col("field_value").alias("mac"), normalize_mac("field_value").alias("cid"))


NORMALIZE_MACS_SQL = (
    "WITH l AS ("
    + LATEST_SQL
    + r""")
SELECT parent_id, field_value AS mac,
  CASE
    WHEN field_value IS NULL OR field_value = '' OR field_value = '0' THEN '00:00:00:00:00:00'
    WHEN regexp_matches(field_value, '[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}') THEN
      array_to_string(regexp_extract_all(replace(regexp_extract(field_value, '[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}\.[0-9A-Fa-f]{4}'), '.', ''), '..'), ':')
    WHEN regexp_full_match(field_value, '[0-9A-Fa-f]{10}') THEN '00:' || array_to_string(regexp_extract_all(field_value, '..'), ':')
    WHEN regexp_matches(field_value, '[0-9A-Fa-f]{12}') THEN array_to_string(regexp_extract_all(regexp_extract(field_value, '[0-9A-Fa-f]{12}'), '..'), ':')
    ELSE translate(field_value, '.-', '::')
  END AS cid
FROM l WHERE dopfield_id = 4
"""
)


def blank_attribute_values_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest attribute values with blank junk nulled."""
    latest = latest_attribute_version(_eav(spark, base))
    return blank_attribute_values(latest).select("parent_id", "dopfield_id", "field_value", "value", "blanked")


BLANK_ATTRIBUTE_VALUES_SQL = (
    "WITH l AS ("
    + LATEST_SQL
    + """), c AS (
SELECT parent_id, dopfield_id, field_value,
  CASE WHEN starts_with(field_value, chr(0)) OR NOT regexp_matches(field_value, '[0-9A-Za-z_А-я]') THEN NULL ELSE field_value END AS value
FROM l)
SELECT parent_id, dopfield_id, field_value, value, value IS NULL AND field_value IS NOT NULL AS blanked FROM c
"""
)


def resolve_address_job(spark: SparkSession, base: str) -> DataFrame:
    """Street, region, building and flat per subscriber from the latest attributes."""
    out = address.resolve_address(table(spark, base, "users"), _eav(spark, base), table(spark, base, "p_street"))
    return out.select("id", "street_id", "street", "region", "build", "flat")


RESOLVE_ADDRESS_SQL = (
    "WITH l AS ("
    + LATEST_SQL
    + r"""), w AS (
SELECT parent_id,
  max(field_value) FILTER (WHERE dopfield_id = 5) AS s5,
  max(field_value) FILTER (WHERE dopfield_id = 6) AS build,
  max(field_value) FILTER (WHERE dopfield_id = 8) AS flat
FROM l GROUP BY parent_id),
a AS (
SELECT u.id, CASE WHEN regexp_full_match(regexp_replace(w.s5, '^\s+|\s+$', '', 'g'), '[0-9]+')
                  THEN TRY_CAST(regexp_replace(w.s5, '^\s+|\s+$', '', 'g') AS BIGINT) END AS street_id,
       w.build, w.flat
FROM users u LEFT JOIN w ON w.parent_id = u.id)
SELECT a.id, a.street_id, s.name_street AS street, s.region, a.build, a.flat
FROM a LEFT JOIN p_street s ON s.street = a.street_id
"""
)


def split_city_street_job(spark: SparkSession, base: str) -> DataFrame:
    """Street names split into city and street at the street marker."""
    streets = table(spark, base, "p_street")
    out = address.split_city_street(streets, "name_street")
    return out.select(F.col("street").alias("street_id"), "name_street", "city", "street_name")


SPLIT_CITY_STREET_SQL = r"""
WITH m AS (
  SELECT street, name_street, regexp_extract(name_street, '^((?s).+)вул\.((?s).+)$', ['a', 'b']) AS g,
         regexp_matches(name_street, '^(?s).+вул\..+$') AS found
  FROM p_street)
SELECT street AS street_id, name_street,
  CASE WHEN found THEN NULLIF(trim(g.a), '') END AS city,
  CASE WHEN found THEN trim(g.b) ELSE name_street END AS street_name
FROM m
"""


def split_full_address_job(spark: SparkSession, base: str, delimiter1: str = " ", delimiter2: str = "/") -> DataFrame:
    """Free-text registration addresses split into street, building and flat."""
    latest = _latest_one(spark, base, address.ATTR_REG_ADDRESS).select("parent_id", F.col("field_value").alias("address"))
    out = address.split_full_address(latest, "address", delimiter1, delimiter2)
    return out.select("parent_id", "address", "street", "build", "flat")


def mailbox_names_job(spark: SparkSession, base: str) -> DataFrame:
    """Mailbox user names from the latest e-mail attribute."""
    latest = _latest_one(spark, base, address.ATTR_EMAIL)
    return latest.select("parent_id", F.col("field_value").alias("email"), address.mailbox_name("field_value").alias("username"))


MAILBOX_NAMES_SQL = (
    "WITH l AS ("
    + LATEST_SQL
    + r""")
SELECT parent_id, field_value AS email,
  CASE WHEN regexp_matches(field_value, '[^\s]+@') THEN regexp_extract(field_value, '([^\s]+)@', 1) ELSE field_value END AS username
FROM l WHERE dopfield_id = 19
"""
)


def normalize_speeds_job(spark: SparkSession, base: str) -> DataFrame:
    """Speed attributes to Mbit/s, and free-text connect speeds to their first word."""
    return address.normalize_speeds(_eav(spark, base))


def contacts_long_job(spark: SparkSession, base: str) -> DataFrame:
    """Contact rows (uid, type_id, value) for the target contact table."""
    return address.contacts_long(table(spark, base, "users"), _eav(spark, base))


CONTACTS_LONG_SQL = (
    "WITH l AS ("
    + LATEST_SQL
    + """)
SELECT l.parent_id AS uid, CASE l.dopfield_id WHEN 9 THEN 2 ELSE 1 END::INTEGER AS type_id, l.field_value AS value
FROM l WHERE l.dopfield_id IN (9, 23) AND l.field_value IS NOT NULL AND l.field_value <> ''
  AND l.parent_id IN (SELECT id FROM users)
"""
)


def address_dimensions_job(spark: SparkSession, base: str) -> DataFrame:
    """Street and building dimension rows with new ids, from resolved addresses."""
    addr = address.resolve_address(table(spark, base, "users"), _eav(spark, base), table(spark, base, "p_street"))
    return address.address_dimensions(addr.select("street", "build"))


NORMALIZE_SPEEDS_SQL = r"""
WITH l AS (SELECT parent_id, dopfield_id, arg_max(field_value, line_id) AS v FROM dopvalues WHERE dopfield_id IN (1, 2, 38) GROUP BY parent_id, dopfield_id),
t AS (SELECT *, regexp_replace(v, '^\s+|\s+$', '', 'g') AS tv FROM l)
SELECT parent_id, dopfield_id, v AS value,
  CASE WHEN dopfield_id IN (1, 2) AND regexp_full_match(tv, '[0-9]+') AND TRY_CAST(tv AS BIGINT) > 0 THEN TRY_CAST(tv AS BIGINT) / 1024.0 END AS speed,
  CASE WHEN dopfield_id = 38 THEN replace(replace(split_part(v, ' ', 1), ',', '.'), '-', '') END AS speed_text
FROM t
"""


SPLIT_FULL_ADDRESS_SQL = (
    "WITH l AS ("
    + LATEST_SQL
    + r""")
SELECT parent_id, field_value AS address,
  CASE WHEN regexp_matches(field_value, '(.+) (.+)/(.{0,10})') THEN regexp_extract(field_value, '(.+) (.+)/(.{0,10})', 1) ELSE field_value END AS street,
  CASE WHEN regexp_matches(field_value, '(.+) (.+)/(.{0,10})') THEN regexp_extract(field_value, '(.+) (.+)/(.{0,10})', 2) END AS build,
  CASE WHEN regexp_matches(field_value, '(.+) (.+)/(.{0,10})') THEN NULLIF(regexp_extract(field_value, '(.+) (.+)/(.{0,10})', 3), '') END AS flat
FROM l WHERE dopfield_id = 17
"""
)
