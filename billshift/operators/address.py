"""Address, contact and per-attribute cleansing jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billshift.functions.text import col_, digits_to_long, first_word, trim_white_space
from billshift.operators.attributes import latest_attribute_version
from billshift.operators.ranking import ordinal

# Attribute ids of the NoDeny-style source (section 3 fields unless noted).
ATTR_SPEED_IN = 1
ATTR_SPEED_OUT = 2
ATTR_MAC = 4
ATTR_STREET = 5
ATTR_BUILD = 6
ATTR_FLAT = 8
ATTR_PHONE = 9
ATTR_PASSPORT = 15
ATTR_REG_ADDRESS = 17
ATTR_EMAIL = 19
ATTR_PHONE2 = 23
ATTR_SPEED_CONNECT = 38

STREET_MARKER = "вул."


def _regex_literal(s: str) -> str:
    return "".join(ch if ch.isalnum() or ch == " " else "\\" + ch for ch in s)


def street_id(c: Column | str) -> Column:
    """A street attribute read as a trimmed decimal integer, else NULL."""
    return digits_to_long(c)


def resolve_address(users: DataFrame, eav: DataFrame, streets: DataFrame) -> DataFrame:
    """(id, street_id, street, region, build, flat) from the latest street, building and flat attributes."""
    latest = latest_attribute_version(eav, attr_ids=[ATTR_STREET, ATTR_BUILD, ATTR_FLAT])
    wide = latest.groupBy("parent_id").agg(
        F.max(F.when(F.col("dopfield_id") == ATTR_STREET, F.col("field_value"))).alias("_street_attr"),
        F.max(F.when(F.col("dopfield_id") == ATTR_BUILD, F.col("field_value"))).alias("build"),
        F.max(F.when(F.col("dopfield_id") == ATTR_FLAT, F.col("field_value"))).alias("flat"),
    )
    u = users.select("id").join(wide, users["id"] == wide["parent_id"], "left")
    u = u.select("id", street_id("_street_attr").alias("street_id"), "build", "flat", F.col("_street_attr").isNotNull().alias("_has_street"))
    s = streets.select(F.col("street").alias("_sid"), F.col("name_street").alias("street"), F.col("region"))
    out = u.join(s, u["street_id"] == s["_sid"], "left")
    return out.select("id", "street_id", "street", "region", "build", "flat", "_has_street")


def split_city_street(df: DataFrame, col: str = "name_street", marker: str = STREET_MARKER) -> DataFrame:
    """Adds city and street_name split at the last inner occurrence of ``marker``.

    The marker needs at least one character on each side; without it city is
    NULL and street_name is the value unchanged.
    """
    m = _regex_literal(marker)
    pat = f"^(.+){m}(.+)$"
    v = F.col(col)
    found = v.rlike(f"(?s){pat}")
    city = trim_white_space(F.regexp_extract(v, f"(?s){pat}", 1))
    street = trim_white_space(F.regexp_extract(v, f"(?s){pat}", 2))
    return df.withColumns(
        {
            "city": F.when(found & (city != ""), city),
            "street_name": F.when(found, street).otherwise(v),
        }
    )


def split_full_address(df: DataFrame, col: str, delimiter1: str = " ", delimiter2: str = "/") -> DataFrame:
    """Adds street, build, flat from the first match of (.+)D1(.+)D2(.{0,10}); no match leaves the text as street."""
    d1, d2 = _regex_literal(delimiter1), _regex_literal(delimiter2 or "")
    pat = f"(.+){d1}(.+){d2}(.{{0,10}})"
    v = F.col(col)
    matched = v.rlike(pat)
    g = [F.regexp_extract(v, pat, i) for i in (1, 2, 3)]
    return df.withColumns(
        {
            "street": F.when(matched, g[0]).otherwise(v),
            "build": F.when(matched, g[1]),
            "flat": F.when(matched & (g[2] != ""), g[2]),
        }
    )


def mailbox_name(c: Column | str) -> Column:
    """The run of non-space characters directly before the first '@' that has one; the value otherwise."""
    v = col_(c)
    found = F.regexp_extract(v, r"(\S+)@", 1)
    return F.when(found != "", found).otherwise(v)


def kbit_to_mbit(c: Column | str) -> Column:
    """A positive integer speed in kbit/s divided by 1024; NULL otherwise."""
    t = trim_white_space(c)
    n = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("long"))
    return F.when(n > 0, n.cast("double") / F.lit(1024.0))


def speed_text(c: Column | str) -> Column:
    """First word of a free-text speed with ',' as '.' and dashes removed."""
    return F.replace(F.translate(first_word(c), ",", "."), F.lit("-"), F.lit(""))


def normalize_speeds(eav: DataFrame) -> DataFrame:
    latest = latest_attribute_version(eav, attr_ids=[ATTR_SPEED_IN, ATTR_SPEED_OUT, ATTR_SPEED_CONNECT])
    is_num = F.col("dopfield_id").isin(ATTR_SPEED_IN, ATTR_SPEED_OUT)
    return latest.select(
        "parent_id",
        "dopfield_id",
        F.col("field_value").alias("value"),
        F.when(is_num, kbit_to_mbit("field_value")).alias("speed"),
        F.when(~is_num, speed_text("field_value")).alias("speed_text"),
    )


def contacts_long(users: DataFrame, eav: DataFrame, types: dict[int, int] | None = None) -> DataFrame:
    """(uid, type_id, value) for non-empty latest contact attributes (phone 2, second phone 1)."""
    types = types or {ATTR_PHONE: 2, ATTR_PHONE2: 1}
    latest = latest_attribute_version(eav, attr_ids=list(types))
    type_id = F.lit(None).cast("int")
    for attr, t in types.items():
        type_id = F.when(F.col("dopfield_id") == attr, F.lit(t)).otherwise(type_id)
    rows = latest.filter(F.col("field_value").isNotNull() & (F.col("field_value") != ""))
    rows = rows.join(users.select(F.col("id").alias("parent_id")), "parent_id", "left_semi")
    return rows.select(F.col("parent_id").alias("uid"), type_id.cast("int").alias("type_id"), F.col("field_value").alias("value"))


def address_dimensions(addresses: DataFrame) -> DataFrame:
    """Street and building dimension rows with new ids.

    Streets: distinct non-NULL street names. Buildings: distinct (street,
    build) with a non-empty build, each referring to its street's id. Ids are
    positions in name order, computed without a single-task window.
    """
    streets = addresses.filter(F.col("street").isNotNull()).select("street").distinct()
    streets = ordinal(streets, ["street"], col="id").select("street", F.col("id").cast("long"))
    builds = addresses.filter(F.col("street").isNotNull() & F.col("build").isNotNull() & (F.col("build") != "")).select("street", "build").distinct()
    builds = ordinal(builds, ["street", "build"], col="id").select("street", "build", F.col("id").cast("long"))
    builds = builds.join(streets.select("street", F.col("id").alias("street_ref")), "street", "left")
    street_rows = streets.select(F.lit("street").alias("kind"), "street", F.lit("").alias("build"), "id", F.lit(None).cast("long").alias("street_ref"))
    build_rows = builds.select(F.lit("build").alias("kind"), "street", "build", "id", "street_ref")
    return street_rows.unionByName(build_rows)
