"""Personal data, addresses and internet services of subscribers whose accounts the target already has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.functions.net import normalize_mac, unsigned_ip
from billshift.functions.text import single_line
from billshift.operators.accounts import suffix_duplicate_logins
from billshift.operators.address import ATTR_EMAIL, ATTR_MAC, ATTR_PASSPORT, resolve_address
from billshift.operators.attributes import latest_attribute_version
from billshift.operators.tariffs import remap_tariffs
from billshift.plans.attributes import NORMALIZE_MACS_SQL, RESOLVE_ADDRESS_SQL
from billshift.plans.common import table
from billshift.plans.ledger import REMAP_TARIFFS_SQL
from billshift.plans.subscribers import CLEAN_COMMENTS_SQL, SUFFIX_DUPLICATE_LOGINS_SQL
from billshift.sinks.loads import append_new, read_if_present
from billshift.sources.landing import read_tariff_map

PERSONAL = ("uid", "fio", "contract_id", "comments", "email", "pasport_num", "flat", "location_id")
SERVICE = ("uid", "tp_id", "ip", "cid")


def place_ids(people: DataFrame, place: Sequence[str], known: DataFrame | None = None) -> DataFrame:
    """(place..., place_id) for every place that ``people`` (place..., number) live in.

    A place in ``known`` keeps its id. A new one gets the lowest number of the
    people there, moved above all known ids: nobody lives in two places, so
    ids are unique without an order over all places.
    """
    lowest = people.groupBy(*place).agg(F.min("number").alias("place_id"))
    if known is None:
        return lowest
    above = known.agg(F.coalesce(F.max("place_id"), F.lit(0))).scalar()
    old = known.select(*place, F.col("place_id").alias("_known"))
    return lowest.join(old, list(place), "left").select(*place, F.coalesce("_known", F.col("place_id") + above).alias("place_id"))


def subscriber_details(
    users: DataFrame, eav: DataFrame, streets: DataFrame, target_users: DataFrame, tariff_map: DataFrame, known_buildings: DataFrame | None = None
) -> DataFrame:
    """One row per subscriber whose record key is a target login: its target uid, personal data, address and service.

    ``known_buildings`` (street, build, place_id) are those the target has.
    location_id is 0 for an address without a street or building. Unknown
    attributes are NULL.
    """
    target = target_users.select(F.col("id").alias("record_key"), "uid")
    found = suffix_duplicate_logins(users).select("id", "record_key").join(target, "record_key").drop("record_key")
    own = users.select(
        "id",
        (F.col("id") - users.agg(F.min("id")).scalar() + 1).alias("number"),
        "fio",
        F.col("contract").alias("contract_id"),
        single_line("comment").alias("comments"),
        unsigned_ip("ip").alias("ip"),
    )
    latest = latest_attribute_version(eav, attr_ids=[ATTR_EMAIL, ATTR_PASSPORT, ATTR_MAC])
    value = lambda attr, v: F.max(F.when(F.col("dopfield_id") == attr, v))
    attributes = latest.groupBy(F.col("parent_id").alias("id")).agg(
        value(ATTR_EMAIL, F.col("field_value")).alias("email"),
        value(ATTR_PASSPORT, F.col("field_value")).alias("pasport_num"),
        value(ATTR_MAC, normalize_mac("field_value")).alias("cid"),
    )
    address = resolve_address(users, eav, streets).select("id", "street", "build", "flat")
    tariffs = remap_tariffs(users, tariff_map).select("id", F.col("new_tp_id").alias("tp_id"))
    rows = found.join(own, "id").join(address, "id").join(tariffs, "id").join(attributes, "id", "left")

    places = place_ids(rows.filter((F.col("street") != "") & (F.col("build") != "")), ["street", "build"], known_buildings)
    rows = rows.join(places, ["street", "build"], "left")
    return rows.select(
        F.col("id").alias("source_id"), "uid", "fio", "contract_id", "comments", "email", "pasport_num", "street", "build", "flat",
        F.coalesce("place_id", F.lit(0)).cast("long").alias("location_id"), "tp_id", "ip", "cid",
    )


def _inputs(spark: SparkSession, base: str) -> list[DataFrame]:
    return [*(table(spark, base, name) for name in ("users", "dopvalues", "p_street", "target_users")), read_tariff_map(table(spark, base, "landing_lines"))]


def load_subscriber_details_job(spark: SparkSession, base: str) -> DataFrame:
    """Details of every subscriber that the target has, for a target without any addresses yet."""
    return subscriber_details(*_inputs(spark, base))


def append_subscriber_details(spark: SparkSession, base: str, target: str) -> None:
    """Add what the target tables under ``target`` lack: streets, buildings, users_pi and internet services.

    Addresses come first, so a load that stopped half-way finds the same
    building ids again. A rerun adds nothing.
    """
    streets, buildings = (read_if_present(spark, f"{target}/{name}") for name in ("streets", "builds"))
    known_streets = None if streets is None else streets.select(F.col("name").alias("street"), F.col("id").alias("place_id"))
    known = None
    if streets is not None and buildings is not None:
        names = streets.select(F.col("id").alias("street_id"), F.col("name").alias("street"))
        known = buildings.join(names, "street_id").select("street", F.col("number").alias("build"), F.col("id").alias("place_id"))
    rows = subscriber_details(*_inputs(spark, base), known_buildings=known)

    lived_in = rows.filter("location_id > 0").select("street", "build", "location_id").distinct()
    street_ids = place_ids(lived_in.withColumnRenamed("location_id", "number"), ["street"], known_streets)
    append_new(street_ids.select(F.col("place_id").alias("id"), F.col("street").alias("name")), f"{target}/streets", ["name"])
    builds = lived_in.join(street_ids, "street").select(F.col("location_id").alias("id"), F.col("place_id").alias("street_id"), F.col("build").alias("number"))
    append_new(builds, f"{target}/builds", ["id"])
    append_new(rows.select(*PERSONAL), f"{target}/users_pi", ["uid"])
    append_new(rows.select(*SERVICE), f"{target}/internet_main", ["uid"])


LOAD_SUBSCRIBER_DETAILS_SQL = f"""
WITH keys AS ({SUFFIX_DUPLICATE_LOGINS_SQL}), notes AS ({CLEAN_COMMENTS_SQL}), addresses AS ({RESOLVE_ADDRESS_SQL}),
tariffs AS ({REMAP_TARIFFS_SQL}), macs AS ({NORMALIZE_MACS_SQL}),
newest AS (SELECT parent_id, dopfield_id, arg_max_null(field_value, line_id) AS v FROM dopvalues WHERE dopfield_id IN (15, 19) GROUP BY ALL),
d AS (
  SELECT u.id AS source_id, t.uid, u.fio, u.contract AS contract_id, notes.clean AS comments, e.v AS email, p.v AS pasport_num, a.street, a.build, a.flat,
    tariffs.new_tp_id AS tp_id, CASE WHEN u.ip BETWEEN -2147483648 AND 4294967295 THEN (u.ip + 4294967296) % 4294967296 END AS ip, macs.cid
  FROM users u JOIN keys ON keys.id = u.id JOIN target_users t ON t.id = keys.record_key JOIN notes ON notes.id = u.id
  JOIN addresses a ON a.id = u.id JOIN tariffs ON tariffs.id = u.id LEFT JOIN macs ON macs.parent_id = u.id
  LEFT JOIN newest e ON e.parent_id = u.id AND e.dopfield_id = 19 LEFT JOIN newest p ON p.parent_id = u.id AND p.dopfield_id = 15)
SELECT source_id, uid, fio, contract_id, comments, email, pasport_num, street, build, flat,
  CASE WHEN street <> '' AND build <> '' THEN min(source_id) OVER (PARTITION BY street, build) - (SELECT min(id) FROM users) + 1 ELSE 0 END AS location_id,
  tp_id, ip, cid
FROM d
"""
