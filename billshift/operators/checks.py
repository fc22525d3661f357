"""Pre-migration conflict and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.net import ZERO_MAC, int_to_ip, is_canonical_mac, normalize_mac
from billshift.functions.text import truthy
from billshift.operators.accounts import duplicate_logins, holders, login_of
from billshift.operators.address import ATTR_MAC, resolve_address
from billshift.operators.attributes import latest_attribute_version


def subscriber_ips(users: DataFrame) -> DataFrame:
    """(id, ip_text) for subscribers with an IP other than NULL or 0."""
    return users.filter(F.col("ip").isNotNull() & (F.col("ip") != 0)).select("id", int_to_ip("ip").alias("ip_text")).filter(F.col("ip_text").isNotNull())


def ip_conflicts(users: DataFrame) -> DataFrame:
    """(ip_text, n, ids) for addresses held by two or more subscribers."""
    return holders(subscriber_ips(users), "ip_text", "id").withColumnRenamed("members", "ids")


def latest_macs(eav: DataFrame) -> DataFrame:
    """(parent_id, mac, cid): the latest MAC attribute and its normalised form."""
    latest = latest_attribute_version(eav, attr_ids=[ATTR_MAC])
    return latest.select("parent_id", F.col("field_value").alias("mac"), normalize_mac("field_value").alias("cid"))


def mac_conflicts(eav: DataFrame) -> DataFrame:
    """(mac, n, owners) for normalised MACs held by two or more owners (case-insensitive)."""
    macs = latest_macs(eav).select("parent_id", F.lower("cid").alias("mac"))
    valid = macs.filter((F.col("mac") != ZERO_MAC) & is_canonical_mac("mac"))
    return holders(valid, "mac", "parent_id").withColumnRenamed("members", "owners")


QUALITY_CHECKS = ("login_falsy", "login_duplicate", "password_missing", "ip_missing", "ip_conflict", "mac_missing", "street_unknown")


def account_quality_report(users: DataFrame, eav: DataFrame, streets: DataFrame) -> DataFrame:
    """(check, subscribers): how many subscribers fail each check; every check is listed."""
    dup = duplicate_logins(users).select(F.col("login").alias("_dup_login"))
    conflicts = ip_conflicts(users).select(F.col("ip_text").alias("_conflict_ip"))
    macs = latest_macs(eav).select(F.col("parent_id").alias("_mac_owner"), "cid")
    addr = resolve_address(users, eav, streets).select(F.col("id").alias("_addr_id"), "street", "_has_street")

    u = users.select("id", "name", "passwd", "ip", F.when(truthy("name") & (login_of() != ""), login_of()).alias("_login"), int_to_ip("ip").alias("_ip_text"))
    u = u.join(dup, u["_login"] == dup["_dup_login"], "left")
    u = u.join(conflicts, (u["_ip_text"] == conflicts["_conflict_ip"]) & (u["ip"] != 0), "left")
    u = u.join(macs, u["id"] == macs["_mac_owner"], "left")
    u = u.join(addr, u["id"] == addr["_addr_id"], "left")

    flags = {
        "login_falsy": ~truthy("name"),
        "login_duplicate": F.col("_dup_login").isNotNull(),
        "password_missing": ~truthy("passwd"),
        "ip_missing": F.col("ip").isNull() | (F.col("ip") == 0),
        "ip_conflict": F.col("_conflict_ip").isNotNull(),
        "mac_missing": F.col("_mac_owner").isNull() | (F.col("cid") == ZERO_MAC),
        "street_unknown": F.coalesce(F.col("_has_street"), F.lit(False)) & F.col("street").isNull(),
    }
    counts = u.agg(*[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()])
    stacked = counts.select(F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("subscribers")) for n in QUALITY_CHECKS])).alias("_c"))
    return stacked.select("_c.*")

