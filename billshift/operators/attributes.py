"""Versioned attribute rows (owner, attribute id, value, version).

Sources keep extra subscriber fields as rows; a later ``line_id`` supersedes an
earlier one. Every job reduces these rows to the latest version per (owner,
attribute) with one aggregation, which Spark pre-aggregates in each task before
the shuffle, so an owner with very many rows costs no more than its slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.text import blank_to_null


def latest_attribute_version(
    eav: DataFrame,
    owner: str = "parent_id",
    attr: str = "dopfield_id",
    version: str = "line_id",
    value: str = "field_value",
    attr_ids: Iterable[int] | None = None,
) -> DataFrame:
    """One row per (owner, attribute): the row with the greatest version, columns unchanged."""
    rows = eav
    if attr_ids is not None:
        rows = rows.filter(F.col(attr).isin(list(attr_ids)))
    latest = rows.groupBy(owner, attr).agg(F.max(F.struct(F.col(version).alias("v"), F.col(value).alias("x"))).alias("_m"))
    return latest.select(owner, attr, F.col("_m.v").alias(version), F.col("_m.x").alias(value))


def latest_value(eav: DataFrame, attr_id: int, out: str, owner: str = "parent_id", **names) -> DataFrame:
    """(owner, out) for one attribute id."""
    latest = latest_attribute_version(eav, owner=owner, attr_ids=[attr_id], **names)
    return latest.select(owner, F.col(names.get("value", "field_value")).alias(out))


def pivot_attributes(
    eav: DataFrame,
    mapping: Mapping[int, str],
    owner: str = "parent_id",
    attr: str = "dopfield_id",
    version: str = "line_id",
    value: str = "field_value",
) -> DataFrame:
    """One wide row per owner with the latest value of each mapped attribute as a column.

    Several attribute ids may map to one column name; the greatest value wins.
    """
    latest = latest_attribute_version(eav, owner, attr, version, value, attr_ids=mapping.keys())
    by_name: dict[str, list[int]] = {}
    for attr_id, name in mapping.items():
        by_name.setdefault(name, []).append(attr_id)
    # One SQL expression per column keeps plan construction cheap for wide maps.
    cols = [F.expr(f"max(CASE WHEN `{attr}` IN ({', '.join(str(int(i)) for i in ids)}) THEN `{value}` END)").alias(name) for name, ids in by_name.items()]
    return latest.groupBy(owner).agg(*cols)


def blank_attribute_values(latest: DataFrame, value: str = "field_value") -> DataFrame:
    """Latest rows with ``value`` (NULL for blank junk) and ``blanked``."""
    cleaned = blank_to_null(F.col(value))
    return latest.select("*", cleaned.alias("value")).withColumn("blanked", F.col("value").isNull() & F.col(value).isNotNull())


def attach_attributes(users: DataFrame, wide: DataFrame, key: str = "id", owner: str = "parent_id") -> DataFrame:
    """Left join a wide attribute frame (one row per owner) onto users; owners not in users drop out."""
    return users.join(wide.withColumnRenamed(owner, key), on=key, how="left")
