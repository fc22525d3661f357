"""Import files from source systems whose tables a snapshot holds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from billshift.plans.common import table
from billshift.sinks.import_lines import to_import_lines
from billshift.sources.vendors.joined import MIKBILL_STATE_TABLES, extract_mikbill, mikbill_tables
from billshift.sources.vendors.packed import extract_lanbilling, lanbilling_tables


def mikbill_import_job(spark: SparkSession, base: str, states: Sequence[str] = tuple(MIKBILL_STATE_TABLES)) -> DataFrame:
    """Import lines of MikBill users in the given states."""
    tables = mikbill_tables(table(spark, base, "mikbill_users"), table(spark, base, "mikbill_lookups"))
    return to_import_lines(extract_mikbill(tables, states), key="record_key")


def lanbilling_import_job(spark: SparkSession, base: str) -> DataFrame:
    """Import lines of LANBilling accounts, one for each service that isn't archived."""
    tables = lanbilling_tables(*(table(spark, base, f"lanbilling_{name}") for name in ("accounts", "vgroups", "records")))
    return to_import_lines(extract_lanbilling(tables), key="record_key")
