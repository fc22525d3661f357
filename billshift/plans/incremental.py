"""Incremental jobs over a snapshot folder: the ledger and attribute tables read as streams.

Each run keeps its progress and output under a fresh folder in the cluster's
shared checkpoint folder, processes everything available, and returns the
resulting target table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from billshift.plans.common import table
from billshift.sources.tables import table_path
from billshift.streaming.attributes import read_latest_attributes, start_attribute_upsert
from billshift.streaming.devices import read_registered_devices, start_device_load
from billshift.streaming.payments import read_loaded_payments, start_payment_load
from billshift.workdir import new_work_dir


def _stream_source(base: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter for streaming one snapshot table."""
    path = table_path(base, name)
    if os.path.isfile(path):
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def payments_incremental_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Ledger payments migrated by the streaming load, each ext_id once."""
    work = new_work_dir(spark, "payments-load")
    folder, glob = _stream_source(base, "pays")
    q = start_payment_load(
        spark, folder, table(spark, base, "users"), table(spark, base, "target_users"), f"{work}/payments", f"{work}/checkpoint", file_glob=glob
    )
    q.awaitTermination()
    return read_loaded_payments(spark, f"{work}/payments")


def attributes_incremental_upsert_job(spark: SparkSession, base: str) -> DataFrame:
    """The latest-value attribute table maintained by the streaming upsert."""
    work = new_work_dir(spark, "attributes-upsert")
    folder, glob = _stream_source(base, "dopvalues")
    q = start_attribute_upsert(spark, folder, f"{work}/latest", f"{work}/checkpoint", file_glob=glob)
    q.awaitTermination()
    return read_latest_attributes(spark, f"{work}/latest")


def nas_incremental_load_job(spark: SparkSession, base: str) -> DataFrame:
    """Network access servers registered by the streaming load of the landed device files."""
    work = new_work_dir(spark, "device-load")
    folder, glob = _stream_source(base, "landing_lines")
    start_device_load(spark, folder, f"{work}/devices", f"{work}/checkpoint", file_glob=glob).awaitTermination()
    return read_registered_devices(spark, f"{work}/devices")
