"""Registering network access servers while device files keep arriving.

The target device table is the state of the load. Each micro-batch reads what
earlier batches wrote, skips devices that are there, goes on numbering where
they stopped, and writes its own folder ``batch_id=<n>`` with overwrite. A
batch that is replayed after a failure sees the same earlier folders and
replaces its own, so it changes nothing. Numbering runs as a distributed job,
so very many devices on one address need no task of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billshift.operators.devices import landed_devices, numbered_devices, without
from billshift.sinks.loads import read_if_present

LANDING_SCHEMA = "file_name string, line_no bigint, kind string, line binary"


def _registered(spark: SparkSession, target: str, before: int | None = None) -> DataFrame | None:
    devices = read_if_present(spark, target)
    return devices if devices is None or before is None else devices.filter(F.col("batch_id") < before)


def _register_batch(target: str, existing: DataFrame | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        devices = landed_devices(batch)
        earlier = _registered(batch.sparkSession, target, batch_id)
        if earlier is not None:
            devices = without(devices, earlier.withColumn("nas_identifier", F.col("landed_identifier")))
        held = [table.select("nas_ip") for table in (earlier, existing) if table is not None]
        taken = held[0].union(held[1]) if len(held) > 1 else held[0] if held else None
        numbered_devices(devices, taken).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def start_device_load(
    spark: SparkSession,
    landing_path: str,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    existing: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start registering the devices of landed files under ``landing_path`` in ``target``.

    Files must arrive in line order. ``existing`` holds devices (nas_ip) that the
    target got from elsewhere; they count when an IP is shared. Restarting
    with the same ``checkpoint`` resumes after the last committed batch. With
    ``available_now`` the query processes what is there and stops.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing_path).writeStream.option("checkpointLocation", checkpoint).foreachBatch(_register_batch(target, existing))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_registered_devices(spark: SparkSession, target: str) -> DataFrame:
    """The target devices written by the load (all batches)."""
    return spark.read.parquet(target).drop("batch_id", "landed_identifier")
