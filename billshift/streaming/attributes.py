"""A latest-value table of subscriber attributes, kept up to date from a stream.

The streaming aggregation keeps, per (parent_id, dopfield_id), the row with
the greatest line_id in its state store (partitioned by key across tasks and
saved in the checkpoint). In update mode each micro-batch emits only the keys
it touched, with their current latest value; these are written to their own
folder ``batch_id=<n>`` with overwrite, so a replayed batch replaces its own
output. A late row with a smaller line_id leaves the state as it was, so the
emitted value is unchanged. Every ``compact_every`` batches the table so far
is folded into ``_snapshots/upto=<batch>``; reading takes the newest snapshot
plus only the change folders written after it (pruned by batch id), so reads
stay bounded however long the stream runs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billshift.operators.attributes import latest_attribute_version
from billshift.sinks.loads import read_if_present

DOPVALUES_SCHEMA = "line_id bigint, parent_id bigint, dopfield_id int, field_value string"


def latest_value_updates(eav: DataFrame) -> DataFrame:
    """Streaming (parent_id, dopfield_id, line_id, field_value) of keys whose latest row may have changed."""
    agg = eav.groupBy("parent_id", "dopfield_id").agg(F.max(F.struct("line_id", "field_value")).alias("_m"))
    return agg.select("parent_id", "dopfield_id", F.col("_m.line_id").alias("line_id"), F.col("_m.field_value").alias("field_value"))


def start_attribute_upsert(
    spark: SparkSession,
    source_path: str,
    table: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start maintaining the latest-value table at ``table`` from attribute files under ``source_path``."""
    reader = spark.readStream.schema(DOPVALUES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = latest_value_updates(reader.parquet(source_path))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            # A replayed batch rewrites the same snapshot from the same inputs.
            read_latest_attributes(spark, table, upto=batch_id).write.mode("overwrite").parquet(f"{table}/_snapshots/upto={batch_id}")
            # The marker is written only after the snapshot's job has committed.
            marker = spark.range(1).select(F.lit(batch_id).cast("long").alias("upto"))
            marker.write.mode("overwrite").parquet(f"{table}/_snapshots_done/upto={batch_id}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COLUMNS = ("parent_id", "dopfield_id", "line_id", "field_value")


def _latest_snapshot(spark: SparkSession, table: str, upto: int | None) -> int | None:
    """Batch id of the newest snapshot at or before ``upto`` whose completion marker exists."""
    markers = read_if_present(spark, f"{table}/_snapshots_done")
    if markers is None:
        return None
    found = [int(m.group(1)) for f in markers.inputFiles() if (m := re.search(r"/upto=(\d+)/", f))]
    found = [b for b in found if upto is None or b <= upto]
    return max(found) if found else None


def read_latest_attributes(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The maintained table: one row per (parent_id, dopfield_id) with the greatest line_id.

    ``upto`` limits the read to batches up to that id.
    """
    snap = _latest_snapshot(spark, table, upto)
    changes = spark.read.parquet(table)
    if snap is not None:
        changes = changes.filter(F.col("batch_id") > snap)
    if upto is not None:
        changes = changes.filter(F.col("batch_id") <= upto)
    rows = changes.select(*COLUMNS)
    if snap is not None:
        rows = rows.unionByName(spark.read.parquet(f"{table}/_snapshots/upto={snap}").select(*COLUMNS))
    return latest_attribute_version(rows).select(*COLUMNS)


def compact_latest_attributes(spark: SparkSession, table: str, out: str) -> None:
    """Fold the change folders of ``table`` into one snapshot at ``out``."""
    read_latest_attributes(spark, table).write.mode("overwrite").parquet(out)
