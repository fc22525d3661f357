"""Continuous payment migration while the source ledger stays live.

The ledger is read as a file stream. Repeated ledger rows (same id) are
dropped by a stateful de-duplication whose state lives in the checkpoint, so
copies arriving in different micro-batches, or after a restart, are loaded
once. Each micro-batch is written to its own folder ``batch_id=<n>`` with
overwrite: when Spark replays an uncommitted batch after a failure, it
recomputes the same rows from the same offsets and state and replaces that
folder, so the target never holds a payment twice and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from billshift.functions.money import MONEY
from billshift.operators.accounts import resolve_logins
from billshift.operators.ledger import payment_rows
from billshift.plans.payments import EXT_ID_PREFIX

PAYS_SCHEMA = "id bigint, mid bigint, cash decimal(20,6), type int, category int, time bigint, reason string, admin_id int"


def payment_stream(
    ledger: DataFrame,
    users: DataFrame,
    target_users: DataFrame,
    existing: DataFrame | None = None,
    redelivery_delay: str | None = None,
) -> DataFrame:
    """Streaming target payments from a streaming ledger and fixed subscriber tables.

    ``existing`` holds ext_ids already in the target from other loads; they
    are skipped. Without ``redelivery_delay`` every ledger id seen is kept in
    the state store, which is exact for any delivery order. When the source
    guarantees that a copy arrives within ``redelivery_delay`` (e.g. '7 days')
    of the original's event time, state older than that is dropped.
    """
    owners = resolve_logins(users, target_users).select(F.col("id").alias("_mid"), "target_uid", "bill_id", "matched")
    if redelivery_delay:
        timed = ledger.withColumn("_event", F.timestamp_seconds("time")).withWatermark("_event", redelivery_delay)
        unique = timed.dropDuplicatesWithinWatermark(["id"]).drop("_event")
    else:
        unique = ledger.dropDuplicates(["id"])
    rows = payment_rows(unique)
    joined = rows.join(owners, rows["mid"] == owners["_mid"], "inner")
    out = joined.select(
        F.concat(F.lit(EXT_ID_PREFIX), F.col("id").cast("string")).alias("ext_id"),
        F.col("target_uid").alias("uid"),
        "bill_id",
        F.col("cash").cast(MONEY).alias("sum"),
        F.timestamp_seconds("time").alias("date"),
        "matched",
    )
    if existing is not None:
        out = out.join(existing.select("ext_id").distinct(), "ext_id", "left_anti")
    return out


def _write_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return write


def start_payment_load(
    spark: SparkSession,
    ledger_path: str,
    users: DataFrame,
    target_users: DataFrame,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    existing: DataFrame | None = None,
    available_now: bool = True,
    redelivery_delay: str | None = None,
) -> StreamingQuery:
    """Start the load from ledger files under ``ledger_path`` into ``target``.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps polling. Restarting with the same ``checkpoint``
    resumes where the last committed batch ended.
    """
    reader = spark.readStream.schema(PAYS_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ledger = reader.parquet(ledger_path)
    stream = payment_stream(ledger, users, target_users, existing, redelivery_delay)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_write_batch(target))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_loaded_payments(spark: SparkSession, target: str) -> DataFrame:
    """The target payments written by the load (all batches)."""
    return spark.read.parquet(target).drop("batch_id")
