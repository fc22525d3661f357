"""Tables stored in parts, so that an update writes only the parts it changes.

A part holds the rows of one range of keys. Every write adds a new run folder
with whole parts, and then notes in the table's log which parts the run holds;
reading takes each part from the last run noted for it. Nothing is replaced or
removed: readers of an older version aren't disturbed, and a run that failed
before its note is never read. One job at a time may update a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Width of a part's range of keys.
PART_KEYS = 1_000_000


def _write_run(rows: DataFrame, target: str, number: int) -> None:
    """Write ``rows``, which have their ``part``, as run ``number``, then note its parts."""
    run = f"{number:09d}-{uuid.uuid4().hex}"
    rows.repartition("part").write.partitionBy("part").parquet(f"{target}/runs/run={run}")
    written = _runs(rows.sparkSession, target).filter(F.col("run") == run)
    written.select("part", "run").distinct().coalesce(1).write.mode("append").parquet(f"{target}/log")


def _runs(spark: SparkSession, target: str) -> DataFrame:
    """The rows of all runs, with their part and run."""
    columns = spark.read.parquet(f"{target}/columns").schema.fields
    places = [T.StructField("run", T.StringType()), T.StructField("part", T.LongType())]
    return spark.read.schema(T.StructType(columns + places)).parquet(f"{target}/runs")


def _newest(spark: SparkSession, target: str) -> DataFrame:
    """The table's rows with their part."""
    # The log has one row for each part and run, so a table of 10^12 keys gives a million parts.
    last = spark.read.parquet(f"{target}/log").groupBy("part").agg(F.max("run").alias("run"))
    return _runs(spark, target).join(F.broadcast(last), ["part", "run"], "left_semi").drop("run")


def create_parts(rows: DataFrame, target: str, key: str, part_keys: int = PART_KEYS) -> None:
    """Store ``rows`` as a new table at ``target``, cut into parts of ``part_keys`` consecutive values of the integer ``key``."""
    rows.limit(0).write.parquet(f"{target}/columns")
    _write_run(rows.withColumn("part", F.floor(F.col(key) / part_keys)), target, 0)


def read_parts(spark: SparkSession, target: str) -> DataFrame:
    """The table at ``target`` as its last update left it."""
    return _newest(spark, target).drop("part")


def update_parts(changes: DataFrame, target: str, key: str) -> list[int]:
    """Set the columns of ``changes`` in the rows with the same ``key``; returns the parts that were written.

    ``changes`` has each key once. Keys that the table lacks are ignored. A part
    is written only if a value in it really changes, so repeating an update
    writes nothing.
    """
    spark = changes.sparkSession
    table = _newest(spark, target)
    types = dict(table.dtypes)
    values = [c for c in changes.columns if c != key]
    new = changes.select(key, F.struct(*[F.col(c).cast(types[c]).alias(c) for c in values]).alias("_new"))
    rows = table.join(new, key, "left")
    differs = F.col("_new").isNotNull() & ~F.struct(*values).eqNullSafe(F.col("_new"))
    parts = sorted(r["part"] for r in rows.filter(differs).select("part").distinct().collect())
    if parts:
        set_value = lambda c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)).alias(c)
        updated = rows.filter(F.col("part").isin(parts)).select(*[set_value(c) if c in values else c for c in table.columns])
        _write_run(updated, target, 1 + int(spark.read.parquet(f"{target}/log").agg(F.max("run")).first()[0].split("-")[0]))
    return parts
