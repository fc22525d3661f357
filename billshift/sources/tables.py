"""Reading source and target tables.

Tables come from Parquet snapshots of a billing database (one folder or file
per table) or straight from the database over JDBC, partitioned on a numeric
key so that every executor reads its own slice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

# Tables of the NoDeny-style source and of the target system that jobs read.
SOURCE_TABLES = ("users", "dopvalues", "pays", "tariff_log", "plans2", "plans3", "user_grp", "p_street")
TARGET_TABLES = ("target_users", "target_bills")
FILE_TABLES = ("landing_lines",)


def table_path(base: str, name: str) -> str:
    """Path of a table under a snapshot folder: ``name.parquet`` if present, else ``name``."""
    candidate = f"{base.rstrip('/')}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base.rstrip('/')}/{name}"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Parquet snapshot tables by name."""
    return {n: read_table(spark, base, n) for n in names}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A source table over JDBC; with a partition column the read is split into ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    return reader.load()
