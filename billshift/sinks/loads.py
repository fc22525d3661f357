"""Loading rows into target tables so that a rerun or restart adds nothing twice.

Target tables here are Parquet folders. ``append_new`` appends only rows whose
key is not in the table yet (an anti-join against the keys already loaded),
and ``write_snapshot`` writes an updated table as a new complete version
next to the old ones, since Parquet files cannot be updated in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def append_new(rows: DataFrame, target: str, key: Sequence[str]) -> DataFrame:
    """Append the rows whose ``key`` is not in the table at ``target`` yet; returns the rows appended.

    The returned frame is the plan of the appended rows (re-reading it after
    the write would find them already present).
    """
    existing = read_if_present(rows.sparkSession, target)
    new = rows if existing is None else rows.join(existing.select(*key).distinct(), list(key), "left_anti").select(*rows.columns)
    new.write.mode("append").parquet(target)
    return new


def write_snapshot(table: DataFrame, target: str, version: str) -> str:
    """Write a full new version of a table to ``target/version=<version>`` and return its path.

    Writing the same version again replaces it, so a restarted job does not
    leave a half-written version behind.
    """
    path = f"{target.rstrip('/')}/version={version}"
    table.write.mode("overwrite").parquet(path)
    return path
