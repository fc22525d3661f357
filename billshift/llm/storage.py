"""Intermediate tables in the cluster's shared folder: they cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from billshift.workdir import new_work_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a new folder under spark.checkpoint.dir and read it back."""
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def by_position(documents: DataFrame, *used: str) -> DataFrame:
    """``documents`` with all columns but ``used`` named by their position, so that no helper column can clash with them."""
    return documents.toDF(*[c if c in used else f"column_{i}" for i, c in enumerate(documents.columns)])
