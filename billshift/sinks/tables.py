"""Writing target tables.

Frames are written as Parquet snapshots (updates produce a new full snapshot
at a new location, since Parquet tables cannot be updated in place) or over
JDBC, in batches per partition from the executors.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_tables(frames: Mapping[str, DataFrame], target: str, mode: str = "append", partition_by: Mapping[str, list[str]] | None = None) -> None:
    """Write each frame as ``target/<name>`` in Parquet (``mode`` is 'append' or 'overwrite')."""
    for name, df in frames.items():
        writer = df.write.mode(mode)
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{target.rstrip('/')}/{name}")


def write_jdbc_tables(
    frames: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 10_000,
) -> None:
    """Write each frame to the table of the same name over JDBC, batching inserts per partition."""
    for name, df in frames.items():
        writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", name).option("batchsize", batch_size)
        for k, v in (properties or {}).items():
            writer = writer.option(k, v)
        writer.save()
