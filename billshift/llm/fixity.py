"""Fixity audit of WARC archives held in several copies.

Records are hashed, ordered offset ranges of an archive are hashed over their
records, and groups of ranges over their ranges, up to a root. Copies with
equal roots are equal; below a differing root only differing branches are
compared, down to the damaged records.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.llm.storage import stored

#: A leaf covers 64 KiB of offsets and every node above it 64 nodes: five levels reach 1 TiB.
LEAF_BITS, FAN_BITS, LEVELS = 16, 6, 5


def split_records(content: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, record) of every record of an uncompressed WARC file, without the blank lines after it."""
    at = 0
    while at < len(content):
        head = content.find(b"\r\n\r\n", at)
        fields = dict(line.split(b":", 1) for line in content[at : max(head, at)].split(b"\r\n")[1:] if b":" in line)
        length = {k.strip().lower(): v.strip() for k, v in fields.items()}.get(b"content-length", b"")
        end = head + 4 + int(length) if head >= 0 and length.isdigit() else len(content)
        yield at, content[at:end]
        at = end + 4 * (content[end : end + 4] == b"\r\n\r\n")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """archive, offset and record of the WARC files under ``path``; of .gz files, offsets count unpacked bytes.

    A file is read by one task and has to fit in its memory. What follows a
    broken header is one record, so damage there shows as a changed record.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = list(split_records(gzip.decompress(content) if name.endswith(".gz") else content))
                yield pd.DataFrame({"archive": name.rsplit("/", 1)[-1], "offset": [r[0] for r in rows], "record": [r[1] for r in rows]})

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInPandas(run, "archive string, offset long, record binary")


def record_hashes(records: DataFrame) -> DataFrame:
    """archive, offset and hash of each record; a null record counts as empty, and repeated rows as one."""
    return records.select(F.coalesce("archive", F.lit("")).alias("archive"), F.coalesce("offset", F.lit(-1)).alias("offset"), F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("hash")).distinct()


def tree(hashes: DataFrame) -> list[DataFrame]:
    """Nodes (archive, node, hash) of each level, leaves first; a node's hash covers its children in order."""

    def combine(rows: DataFrame, place: str, bits: int) -> DataFrame:
        children = F.array_sort(F.collect_list(F.struct(place, "hash")))
        text = F.concat_ws(",", F.transform(children, lambda c: F.concat_ws(":", c[place].cast("string"), c["hash"])))
        return rows.groupBy("archive", F.shiftright(place, bits).alias("above")).agg(F.sha2(text, 256).alias("hash")).withColumnRenamed("above", "node")

    levels = [stored(combine(hashes, "offset", LEAF_BITS), "ranges")]
    for _ in range(LEVELS - 1):
        levels.append(combine(levels[-1], "node", FAN_BITS))
    return levels


def _differing(one: DataFrame, two: DataFrame, keys: list[str]) -> DataFrame:
    both = one.withColumnRenamed("hash", "hash_1").join(two.withColumnRenamed("hash", "hash_2"), keys, "full")
    return both.filter(~F.col("hash_1").eqNullSafe(F.col("hash_2")))


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records that differ between two copies: archive, offset, status, hash_1 and hash_2.

    Both tables have archive, offset and record (binary). status is changed,
    or missing_1 or missing_2 for the copy that lacks the record. Equal copies
    and empty tables give no rows.
    """
    hashes = [stored(record_hashes(copy), "records") for copy in (first, second)]
    trees = [tree(copy) for copy in hashes]
    suspects = _differing(trees[0][-1], trees[1][-1], ["archive", "node"]).select("archive", F.col("node").alias("above"))
    for level in reversed(range(LEVELS - 1)):
        below = [t[level].withColumn("above", F.shiftright("node", FAN_BITS)).join(suspects, ["archive", "above"], "left_semi").drop("above") for t in trees]
        suspects = _differing(*below, ["archive", "node"]).select("archive", F.col("node").alias("above"))
    suspects = stored(suspects, "suspects")
    below = [copy.withColumn("above", F.shiftright("offset", LEAF_BITS)).join(suspects, ["archive", "above"], "left_semi").drop("above") for copy in hashes]
    status = F.when(F.col("hash_1").isNull(), "missing_1").when(F.col("hash_2").isNull(), "missing_2").otherwise("changed")
    return _differing(*below, ["archive", "offset"]).select("archive", "offset", status.alias("status"), "hash_1", "hash_2")
