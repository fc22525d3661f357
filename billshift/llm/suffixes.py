"""Removal of long repeated byte strings with suffix arrays.

A shard's suffixes are sorted by Larsson-Sadakane refinement: groups of
suffixes that agree so far are split by the ranks of what follows, and
finished suffixes are left alone. Sorting stops at the wanted length, where a
group holds exactly the suffixes that share a prefix of that length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.llm.arrays import byte_symbols, text_chunks
from billshift.llm.passages import Repeats, covered, keyed, repeated_windows

BYTES = 400


def suffix_ranks(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Rank of every suffix by its first ``depth`` symbols; equal prefixes share the rank of their first."""
    _, values = np.unique(symbols, return_inverse=True)
    counts = np.bincount(values, minlength=1)
    rank = (np.cumsum(counts) - counts)[values]
    n, done = len(symbols), 1
    active = np.flatnonzero(counts[values] > 1)
    while done < depth and len(active):
        step = min(done, depth - done)
        after = active + step
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[active] * (n + 1) + following
        order = np.argsort(keys)
        active, keys = active[order], keys[order]
        old = rank[active]
        new = np.ones(len(active) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(new)
        size = np.diff(starts)
        group = np.ones(len(active), bool)
        group[1:] = old[1:] != old[:-1]
        group_start = np.maximum.accumulate(np.where(group, np.arange(len(active)), 0))
        rank[active] = old + np.repeat(starts[:-1], size) - group_start
        active = active[np.repeat(size > 1, size)]
        done += step
    return rank


def _find(symbols: np.ndarray, at: np.ndarray, copies: np.ndarray, order: np.ndarray) -> np.ndarray:
    rank = suffix_ranks(symbols, BYTES)[at]
    return (np.bincount(rank, copies)[rank] > 1) & (copies == 1)


def _symbols(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_symbols(data), offsets


REPEATS = Repeats(_symbols, _find, window=BYTES, gram=32, keep_first=False, shard_symbols=1_000_000, by_byte=True)


def without_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte that lies in a BYTES long string which also starts elsewhere in ``documents`` (doc_id, text).

    Strings are judged on the input, so all occurrences go, and they never
    reach over the end of a text. Returns doc_id, n_bytes, n_removed, n_spans
    (runs of removed bytes), kept_sha256 and kept (the remaining bytes; not
    always valid UTF-8). A null text is empty.
    """
    texts = keyed(documents)
    rows = texts.join(repeated_windows(texts, REPEATS), ["doc", "mark"], "left").select("doc", "text", F.coalesce("ranges", F.array()).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            gone = covered(offsets, part.column("ranges"), BYTES)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            starts = offsets[:-1][np.diff(offsets) > 0]
            begins[starts] = gone[starts]
            total, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc"),
                    pa.array(np.diff(offsets)),
                    pa.array(np.diff(total[offsets])),
                    pa.array(np.diff(spans[offsets])),
                    pa.array([hashlib.sha256(text).hexdigest() for text in kept]),
                    pa.array(kept, pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    out = rows.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))


def deduplicated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document under ``base`` stays once repeated strings are removed."""
    return without_repeats(spark.read.parquet(f"{base}/documents.parquet")).drop("kept")
