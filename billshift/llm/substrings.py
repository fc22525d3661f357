"""Removal of word passages that occurred earlier in the corpus, with FM-indexes.

The words of a shard are kept as a Burrows-Wheeler transform in a wavelet
matrix of packed bits. Documents' windows are matched by backward search, all
of them at once, one word a step; a full-length match gives the interval of
all occurrences, and every window but the earliest of its interval goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.llm.arrays import WORD_CLASSES, text_chunks, tokens, word_hashes
from billshift.llm.passages import Repeats, covered, keyed, repeated_windows
from billshift.llm.suffixes import suffix_ranks

WORDS = 20


class Bits:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, position: np.ndarray) -> np.ndarray:
        word, bit = position >> 6, (position & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FMIndex:
    """Counts and finds word sequences of up to ``depth`` words in ``values`` (1 or larger)."""

    def __init__(self, values: np.ndarray, depth: int):
        text = np.append(values, 0)
        self.suffixes = np.argsort(suffix_ranks(text, depth), kind="stable")
        row = text[self.suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels: list[tuple[int, Bits, int]] = []
        for shift in reversed(range(int(text.max()).bit_length())):
            bits = (row >> shift) & 1
            self.levels.append((shift, Bits(bits), int(len(row) - bits.sum())))
            row = row[np.argsort(bits, kind="stable")]
        every = np.arange(len(self.first) - 1)
        self.base = self._follow(every, np.zeros(len(every), np.int64))

    def _follow(self, value: np.ndarray, position: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(position)
            position = np.where((value >> shift) & 1, zeros + ones, position - ones)
        return position

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The interval of suffixes that begin with each row of ``patterns``; it may be cut short where one or none is left."""
        last = patterns[:, -1]
        low, high = self.first[last], self.first[last + 1]
        for column in range(patterns.shape[1] - 2, -1, -1):
            open_rows = np.flatnonzero(high - low > 1)
            value = patterns[open_rows, column]
            start = self.first[value] - self.base[value]
            low[open_rows], high[open_rows] = start + self._follow(value, low[open_rows]), start + self._follow(value, high[open_rows])
        return low, high


def _find(symbols: np.ndarray, at: np.ndarray, copies: np.ndarray, order: np.ndarray) -> np.ndarray:
    values = np.unique(symbols, return_inverse=True)[1] + 1
    index = FMIndex(values, WORDS)
    turn = np.full(len(values) + 1, len(order), np.int64)
    turn[at] = order
    turn = turn[index.suffixes]
    earlier = np.zeros(len(at), bool)
    for part in np.array_split(np.arange(len(at)), len(at) // 200_000 + 1):
        low, high = index.search(values[at[part, None] + np.arange(WORDS)])
        part, low, high = (x[high - low > 1] for x in (part, low, high))
        if not len(part):
            continue
        lows, which = np.unique(low, return_inverse=True)
        highs = np.zeros(len(lows), np.int64)
        highs[which] = high
        least = np.minimum.reduceat(np.append(turn, len(order)), np.stack([lows, highs], axis=1).ravel())[::2]
        earlier[part] = least[which] < order[part]
    return earlier


REPEATS = Repeats(word_hashes, _find, window=WORDS, gram=4, keep_first=True, shard_symbols=200_000)


def without_earlier_passages(documents: DataFrame) -> DataFrame:
    """Remove every word in a window of WORDS words that occurs earlier in ``documents`` (doc_id, text).

    Earlier means a smaller doc_id, or an earlier start in the same document;
    windows are judged on the input. Words are runs without ASCII white space.
    Returns doc_id, n_words, n_removed, kept_sha256 and kept (the remaining
    words, joined by blanks). A null text has no words. Rows that agree in
    doc_id and text count as one; a null doc_id is the smallest.
    """
    texts = keyed(documents)
    rows = texts.join(repeated_windows(texts, REPEATS), ["doc", "mark"], "left").select("doc", "text", F.coalesce("ranges", F.array()).alias("ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            starts, ends, first = tokens(data, offsets, WORD_CLASSES)
            gone = covered(first, part.column("ranges"), WORDS)
            raw = data.tobytes()
            kept = [
                b" ".join([raw[s:e] for s, e in zip(starts[a:b][~gone[a:b]].tolist(), ends[a:b][~gone[a:b]].tolist())])
                for a, b in zip(first, first[1:])
            ]
            removed = np.concatenate([[0], np.cumsum(gone)])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc"),
                    pa.array(np.diff(first)),
                    pa.array(np.diff(removed[first])),
                    pa.array([hashlib.sha256(text).hexdigest() for text in kept]),
                    pa.array([text.decode() for text in kept], pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
            )

    out = rows.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))


def documents_without_earlier_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document under ``base`` is new against all documents before it."""
    return without_earlier_passages(spark.read.parquet(f"{base}/documents.parquet")).drop("kept")
