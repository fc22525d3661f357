"""Benchmark passages in documents, found by SimHash fingerprints of item-sized windows.

Every window of a document that is as long as a benchmark item and shares a
shingle with such an item gets a SimHash. Fingerprints are compared block by
block: two fingerprints within RADIUS bits differ by at most RADIUS / BLOCKS
bits in one block at least, so no pair within the radius is missed. An exact
count-weighted Jaccard similarity of the shingles decides.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.llm.arrays import mix, shingles, text_chunks, window_hashes, word_hashes

WORDS = 5
SIMILARITY = 0.75
#: Windows of similarity 0.75 differ in about 22 of 128 bits (standard deviation 4.3), unrelated ones in 64.
BITS, BLOCKS, RADIUS = 128, 8, 47
#: Benchmark text that is broadcast at once; a larger benchmark is searched in several parts.
PART_BYTES = 16 << 20


def fingerprints(values: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """SimHash of ``count`` shingles from each start, as BLOCKS 16-bit blocks."""
    words = np.stack([mix(values + np.uint64(i)) for i in range(BITS // 64)], axis=1)
    votes = np.unpackbits(words.view(np.uint8), axis=1).astype(np.int32) * 2 - 1
    total = np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(votes, axis=0)])
    return np.packbits(total[starts + count] > total[starts], axis=1).view(np.uint16)


class Benchmark:
    """Shingles and fingerprints of benchmark items, grouped by their length in words."""

    def __init__(self, rows: list[tuple]):
        self.ids = [r[0] for r in rows]
        self.sizes: dict[int, tuple] = {}
        batch = pa.RecordBatch.from_pydict({"text": pa.array([r[1] for r in rows], pa.string())})
        by_size, at = defaultdict(list), 0
        for _, data, offsets in text_chunks(iter([batch]), "text"):
            words, first = word_hashes(data, offsets, lower=True)
            for a, b in zip(first, first[1:]):
                if b > a:
                    by_size[int(b - a)].append((at, window_hashes(words[a:b], min(WORDS, int(b - a)))))
                at += 1
        for size, items in by_size.items():
            prints = np.concatenate([fingerprints(values, np.zeros(1, int), len(values)) for _, values in items])
            self.sizes[size] = ([i for i, _ in items], [Counter(v.tolist()) for _, v in items], prints, np.unique(np.concatenate([v for _, v in items])))
        self.known = {width: np.unique(np.concatenate([s[3] for size, s in self.sizes.items() if min(WORDS, size) == width])) for width in {min(WORDS, s) for s in self.sizes}}
        # One bit for each value of the low 20 bits rules out nearly all other shingles quickly.
        self.maybe = {width: np.zeros(1 << 20, bool) for width in self.known}
        for width, values in self.known.items():
            self.maybe[width][values & np.uint64((1 << 20) - 1)] = True

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, int, int]]:
        """(text, item) -> (similarity, first word, words) of the best window, for all texts of a chunk."""
        words, first = word_hashes(data, offsets, lower=True)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for width, known in self.known.items():
            values, bounds = shingles(words, first, width)
            hits = np.flatnonzero(self.maybe[width][values & np.uint64((1 << 20) - 1)])
            hits = hits[np.isin(values[hits], known)]
            for text in np.unique(np.searchsorted(bounds, hits, "right") - 1):
                a, b = bounds[text], bounds[text + 1]
                own = hits[np.searchsorted(hits, a) : np.searchsorted(hits, b)] - a
                self._search(int(text), values[a:b], own, width, int(first[text + 1] - first[text]), best)
        return best

    def _search(self, text: int, values: np.ndarray, hits: np.ndarray, width: int, n_words: int, best: dict) -> None:
        for size, (items, counts, prints, known) in self.sizes.items():
            own = hits[np.isin(values[hits], known)] if min(WORDS, size) == width <= n_words else hits[:0]
            if not len(own):
                continue
            count = min(size - width + 1, len(values))
            reach = np.zeros(len(values) - count + 2, np.int64)
            np.add.at(reach, np.clip(own - count + 1, 0, len(reach) - 1), 1)
            np.add.at(reach, np.minimum(own + 1, len(reach) - 1), -1)
            starts = np.flatnonzero(np.cumsum(reach[:-1]) > 0)
            for part in np.array_split(starts, len(starts) // 4096 + 1):
                if not len(part):
                    continue
                low = part[0]
                found = fingerprints(values[low : part[-1] + count], part - low, count)
                apart = np.bitwise_count(found[:, None, :] ^ prints[None, :, :])
                near = (apart.min(axis=2) <= RADIUS // BLOCKS) & (apart.sum(axis=2, dtype=np.int64) <= RADIUS)
                for w, i in zip(*np.nonzero(near)):
                    start = int(part[w])
                    window = Counter(values[start : start + count].tolist())
                    shared = (window & counts[i]).total()
                    similarity = shared / (count + counts[i].total() - shared)
                    if similarity >= SIMILARITY and (similarity, -start) > (lambda x: (x[0], -x[1]))(best.get((text, items[i]), (0.0, 0, 0))):
                        best[text, items[i]] = (similarity, start, min(size, n_words))


def _parts(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in parts of about PART_BYTES of text, each small enough to broadcast."""
    benchmark = benchmark.select("item_id", "text").filter("text is not null").distinct()
    parts = (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    for i in range(parts):
        yield Benchmark(sorted(map(tuple, benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == i).collect()), key=str))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for every document and benchmark item that it holds: doc_id, item_id, similarity, first_word, n_words.

    A document holds an item when a window as long as the item (the whole
    document if that is shorter) has a similarity of 0.75 or more on
    lower-cased five-word shingles; the best and then first window is given.
    Items of fewer than five words must occur as they are. Null and empty
    texts hold nothing and are held by nothing.
    """
    spark = documents.sparkSession
    kind = dict(benchmark.dtypes)["item_id"]
    names = ["doc_id", "item_id", "similarity", "first_word", "n_words"]
    out = spark.createDataFrame([], f"doc_id long, item_id {kind}, similarity double, first_word long, n_words long")
    for part in _parts(benchmark):
        shared = spark.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_chunks(batches, "text"):
                found = sorted(shared.value.leaks(data, offsets).items())
                docs = rows.column("doc_id").take(pa.array([t for (t, _), _ in found], pa.int64()))
                values = [[shared.value.ids[i] for (_, i), _ in found], *([x[k] for _, x in found] for k in range(3))]
                types = [pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([docs, *map(pa.array, values, types)], names)

        out = out.union(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, out.schema))
    return out


def drop_leaking(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, unchanged; the check needs no shuffle."""
    for part in _parts(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(part)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_chunks(batches, "text"):
                clean = np.ones(len(rows), bool)
                clean[[text for text, _ in shared.value.leaks(data, offsets)]] = False
                yield rows.filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item held by any document under ``base``."""
    return benchmark_leaks(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))


def keep_clean_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """``docs`` without those that hold an item of the benchmark under ``base``."""
    return drop_leaking(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
