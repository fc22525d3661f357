"""Packing of tokenised documents into fixed-length training sequences.

Patterns of two or three lengths that fill a sequence exactly are fitted to
the histogram of piece lengths by non-negative least squares; the rounded
repeat counts place most pieces, and the rest is packed largest first into
the best remaining fit. Only the histogram is ever gathered in one place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billshift.llm.arrays import text_chunks
from billshift.llm.storage import stored
from billshift.llm.vocabularies import BYTE_FILE, SPECIAL, ByteEncoder, vocabulary_file

LENGTH = 2048
END_ID = 0
#: Text that is encoded at once; a worker needs about a hundred times as much memory for it.
CHUNK_BYTES = 1 << 20
#: Pieces that are numbered together within one length.
NUMBERED = 2000
_encoders: dict[str, ByteEncoder] = {}


def token_pieces(documents: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's pieces; each document ends with END_ID.

    Documents over ``length`` tokens are cut into pieces of exactly that many,
    but for the first one. ids_crc32 is the checksum of the ids as
    little-endian unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders[tokenizer] = _encoders.get(tokenizer) or ByteEncoder(tokenizer, SPECIAL)
        for part, data, offsets in text_chunks(batches, "text", CHUNK_BYTES):
            ids, first = encoder.ids(data, offsets)
            ids, first = np.insert(ids, first[1:], END_ID), first + np.arange(len(first))
            total = np.diff(first)
            count = -(-total // length)
            text = np.repeat(np.arange(len(total)), count)
            piece = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
            head = total - (count - 1) * length
            start = np.where(piece > 0, head[text] + (piece - 1) * length, 0)
            size = np.where(piece > 0, length, head[text])
            raw = memoryview(ids.astype("<u4").view(np.uint8))
            begin = 4 * (first[text] + start)
            checks = [zlib.crc32(raw[a:b]) for a, b in zip(begin.tolist(), (begin + 4 * size).tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), pa.array(checks, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fit_patterns(counts: np.ndarray, steps: int = 400, common: int = 24) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of two or three lengths that fill a sequence, with repeat counts that ``counts`` can serve.

    ``counts[l]`` pieces have length l; the last length fills a sequence alone.
    Non-negative least squares by accelerated projected gradients.
    """
    full = len(counts) - 1
    present = np.flatnonzero(counts[:full])
    if not len(present):
        return []
    often = present[np.argsort(-counts[present], kind="stable")[:common]]
    first, second = (x.ravel() for x in np.meshgrid(present, np.append(often, 0)))
    patterns = np.sort(np.stack([first, second, full - first - second], axis=1), axis=1)
    patterns = np.unique(patterns[patterns[:, 0] >= 0], axis=0)
    patterns = patterns[np.all((counts[patterns] > 0) | (patterns == 0), axis=1)]
    if not len(patterns):
        return []
    goal, used = counts.astype(float), patterns > 0
    times = ahead = np.zeros(len(patterns))
    load = np.bincount(patterns.ravel(), used.ravel(), len(counts))
    rate = 1 / np.maximum((load[patterns] * used).sum(axis=1), 1)
    for step in range(steps):
        made = np.bincount(patterns.ravel(), (ahead[:, None] * used).ravel(), len(counts))
        new = np.maximum(ahead - rate * ((made - goal)[patterns] * used).sum(axis=1), 0)
        ahead, times = new + step / (step + 3) * (new - times), new
    left, out = counts.copy(), []
    for i in np.argsort(-times, kind="stable"):
        lengths = patterns[i][used[i]]
        kinds, uses = np.unique(lengths, return_counts=True)
        repeat = int(min(round(times[i]), (left[kinds] // uses).min()))
        if repeat > 0:
            left[kinds] -= repeat * uses
            out.append((tuple(lengths.tolist()), repeat))
    return out


def plan(counts: np.ndarray) -> np.ndarray:
    """Where the n-th piece of each length goes: rows of (length, first n, first sequence, offset)."""
    left = counts.copy()
    chosen = [((len(counts) - 1,), int(counts[-1]))] if counts[-1] else []
    chosen += fit_patterns(counts)
    for lengths, repeat in chosen:
        for length in lengths:
            left[length] -= repeat
    while left.any():  # each turn uses up a length at least
        space, lengths, now = len(left) - 1, [], left.copy()
        while len(fits := np.flatnonzero(now[: space + 1])):
            lengths.append(int(fits[-1]))
            now[fits[-1]] -= 1
            space -= lengths[-1]
        kinds, uses = np.unique(lengths, return_counts=True)
        repeat = int((left[kinds] // uses).min())
        left[kinds] -= repeat * uses
        chosen.append((tuple(lengths), repeat))
    placed, sequence, slots = np.zeros(len(counts), np.int64), 0, []
    for lengths, repeat in chosen:
        offset = 0
        for length in lengths:
            slots.append((length, placed[length], sequence, offset))
            placed[length] += repeat
            offset += length
        sequence += repeat
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces`` (doc_id, piece, length, ids_crc32, ...).

    ``pieces`` is read several times and should be a stored table. No
    sequence holds more than ``length`` tokens, and its pieces lie side by
    side from offset 0.
    """
    spark = pieces.sparkSession
    histogram = pieces.groupBy("length").count().collect()
    counts = np.zeros(length + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]
    slots = spark.sparkContext.broadcast(plan(counts))

    # The n-th piece of a length: its place in a hashed bucket after all earlier buckets.
    buckets = int(counts.sum()) // NUMBERED + 1
    pieces = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = pieces.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_before"))
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = before.withColumn("_before", F.coalesce(F.sum("_before").over(earlier), F.lit(0)))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_bucket"])
    ranked = ranked.select(*[c for c in pieces.columns if c != "_bucket"], F.lit(0).cast("long").alias("sequence_id"), (F.col("_rank") + F.col("_before")).alias("offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            rank = batch.column("offset").to_numpy()
            row = table[np.searchsorted(keys, (batch.column("length").to_numpy() << 48) + rank, "right") - 1]
            placed = [pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *placed], batch.schema.names)

    return ranked.mapInArrow(place, ranked.schema)


def packed_documents(documents: DataFrame, tokenizer: str | None = None, length: int = LENGTH) -> DataFrame:
    """Tokenise and pack all ``documents`` (doc_id, text); every token of every text is kept.

    ``tokenizer`` is a file of base64 tokens and ranks, by default BYTE_FILE in the
    folder that TOKENIZER_DIR names. ``<|endoftext|>`` in a text is one token, as
    the vocabulary has it. Null and empty texts are one end token.
    """
    tokenizer = tokenizer or vocabulary_file(BYTE_FILE)
    return pack(stored(token_pieces(documents, tokenizer, length), "pieces"), length)


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document under ``base`` lies in the training sequences."""
    return packed_documents(spark.read.parquet(f"{base}/documents.parquet"))


def pack_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The training sequences of ``docs``, as rows of pieces."""
    return packed_documents(docs)
