"""Repeated passages of a fixed length, anywhere in a corpus.

Every window of the wanted length is filed under its anchor, the gram with
the smallest hash in it. Equal windows have equal anchors, so only texts
around anchors that occur twice have to meet, and they meet in one shard.
Consecutive windows with one anchor travel together as a segment; equal
segments count as one. What decides inside a shard is up to the caller.

The segments around a very frequent anchor don't fit in a shard. Their windows
are then filed again, by how far the anchor lies behind a window's start: those
whose distance falls in one interval have a longer core in common, and most
cores either occur once or stand in equal text only. What is still too frequent
goes on with a quarter of the interval, down to single windows, so a segment
gives a few rows for each of these steps and never one for each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.llm.arrays import byte_symbols, mix, run_hashes, sliding_min, text_chunks, window_hashes
from billshift.llm.storage import stored

#: Tasks that shards are dealt to at most; each takes one shard after another.
SHARD_TASKS = 10_000
#: Pieces that are filed anew at once.
PIECES = 1000
_POSITION_BITS = np.uint64(28)


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeated passage.

    ``symbols`` gives the symbol hashes of a chunk of texts and where each
    text begins; shards get the texts' bytes themselves if ``by_byte``, and the
    hashes otherwise. ``find`` takes a shard: all symbols, the position of every
    window's first symbol, the number of its copies and its place in corpus
    order; it tells which windows are repeated. With ``keep_first`` the first
    occurrence of a passage doesn't count as repeated. A shard has about
    ``shard_symbols`` symbols; the windows of an anchor with more are filed anew.
    """

    symbols: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    find: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    window: int
    gram: int
    keep_first: bool
    shard_symbols: int
    by_byte: bool = False


def segments(symbols: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, anchor, content hash and lead (from the first window to the anchor) of every segment of a chunk."""
    grams = window_hashes(symbols, gram)
    positions = np.arange(len(grams), dtype=np.uint64)
    least = sliding_min(grams >> _POSITION_BITS << _POSITION_BITS | positions, window - gram + 1)
    count = np.maximum(np.diff(first) - window + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(text)) - np.repeat(np.cumsum(count) - count - first[:-1], count)
    chosen = (least[start] & np.uint64((1 << int(_POSITION_BITS)) - 1)).astype(np.int64)
    new = np.ones(len(text), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    number = np.diff(np.append(at, len(text)))
    content = run_hashes(symbols, start[at], start[at] + number + window - 1)
    return text[at], start[at] - first[text[at]], number, grams[chosen[at]].view(np.int64), content.view(np.int64), chosen[at] - start[at]


def _file_windows(kind: Repeats) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            text, start, number, anchor, content, _ = segments(*kind.symbols(data, offsets), kind.window, kind.gram)
            place = start << 32 | part.column("mark").to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(content), part.column("doc").take(pa.array(text)), pa.array(place), pa.array(number)], ["anchor", "content", "doc", "place", "windows"]
            )

    return run


def _cut_segments(kind: Repeats) -> Callable:
    """The symbols of every wanted segment of a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            symbols, first = kind.symbols(data, offsets)
            wanted = part.column("wanted")
            flat = wanted.flatten()
            row = np.repeat(np.arange(len(part)), np.diff(wanted.offsets.to_numpy()))
            begin = first[row] + (flat.field("place").to_numpy() >> 32)
            end = begin + flat.field("windows").to_numpy() + kind.window - 1
            columns = [flat.field("shard"), part.column("doc").take(pa.array(row)), flat.field("place"), flat.field("copies"), _pieces(kind, data if kind.by_byte else symbols, begin, end)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "doc", "place", "copies", "piece"])

    return run


def _pieces(kind: Repeats, symbols: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes of some runs of symbols."""
    raw, unit = memoryview(symbols.view(np.uint8)), symbols.itemsize
    return pa.array([bytes(raw[unit * a : unit * b]) for a, b in zip(begin.tolist(), end.tolist())], pa.binary())


def _narrow(kind: Repeats, width: int) -> Callable:
    """File the windows of every piece by intervals of ``width`` distances to the anchor.

    ``core`` is a hash of the interval and of the symbols that any window in it
    has, ``content`` one of all symbols of the new piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, PIECES) for i in range(0, len(batch), PIECES)):
                pieces = part.column("piece").to_pylist()
                raw = np.frombuffer(b"".join(pieces), np.uint8 if kind.by_byte else np.uint64)
                first = np.concatenate([[0], np.cumsum([len(piece) for piece in pieces])]) // raw.itemsize
                symbols = byte_symbols(raw) if kind.by_byte else raw
                # All windows of a piece have the same anchor, so each piece is one segment.
                *_, number, _, _, lead = segments(symbols, first, kind.window, kind.gram)
                highest, lowest = lead // width, (lead - number + 1) // width
                count = highest - lowest + 1
                row = np.repeat(np.arange(len(part)), count)
                interval = highest[row] - np.arange(len(row)) + np.repeat(np.cumsum(count) - count, count)
                nearest = lead[row] - interval * width
                begin, last = np.maximum(nearest - width + 1, 0), np.minimum(nearest, number[row] - 1)
                at = first[row]
                core = mix(run_hashes(symbols, at + nearest, at + nearest - width + 1 + kind.window) + interval.astype(np.uint64))
                content = mix(run_hashes(symbols, at + begin, at + last + kind.window) + (lead[row] - begin).astype(np.uint64))
                source = pa.array(row)
                columns = [
                    pa.array(core.view(np.int64)),
                    pa.array(content.view(np.int64)),
                    part.column("doc").take(source),
                    pa.array(part.column("place").to_numpy()[row] + (begin << 32)),
                    part.column("copies").take(source),
                    pa.array(last - begin + 1),
                    _pieces(kind, raw, at + begin, at + last + kind.window),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["core", "content", "doc", "place", "copies", "windows", "piece"])

    return run


def _search_shard(kind: Repeats) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        pieces = table.column("piece").to_pylist()
        doc, place, copies = (table.column(name).to_numpy() for name in ("doc", "place", "copies"))
        symbols = np.frombuffer(b"".join(pieces), np.uint8 if kind.by_byte else np.uint64)
        size = np.array([len(piece) for piece in pieces]) // symbols.itemsize
        windows = size - kind.window + 1
        owner = np.repeat(np.arange(len(size)), windows)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (np.cumsum(size) - size)[owner] + step
        where = place[owner] + (step << 32)
        order = np.empty(len(owner), np.int64)
        order[np.lexsort((where, doc[owner]))] = np.arange(len(owner))
        hit = np.flatnonzero(kind.find(symbols, at, copies[owner], order))
        # Neighbouring windows of a segment become one range.
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)
        begins = np.flatnonzero(new)
        return pa.table({"doc": doc[owner[hit[begins]]], "place": where[hit[begins]], "windows": np.diff(np.append(begins, len(hit)))})

    return run


def _search(pieces: DataFrame, kind: Repeats, shards: int) -> DataFrame:
    """Repeated windows among the pieces of each shard, as ranges (doc, place, windows)."""
    return pieces.repartition(min(shards, SHARD_TASKS), "shard").groupBy("shard").applyInArrow(_search_shard(kind), "doc long, place long, windows long")


def _in_frequent_anchors(pieces: DataFrame, kind: Repeats) -> Iterator[DataFrame]:
    """Repeated windows among pieces whose anchors are too frequent for a shard, in several tables of ranges."""
    width = kind.window // 3
    while not pieces.isEmpty():
        parts = stored(pieces.mapInArrow(_narrow(kind, width), "core long, content long, doc long, place long, copies long, windows long, piece binary"), "parts")
        at = F.struct("doc", "place")
        contents = stored(
            parts.groupBy("core", "content").agg(F.count(F.lit(1)).alias("n"), F.sum("copies").alias("total"), F.min(at).alias("first"), F.first("windows").alias("width")), "part-contents"
        )
        equal = parts.join(contents.filter("n > 1").select("core", "content", "first"), ["core", "content"])
        yield (equal.filter(at != F.col("first")) if kind.keep_first else equal).select("doc", "place", "windows")

        shared = contents.groupBy("core").agg(F.count(F.lit(1)).alias("contents"), F.sum(F.col("width") + kind.window - 1).alias("symbols")).filter("contents > 1")
        open_contents = contents.join(shared, "core").select("core", "content", "first", "total", "symbols")
        kept = parts.join(open_contents, ["core", "content"]).filter(at == F.col("first"))
        kept = stored(kept.select("core", "doc", "place", F.col("total").alias("copies"), "windows", "piece", "symbols"), "open-parts")
        small = kept.filter(F.col("symbols") <= kind.shard_symbols)
        shards = (small.agg(F.sum(F.col("windows") + kind.window - 1)).first()[0] or 0) // kind.shard_symbols + 1
        yield _search(small.select(F.pmod("core", F.lit(shards)).alias("shard"), "doc", "place", "copies", "piece"), kind, shards)
        pieces, width = kept.filter(F.col("symbols") > kind.shard_symbols).select("doc", "place", "copies", "piece"), max(1, width // 4)


def keyed(documents: DataFrame) -> DataFrame:
    """doc_id and text with doc (never null) and mark (from the text), which tell rows apart even if doc_id repeats."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"), F.xxhash64(text).bitwiseAND(F.lit(2**31 - 1)).alias("mark"), text.alias("text")
    )


def repeated_windows(documents: DataFrame, kind: Repeats) -> DataFrame:
    """doc, mark and ranges (an array of place and windows) for every row of ``keyed`` documents with repeated windows.

    The upper half of a place is the number of a range's first window. Rows
    that agree in doc_id and text count as one occurrence if the first one is
    kept, and as copies of each other otherwise.
    """
    every_window = stored(documents.mapInArrow(_file_windows(kind), "anchor long, content long, doc long, place long, windows long"), "windows")
    # Most anchors occur once. Counting them moves 8 bytes a segment, and only the others are kept for what follows.
    # Counts are stored before they are joined, so that Spark can split the rows of a very frequent anchor.
    again = stored(every_window.groupBy("anchor").agg(F.count(F.lit(1)).alias("segments")).filter("segments > 1").select("anchor"), "repeated-anchors")
    filed = stored(every_window.join(again, "anchor", "left_semi"), "repeated-windows")
    groups = stored(
        filed.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "place")).alias("first"), F.first("windows").alias("windows")), "contents"
    )
    shared = groups.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"), F.sum(F.col("windows") + kind.window - 1).alias("symbols")).filter("contents > 1")
    wanted = stored(groups.join(shared, "anchor").select("anchor", "first.*", "copies", "windows", "symbols"), "segments")

    shards = (wanted.agg(F.sum(F.col("windows") + kind.window - 1)).first()[0] or 0) // kind.shard_symbols + 1
    shard = F.when(F.col("symbols") <= kind.shard_symbols, F.pmod("anchor", F.lit(shards))).otherwise(-1).cast("long")
    lists = wanted.groupBy("doc", F.col("place").bitwiseAND(F.lit(2**31 - 1)).alias("mark")).agg(F.collect_list(F.struct(shard.alias("shard"), "place", "windows", "copies")).alias("wanted"))
    # Repeated rows hold the same segments, so one of them stands for all.
    holders = documents.join(lists, ["doc", "mark"]).dropDuplicates(["doc", "mark"])
    pieces = stored(holders.mapInArrow(_cut_segments(kind), "shard long, doc long, place long, copies long, piece binary"), "pieces")
    found = _search(pieces.filter("shard >= 0"), kind, shards)
    for ranges in _in_frequent_anchors(pieces.filter("shard < 0").drop("shard"), kind):
        found = found.union(ranges)

    copied = groups.filter("copies > 1").select("anchor", "content", "first")
    copies = filed.join(copied, ["anchor", "content"])
    if kind.keep_first:
        copies = copies.filter(F.struct("doc", "place") != F.col("first"))
    every = found.union(copies.select("doc", "place", "windows"))
    return every.groupBy("doc", F.col("place").bitwiseAND(F.lit(2**31 - 1)).alias("mark")).agg(F.collect_list(F.struct("place", "windows")).alias("ranges"))


def covered(first: np.ndarray, ranges: pa.ListArray, window: int) -> np.ndarray:
    """Which symbols of a chunk lie in a repeated window; ``first`` tells where each text begins."""
    flat = ranges.flatten()
    row = np.repeat(np.arange(len(ranges)), np.diff(ranges.offsets.to_numpy()))
    begin = first[row] + (flat.field("place").to_numpy() >> 32)
    edges = np.zeros(first[-1] + 1, np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + flat.field("windows").to_numpy() + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0
