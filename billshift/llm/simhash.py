"""Near copies by 64-bit SimHash fingerprints that differ in two bits at most.

Two such fingerprints have at least six of their eight bytes in common, each
at its own position. An inverted index over byte positions brings candidates
together: every fingerprint is listed under its bytes at two of the four pairs
of positions, and two differing bytes leave two pairs whole. Within a list,
the shared bytes of two fingerprints are tallied, those with six or more stay,
and their bits are compared. Fingerprints of a very long list are listed again
under six bytes, which at most 65,536 different ones can share.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.llm.arrays import LOWER, WORD_CLASSES, text_chunks, tokens
from billshift.llm.graph import components
from billshift.llm.storage import stored

WORDS = 3
SEED = 42
RADIUS = 2
#: Bytes that two linked fingerprints share at least.
SHARED_BYTES = 8 - RADIUS
#: Fingerprints of a list that are compared directly; longer lists are split by two more bytes.
LIST_LENGTH = 4096
#: Entries of the index that one task searches.
SHARD_ENTRIES = 100_000


def _mask(positions: tuple[int, ...]) -> int:
    """The bytes at ``positions``, as a signed 64-bit number."""
    return int.from_bytes(bytes(255 * (i in positions) for i in range(8)), "little", signed=True)


FOUR_BYTES = [_mask((2 * a, 2 * a + 1, 2 * b, 2 * b + 1)) for a, b in combinations(range(4), 2)]
SIX_BYTES = [_mask(positions) for positions in combinations(range(8), SHARED_BYTES)]


def simhashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint of each text of a chunk."""
    starts, ends, first = tokens(data, offsets, WORD_CLASSES)
    out = np.zeros(len(first) - 1, np.uint64)
    if not len(starts):
        return out
    # All words, each followed by one space.
    size = ends - starts + 1
    begin = np.concatenate([[0], np.cumsum(size)])
    words = np.append(LOWER[data], np.uint8(32))[np.repeat(starts - begin[:-1], size) + np.arange(begin[-1])]
    words[begin[1:] - 1] = 32
    count = np.diff(first)
    number = np.where(count >= WORDS, count - WORDS + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(number)])
    word = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first[:-1], number)
    last = word + np.repeat(np.minimum(count, WORDS), number)
    raw, digest = memoryview(words), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(raw[a:b], SEED) for a, b in zip(begin[word].tolist(), (begin[last] - 1).tolist())), np.uint64, len(word))
    filled = np.flatnonzero(number)
    for bit in np.arange(64, dtype=np.uint64):
        ones = np.add.reduceat(hashes >> bit & np.uint64(1), bounds[filled])
        out[filled] |= (2 * ones > number[filled]).astype(np.uint64) << bit
    return out


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint (a long) of every row of ``documents`` (doc_id, text).

    A bit is set if more than half of the hashes of the three-word shingles,
    repeats included, have it set. A text of one or two words is one shingle; a
    null text or one without words has the fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(simhashes(data, offsets).view(np.int64))], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def link_list(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all of the distinct ``prints`` within RADIUS of each other, directly or through others."""
    signs = prints.view(np.uint8).reshape(-1, 8)
    links, waiting, reached = [], np.arange(len(prints)), []
    while len(waiting):
        at = reached.pop() if reached else waiting[0]
        shared = (signs[waiting] == signs[at]).sum(axis=1)
        near = waiting[shared >= SHARED_BYTES]
        near = near[np.bitwise_count(prints[near] ^ prints[at]) <= RADIUS]
        links += [(at, other) for other in near if other != at]
        reached += [other for other in near if other != at]
        waiting = np.setdiff1d(waiting, np.append(near, at), assume_unique=False)
    return links


def _search_shard(table: pa.Table) -> pa.Table:
    kind, value, prints = (table.column(name).to_numpy() for name in ("kind", "value", "fingerprint"))
    order = np.lexsort((value, kind))
    kind, value, prints = kind[order], value[order], prints[order]
    edges = np.flatnonzero(np.concatenate([[True], (kind[1:] != kind[:-1]) | (value[1:] != value[:-1]), [True]]))
    found = [(prints[a + i], prints[a + j]) for a, b in zip(edges[:-1], edges[1:]) for i, j in link_list(prints[a:b].view(np.uint64))]
    return pa.table({name: pa.array([pair[i] for pair in found], pa.int64()) for i, name in enumerate(("node", "near"))})


def _listed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """The index entries of all fingerprints: which bytes (kind), their value, and the fingerprint."""
    kinds = F.posexplode(F.array(*map(F.lit, masks))).alias("kind", "mask")
    return prints.select("fingerprint", kinds).select("kind", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("value"), "fingerprint")


def _links(entries: DataFrame, name: str) -> DataFrame:
    entries = stored(entries, name)
    shards = entries.count() // SHARD_ENTRIES + 1
    return entries.groupBy(F.pmod(F.xxhash64("kind", "value"), F.lit(shards)).alias("shard")).applyInArrow(lambda table: _search_shard(table), "node long, near long")


def near_copies(found: DataFrame) -> DataFrame:
    """doc_id, fingerprint and component_id for every row of a stored ``fingerprints`` table.

    component_id is the smallest doc_id that can be reached over fingerprints
    that differ in RADIUS bits or fewer. Equal fingerprints count as one, so
    repeated rows and large groups of copies add nothing to the search. A row
    without a doc_id is linked like any other; component_id is null if no row
    of its component has one.
    """
    prints = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    entries = _listed(prints, FOUR_BYTES)
    lengths = stored(entries.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("length")).filter("length > 1"), "list-lengths")
    short = entries.join(lengths.filter(F.col("length") <= LIST_LENGTH), ["kind", "value"], "left_semi")
    long = entries.join(lengths.filter(F.col("length") > LIST_LENGTH), ["kind", "value"], "left_semi").select("fingerprint").distinct()
    links = _links(short, "short-lists").union(_links(_listed(long, SIX_BYTES), "long-lists"))
    classes = components(links).withColumnRenamed("node", "fingerprint")
    classes = prints.join(classes, "fingerprint").select("fingerprint", "first", "component")
    least = classes.groupBy("component").agg(F.min("first").alias("least"))
    classes = classes.join(least, "component").select("fingerprint", "least")
    alone = prints.join(classes, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id"))
    return found.join(alone, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Near copies among all documents under ``base``, with fingerprints in hexadecimal digits."""
    found = near_copies(stored(fingerprints(spark.read.parquet(f"{base}/documents.parquet")), "simhashes"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
