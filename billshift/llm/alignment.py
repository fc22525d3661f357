"""Which tokens of two vocabularies stand for the same bytes.

Both vocabularies encode the whole text. Where a token of each begins at the
same byte with a blank, the text is cut into windows of token ids. Windows
repeat all the time, so each different pair of id runs is aligned once a chunk
and looked up wherever it stands. Inside a window, every byte at which tokens of both end closes a
group, and all tokens of a group are linked with each other.

How many documents hold a linked pair of ids is counted over all documents.
Documents keep their pairs in chunks; a chunk's distinct pairs fetch the counts,
so the counting moves far fewer rows than there are links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billshift.llm.arrays import mix, run_hashes, text_chunks
from billshift.llm.storage import stored
from billshift.llm.vocabularies import BYTE_FILE, PIECE_FILE, ByteEncoder, PieceEncoder, vocabulary_file

CHUNK_BYTES = 1 << 20
#: Bits of a pair that hold the second id.
SECOND_BITS = 15
_aligners: dict[tuple[str, str], Aligner] = {}
#: The decimal digits of every id, and how many it has.
_DIGITS = np.char.mod("%-5d", np.arange(1 << 16)).astype("S5").view(np.uint8).reshape(-1, 5)
_LENGTHS = (_DIGITS != 32).sum(axis=1)


def spread(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers begin, begin + 1, ... of every run, ``count`` of each, one run after the other."""
    return np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())


def _starts(count: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin, and the end of the last one."""
    return np.concatenate([[0], np.cumsum(count)])


class Windows:
    """Aligned windows, from the ids of both sides one window after the other. Both sides of a window spell the same bytes.

    ``links`` has a number for the ids of each link, ``text`` the groups, each
    ending with a semicolon. Window i has n_groups[i] groups, and its links and
    text begin at link_start[i] and text_start[i].
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, a_count: np.ndarray):
        a_end, b_end = np.cumsum(a_sizes), np.cumsum(b_sizes)
        at = np.searchsorted(b_end, a_end)
        closing = np.flatnonzero(b_end[at] == a_end) if len(a) else np.zeros(0, np.int64)
        a_edges, b_edges = np.append(0, closing + 1), np.append(0, at[closing] + 1)
        n_a, n_b = np.diff(a_edges), np.diff(b_edges)
        group_start = np.searchsorted(a_edges, _starts(a_count))
        self.n_groups = np.diff(group_start)

        links = n_a * n_b
        group, step = np.repeat(np.arange(len(links)), links), spread(np.zeros(len(links), np.int64), links)
        self.links = a[a_edges[group] + step // n_b[group]].astype(np.int64) << SECOND_BITS | b[b_edges[group] + step % n_b[group]]
        self.link_start = _starts(links)[group_start]

        # In the text, the ids of a group's second side follow those of its first one.
        ids, signs = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[np.arange(len(a)) + np.repeat(b_edges[:-1], n_a)] = a
        ids[np.arange(len(b)) + np.repeat(a_edges[1:], n_b)] = b
        signs[a_edges[1:] + b_edges[:-1] - 1], signs[a_edges[1:] + b_edges[1:] - 1] = ord("|"), ord(";")
        begin = _starts(_LENGTHS[ids] + 1)
        self.text = np.empty(begin[-1], np.uint8)
        for digit in range(5):
            long = np.flatnonzero(_LENGTHS[ids] > digit)
            self.text[begin[long] + digit] = _DIGITS[ids[long], digit]
        self.text[begin[1:] - 1] = signs
        self.text_start = begin[(a_edges + b_edges)[group_start]]


class Aligner:
    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = ByteEncoder(byte_file), PieceEncoder(piece_file)

    def _windows(self, a: np.ndarray, b: np.ndarray, a_edges: np.ndarray, b_edges: np.ndarray) -> tuple[Windows, np.ndarray]:
        """The different windows of a chunk, each aligned once, and which one stands at each place."""
        hashes = mix(run_hashes(mix(a.astype(np.uint64)), a_edges[:-1], a_edges[1:])) + run_hashes(mix(b.astype(np.uint64)), b_edges[:-1], b_edges[1:])
        _, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        count = np.diff(a_edges)[at]
        a, b = a[spread(a_edges[at], count)], b[spread(b_edges[at], np.diff(b_edges)[at])]
        return Windows(a, b, self.a.sizes[a], self.b.sizes[b], count), which

    def align(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
        """The columns of ``token_groups`` for the texts of a chunk."""
        filled = np.diff(offsets) > 0
        data, offsets = np.insert(data, offsets[:-1], 32), offsets + np.arange(len(offsets))
        (a, a_first), (b, b_first) = self.a.ids(data, offsets), self.b.ids(data, offsets)
        used = filled & self.b.faithful(data, offsets, b, b_first)
        n_a, n_b = np.diff(a_first), np.diff(b_first)
        if not used.all():
            a, b = a[np.repeat(used, n_a)], b[np.repeat(used, n_b)]
            n_a, n_b = n_a * used, n_b * used
        a_begin, b_begin = np.cumsum(self.a.sizes[a]) - self.a.sizes[a], np.cumsum(self.b.sizes[b]) - self.b.sizes[b]
        # Every text begins with a blank, so its first tokens are an anchor too.
        a_marked, b_marked = np.flatnonzero(self.a.blank[a]), np.flatnonzero(self.b.blank[b])
        _, i, j = np.intersect1d(a_begin[a_marked], b_begin[b_marked], assume_unique=True, return_indices=True)
        a_edges, b_edges = np.append(a_marked[i], len(a)), np.append(b_marked[j], len(b))
        known, which = self._windows(a, b, a_edges, b_edges)

        first = np.searchsorted(a_edges[:-1], _starts(n_a))
        text = np.repeat(np.arange(len(used)), np.diff(first))
        links, letters = np.diff(known.link_start)[which], np.diff(known.text_start)[which]
        pairs, times = np.unique(np.repeat(text, links) << 32 | known.links[spread(known.link_start[which], links)], return_counts=True)
        lists = pa.array(np.searchsorted(pairs, np.arange(len(used) + 1) << 32).astype(np.int32))
        groups, ends = known.text[spread(known.text_start[which], letters)], _starts(letters)[first]
        # The last group of a text has no semicolon.
        groups = np.delete(groups, ends[1:][used] - 1)
        ends = (ends - np.append(0, np.cumsum(used))).astype(np.int64)
        total = lambda values: pa.array(np.diff(_starts(values)[first]))
        return {
            "n_a": pa.array(n_a),
            "n_b": pa.array(n_b),
            "n_groups": total(known.n_groups[which]),
            "n_links": total(links),
            "groups": pa.LargeStringArray.from_buffers(len(used), pa.py_buffer(ends), pa.py_buffer(groups)).cast(pa.string()),
            "pairs": pa.ListArray.from_arrays(lists, pa.array(pairs.astype(np.int32))),
            "times": pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32))),
        }


def token_groups(documents: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """The aligned tokens of every row of ``documents`` (doc_id, text).

    ``groups`` lists, in text order, the ids of both vocabularies that stand for
    the same bytes, as ``a1,a2|b1;a3|b2,b3``. n_a, n_b, n_groups and n_links
    count its tokens, groups and linked pairs of tokens. ``pairs`` has the
    distinct linked ids, packed into one number, and ``times`` how often each is
    linked; ``chunk`` names the rows that were read together. The text is read
    with a blank before it. A null or empty text, and one that the second
    vocabulary can't spell (it has no sign for U+2581), has no tokens.
    The files default to BYTE_FILE and PIECE_FILE in the folder of TOKENIZER_DIR.
    """
    files = byte_file or vocabulary_file(BYTE_FILE), piece_file or vocabulary_file(PIECE_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligners[files] = _aligners.get(files) or Aligner(*files)
        for number, (part, data, offsets) in enumerate(text_chunks(batches, "text", CHUNK_BYTES)):
            found = aligner.align(data, offsets)
            chunk = np.full(len(part), TaskContext.get().partitionId() << 32 | number)
            yield pa.RecordBatch.from_arrays([pa.array(chunk), part.column("doc_id"), *found.values()], ["chunk", "doc_id", *found])

    schema = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<int>, times array<int>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _sum_links(rows: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up what the links of each row of a chunk count."""
    pair, documents, best = (counts.column(name).to_numpy() for name in ("pair", "documents", "best"))
    order = np.argsort(pair)
    lists = rows.column("pairs").combine_chunks()
    at = order[np.searchsorted(pair[order], lists.flatten().to_numpy())] if len(order) else order
    times = rows.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
    edges = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    sums = [np.diff(np.concatenate([[0], np.cumsum(times * value[at])])[edges]) for value in (documents, documents == best)]
    return rows.drop_columns(["chunk", "pairs", "times"]).append_column("n_best", pa.array(sums[1])).append_column("count_sum", pa.array(sums[0]))


def with_link_counts(groups: DataFrame) -> DataFrame:
    """Replace chunk, pairs and times of a stored ``token_groups`` table by n_best and count_sum.

    A pair of ids counts the documents that hold it linked. count_sum adds up
    the counts of a document's links; n_best is the number of links whose count
    is the highest that their first id has anywhere, ties included.
    """
    uses = groups.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count(F.lit(1)).alias("documents"))
    totals = uses.groupBy("pair").agg(F.sum("documents").alias("documents"))
    # An id has no more partners than the other vocabulary has ids.
    partners = Window.partitionBy(F.shiftright("pair", SECOND_BITS))
    totals = totals.withColumn("best", F.max("documents").over(partners))
    wanted = uses.select(F.col("chunk").alias("reader"), "pair").join(totals, "pair")
    schema = groups.drop("chunk", "pairs", "times").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema
    return groups.groupBy("chunk").cogroup(wanted.groupBy("reader")).applyInArrow(_sum_links, schema)


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document under ``base``, with a digest of the groups."""
    groups = token_groups(spark.read.parquet(f"{base}/documents.parquet"))
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    found = with_link_counts(stored(groups.withColumn("groups_sha256", digest).drop("groups"), "token-groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
