"""Exact Jaccard links between documents on five-word shingles.

Documents whose shingle sets are equal count as one. MinHash bands propose
which of the others may be similar, and a token-group matrix decides within
each proposed set: similar documents form groups, each group keeps the union
of its members' tokens, and a document is compared only with members of
groups whose union covers enough of it.

A proposed set too large for one task is dealt to blocks. Some documents,
the pivots, go to every block, so that a large class of near copies comes out
as one class although its members never all meet. Only documents that may
still be linked to another class are then compared across blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.llm.arrays import mix, run_hashes, shingles, text_chunks, word_hashes
from billshift.llm.graph import components
from billshift.llm.storage import by_position, stored

WORDS = 5
PERCENT = 75
#: A pair of similarity 0.75 shares no band with probability (1 - 0.75^3)^40, 3e-10.
BANDS, BAND_ROWS = 40, 3
#: Shingles in a block of candidates; one task compares at most two blocks.
BLOCK_SHINGLES = 2_000_000
#: One in so many members of a block is a pivot, so pivots add that share to the work, however many blocks there are.
PIVOT_SHARE = 8
#: What tells rows apart: their doc_id (null ones come last) and a hash of their text.
KEY = ["_missing", "_doc", "_mark"]
_FACTORS = np.random.default_rng(7).integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and where each set begins."""
    words, first = word_hashes(data, offsets, lower=True)
    values, first = shingles(words, first, WORDS)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(first)))


def set_hashes(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set; an empty set has 0."""
    return run_hashes(values, first[:-1], first[1:]).view(np.int64)


def with_key(documents: DataFrame) -> DataFrame:
    """``documents`` with the columns of KEY, none of them null; rows that agree in doc_id and text have one key."""
    number = F.col("doc_id").cast("long")
    return documents.withColumns({"_missing": number.isNull(), "_doc": F.coalesce(number, F.lit(0)), "_mark": F.xxhash64(F.coalesce("text", F.lit("")))})


def signatures(documents: DataFrame) -> DataFrame:
    """KEY, n_shingles, node (a hash of the whole shingle set) and the band keys of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_chunks(batches, "text"):
            values, first = shingle_sets(data, offsets)
            filled = np.flatnonzero(np.diff(first))
            keys = np.zeros((len(filled), BANDS), np.uint64)
            if len(filled):
                for i, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(mix(values * factor) if i == 0 else values * factor ^ (values * factor >> np.uint64(32)), first[filled])
                    keys[:, i // BAND_ROWS] = mix(keys[:, i // BAND_ROWS] + least + np.uint64(i))
            ends = np.zeros(len(first), np.int32)
            ends[filled + 1] = BANDS
            bands = pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(keys.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*map(part.column, KEY), pa.array(np.diff(first)), pa.array(set_hashes(values, first)), bands], [*KEY, "n_shingles", "node", "bands"]
            )

    return with_key(documents).select(*KEY, "text").mapInArrow(run, "_missing boolean, _doc long, _mark long, n_shingles long, node long, bands array<long>")


def link_sets(values: np.ndarray, first: np.ndarray, label: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all sets of similarity PERCENT or more; sets with one ``label`` are connected already."""
    size = np.diff(first)
    n = len(size)
    tokens, values = np.unique(values, return_inverse=True)
    # Sets with the same smallest token under one more ordering form a group.
    order = mix(tokens + np.uint64(1))
    group = np.unique(np.minimum.reduceat(order[values], first[:-1]), return_inverse=True)[1]
    owner = np.repeat(group, size)
    union = np.unique(values * (group.max() + 1) + owner)
    union_token, union_group = np.divmod(union, group.max() + 1)
    starts = np.searchsorted(union_token, np.arange(len(tokens) + 1))
    members = np.argsort(group, kind="stable")
    member_first = np.searchsorted(group[members], np.arange(group.max() + 2))
    label, links, mine = label.copy(), [], np.zeros(len(tokens), bool)
    for a in range(n):
        own = values[first[a] : first[a + 1]]
        count = starts[own + 1] - starts[own]
        at = np.repeat(starts[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
        overlap = np.bincount(union_group[at], minlength=1)
        opened = np.flatnonzero(100 * overlap >= PERCENT * size[a])
        near = np.concatenate([members[member_first[g] : member_first[g + 1]] for g in opened])
        near = near[(100 * np.minimum(size[near], size[a]) >= PERCENT * np.maximum(size[near], size[a]))]
        mine[own] = True
        step = 1
        while len(near := near[label[near] != label[a]]):
            tried, near = near[:step], near[step:]
            step = min(step * 4, 256)
            length = size[tried]
            at = np.repeat(first[tried] - np.cumsum(length) + length, length) + np.arange(length.sum())
            shared = np.add.reduceat(mine[values[at]].astype(np.int64), np.cumsum(length) - length)
            for b in tried[100 * shared >= PERCENT * (length + size[a] - shared)]:
                if label[b] != label[a]:
                    links.append((a, int(b)))
                    label[label == label[b]] = label[a]
        mine[own] = False
    return links


def _links_of_block(table: pa.Table) -> pa.Table:
    """Links between the classes of a block's documents."""
    nodes, sets, labels = [], [], []
    if pc.count_distinct(table.column("class")).as_py() > 1:
        for part, data, offsets in text_chunks(iter(table.combine_chunks().to_batches()), "text"):
            values, first = shingle_sets(data, offsets)
            node, label = part.column("node").to_numpy(), part.column("class").to_numpy()
            for i in range(len(node)):
                nodes.append(node[i])
                sets.append(values[first[i] : first[i + 1]])
                labels.append(label[i])
    at = np.unique(np.array(nodes, np.int64), return_index=True)[1]
    sets, labels = [sets[i] for i in at], np.array(labels, np.int64)[at]
    found = link_sets(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]), labels) if len(sets) > 1 else []
    return pa.table({name: pa.array([int(labels[pair[i]]) for pair in found], pa.int64()) for i, name in enumerate(("node", "near"))})


def _classes_in_blocks(documents: DataFrame, placed: DataFrame) -> DataFrame:
    """(class, merged) for every class linked to another one in a block; ``placed`` has KEY, node, class, component, low and high."""
    texts = with_key(documents).select(*KEY, "text").join(placed, KEY).drop(*KEY)
    links = texts.groupBy("component", "low", "high").applyInArrow(_links_of_block, "node long, near long")
    return components(links).toDF("class", "merged")


def _with_class(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """Set column class of ``nodes`` to what ``classes`` (class, merged) makes of it."""
    return nodes.join(classes, "class", "left").withColumn("class", F.coalesce("merged", "class")).drop("merged")


def _across_blocks(members: DataFrame, keys: DataFrame) -> DataFrame:
    """Place documents that may be linked to another class of their component, so that all such pairs meet.

    Similar documents share a band key, so only keys with several classes
    matter. The largest class of a component needs no comparison with itself:
    its blocks meet those of the rest only.
    """
    shared = keys.join(members.select("node", "class"), "node")
    mixed = shared.groupBy("band", "key").agg(F.min("class").alias("least"), F.max("class").alias("most")).filter("least <> most")
    members = stored(members.join(shared.join(mixed, ["band", "key"]).select("node").distinct(), "node"), "open")
    sizes = members.groupBy("component", "class").agg(F.sum("n_shingles").alias("shingles"))
    sizes = sizes.groupBy("component").agg(F.max(F.struct("shingles", "class")).alias("largest"), F.sum("shingles").alias("total"))
    blocks = lambda shingles: F.ceil(shingles / BLOCK_SHINGLES).cast("int")
    sizes = sizes.filter("total > largest.shingles").select(
        "component", F.col("largest.class").alias("largest"), blocks(F.col("total") - F.col("largest.shingles")).alias("rest"), blocks(F.col("largest.shingles")).alias("inner")
    )
    inside, part = F.col("class") == F.col("largest"), F.xxhash64("node")
    own = F.when(inside, F.col("rest") + F.pmod(part, "inner")).otherwise(F.pmod(part, "rest")).cast("int")
    last = F.when(inside, F.col("rest")).otherwise(F.col("rest") + F.col("inner")) - 1
    placed = members.join(sizes, "component").select(*KEY, "node", "class", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    return placed.select(*KEY, "node", "class", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def first_of_classes(documents: DataFrame) -> DataFrame:
    """KEY, n_shingles and first (the smallest KEY of its class) of every row of ``documents`` (doc_id, text)."""
    found = stored(signatures(documents), "signatures")
    sets = found.filter("n_shingles > 0").groupBy("node").agg(F.min(F.struct(*KEY)).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    keys = sets.select("node", F.posexplode("bands").alias("band", "key"))
    hubs = keys.groupBy("band", "key").agg(F.min("node").alias("near"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    candidates = components(keys.join(hubs, ["band", "key"]).select("node", "near"))

    members = stored(candidates.join(sets, "node").select("node", "component", "first.*", "n_shingles", F.col("node").alias("class")), "members")
    members = members.join(members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")), "component")
    pivot = F.pmod(F.xxhash64("node", F.lit("pivot")), F.col("blocks") * PIVOT_SHARE) == 0
    own = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    places = F.explode(F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own))
    within = _classes_in_blocks(documents, members.select(*KEY, "node", "class", "component", places.alias("low"), F.lit(0).alias("high")))
    across = _classes_in_blocks(documents, _across_blocks(_with_class(members.filter("blocks > 1"), within), keys))

    classes = _with_class(_with_class(sets.select("node", "first", F.col("node").alias("class")), within), across)
    least = classes.groupBy("class").agg(F.min("first").alias("first"))
    firsts = classes.select("node", "class").join(least, "class").select("node", "first")
    # A text without words has no node in ``firsts`` and is a class of its own.
    return found.drop("bands").join(firsts, "node", "left").select(*KEY, "n_shingles", F.coalesce("first", F.struct(*KEY)).alias("first"))


def similar_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents`` (doc_id, text).

    Two documents are linked when their sets of lower-cased five-word shingles
    have a Jaccard similarity of 0.75 or more; component_id is the smallest
    doc_id reachable over links. A text of one to four words is one shingle; a
    null text or one without words is linked with nothing and keeps its own
    doc_id. A null doc_id stays null unless a linked document has an id.
    """
    number = lambda missing, doc: F.when(~F.col(missing), F.col(doc))
    return first_of_classes(documents).select(number("_missing", "_doc").alias("doc_id"), "n_shingles", number("first._missing", "first._doc").alias("component_id"))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate classes of all documents under ``base``."""
    return similar_documents(spark.read.parquet(f"{base}/documents.parquet"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One row of every class: the one with the smallest doc_id, and the only one of those that agree in doc_id and text."""
    rows = first_of_classes(docs).groupBy(*KEY).agg(F.first("first").alias("first"), F.count(F.lit(1)).alias("rows"))
    rows = rows.select(*KEY, (F.struct(*KEY) == F.col("first")).alias("stays"), "rows")
    # Most rows are alone in their class, so only the others are stored and looked up. Rows with one key agree in doc_id and text.
    others = stored(rows.filter("not stays or rows > 1").drop("rows"), "copies")
    plain = by_position(docs, "doc_id", "text")
    kept = with_key(plain).join(others, KEY, "left").filter(F.coalesce("stays", F.lit(True)))
    return kept.dropDuplicates(KEY).select(plain.columns).toDF(*docs.columns)
