"""Winnowed fingerprints of documents, and how well they recognise edited copies.

A fingerprint keeps, for every window of WINDOW consecutive K-byte grams, the
smallest gram hash (the rightmost of equal ones) with its position. Any
passage of K + WINDOW - 1 bytes that two texts share leaves a common hash in
both fingerprints.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billshift.llm.arrays import byte_symbols, run_hashes, sliding_min

K, WINDOW = 16, 48
#: Neighbouring doc_ids that one group holds, and groups whose order one task settles.
GROUP_IDS, GROUPS = 256, 65536


def winnow(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and byte positions of the chosen grams; a shorter text is one gram, an empty one has none."""
    if not text:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    size = min(K, len(text))
    starts = np.arange(len(text) - size + 1)
    hashes = run_hashes(byte_symbols(np.frombuffer(text, np.uint8)), starts, starts + size) >> np.uint64(32)
    # With the position counted from the end below the hash, the rightmost of equal hashes is smallest.
    order = hashes << np.uint64(32) | (len(starts) - 1 - starts).astype(np.uint64)
    chosen = np.unique(len(starts) - 1 - (sliding_min(order, min(WINDOW, len(order))) & np.uint64(2**32 - 1)).astype(np.int64))
    return hashes[chosen], chosen


def fingerprint_text(found: tuple[np.ndarray, np.ndarray]) -> str:
    """hash@position of every chosen gram, in text order."""
    return " ".join([f"{h:08x}@{at}" for h, at in zip(found[0].tolist(), found[1].tolist())])


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Jaccard similarity of two fingerprints' hashes; two empty fingerprints are alike."""
    one, two = set(a[0].tolist()), set(b[0].tolist())
    return len(one & two) / len(one | two) if one or two else 1.0


def _compare(here: pa.Table, after: pa.Table) -> pa.Table:
    """Rows of one group in order, each compared with the next; ``after`` holds the row after the last."""
    if not here.num_rows:
        return _SCHEMA.empty_table()
    order = [("order", "ascending"), ("text", "ascending")]
    ids, texts = (here.sort_by(order).column(c).to_pylist() for c in ("doc_id", "text"))
    texts.append(after.column("text").to_pylist()[0])
    rows, found = [], winnow(texts[0].encode())
    for i, text in enumerate(texts[:-1]):
        swapped = len(text) // 4
        edited = (text[: len(text) - swapped] + texts[i + 1][:swapped]).encode()
        changed, following = winnow(edited), winnow(texts[i + 1].encode())
        rows.append((ids[i], len(text), hashlib.sha256(edited).hexdigest(), fingerprint_text(found), fingerprint_text(changed), likeness(found, changed), likeness(found, following)))
        found = following
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), _SCHEMA.types)], schema=_SCHEMA)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _heads(documents: DataFrame) -> DataFrame:
    """The first row of every group, under the number of the group before it; the very first comes after the last."""
    heads = documents.groupBy("group").agg(F.min(F.struct("order", "text")).alias("head")).withColumn("part", F.floor(F.col("group") / GROUPS))
    parts = heads.groupBy("part").agg(F.max("group").alias("last"))
    order = Window.orderBy("part")  # one row for GROUPS * GROUP_IDS doc_ids
    parts = parts.select("part", F.coalesce(F.lag("last").over(order), F.max("last").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"))
    within = F.lag("group").over(Window.partitionBy("part").orderBy("group"))
    return heads.withColumn("own", within).join(parts, "part").select(F.coalesce("own", "before").alias("group"), F.col("head.text").alias("text"))


def edit_report(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited copy whose last quarter comes from the next document.

    The next document is the one with the next larger doc_id, after the last
    the first; rows of one doc_id follow each other by text, and rows without
    an id come first. Null texts are empty. near_edited and near_next say how
    alike the fingerprint is to the edited text's and to the next document's.
    """
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**62)))
    documents = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), number.alias("order"))
    documents = documents.withColumn("group", F.floor(F.col("order") / GROUP_IDS))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return documents.groupBy("group").cogroup(_heads(documents).groupBy("group")).applyInArrow(_compare, schema)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents under ``base`` and of their edited copies."""
    return edit_report(spark.read.parquet(f"{base}/documents.parquet"))
