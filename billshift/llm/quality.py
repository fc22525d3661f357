"""Document quality from a hashed word n-gram logistic regression.

The model is trained with follow-the-regularised-leader (FTRL-proximal)
updates on a bounded sample of labelled documents and scores every document
as a sparse dot product: the mean weight of its hashed words and word pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from billshift.llm.arrays import PUNCTUATED_CLASSES, run_hashes, text_chunks, word_hashes
from billshift.llm.storage import by_position

BITS = 18
SCALE = 20.0  # of the mean weight, so that one update moves a score enough
MIN_SCORE = 0.3
SAMPLE_ROWS = 12_000


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of each text, and where each text's features begin.

    Words are runs of letters and digits; runs of punctuation are words too.
    All pairs of a word with itself are one feature, which marks stuttering text.
    """
    words, first = word_hashes(data, offsets, PUNCTUATED_CLASSES)
    n = len(words)
    starts = np.arange(n)
    pairs = run_hashes(words, starts, np.minimum(starts + 2, np.repeat(first[1:], np.diff(first))))
    pairs[:-1][words[1:] == words[:-1]] = 0
    both = np.empty(2 * n, np.int64)
    both[0::2] = words >> np.uint64(64 - BITS)
    both[1::2] = pairs >> np.uint64(64 - BITS)
    return both, 2 * first


def fit_ftrl(rows: list[tuple[np.ndarray, int]], epochs: int = 3, alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3) -> np.ndarray:
    """FTRL-proximal weights (the last is the bias) for rows of (hashed features, label)."""
    size = (1 << BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    prepared = []
    for found, label in rows:
        index, count = np.unique(found, return_counts=True)
        prepared.append((np.append(index, size - 1), np.append(SCALE * count / max(len(found), 1), 1.0), label))

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return -np.sign(zi) * np.maximum(np.abs(zi) - l1, 0) / ((beta + np.sqrt(ni)) / alpha + l2)

    for _ in range(epochs):
        for index, value, label in prepared:
            zi, ni = z[index], n[index]
            w = weights(zi, ni)
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            more = ni + gradient**2
            z[index] = zi + gradient - (np.sqrt(more) - np.sqrt(ni)) / alpha * w
            n[index] = more
    return weights(z, n)


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit the model on about ``sample_rows`` labelled documents, chosen by a hash of doc_id.

    ``labels`` has doc_id and label (0 or 1). Rows with a null in either are
    ignored; a doc_id labelled both ways counts as 0. The sample is the only
    bounded part: it is small enough to broadcast and to train on in one task.
    Without usable rows of both labels every document scores the same.
    """
    known = labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").cast("int").alias("_label"))
    share = min(1.0, sample_rows / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def fit(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["order", "text"])
        rows = []
        table = pa.RecordBatch.from_pandas(batch[["text", "_label"]], preserve_index=False)
        for part, data, offsets in text_chunks(iter([table]), "text"):
            found, first = features(data, offsets)
            rows += [(found[a:b], label) for a, b, label in zip(first, first[1:], part.column("_label").to_pylist())]
        return pd.DataFrame({"model": [fit_ftrl(rows).astype(np.float32).tobytes()]})

    fitted = sample.select(F.xxhash64("doc_id").alias("order"), F.coalesce("text", F.lit("")).alias("text"), "_label", F.lit(0).alias("model")).groupBy("model").applyInPandas(fit, "model binary").collect()
    return np.frombuffer(fitted[0].model, np.float32) if fitted else np.zeros((1 << BITS) + 1, np.float32)


def score(spark: SparkSession, documents: DataFrame, model: np.ndarray) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every document.

    Columns other than text pass through untouched; a column already named
    quality_score is replaced. Null and empty texts get the model's bias.
    """
    shared = spark.sparkContext.broadcast(model)
    documents = documents.drop("quality_score")
    schema = StructType([*documents.schema.fields, StructField("quality_score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for part, data, offsets in text_chunks(batches, "text"):
            found, first = features(data, offsets)
            total = np.concatenate([[0.0], np.cumsum(weights[found], dtype=np.float64)])
            mean = (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)
            margin = np.clip(SCALE * mean + weights[-1], -30, 30)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-margin)))], [*part.schema.names, "quality_score"])

    return documents.mapInArrow(run, schema)


def held_out(doc_id) -> F.Column:
    """One document in five, by a checksum of its id; these never train the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % 5 == 0


def training_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document under ``base``: doc_id, held_out, score, predicted (1 keeps it)."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = train(documents, training_labels(spark.read.parquet(f"{base}/labels.parquet")))
    return score(spark, documents, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents whose quality score reaches MIN_SCORE, unchanged."""
    model = train(docs, training_labels(spark.read.parquet(f"{base}/labels.parquet")))
    scored = score(spark, by_position(docs, "text"), model)
    return scored.filter(F.col("quality_score") >= MIN_SCORE).drop("quality_score").toDF(*docs.columns)
