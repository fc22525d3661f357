"""Build a training corpus from a document table.

Low-quality documents go, one document of each near-duplicate class stays,
documents that hold benchmark items go, secrets are replaced, and what is
left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billshift.llm import contamination, packing, quality, secrets, similar
from billshift.llm.storage import stored

STAGES = [
    ("quality", quality.keep_good_documents),
    ("near_duplicates", similar.keep_one_of_each_class),
    ("decontamination", contamination.keep_clean_documents),
    ("secrets", secrets.redact_documents),
    ("packing", packing.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each stage's result is a stored table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
