"""Numbering rows in order without sending a whole group to one task.

``row_number() OVER (PARTITION BY k ORDER BY o)`` places every row of a key in
one task, so a key that holds a third of the data stalls the job. Here:

1. A fixed share of the rows, chosen by a hash of their order values, is
   sorted per key. A key with more rows than the group limit gets split points
   from its sample, so that it falls into sub-buckets of about that size.
2. Each row's sub-bucket is the number of its key's split points not above
   its order value: a pure function of the row, so every re-evaluation of
   the plan (after a lost executor, or in two branches of one query) agrees.
3. Rows are numbered within (key, sub-bucket), and the sizes of a key's earlier
   sub-buckets are added.

All of this is part of the plan: building it starts no job. When no key is that
large, adaptive execution finds the split points empty, drops the joins with
them, and a plain window remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_GROUP_LIMIT = 1_000_000
#: Sampled rows for each sub-bucket.
SAMPLES_PER_BUCKET = 64


def _q(name: str) -> str:
    """A column name quoted so that dots are part of the name."""
    return "`" + name.replace("`", "``") + "`"


def _split_points(rows: DataFrame, keys: Sequence[Column], group_limit: int) -> DataFrame:
    """(keys, _splits): ascending order values that cut each key of over ``group_limit`` rows; for other keys NULL."""
    step = max(1, group_limit // SAMPLES_PER_BUCKET)
    sample = rows.filter(F.pmod(F.xxhash64("_o"), F.lit(step)) == 0)
    sorted_sample = sample.groupBy(*keys).agg(F.array_sort(F.collect_list("_o")).alias("_sample"))
    size = F.size("_sample").cast("long")
    buckets = F.ceil(size * step / group_limit)
    cuts = F.transform(F.sequence(F.lit(1).cast("long"), buckets - 1), lambda i: F.get("_sample", F.floor(i * size / buckets).cast("int")))
    return sorted_sample.withColumn("_splits", F.when(buckets > 1, F.array_distinct(cuts))).drop("_sample")


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    rank_col: str = "rank",
    group_limit: int = DEFAULT_GROUP_LIMIT,
) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row within its key by ``order``.

    ``order`` must be a total order within a key (ties get distinct numbers
    in an arbitrary order). With ``keys=[]`` the numbering is global. The
    result does not depend on partitioning. One task sorts 64 sampled order
    values for every ``group_limit`` rows of a key.
    """
    key_cols = [F.col(_q(k)) for k in keys]
    order_cols = [F.col(_q(o)) if isinstance(o, str) else o for o in order]
    tagged = df.withColumn("_o", F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)]))
    names = [f"_k{i}" for i in range(len(keys))]
    splits = _split_points(tagged, [c.alias(n) for c, n in zip(key_cols, names)], group_limit)
    if keys:
        # At most one row, and one split point, for every group_limit rows: small enough to broadcast.
        same_key = [c.eqNullSafe(F.col(n)) for c, n in zip(key_cols, names)]
        tagged = tagged.join(F.broadcast(splits.filter("_splits IS NOT NULL")), same_key, "left")
    else:
        tagged = tagged.withColumn("_splits", splits.scalar())
    sub = F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(F.size(F.filter("_splits", lambda s: s <= F.col("_o"))))
    bucketed = tagged.withColumn("_sub", sub)

    sizes = bucketed.filter("_splits IS NOT NULL").groupBy(*names, "_sub").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*names).orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(n).alias(f"{n}_of") for n in names], F.col("_sub").alias("_sub_of"), F.sum("_size").over(before).alias("_offset"))
    local = bucketed.withColumn("_local", F.row_number().over(Window.partitionBy(*key_cols, "_sub").orderBy(*order_cols)))
    same_bucket = [F.col("_sub") == F.col("_sub_of")] + [c.eqNullSafe(F.col(f"{n}_of")) for c, n in zip(key_cols, names)]
    out = local.join(F.broadcast(offsets), same_bucket, "left")
    return out.select(*[F.col(_q(c)) for c in df.columns], (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int").alias(rank_col))


def ordinal(df: DataFrame, order: Sequence[str | Column], col: str = "ordinal", group_limit: int = DEFAULT_GROUP_LIMIT) -> DataFrame:
    """Global 1-based position of each row by ``order``, split into ranges when the table is large."""
    return rank_within(df, [], order, rank_col=col, group_limit=group_limit)
