"""As-of joins: what was in force at the instant of each event.

Events and states of one key are merged into a timeline that is cut into
ranges of time, so a key with a large share of all events is spread over many
tasks. The last state before a range is carried into it as one more row; only
one row a range is needed to find it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SECONDS_A_DAY = 86_400


def as_of_join(events: DataFrame, states: DataFrame, key: str, at: str, since: str, values: Sequence[str], prefer: Column, days: int = 30) -> DataFrame:
    """Add ``values`` of the latest state strictly before each event.

    ``events`` and ``states`` share the column ``key``; ``at`` and ``since``
    are their timestamps. Of several states at one instant the one with the
    greatest ``prefer`` counts. Events without an earlier state, without a key
    or without an instant get NULLs. Every event row is kept once, repeated ones
    too. ``days`` is the length of a range: the events of one key in one range
    are sorted in one task.
    """
    part = F.floor(F.unix_seconds("_at") / (days * SECONDS_A_DAY)).alias("_range")
    state = F.struct(F.col(since).alias("_since"), prefer.alias("_prefer"), *values)
    rows = events.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.struct(*events.columns).alias("_event"))
    known = states.filter(F.col(key).isNotNull() & F.col(since).isNotNull()).select(F.col(key).alias("_key"), F.col(since).alias("_at"), state.alias("_state"))
    timeline = rows.unionByName(known, allowMissingColumns=True).select("*", part)

    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = timeline.groupBy("_key", "_range").agg(F.max("_state").alias("_last"))
    carried = ranges.select("_key", "_range", F.max("_last").over(earlier).alias("_state")).filter("_state IS NOT NULL")
    timeline = timeline.unionByName(carried.withColumn("_at", F.col("_state._since")), allowMissingColumns=True)

    # An event comes before the states of its own instant.
    before = Window.partitionBy("_key", "_range").orderBy("_at", F.col("_event").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = timeline.withColumn("_found", F.max("_state").over(before)).filter("_event IS NOT NULL")
    return found.select("_event.*", *[F.col("_found")[value].alias(value) for value in values])


def tariff_at_each_payment(ledger: DataFrame, history: DataFrame, tariffs: DataFrame, days: int = 30) -> DataFrame:
    """(id, mid, cash, time, tp_id, tp_name, since): each ledger row with the tariff its subscriber had then.

    Copies of a ledger row (same id) count once. Assignments of tariffs that
    don't exist are ignored; of several at one instant the lowest id counts.
    """
    names = tariffs.select(F.col("id").alias("tp_id"), F.col("name").alias("tp_name"))
    states = history.select(F.col("account_id").alias("mid"), F.col("tarif_id").alias("tp_id"), F.col("datetime").alias("since"), "id").join(names, "tp_id")
    rows = ledger.select("id", "mid", "cash", F.timestamp_seconds("time").alias("time")).dropDuplicates(["id"])
    return as_of_join(rows, states, "mid", "time", "since", ["tp_id", "tp_name", "since"], -F.col("id"), days)


def revenue_by_tariff(ledger: DataFrame, history: DataFrame, tariffs: DataFrame, types: Sequence[int]) -> DataFrame:
    """(month, tp_id, tp_name, payments, payers, cash): ledger rows of ``types`` by the tariff in force when they were booked."""
    rows = tariff_at_each_payment(ledger.filter(F.col("type").isin(list(types))), history, tariffs)
    months = rows.groupBy(F.date_format("time", "yyyy-MM").alias("month"), "tp_id", "tp_name")
    return months.agg(F.count(F.lit(1)).alias("payments"), F.count_distinct("mid").alias("payers"), F.sum("cash").cast("decimal(20,6)").alias("cash"))
