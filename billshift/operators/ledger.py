"""Money ledger jobs.

A ledger row may be delivered more than once (same id, same values). Every job
first reduces the ledger to one row per id over the few columns it needs (a
hash aggregation with map-side combining), then aggregates per subscriber,
and only then joins to the subscriber table: the join sees at most one row per
subscriber, so a subscriber owning a large share of the ledger is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.dates import epoch_to_iso_date
from billshift.functions.money import MONEY

# Ledger types that are internal transfers and corrections, not payments.
NON_PAYMENT_TYPES = (1, 2, 9, 20, 21, 22)
TEMPORARY_CREDIT_CATEGORY = 1000
TEMPORARY_CREDIT_TYPE = 20


def distinct_ledger(pays: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per ledger id, projected to ``columns`` (id is always kept)."""
    cols = ["id", *[c for c in columns if c != "id"]]
    return pays.select(*cols).distinct()


def ledger_sums(pays: DataFrame) -> DataFrame:
    """(mid, ledger) = sum of cash per subscriber, each ledger id once."""
    return distinct_ledger(pays, ["mid", "cash"]).groupBy("mid").agg(F.sum("cash").cast(MONEY).alias("ledger"))


def ledger_balance(users: DataFrame, pays: DataFrame) -> DataFrame:
    """(id, balance): the subscriber's ledger sum, 0 when it has no rows."""
    sums = ledger_sums(pays)
    joined = users.select("id").join(sums, users["id"] == sums["mid"], "left")
    return joined.select("id", F.coalesce("ledger", F.lit(0).cast(MONEY)).cast(MONEY).alias("balance"))


def credit_rows(pays: DataFrame, require_type: bool = True) -> DataFrame:
    rows = pays.filter(F.col("category") == TEMPORARY_CREDIT_CATEGORY)
    if require_type:
        rows = rows.filter(F.col("type") == TEMPORARY_CREDIT_TYPE)
    return rows


def temporary_credit(users: DataFrame, pays: DataFrame, require_type: bool = True) -> DataFrame:
    """(id, credit, credit_date, balance, sum): temporary credit, its latest date and the net balance."""
    credits = (
        distinct_ledger(credit_rows(pays, require_type), ["mid", "cash", "time"])
        .groupBy("mid")
        .agg(F.sum("cash").cast(MONEY).alias("_credit"), F.max("time").alias("_last"))
    )
    joined = users.select("id", "balance").join(credits, users["id"] == credits["mid"], "left")
    credit = F.coalesce("_credit", F.lit(0).cast(MONEY)).cast(MONEY)
    return joined.select(
        "id",
        credit.alias("credit"),
        F.timestamp_seconds("_last").alias("credit_date"),
        F.col("balance").cast(MONEY).alias("balance"),
        (F.col("balance") - credit).cast(MONEY).alias("sum"),
    )


def balance_reconciliation(users: DataFrame, pays: DataFrame) -> DataFrame:
    """Subscribers whose stored balance is NULL or differs from their ledger sum."""
    sums = ledger_sums(pays)
    joined = users.select("id", "balance").join(sums, users["id"] == sums["mid"], "left")
    ledger = F.coalesce("ledger", F.lit(0).cast(MONEY)).cast(MONEY)
    out = joined.select("id", F.col("balance").cast(MONEY).alias("balance"), ledger.alias("ledger"), (F.col("balance") - ledger).cast(MONEY).alias("diff"))
    return out.filter(F.col("balance").isNull() | (F.col("diff") != 0))


def payment_rows(pays: DataFrame) -> DataFrame:
    """Ledger rows that are real money movements: non-zero and not internal types."""
    return pays.filter((F.col("cash") != 0) & ~F.col("type").isin(list(NON_PAYMENT_TYPES)))


def approx_monthly_payers(pays: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """(month, payers): HyperLogLog estimate of distinct paying subscribers per UTC month.

    Repeated ledger rows carry the same subscriber, so they need no removal
    for a distinct count.
    """
    payments = pays.filter((F.col("type") == 10) & (F.col("cash") > 0))
    month = F.substring(epoch_to_iso_date("time"), 1, 7)
    return payments.groupBy(month.alias("month")).agg(F.approx_count_distinct("mid", rsd=relative_error).cast("double").alias("payers"))


def orphan_ledger_rows(users: DataFrame, pays: DataFrame) -> DataFrame:
    """Ledger rows (each id once) whose subscriber does not exist: money a migration cannot place."""
    rows = distinct_ledger(pays, ["mid", "cash", "type", "time"])
    return rows.join(users.select(F.col("id").alias("_uid")), rows["mid"] == F.col("_uid"), "left_anti")


def ledger_monthly_totals(pays: DataFrame) -> DataFrame:
    """(month, type, rows, cash): ledger rows and cash per UTC month and type, each id once."""
    rows = distinct_ledger(pays, ["cash", "type", "time"])
    month = F.substring(epoch_to_iso_date("time"), 1, 7)
    return rows.groupBy(month.alias("month"), "type").agg(F.count(F.lit(1)).alias("rows"), F.sum("cash").cast(MONEY).alias("cash"))
