"""Tariff history and tariff mapping jobs.

Assignments are effective-dated rows; "current" and "next" are as-of picks
done as one aggregation per account (pre-aggregated per task), so accounts
with long histories do not concentrate in one task. ``as_of`` is always an
argument so that runs are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.text import truthy

TARIFF_CHANGE_CATEGORY = 431


def as_utc(as_of: dt.datetime | str) -> dt.datetime:
    """``as_of`` as an aware UTC datetime; naive values and text are read as UTC."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def as_of_literal(as_of: dt.datetime | str):
    """A timestamp literal for the instant ``as_of``, whatever the session time zone."""
    return F.lit(as_utc(as_of))


def next_month_start(as_of: dt.datetime | str) -> str:
    """'yyyy-mm-01' of the UTC month after ``as_of``."""
    t = as_utc(as_of)
    year, month = (t.year + 1, 1) if t.month == 12 else (t.year, t.month + 1)
    return f"{year:04d}-{month:02d}-01"


def current_tariff(users: DataFrame, history: DataFrame, tariffs: DataFrame, as_of) -> DataFrame:
    """(id, tp_id, tp_name, since): the latest assignment strictly before ``as_of`` whose tariff exists.

    Ties on the instant go to the lowest history id.
    """
    t = tariffs.select(F.col("id").alias("tarif_id"), F.col("name").alias("tp_name"))
    cand = history.filter(F.col("datetime") < as_of_literal(as_of)).join(t, "tarif_id", "inner")
    pick = cand.groupBy("account_id").agg(
        F.max(F.struct(F.col("datetime").alias("since"), (-F.col("id")).alias("_neg_id"), F.col("tarif_id").alias("tp_id"), "tp_name")).alias("_p")
    )
    out = users.select("id").join(pick, users["id"] == pick["account_id"], "inner")
    return out.select("id", F.col("_p.tp_id").alias("tp_id"), F.col("_p.tp_name").alias("tp_name"), F.col("_p.since").alias("since"))


def next_tariff(users: DataFrame, history: DataFrame, tariffs: DataFrame, as_of) -> DataFrame:
    """(id, change_tp_id, change_tp_name, change_tp_date): the earliest assignment strictly after ``as_of``."""
    cand = history.filter(F.col("datetime") > as_of_literal(as_of))
    pick = cand.groupBy("account_id").agg(F.min(F.struct("datetime", "id", "tarif_id")).alias("_p"))
    t = tariffs.select(F.col("id").alias("_tid"), F.col("name").alias("change_tp_name"))
    out = users.select("id").join(pick, users["id"] == pick["account_id"], "inner")
    out = out.join(t, out["_p.tarif_id"] == t["_tid"], "left")
    return out.select(
        "id",
        F.col("_p.tarif_id").alias("change_tp_id"),
        "change_tp_name",
        F.col("_p.datetime").alias("change_tp_date"),
    )


def scheduled_tariff_change(users: DataFrame, pays: DataFrame, tariffs: DataFrame, as_of) -> DataFrame:
    """(id, date, tp_name, source): a scheduled internet tariff change.

    ``next_paket > 0`` schedules that plan for the first day of the next month.
    Otherwise the lowest-id ledger note of category 431 whose reason holds ':'
    gives the date (text before the first ':') and plan id (after the last ':').
    """
    names = tariffs.select(F.col("id").alias("_plan"), F.col("name").alias("tp_name"))
    planned = users.filter(F.col("next_paket") > 0).select("id", F.col("next_paket").alias("_plan_id"))
    planned = planned.join(names, planned["_plan_id"] == names["_plan"], "left").select(
        "id", F.lit(next_month_start(as_of)).alias("date"), "tp_name", F.lit("next_paket").alias("source")
    )

    notes = pays.filter((F.col("category") == TARIFF_CHANGE_CATEGORY) & (F.instr("reason", ":") > 0))
    first_note = notes.groupBy("mid").agg(F.min(F.struct("id", "reason")).alias("_n"))
    others = users.filter(~(F.col("next_paket") > 0) | F.col("next_paket").isNull()).select("id")
    noted = others.join(first_note, others["id"] == first_note["mid"], "inner")
    noted = noted.select(
        "id",
        F.substring_index("_n.reason", ":", 1).alias("date"),
        F.substring_index("_n.reason", ":", -1).try_cast("long").alias("_plan_id"),
    )
    noted = noted.join(names, noted["_plan_id"] == names["_plan"], "left").select("id", "date", "tp_name", F.lit("ledger").alias("source"))
    return planned.unionByName(noted)


def remap_tariffs(users: DataFrame, tariff_map: DataFrame, tariff_col: str = "paket") -> DataFrame:
    """(id, tp_id, new_tp_id, remapped): the target tariff id where the map gives a truthy value."""
    m = tariff_map.filter(truthy("new")).select(F.col("old").alias("_old"), F.col("new").alias("_new"))
    u = users.select("id", F.col(tariff_col).cast("string").alias("tp_id"))
    out = u.join(m, u["tp_id"] == m["_old"], "left")
    return out.select("id", "tp_id", F.coalesce("_new", "tp_id").alias("new_tp_id"), F.col("_new").isNotNull().alias("remapped"))


def tariff_map_coverage(users: DataFrame, tariffs: DataFrame, tariff_map: DataFrame) -> DataFrame:
    """(tp_id, tp_name, subscribers, new_tp_id, mapped) for each internet tariff in use."""
    used = users.groupBy(F.col("paket").alias("tp_id")).agg(F.count(F.lit(1)).alias("subscribers"))
    names = tariffs.select(F.col("id").alias("_tid"), F.col("name").alias("tp_name"))
    m = tariff_map.filter(truthy("new")).select(F.col("old").alias("_old"), F.col("new").alias("new_tp_id"))
    out = used.join(names, used["tp_id"].eqNullSafe(names["_tid"]), "left")
    out = out.join(m, out["tp_id"].cast("string") == m["_old"], "left")
    return out.select("tp_id", "tp_name", "subscribers", "new_tp_id", F.col("new_tp_id").isNotNull().alias("mapped"))


def current_tariff_summary(users: DataFrame, history: DataFrame, tariffs: DataFrame, as_of) -> DataFrame:
    """(tp_id, tp_name, subscribers) per current tariff, plus one NULL row for subscribers without one."""
    cur = current_tariff(users, history, tariffs, as_of)
    per = users.select("id").join(cur, "id", "left").select("tp_id", "tp_name", F.lit(1).alias("_c"))
    # The NULL row must exist even when every subscriber has a tariff.
    zero = users.sparkSession.range(1).select(
        F.lit(None).cast("long").alias("tp_id"), F.lit(None).cast("string").alias("tp_name"), F.lit(0).alias("_c")
    )
    counts = per.unionByName(zero).groupBy("tp_id").agg(F.max("tp_name").alias("tp_name"), F.sum("_c").cast("long").alias("subscribers"))
    return counts


def tariff_history_conflicts(history: DataFrame) -> DataFrame:
    """(account_id, datetime, n, tariffs): instants at which one account got several different tariffs.

    Such ties make "the tariff at a time" depend on a tie-break rule.
    """
    per = history.groupBy("account_id", "datetime").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("tarif_id")).alias("tariffs")
    )
    return per.filter(F.size("tariffs") > 1)


def active_subscription(users: DataFrame, plans: DataFrame, subscriptions: DataFrame, as_of, plan_col: str = "paket3") -> DataFrame:
    """(id, tp_name): the IPTV plan name, or else the name of a subscription that has not expired at ``as_of``.

    ``subscriptions`` has (mid, name, date_k) with date_k in epoch seconds; of
    several live ones the latest-expiring wins.
    """
    names = plans.select(F.col("id").alias("_plan"), F.col("name").alias("_plan_name"))
    live = subscriptions.filter(F.timestamp_seconds("date_k") > as_of_literal(as_of))
    live = live.groupBy("mid").agg(F.max_by("name", F.struct("date_k", "name")).alias("_sub_name"))
    u = users.select("id", plan_col).join(names, F.col(plan_col) == F.col("_plan"), "left")
    u = u.join(live, u["id"] == live["mid"], "left")
    return u.select("id", F.coalesce(F.nullif("_plan_name", F.lit("")), F.col("_sub_name")).alias("tp_name"))
