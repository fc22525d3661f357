"""Subscribers that block each other's load, grouped into cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.functions.net import ZERO_MAC, is_canonical_mac
from billshift.operators.accounts import exportable, login_of
from billshift.operators.checks import latest_macs, subscriber_ips
from billshift.workdir import new_work_dir


def _stored(links: DataFrame) -> DataFrame:
    """Links written to the shared folder: each round starts from a short plan and survives a lost executor."""
    path = new_work_dir(links.sparkSession, "conflict-links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """(id, group_id) for every id of ``links`` (id, other): the smallest id it is connected with.

    In each round every id moves to the smallest neighbour of its neighbours,
    and links between ids that have the same one shrink to a single row, so a
    chain of n links takes about log n rounds.
    """
    links = _stored(links.filter("id <> other").selectExpr("greatest(id, other) AS id", "least(id, other) AS other").distinct())
    done = False
    while not done:
        least = links.groupBy("id").agg(F.min("other").alias("least"))
        # Each id hangs on its smallest neighbour; its other neighbours are linked with that one.
        moved = links.join(least, "id").selectExpr("other AS id", "least AS other").filter("id <> other")
        moved = moved.selectExpr("greatest(id, other) AS id", "least(id, other) AS other")
        hung = least.withColumnRenamed("least", "other")
        # Pointers are followed one step further, which halves the length of a chain.
        parent = hung.selectExpr("id AS other", "other AS above")
        hung = hung.join(parent, "other", "left").select("id", F.coalesce("above", "other").alias("other"))
        new = _stored(hung.union(moved).distinct())
        done = new.exceptAll(links).isEmpty() and links.exceptAll(new).isEmpty()
        links = new
    roots = links.select(F.col("other").alias("id")).distinct().join(links.select("id"), "id", "left_anti")
    return links.selectExpr("id", "other AS group_id").union(roots.selectExpr("id", "id AS group_id"))


def load_conflict_groups(users: DataFrame, eav: DataFrame) -> DataFrame:
    """(id, group_id, members) of every subscriber that shares a login, IP address or MAC with another one.

    A group holds all subscribers that are connected by such conflicts, directly
    or through others; ``group_id`` is its smallest id.
    """
    macs = latest_macs(eav).select(F.col("parent_id").alias("id"), F.lower("cid").alias("value"))
    macs = macs.filter((F.col("value") != ZERO_MAC) & is_canonical_mac("value")).join(users.select("id"), "id", "left_semi")
    kinds = {"login": exportable(users).select("id", login_of().alias("value")), "ip": subscriber_ips(users).withColumnRenamed("ip_text", "value"), "mac": macs}
    held = None
    for kind, rows in kinds.items():
        rows = rows.select("id", F.lit(kind).alias("kind"), "value")
        held = rows if held is None else held.union(rows)
    # All holders of a value are linked with the smallest one: as many links as holders, not one for each pair.
    smallest = held.groupBy("kind", "value").agg(F.min("id").alias("other"), F.max("id").alias("_most")).filter("other <> _most")
    groups = connected(held.join(smallest, ["kind", "value"]).select("id", "other"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    return groups.join(sizes, "group_id").select("id", "group_id", "members")
