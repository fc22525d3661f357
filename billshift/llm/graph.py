"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billshift.llm.storage import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Join every (node, near) row with the smallest of the node and all its near nodes."""
    least = pairs.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("least"))
    return pairs.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (node, near); component is its smallest node.

    Each round hangs the larger neighbours of a node on its smallest one and
    then the smaller neighbours too, until every component is a star. Links
    stay one row a node pair, and a node's rows are pre-aggregated, so a hub
    with very many links needs no task of its own.
    """
    links = stored(links.filter("node <> near").selectExpr("greatest(node, near) as node", "least(node, near) as near").distinct(), "links")
    mark = None
    while True:
        both = links.union(links.selectExpr("near as node", "node as near"))
        large = _to_smallest(both).filter("near > node").selectExpr("near as node", "least as near").distinct()
        small = _to_smallest(large)
        links = stored(small.selectExpr("near as node", "least as near").union(small.selectExpr("node", "least as near")).filter("node <> near").distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return links.selectExpr("node", "near as component").union(links.selectExpr("near as node", "near as component").distinct())
