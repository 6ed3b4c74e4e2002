"""Connected components of an undirected link table, computed with joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmix.sources.tables import TableStore

#: Rows up to which a table of ids is sent to every task; a larger one is joined by shuffling.
BROADCAST_ROWS = 1_000_000


def sent_if_small(table: DataFrame) -> DataFrame:
    """The written table, sent to every task when a count shows that it is small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _to_least(links: DataFrame) -> DataFrame:
    """Each link (u, v) with m, the smallest of u and all nodes that u is linked to."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def components(edges: DataFrame, store: TableStore) -> DataFrame:
    """The smallest node reachable from every linked node.

    edges has columns a and b; repeated links, loops and either direction are fine. Each
    round links every node's larger neighbours, then its smaller ones, to the smallest
    node it sees, until nothing changes; the number of rounds grows with the logarithm of
    the longest chain. Every round is written to store, so a lost executor costs one
    round. Returns node and component; nodes without links are not listed.
    """
    now = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    before = None
    for step in range(1000):
        now = store.replace(f"links-{step}", now)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        large = _to_least(now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v"))))
        large = large.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_least(large)
        now = (
            small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v")))
            .distinct()
        )
    else:
        raise RuntimeError("components still change after 1000 rounds")
    now = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return now.unionByName(now.select(F.col("component").alias("node"), "component").distinct())
