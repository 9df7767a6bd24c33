"""Connected components of a graph held in a DataFrame of links.

Alternates two steps until nothing changes: every node ties its larger
neighbours to its smallest neighbour, then its smaller neighbours.  Links turn
into stars around the smallest node of each component in a number of rounds
that grows with the logarithm of the component's diameter.  Links never
leave the executors, and each round ends with a checkpoint in
``spark.checkpoint.dir``, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutlake.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Writes the rows to the shared checkpoint folder and reads them from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def common_keys(rows: DataFrame, *columns: str) -> tuple[tuple, list[int]]:
    """Values that fill more than a thousandth of a column of longs, so fewer than a
    thousand a column, and a pair that tells whether two tables hold the same rows."""
    sketches = [F.expr(f"approx_top_k({c}, 1000, 10000)") for c in columns]
    n, checksum, *tops = rows.agg(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), *sketches).first()
    return (n, checksum), sorted({t["item"] for top in tops for t in top or [] if t["count"] > max(1000, n // 1000)})


def with_least(rows: DataFrame, key: str, value: str, common: list[int]) -> DataFrame:
    """The rows with ``least``, the smallest ``value`` under their ``key``; neither
    column may hold nulls.  Rows of the ``common`` keys would crowd one task each:
    their least values are aggregated where the rows lie and broadcast.  A key
    missing from that list only takes the other way to the same result."""
    # In ascending order the smallest value so far is the smallest of all.
    ascending = Window.partitionBy(key).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rare = rows.where(~F.col(key).isin(common)) if common else rows
    found = rare.withColumn("least", F.min(value).over(ascending))
    if common:
        held = rows.where(F.col(key).isin(common))
        found = found.unionByName(held.join(F.broadcast(held.groupBy(key).agg(F.min(value).alias("least"))), key))
    return found


def _star(links: DataFrame, larger: bool, hubs: list[int]) -> DataFrame:
    """One step over links (a, b).  ``larger``: over both directions, moving a
    node's larger neighbours; else over links to smaller nodes only."""
    if larger:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    tied = with_least(near, "a", "b", hubs).withColumn("m", F.least("a", "least"))
    if larger:
        moved = tied.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        # The row of the smallest neighbour ties the node itself to it.
        moved = tied.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Per linked node its component: columns ``node`` and ``component``, the
    smallest node reachable.  ``links`` has two columns of type long; links with
    a null end or of a node with itself are ignored, repeats don't matter."""
    a, b = links.columns
    links = checkpointed(links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct())
    # A node has no more smaller neighbours after the first step than before, so the hubs found hold for both.
    state, hubs = common_keys(links, "a", "b")
    while True:
        before = state
        # The second step reads its links several times, so they are written first.
        links = checkpointed(_star(checkpointed(_star(links, True, hubs)), False, hubs))
        state, hubs = common_keys(links, "a", "b")
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
