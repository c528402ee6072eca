"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.settings import new_work_dir

MAX_STEPS = 60
HUB_SHARE = 1_000  # a node with more than one in this many links is a hub


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    It cuts the lineage, and survives lost executors.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _with_least(links: DataFrame, total: int) -> DataFrame:
    """Every link (a, b) with the smallest b of its a.

    The few hubs, which may hold most links, are broadcast, so no task gathers their links.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("n"))
    hubs = F.broadcast(least.where(F.col("n") * HUB_SHARE > total))
    others = links.join(hubs, "a", "left_anti").join(least, "a")
    return links.join(hubs, "a").unionByName(others).drop("n")


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as (node, component).

    ``links`` has columns a and b, in any order and with repeats; nodes without
    a link to another node do not appear.  Alternates two steps until the links
    are stars around their smallest node: every node points its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Each
    step is an aggregate and a join, and no group is ever gathered.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    for _ in range(MAX_STEPS):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        total = before[0] if before else links.count()
        # Stored, as the second step reads it several times and would each time plan and run the first one anew.
        large = stored(_with_least(both, total).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")), "links")
        small = _with_least(large, total).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
    raise RuntimeError(f"components did not settle in {MAX_STEPS} steps")
