"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicpulse.session import new_work_dir


def _written(links: DataFrame, folder: str, step: int) -> DataFrame:
    path = f"{folder}/{step}"
    links.write.parquet(path)
    return links.sparkSession.read.parquet(path)


def _large_star(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a and b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns a and b) the smallest node that it can reach, as (node, component).

    Alternates two star operations until every node links to its smallest one.
    Neighbours are only compared through minima, so a node may have any number
    of links. Each round is written to the shared folder, which cuts lineage.
    Nodes linked only to themselves are left out.
    """
    folder = new_work_dir(links.sparkSession, "components")
    links = _written(links.where("a != b").select("a", "b"), folder, 0)
    before, step = None, 0
    while True:
        step += 1
        links = _written(_small_star(_large_star(links)), folder, step)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = tuple(state)
