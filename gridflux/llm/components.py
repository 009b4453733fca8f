"""Connected components of a graph that lives in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflux.llm.store import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Name the smallest reachable id of every linked id: rows of (id, root), roots left out.

    `links` has columns (a, b) in any order, repeats and self-links allowed. Each
    pass first points a node's larger neighbours at its smallest neighbour, then
    its smaller ones, which leaves one star per component after about as many
    passes as the logarithm of the longest chain. Minima are combined before the
    shuffle, so a node with very many links is no single task's work.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")).distinct()
    edges, before, turn = scratch.save(edges, f"{name}-0"), None, 0
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root"))).first()
        if now == before or not now[0]:
            return edges
        before, turn = now, turn + 1
        edges = scratch.save(_small_star(_large_star(edges)), f"{name}-{turn}")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "id")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("id"), F.col("least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("id").agg(F.min("root").alias("least"))
    moved = edges.join(least, "id").where("root <> least").select(F.col("root").alias("id"), F.col("least").alias("root"))
    return moved.union(least.select("id", F.col("least").alias("root"))).distinct()
