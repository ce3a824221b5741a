"""Connected components of an edge list, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.tables import saved


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest id among the node and its neighbours.

    A large star relinks the neighbours above the node, a small star those below it.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    toward = both if large else both.where("b < a")
    least = toward.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = toward.join(least, "a")
    if large:
        out = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return out.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id (``component``) of every node (``node``) that has an edge.

    ``edges`` has two long columns ``a`` and ``b``. Large and small stars alternate until
    the edges no longer change; the number of rounds grows with the logarithm of the
    longest path. Only a row count and a hash sum leave the executors.
    """
    edges = saved(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a != b")
        .distinct(),
        "links",
    )
    seen = None
    while True:
        mark = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if mark == seen or not mark[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = mark
        edges = saved(_stars(_stars(edges, large=True), large=False), "links")
