"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.textblocks import write_table


def _star(edges: DataFrame) -> DataFrame:
    """Each edge's ``node`` side with the least node that its neighbours know.

    The minima are dealt out anew, so that the join has shuffles of its own
    and the edges of a popular node can be split.
    """
    least = edges.groupBy("node").agg(F.min("other").alias("least")).repartition("node", "least")
    return edges.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("other", "node"))
    return (_star(both).where("other > node")
            .select(F.col("other").alias("node"), F.least("least", "node").alias("other"))
            .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    return (_star(edges)
            .select(F.explode(F.array(F.struct("node", F.col("least").alias("other")),
                                      F.struct(F.col("other").alias("node"),
                                               F.col("least").alias("other")))).alias("e"))
            .select("e.*").where("node > other").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every linked node: ``node``, ``component`` (its smallest node).

    ``edges`` has two BIGINT columns; direction, repeats, loops and nulls
    do not matter.  A node in no edge to another node is not returned.  Each
    round shuffles the edges, of which there is at most one per node soon,
    and writes them to the shared folder; popular nodes are pre-aggregated,
    and their joins can be split.
    """
    a, b = edges.columns
    edges = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
             .distinct())
    edges, before = write_table(edges, "edges"), None
    while True:
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == before:
            return edges.select("node", F.col("other").alias("component"))
        edges, before = write_table(_small_star(_large_star(edges)), "edges"), found
