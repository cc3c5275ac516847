"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from orderwright.session import save_step


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach.

    The first two columns of ``edges`` are the ends of each edge, of one orderable type; rows
    with a null end are ignored. Each round points every node at a smaller node two ways: an
    edge's larger end moves on to what its smaller end already points at, then all smaller
    neighbours of a node are tied to the least of them. Whole trees merge at once, so rounds
    grow with the logarithm of a chain's length (11 for a chain of 1,000 in the worst order
    tried), and there is no limit on them. A node with very many edges is aggregated partially
    before the shuffle, and adaptive execution splits its side of the joins.

    Returns ``node, component`` for each node that has an edge to another node.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = (edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    links, seen = _saved(links)
    while True:
        least = links.groupBy("node").agg(F.min("low").alias("least"))
        hop = least.select(F.col("node").alias("low"), F.col("least").alias("next"))
        moved = (links.join(hop, "low", "left")
                 .select("node", F.coalesce("next", "low").alias("low")).distinct())
        least = moved.groupBy("node").agg(F.min("low").alias("least"))
        tied = moved.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("low")),
            F.struct(F.col("low").alias("node"), F.col("least").alias("low")))).alias("link"))
        links, now = _saved(tied.select("link.*").where("node != low").distinct())
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(roots)


def _saved(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The saved edges with a fingerprint of their set, taken while they are written."""
    seen = Observation()
    counted = links.observe(seen, F.count(F.lit(1)).alias("n"),
                            F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")).alias("sum"))
    saved = save_step(counted, "components")
    return saved, (seen.get["n"], seen.get["sum"])
