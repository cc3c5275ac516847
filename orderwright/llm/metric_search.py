"""Exact nearest vectors by inner product from a distributed M-tree.

One extra coordinate turns the largest inner product into the smallest Euclidean distance, so the
triangle inequality holds. Vectors are dealt to regions around pivots; each region is stored as blocks
of pages. Every level keeps a pivot, a covering radius and distances to the pivot above, and a search
visits nodes from the nearest on until the next one cannot hold a better neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwright.llm.tables import read_table
from orderwright.session import save_step

SAMPLE = 4096  # rows that region pivots are drawn from; all rows are indexed
MOST_REGIONS = 64
BLOCK_VECTORS = 8192  # vectors of a region, and queries, that one task handles together
PAGE_VECTORS = 128
SLACK = 1e-6  # distances are rounded; bounds give way by this much


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows, short ones padded with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(a: np.ndarray, b: np.ndarray, lift_a: np.ndarray, lift_b: np.ndarray) -> np.ndarray:
    """Distances with each vector's extra coordinate (``lift``)."""
    square = ((a**2).sum(1) + lift_a**2)[:, None] + (b**2).sum(1) + lift_b**2
    return np.sqrt(np.maximum(square - 2 * (a @ b.T + np.outer(lift_a, lift_b)), 0))


def _lift(top: float, rows: np.ndarray) -> np.ndarray:
    """The extra coordinate that brings every indexed vector to the same length."""
    return np.sqrt(np.maximum(top - (rows**2).sum(1), 0))


class MetricIndex:
    """An M-tree over a table of ids and integer vectors (columns vec_id and vector)."""

    def __init__(self, vectors: DataFrame) -> None:
        self.spark = vectors.sparkSession
        vectors = save_step(vectors.select("vec_id", "vector"), "vectors")
        square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
        n, width, top = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(square)).first()
        self.width, self.top = width or 0, top or 0.0
        regions = min(MOST_REGIONS, 1 + n // BLOCK_VECTORS)
        sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
        self.pivots = _spread_out(_matrix(sample.column(0), self.width), regions)
        self.lift = partial(_lift, self.top)
        self.pages = self._build(vectors)

    def _build(self, vectors: DataFrame) -> DataFrame:
        lift, pivots, width = self.lift, self.pivots, self.width

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = _matrix(batch.column(1), width)
                away = _distances(rows, pivots, lift(rows), lift(pivots))
                near = away.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(near.astype(np.int32)), pa.array(away[np.arange(len(near)), near])],
                    ["vec_id", "vector", "region", "away"])

        def paged(table: pa.Table) -> pa.Table:
            rows, away = _matrix(table["vector"], width), table["away"].to_numpy()
            ids = table["vec_id"].to_numpy()
            heads = _spread_out(rows, -(-len(rows) // PAGE_VECTORS), random=True)
            to_head = _distances(rows, heads, lift(rows), lift(heads))
            page, out = to_head.argmin(1), []
            above = _distances(heads, pivots[[table["region"][0].as_py()]], lift(heads),
                               lift(pivots[[table["region"][0].as_py()]]))[:, 0]
            for p in np.unique(page):
                own = np.flatnonzero(page == p)
                own = own[np.argsort(to_head[own, p])]
                out.append({"region": table["region"][0].as_py(), "block": table["block"][0].as_py(),
                            "reach": away.max(), "head": heads[p], "above": above[p],
                            "radius": to_head[own, p].max(), "ids": ids[own], "away": to_head[own, p],
                            "vectors": rows[own].ravel()})
            return pa.Table.from_pylist(out, schema=page_schema)

        page_schema = pa.schema([
            ("region", pa.int32()), ("block", pa.int64()), ("reach", pa.float64()),
            ("head", pa.list_(pa.float64())), ("above", pa.float64()), ("radius", pa.float64()),
            ("ids", pa.list_(pa.int64())), ("away", pa.list_(pa.float64())), ("vectors", pa.list_(pa.float64()))])
        dealt = save_step(vectors.mapInArrow(deal, "vec_id long, vector array<long>, region int, away double"),
                          "dealt-vectors")
        blocks = dealt.groupBy("region").agg((1 + F.floor(F.count(F.lit(1)) / BLOCK_VECTORS)).alias("blocks"))
        # A region of very many equal vectors fills several blocks.
        dealt = dealt.join(F.broadcast(blocks), "region").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
        return save_step(dealt.groupBy("region", "block").applyInArrow(
            paged, "region int, block long, reach double, head array<double>, above double, radius double,"
                   " ids array<long>, away array<double>, vectors array<double>"), "pages")

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """The k largest inner products of each query with any vector but its own.

        ``queries`` has query_id and vector. Returns query_id, rank, vec_id and score; equal scores rank
        by vec_id. Queries first search the region they lie in. What they find there bounds which
        regions they still have to visit.
        """
        lift, pivots, width, top = self.lift, self.pivots, self.width, self.top
        blocks = self.pages.groupBy("region", "block").agg(F.max("reach").alias("reach"))
        blocks = save_step(blocks, "blocks")
        reach = np.full(len(pivots), -np.inf)
        for row in blocks.groupBy("region").agg(F.max("reach").alias("reach")).collect():  # few regions
            reach[row.region] = row.reach
        queries = queries.select("query_id", "vector").withColumn("bound", F.lit(None).cast("double"))
        groups = 1 + queries.count() // BLOCK_VECTORS

        def route(home: bool):
            def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    rows = _matrix(batch.column(1), width)
                    away = _distances(rows, pivots, np.zeros(len(rows)), lift(pivots))
                    nearest = np.where(np.isfinite(reach), away, np.inf).argmin(1)
                    at_home = np.arange(len(pivots)) == nearest[:, None]
                    bound = batch.column(2).fill_null(np.inf).to_numpy(zero_copy_only=False)
                    go = at_home if home else ~at_home & (away - reach <= bound[:, None] + SLACK)
                    row, region = np.nonzero(go & np.isfinite(reach))
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(pa.array(row)) for c in batch.columns), pa.array(region.astype(np.int32))],
                        ["query_id", "vector", "bound", "region"])
            return routed

        def search(key, asked: pa.Table, pages: pa.Table) -> pa.Table:
            if not len(asked) or not len(pages):
                return result.empty_table()
            return _search_block(asked, pages, pivots[key[0].as_py()], k, width, top, lift, result)

        result = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

        def visit(asked: DataFrame, home: bool) -> DataFrame:
            asked = (asked.mapInArrow(route(home), "query_id long, vector array<long>, bound double, region int")
                     .join(blocks.select("region", "block"), "region")
                     .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(groups))))
            parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
            keys = ["region", "block", "part"]
            found = asked.groupBy(*keys).cogroup(self.pages.withColumn("part", parts).groupBy(*keys)).applyInArrow(
                search, "query_id long, vec_id long, score long")
            return save_step(found, "neighbours")

        at_home = visit(queries, True)
        best = _top(at_home, k)
        # The k-th score so far, as a distance; none while a query has fewer neighbours.
        kth = best.where(F.col("rank") == k).select("query_id", "score")
        square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
        bounded = (queries.join(kth, "query_id", "left")
                   .withColumn("bound", F.sqrt(F.greatest(square + top - 2 * F.col("score"), F.lit(0.0))))
                   .select("query_id", "vector", "bound"))
        return _top(at_home.unionByName(visit(bounded, False)), k)


def _spread_out(rows: np.ndarray, n: int, random: bool = False) -> np.ndarray:
    """n of the rows as pivots: random ones, or each the farthest from those before."""
    if not len(rows):
        return np.zeros((1, rows.shape[1]))
    if random:
        return rows[np.random.default_rng(0).choice(len(rows), min(n, len(rows)), replace=False)]
    chosen = [0]
    away = ((rows - rows[0])**2).sum(1)
    while len(chosen) < n and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((rows - rows[chosen[-1]])**2).sum(1))
    return rows[chosen]


def _search_block(asked, pages, pivot, k, width, top, lift, result) -> pa.Table:
    """Best-first search of one block for many queries at once."""
    query, own = _matrix(asked["vector"], width), asked["query_id"].to_numpy()
    flat = np.zeros(len(query))
    length = (query**2).sum(1) + top
    bound = asked["bound"].combine_chunks().fill_null(np.inf).to_numpy(zero_copy_only=False).copy()
    heads = _matrix(pages["head"], width)
    above, radius = pages["above"].to_numpy(), pages["radius"].to_numpy()
    # The stored distance to the pivot above rules pages out before their own distance is computed.
    parent = _distances(query, pivot[None], flat, lift(pivot[None]))
    least = np.abs(parent - above) - radius
    open_ = np.flatnonzero((least <= bound[:, None] + SLACK).any(1))
    to_head = np.full(least.shape, np.inf)
    to_head[open_] = _distances(query[open_], heads, flat[open_], lift(heads))
    least = np.maximum(to_head - radius, least)
    order = np.argsort(least, axis=1)
    ids = np.full((len(query), k), np.iinfo(np.int64).max)
    scores = np.full((len(query), k), -np.inf)
    content = [(np.array(i), np.array(a), np.array(v).reshape(len(i), width)) for i, a, v in zip(
        *(pages[c].to_pylist() for c in ("ids", "away", "vectors")))]
    for step in range(len(heads)):
        page = order[:, step]
        active = np.flatnonzero(least[np.arange(len(query)), page] <= bound + SLACK)
        if not len(active):
            break
        for p in np.unique(page[active]):
            rows = active[page[active] == p]
            member, away, vectors = content[p]
            # Members too near or too far from the head to be in reach of any of these queries.
            low = np.searchsorted(away, (to_head[rows, p] - bound[rows]).min() - SLACK)
            high = np.searchsorted(away, (to_head[rows, p] + bound[rows]).max() + SLACK, "right")
            score = query[rows] @ vectors[low:high].T
            score[own[rows][:, None] == member[low:high]] = -np.inf
            better = (score >= scores[rows, -1:]).any(1)
            rows, score = rows[better], score[better]
            both = np.hstack([scores[rows], score])
            names = np.hstack([ids[rows], np.broadcast_to(member[low:high], score.shape)])
            best = np.lexsort((names, -both), axis=1)[:, :k]
            scores[rows], ids[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
            reach = np.sqrt(np.maximum(length[rows] - 2 * scores[rows, -1], 0))
            bound[rows] = np.minimum(bound[rows], reach)
    found = np.isfinite(scores)
    return pa.table([np.repeat(own, found.sum(1)), ids[found], scores[found].astype(np.int64)], schema=result)


def _top(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query, numbered from 1."""
    order = F.array_sort(F.collect_list(F.struct(F.negative("score").alias("low"), "vec_id")))
    return (found.groupBy("query_id").agg(F.slice(order, 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", F.negative("hit.low").alias("score")))


def integer_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """vec_id and vector, with each component x as floor(scale * x).

    Null vectors and those with a null, infinite or undefined component are left out, as are null ids.
    Vectors of fewer components than the longest count as padded with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best neighbours of every twentieth embedding among all others."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"))
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return MetricIndex(vectors).nearest(queries, 20)
