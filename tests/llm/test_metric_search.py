import numpy as np
import pytest

from orderwright.llm import metric_search
from orderwright.llm.metric_search import MetricIndex, integer_vectors


def brute_force(rows, queries, k):
    out = []
    for q, x in queries.items():
        best = sorted((-int(np.dot(x, y)), i) for i, y in rows if i != q)[:k]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("n", [3, 40, 700])
def test_equals_brute_force(spark, monkeypatch, n):
    monkeypatch.setattr(metric_search, "BLOCK_VECTORS", 64)
    random = np.random.default_rng(n)
    centre = random.normal(size=(9, 6)) * 3
    floats = [centre[i % 9] * random.choice([1, 1, 0.1]) + random.normal(size=6) * 0.1 for i in range(n)]
    floats[n // 2:] = [floats[0]] * (n // 3) + floats[n // 2 + n // 3:]  # a third are equal
    odd = [(n + 1, None), (n + 2, [1.0, None]), (n + 3, [float("nan")] * 6), (n + 4, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, [float(c) for c in v], 1) for i, v in enumerate(floats)]
                                  + [(*r, 1) for r in odd], "vec_id long, embedding array<float>, rank int")
    vectors = integer_vectors(table)
    rows = [(i, np.floor(64 * v.astype(np.float32).astype(float)).astype(int)) for i, v in enumerate(floats)]
    assert {r.vec_id: r.vector for r in vectors.collect()} == {i: v.tolist() for i, v in rows}
    queries = vectors.where("vec_id % 7 = 0").withColumnRenamed("vec_id", "query_id")
    found = sorted(tuple(r) for r in MetricIndex(vectors).nearest(queries, 5)
                   .select("query_id", "rank", "vec_id", "score").collect())
    assert found == brute_force(rows, {i: v for i, v in rows if i % 7 == 0}, 5)


def test_empty_table(spark):
    vectors = integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert MetricIndex(vectors).nearest(vectors.withColumnRenamed("vec_id", "query_id"), 5).count() == 0
