import random
from glob import glob
from itertools import product
from zlib import crc32

import pytest

from orderwright.llm.resharding import (balanced_shards, min_cost_transfers, reshard,
                                        rewrite_affected_files)
from orderwright.session import shared_root


def test_transfers_cost_least():
    pick = random.Random(4)
    for _ in range(60):
        sizes = [pick.randrange(4) for _ in range(3)]
        capacities = [0, 0, 0]
        for _ in range(sum(sizes)):
            capacities[pick.randrange(3)] += 1
        cost = [[pick.randrange(5) for _ in range(3)] for _ in range(3)]
        flow = min_cost_transfers(sizes, capacities, cost)
        assert [sum(r) for r in flow] == sizes and [sum(c) for c in zip(*flow)] == capacities
        units = [i for i, s in enumerate(sizes) for _ in range(s)]
        best = min(sum(cost[i][j] for i, j in zip(units, to)) for to in product(range(3), repeat=len(units))
                   if [to.count(j) for j in range(3)] == capacities)
        assert sum(cost[i][j] * flow[i][j] for i in range(3) for j in range(3)) == best
    assert sum(min_cost_transfers([10, 2, 0], [4, 4, 4])[0][1:]) == 6  # nothing else moves
    with pytest.raises(ValueError):
        min_cost_transfers([1], [2])


def test_shards_of_documents(spark, odd):
    rows = balanced_shards(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(16)]
    assert max(sizes) - min(sizes) <= 0.02 * max(sizes)
    for s in range(16):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_documents_are_moved_between_files(spark, tmp_path):
    docs = spark.range(400).selectExpr("nullif(id div 2, 7) as doc_id", "repeat('é', cast(id % 50 as int)) as text",
                                       "concat('source', id % 3) as source")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    before = set(glob(f"{shared_root(spark)}/orderwright/resharded-documents-*"))
    rows = balanced_shards(spark, str(tmp_path)).collect()
    folder, = set(glob(f"{shared_root(spark)}/orderwright/resharded-documents-*")) - before
    held = spark.read.parquet(f"{folder}/resharded").collect()
    assert len(rows) == len(held) == 400
    assert (sorted((r.shard, r.doc_id or -1, r.size, r.text_crc32) for r in rows)
            == sorted((r.shard, r.doc_id or -1, len(r.text.encode()) + 1, crc32(r.text.encode())) for r in held))
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert balanced_shards(spark, str(tmp_path / "none")).count() == 0


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None, 5, 1, 0), (3, 5, 1, 0), (3, 5, 1, 0), (4, 5, 1, 0)],
                                 "doc_id long, size long, old_shard int, bytes int")
    assert sorted((r.shard, r.slot) for r in reshard(rows, 2).collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert reshard(rows.limit(0), 2).count() == 0


def test_only_affected_files_are_rewritten(spark, tmp_path):
    docs = spark.range(100).selectExpr("id as doc_id", "repeat('x', 9) as text", "cast(id >= 60 as int) as shard")
    stored, target = str(tmp_path / "old"), str(tmp_path / "new")
    docs.repartition(4, "doc_id").write.partitionBy("shard").parquet(stored)
    moves = reshard(docs.selectExpr("doc_id", "10L as size", "shard as old_shard"), 2)
    kept = [r.path for r in rewrite_affected_files(spark, stored, moves, target).collect()]
    assert 0 < len(kept) < len(list((tmp_path / "old").glob("shard=*/*.parquet")))
    after = spark.read.option("basePath", stored).parquet(*kept).unionByName(spark.read.parquet(target))
    assert {(r.doc_id, r.shard) for r in after.collect()} == {(r.doc_id, r.shard) for r in moves.collect()}
    assert after.count() == 100
