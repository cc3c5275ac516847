import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from orderwright.llm import resampling
from orderwright.llm.resampling import drawn_documents, resample


def features(text, longest):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), runs


def brute_force(docs, target, percent, least, longest, buckets, seed):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s = Counter(bucket(r) for _, t in docs for r in features(t, longest)[1])
    t = Counter(bucket(r) for (x,) in target for r in features(x, longest)[1])
    out = []
    for doc_id, text in docs:
        words, runs = features(text, longest)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
                 for b in map(bucket, runs)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(runs), weight, None if doc_id is None else weight + noise, None, words])
    fit = sorted((r for r in out if r[5] >= least and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


@pytest.mark.parametrize("percent, longest, samples", [(10, 1, 100_000), (55, 2, 20), (100, 3, 7), (0, 1, 5)])
def test_equals_brute_force(spark, monkeypatch, percent, longest, samples):
    monkeypatch.setattr(resampling, "MOST_SAMPLES", samples)
    pick = random.Random(percent)
    vocabulary = ["tree", "Lake", "é1", "STONE", "x-y", "日本", "a_b", "42"]
    docs = [(None, "without an id " * 9), (0, None), (1, ""), (2, "..."), (3, "long text " * 30_000), (-4, "tree " * 30)]
    docs += [(5, "the same row twice"), (5, "the same row twice")]
    docs += [(i, " ".join(pick.choices(vocabulary, range(1, 9), k=pick.randrange(40)))) for i in range(10, 400)]
    target = [("tree tree stone",), (None,), ("LAKE 42, tree",)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(5)
    found = resample(table, spark.createDataFrame(target, "text string"), percent, 4, longest, 50, 7)
    rows = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, rows), key=str) == brute_force(docs, target, percent, 4, longest, 50, 7)
    drawn = {r.doc_id for r in rows if r.rank}
    assert {r.doc_id for r in drawn_documents(table, found).collect()} == drawn


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resample(none, some).count() == 0
    assert resample(some, none).count() == 1
