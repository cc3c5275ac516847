import math
import random
import re
from collections import Counter

import pytest

from orderwright.llm import lexical_search
from orderwright.llm.lexical_search import search


def split(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, k):
    docs = [(d, Counter(split(t))) for d, t in docs if d is not None and split(t)]
    held = Counter(t for _, c in docs for t in c)
    length = sum(c.total() for _, c in docs)
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, counts in docs:
            m = 10 + 90 * counts.total() * len(docs) // length
            score = sum(math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(split(text)))
            scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1) if score]
    return sorted(out, key=str)


@pytest.mark.parametrize("k, at_once, in_memory, broadcast", [(10, 10_000, 256, 10_000), (3, 9, 4, 0)])
def test_equals_brute_force(spark, monkeypatch, k, at_once, in_memory, broadcast):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "QUERIES_IN_MEMORY", in_memory)
    monkeypatch.setattr(lexical_search, "MOST_BROADCAST", broadcast)
    pick = random.Random(k)
    vocabulary = [f"{w}{i}" for i in range(40) for w in ("tree", "Lake", "é", "日本")]

    def text(n):
        return pick.choice([" ", ", ", "\n"]).join(pick.choices(vocabulary, [1 / (i + 1) for i in range(160)], k=n))

    docs = [(None, text(9)), (0, None), (1, ""), (2, " ,.\n"), (3, text(20_000)), (4, "tree1 " * 500)]
    docs += [(5, "tree1 no"), (5, "tree1 no id")]
    docs += [(i, text(pick.choice([1, 3, 10, 60, 300]))) for i in range(10, 300)]
    docs += [(i, docs[20][1]) for i in range(300, 340)]  # equal scores
    items = [(0, None), (1, ""), (2, "?!"), (3, "unknown words"), (None, "tree1 no id"), (4, docs[20][1])]
    items += [(i, text(pick.randrange(1, 30))) for i in range(5, 40)] * 2
    found = search(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, rank int").repartition(5),
                   spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string"), k)
    rows = found.select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, rows), key=str) == brute_force(docs, items, k)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    assert search(none, some).count() == 0 == search(some, none).count()
