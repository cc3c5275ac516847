import random
import re

from orderwright.llm.decontamination import benchmark_leaks, drop_leaking_documents


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_equals_brute_force(spark):
    pick = random.Random(2)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randrange(1, 6)))
    items = [(i, " ".join(word() for _ in range(pick.choice([3, 6, 12, 30, 57, 140])))) for i in range(60)]
    items += [(60, items[5][1]), (60, None), (61, "")]
    docs = [(0, None), (1, ""), (2, "a b c")]
    for i in range(3, 150):
        words = [word() for _ in range(pick.choice([0, 5, 80, 3000]))]
        for _ in range(pick.randrange(3)):
            part = items[pick.randrange(60)][1].split()
            part = part[pick.randrange(1 + len(part) // 5):]
            at = pick.randrange(len(words) + 1)
            words[at:at] = [pick.choice([w, w.upper(), w + ",", f'"{w}"']) for w in part]
        docs.append((i, pick.choice([" ", "\n"]).join(words)))
    expected = set()
    for item_id, item in items:
        own = shingles(item)
        for doc_id, text in docs:
            if own and len(own & shingles(text)) >= 0.75 * len(own):
                expected.add((doc_id, item_id))
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(table.repartition(3), benchmark).collect()}
    assert expected and found == expected
    kept = drop_leaking_documents(table, benchmark)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in expected}
    assert benchmark_leaks(table, benchmark.limit(0)).count() == 0
    assert drop_leaking_documents(table.limit(0), benchmark).count() == 0
