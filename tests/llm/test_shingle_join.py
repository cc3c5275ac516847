import random
import re

from orderwright.llm.shingle_join import keep_one_of_each_group, similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    return {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in ids}


def made_up_rows():
    """Invented texts: families of edited copies of every size, and unrelated ones."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdeé", k=pick.randrange(1, 6)))
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "a b c d"), (6, "A b\tc  d"),
            (7, "É a"), (8, "é a")]
    passage = [word() for _ in range(60)]
    for _ in range(60):
        base = [word() for _ in range(pick.choice([3, 6, 9, 14, 30, 60, 200, 900]))]
        if pick.random() < 0.3:
            base += passage
        for _ in range(pick.choice([1, 2, 3, 14])):
            copy = list(base)
            for _ in range(pick.randrange(1 + len(copy) // 20)):
                copy[pick.randrange(len(copy))] = word()
            if pick.random() < 0.3:
                copy = copy[:-1 - len(copy) // 9] or copy
            rows.append((len(rows) + 10, " ".join(copy)))
    return rows


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component long")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs.repartition(3)).collect()}
    expected = brute_force(rows)
    assert found == expected
    kept = {r.doc_id for r in keep_one_of_each_group(docs).collect()}
    assert kept == {c for _, c in expected.values()}


def test_links_among_members_of_a_large_group(spark):
    # Invented documents on one template: just too different from each other, but for a few closer pairs.
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdefghijkl", k=6))
    template = [word() for _ in range(80)]
    rows = []
    for i in range(40):
        own = [word() for _ in range(18)]
        rows.append((2 * i, " ".join(template + own)))
        if i % 4 == 0:
            rows.append((2 * i + 1, " ".join(template + own[:9] + [word() for _ in range(9)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    expected = brute_force(rows)
    assert len({c for _, c in expected.values()}) == 40
    assert found == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(docs).count() == 0
