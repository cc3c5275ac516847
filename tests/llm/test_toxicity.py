import random

from orderwright.llm.toxicity import fit_toxicity, score_toxicity, toxicity_scores


def test_held_out_documents(spark, sf01):
    """Enough toxic examples in every language only come with the larger tables."""
    sf01 = sf01.replace("sf0.01", "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = toxicity_scores(spark, sf01).collect()
    assert len(rows) == spark.read.parquet(f"{sf01}/documents.parquet").count()
    held = [(r.score, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    pairs = [(a > b) + (a == b) / 2 for a, x in held for b, y in held if x > y]
    assert sum(pairs) / len(pairs) > 0.9
    assert sum((score >= 0.5) == label for score, label in held) > 0.95 * len(held)


def test_odd_rows(spark):
    """The texts and the marked words are invented."""
    pick = random.Random(0)
    word = lambda: "".join(pick.choices("abcdefghij", k=6))
    texts = [" ".join(word() for _ in range(30)) + (" Zorkish!" if i % 4 == 0 else "") for i in range(80)]
    rows = [(i, t, 0.0) for i, t in enumerate(texts)] + [(80, None, 0.0), (81, "", 0.0), (82, "x " * 90_000 + "ZORKISH", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(40)] + [(80, 1), (None, None)],
                                   "doc_id long, toxic int")
    found = {r.doc_id: r.score >= 0.5 for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert found == {i: (i < 80 and i % 4 == 0) or i == 82 for i in range(83)}
    empty = fit_toxicity(docs.limit(0), labels.limit(0))
    assert all(r.score < 0.5 for r in score_toxicity(docs, empty).collect())
    assert score_toxicity(docs.limit(0), empty).count() == 0
