import random
from math import isclose, log2

import pytest

import corpus_pipeline


def _ordered_words(spark):
    """60 documents whose words always follow each other in one order, one whose words do not, and labels."""
    pick = random.Random(2)
    order = [f"word{i}" for i in range(200)]
    prose = lambda: " ".join(order[(at + i) % 200] for at in [pick.randrange(200)] for i in range(100))
    docs = spark.createDataFrame([(i, prose(), "en") for i in range(60)]
                                 + [(60, " ".join(pick.sample(order, 100)), "en")], "doc_id long, text string, lang string")
    return docs, spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int")


def test_pipeline_drops_shuffled_words(spark, tmp_path):
    docs, labels = _ordered_words(spark)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.quality(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))
