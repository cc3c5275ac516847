from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderwright.llm.groups import linked_in_groups


@pytest.mark.parametrize("growth, rounds", [(16, 3), (256, 2)])
def test_crowded_group_without_links(spark, growth, rounds):
    """All members of a group meet once, in few rounds."""
    members = spark.range(80).select(F.lit(1).alias("group"), F.col("id").alias("node"), F.lit(0).alias("about"))
    none = spark.createDataFrame([], "a long, b long")
    met = []

    def compare(pairs):
        met.append([tuple(r) for r in pairs.collect()])
        return none

    assert linked_in_groups(members, none, lambda a, b: F.lit(True), compare, growth).isEmpty()
    assert sorted(pair for pairs in met for pair in pairs) == list(combinations(range(80), 2))
    assert len(met) <= rounds
