"""Logistic regression as plain Spark aggregations.

A model has few numeric inputs, so each Newton step is one aggregation of their weighted products, combined
in every task, and scoring is a column expression. Categories enter as one number each: how much their
share of positive labels departs from the average.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

PENALTY = 1.0  # on squared coefficients but the first; in rows
SMOOTHING = 20.0  # average rows added to each category, so that rare ones stay near the average
MOST_CATEGORIES = 10_000  # the most frequent ones; the others count as average
STEPS = 25


def logistic(coefficients: Sequence[float], inputs: Sequence[str]) -> Column:
    """The model's probability, from an intercept and one coefficient per input column."""
    total = F.lit(float(coefficients[0]))
    for c, name in zip(coefficients[1:], inputs):
        total = total + F.lit(float(c)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def fit_logistic(rows: DataFrame, inputs: Sequence[str], label: str, penalty: float = PENALTY) -> list[float]:
    """Intercept and coefficients that fit a 0/1 label best. Without rows every probability is 0.

    Every step reads ``rows`` once, so hand in a saved table. Inputs and labels must not be null.
    """
    columns = [F.lit(1.0), *map(F.col, inputs)]
    n = len(columns)
    upper = [(i, j) for i in range(n) for j in range(i, n)]
    ridge = np.diag([1e-9] + [penalty] * (n - 1))
    found = np.zeros(n)
    for _ in range(STEPS):
        scored = rows.withColumn("__p", logistic(found, inputs))
        error, spread = F.col(label) - F.col("__p"), F.col("__p") * (1 - F.col("__p"))
        sums = scored.agg(*[F.sum(error * c) for c in columns],
                          *[F.sum(spread * columns[i] * columns[j]) for i, j in upper]).first()
        if sums[0] is None:
            return [-np.inf, *found[1:].tolist()]
        curve = np.zeros((n, n))
        for (i, j), value in zip(upper, sums[n:]):
            curve[i, j] = curve[j, i] = value
        # With labels of one kind only, the intercept would grow without end.
        step = np.linalg.solve(curve + ridge, np.array(sums[:n]) - ridge @ found).clip(-5, 5)
        found = (found + step).clip(-30, 30)
        if np.abs(step).max() < 1e-6:
            break
    return found.tolist()


def add_category_odds(rows: DataFrame, train: DataFrame, categories: Sequence[str], label: str) -> DataFrame:
    """Replace each category column of ``rows`` by its log odds of a positive label in ``train``,
    relative to all of ``train``; unknown categories get 0. Null is a category of its own."""
    positive, count = train.agg(F.sum(label), F.count(F.lit(1))).first()
    share = ((positive or 0.0) + 0.5) / (count + 1.0)
    for name in categories:
        odds = (train.groupBy(name).agg(F.sum(label).alias("__yes"), F.count(F.lit(1)).alias("__n"))
                .orderBy(F.desc("__n"), name).limit(MOST_CATEGORIES)
                .select(F.col(name).alias("__category"),
                        (F.log((F.col("__yes") + SMOOTHING * share)
                               / (F.col("__n") - F.col("__yes") + SMOOTHING * (1 - share)))
                         - float(np.log(share / (1 - share)))).alias("__odds")))
        rows = (rows.join(F.broadcast(odds), F.col(name).eqNullSafe(F.col("__category")), "left")
                .withColumn(name, F.coalesce("__odds", F.lit(0.0))).drop("__category", "__odds"))
    return rows
