"""Boosted trees fitted by Spark and applied as a plain column expression."""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 20_000


def _as_sql(lines: list[str], values: list[str]) -> str:
    """The SQL of the tree that ``lines`` (its printed form) start with; takes the lines it reads."""
    line = lines.pop(0)
    if leaf := re.match(r"Predict: (\S+)", line):
        return f"{leaf[1]}D"
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _as_sql(lines, values)
    lines.pop(0)  # its Else
    return f"if({values[int(feature)]} <= {limit}D, {low}, {_as_sql(lines, values)})"


def fit_score(rows: DataFrame, features: dict[str, Column], label: str, row: str, trees: int = 12, depth: int = 3,
              limit: int = TRAINING_ROWS, key: str | None = None) -> str | None:
    """SQL for the probability of label 1, given a struct ``row`` with fields named like ``features``.

    Fits on at most ``limit`` rows, those with the lowest hash of their
    features and ``key``, a column that tells rows apart; without it another
    run can take others.  Returns None if they do not hold both labels.
    """
    names = list(features)
    table = rows.select(*(c.cast("double").alias(n) for n, c in features.items()), F.col(label).cast("double").alias("label"),
                        F.xxhash64(*features.values(), F.col(key) if key else F.monotonically_increasing_id()).alias("_order"))
    table = table.dropna()
    table = table.orderBy("_order", *names, "label").limit(limit).drop("_order").coalesce(2).persist()
    try:
        if table.select("label").distinct().count() < 2:
            return None
        rows_in = VectorAssembler(inputCols=names, outputCol="features").transform(table)
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(rows_in)
    finally:
        table.unpersist()
    sums = []
    for tree, weight in zip(model.trees, model.treeWeights):
        lines = [s.strip() for s in tree.toDebugString.splitlines()[1:] if s.strip()]
        sums.append(f"{weight}D * {_as_sql(lines, [f'{row}.{n}' for n in names])}")
    return f"1 / (1 + exp(-2 * ({' + '.join(sums)})))"
