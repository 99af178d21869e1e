"""Mix sources, languages and topics to target token shares."""

from __future__ import annotations

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cifharvest.llm.common import free_names, staged, text_key

#: Each share is raised to this power: 1 keeps a margin as it is, 0 makes its values equal.
TEMPERING = {"source": 0.5, "lang": 0.8, "topic": 0.8}
TOLERANCE = 0.001
MAX_WRITES, SWEEPS_PER_WRITE = 10, 4


def topic_of(text: Column) -> Column:
    """A coarse topic from a text's form: licence terms, tables, contact details or prose."""
    return (F.when(text.contains("License") | text.contains("Copyright") | text.contains("Licensed"), "licence")
            .when(text.contains(" | "), "table").when(text.contains("@") | text.contains("+1 ("), "contact").otherwise("prose"))


def rake(cells: DataFrame, tempering: Mapping[str, float], kept_share: float = 1.0) -> DataFrame:
    """Fit the weights of ``cells`` to target margins by iterative proportional fitting.

    ``cells`` has a row per combination of the margins' values with its
    ``tokens``.  Each sweep scales the weights to one margin after the other,
    until every margin is within ``TOLERANCE`` or no better fit is found, which
    gives a warning.  The mix is then as large as it can be, up to
    ``kept_share`` of all tokens, with every cell able to supply its weight.
    Adds ``weight`` (shares of the mix) and ``probability`` (the part of the
    cell's tokens to keep).
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumns({"weight": F.lit(0.0), "probability": F.lit(1.0)})
    for name, power in tempering.items():
        margin = cells.groupBy(name).agg(F.pow(F.sum("tokens") / total, F.lit(power)).alias("t")).filter("t > 0")
        scale = margin.agg(F.sum("t")).first()[0]
        margin = margin.select(F.col(name).alias("_value"), (F.col("t") / scale).alias(f"_target_{name}"))
        cells = cells.join(margin, F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value")
    cells = cells.filter("tokens > 0").withColumn("weight", F.col("tokens") / total)
    before = None
    for _ in range(MAX_WRITES):
        for _ in range(SWEEPS_PER_WRITE):
            off = F.lit(0.0)
            for name in tempering:
                factor = F.col(f"_target_{name}") / F.sum("weight").over(Window.partitionBy(name))
                cells = cells.withColumn("_factor", factor).withColumn("weight", F.col("weight") * F.col("_factor"))
                cells = cells.withColumn(f"_off_{name}", F.abs(F.col("_factor") - 1))
            off = F.greatest(*(F.col(f"_off_{name}") for name in tempering)) if len(tempering) > 1 else F.col(f"_off_{name}")
            cells = cells.withColumn("_off", off)
        cells = staged(cells, "mix-cells")
        worst = cells.agg(F.max("_off")).first()[0]
        if worst <= TOLERANCE or before is not None and worst > 0.99 * before:
            break
        before = worst
    if worst > TOLERANCE:
        warnings.warn(f"No mix of these cells meets all targets; the last fit misses one by {worst:.1%} of its share.", stacklevel=2)
    demand = F.col("weight") * total / F.col("tokens")
    share = min(kept_share, 1 / cells.agg(F.max(demand)).first()[0])
    return cells.select(*tempering, "tokens", "weight", F.least(F.lit(1.0), demand * share).alias("probability"))


def sample(docs: DataFrame, tempering: Mapping[str, float] = TEMPERING, kept_share: float = 1.0,
           id_col: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """The rows of ``docs``, unchanged, that :func:`mix` keeps."""
    return _sampled(docs, tempering, kept_share, id_col, text, seed).select(docs.columns)


def mix(docs: DataFrame, tempering: Mapping[str, float] = TEMPERING, kept_share: float = 1.0,
        id_col: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """Sample ``docs`` so that its tokens meet target shares of source, language and topic.

    A document stays with its cell's probability, decided by a hash of its id
    and text, so a repeated run keeps the same ones and repeated rows stay or
    go together.  No document is repeated, so the scarcest cell limits how many
    tokens stay; ``kept_share`` can lower their part further.  Null is a value of its own in every margin; texts without words
    weigh nothing and stay.  Adds ``topic`` (unless a margin column of that
    name exists), ``tokens`` (words) and ``probability``, in place of columns
    of these names; all others are kept.  An empty table gives an empty result.
    """
    sampled = _sampled(docs, tempering, kept_share, id_col, text, seed)
    added = dict(zip(("tokens", "probability", "topic"), sampled.columns[len(docs.columns):]))
    return sampled.select(*(c for c in docs.columns if c not in added), *(F.col(free).alias(name) for name, free in added.items()))


def _sampled(docs: DataFrame, tempering: Mapping[str, float], kept_share: float, id_col: str, text: str, seed: int) -> DataFrame:
    """The rows that stay, with their tokens, probability and, if it was derived, topic under unused names."""
    tokens, probability, topic, *margins = free_names(docs, "tokens", "probability", "topic", *(f"margin_{m}" for m in tempering))
    derived = "topic" in tempering and "topic" not in docs.columns
    rows = docs.withColumn(tokens, F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long"))
    if derived:
        rows = rows.withColumn(topic, topic_of(F.col(text)))
    cells = staged(rows.groupBy(*tempering).agg(F.sum(tokens).alias("tokens")), "mix-cells")
    rates = staged(rake(cells, tempering, kept_share), "mix-rates").select(
        *(F.col(name).alias(free) for name, free in zip(tempering, margins)), F.col("probability").alias(probability))
    same = [F.col(name).eqNullSafe(F.col(free)) for name, free in zip(tempering, margins)]
    drawn = F.xxhash64(F.lit(seed), F.col(id_col), text_key(text)) / F.lit(2.0 ** 64) + 0.5
    sampled = rows.join(rates, same, "left").withColumn(probability, F.when(F.col(tokens) > 0, F.col(probability)).otherwise(1.0))
    return sampled.filter(drawn < F.col(probability)).select(*docs.columns, tokens, probability, *[topic] * derived)
