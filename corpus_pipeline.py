"""Prepare a document corpus for training, from raw documents to packed sequences.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of
``documents`` and ``folder`` holds the other tables, and returns what it keeps
with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifharvest.llm import line_runs, mixing, packing, simhash, toxicity
from cifharvest.llm.common import free_names, read_table, staged

#: Of a text with repeated lines at least this much must be its own.
LEAST_SHARE = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model, fitted on labelled ones, rejects.

    Null and empty texts stay; repeated rows stay or go together.
    """
    score, = free_names(docs, "score")
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, read_table(spark, folder, "labels")), out=score)
    return scored.filter(F.col(score) < toxicity.THRESHOLD).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut later copies of line runs; a document that keeps less than a fifth of its text goes.

    What such a document keeps are scraps of a copy.  Null and empty texts have
    nothing to cut and stay; of repeated rows with one id all lose the same.
    """
    lines, removed, size = free_names(docs, "lines", "removed", "size")
    kept = line_runs.remove_repeated_lines(docs.withColumn(size, F.length("text")), counts=(lines, removed))
    cut = F.col(removed) > 0
    kept = kept.filter(~cut | (F.length("text") >= LEAST_SHARE * F.col(size)))
    return kept.withColumn("n_chars", F.when(cut, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id.

    Null, empty and blank texts are one group; of repeated rows one stays.
    """
    return simhash.keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents to the target shares of source, language and topic.

    Null is a value of its own in each; texts without words stay; repeated rows
    stay or go together.
    """
    return mixing.sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and cut it into training sequences.

    Null and empty texts are an end token alone; repeated rows are packed each.
    """
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to what its predecessor wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
