"""One runnable job per operator, each a function of (spark, folder of tables)."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifharvest.llm import (alignment, forest, line_runs, mixing, neighbours, packing, personal_data, quality, simhash, substrings,
                            toxicity, urls)
from cifharvest.llm.common import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document once passages found elsewhere are gone."""
    kept = substrings.remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2,048 tokens."""
    packed = packing.pack(read_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    groups = simhash.simhash_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without later copies of lines and line runs of three words or more."""
    kept = line_runs.remove_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "text", "n_lines", "n_removed")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled to the target mix, with their cells and probabilities."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "lang", "topic", "tokens", "probability")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, folder, "labels").filter(~held_out))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url, judged as people judged others."""
    labelled = urls.agreed_verdicts(read_table(spark, folder, "url_verdicts"))
    return urls.judge(read_table(spark, folder, "pages").select("page_id", "url"), labelled).drop("url")


def labelled_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Urls with what most people say about them and what trees say that saw other hosts only."""
    labelled = urls.predict_held_out(urls.agreed_verdicts(read_table(spark, folder, "url_verdicts")))
    return labelled.select("url", "host", "wanted", "votes", "predicted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts,
                        F.sha2(personal_data.as_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        personal_data.as_text(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all vectors with equal labels."""
    return forest.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document's text and whether it passes the quality rules."""
    judged = quality.judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (F.size("base_failed") > 0).alias("base_failed"),
                         ((F.size("base_failed") == 0) & (F.size("failed") == 0)).alias("kept"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how usual the links between their tokens are."""
    aligned = alignment.align_tokens(read_table(spark, folder, "documents"), keep=lambda groups: sha256(groups.encode()).hexdigest())
    return aligned.withColumnRenamed("groups", "groups_sha256")
