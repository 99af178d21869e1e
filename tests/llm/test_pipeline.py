"""The stages of the corpus pipeline, and operators on tables whose columns are named like inner ones."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cifharvest.llm import line_runs, mixing, personal_data, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHES = ["probability", "tokens", "toxicity", "score", "_id", "of", "_key", "key", "_first", "first", "copy", "_from", "n_removed", "forms", "margin_lang"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    words = [f"word{i}" for i in range(3000)]
    texts = [". ".join(" ".join(rng.choices(words, k=12)) for _ in range(6)).replace(". ", ".\n") for _ in range(60)]
    # A near copy, an exact copy, a line that many share, and odd texts.
    texts[0] = " ".join(f"t{i}" for i in range(900))
    return texts + [texts[0].replace("t450 ", "other "), texts[1], *(f"All rights reserved here.\n{t}" for t in texts[2:12]), "", None, " \n"]


def documents(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


def with_clashes(docs):
    return docs.select("*", *(F.col("doc_id").alias(c) for c in CLASHES))


def unchanged(rows, replaced=()):
    return all(r[c] == r.doc_id for r in rows for c in CLASHES if c not in replaced)


def test_columns_named_like_inner_ones_come_back(spark, texts):
    docs = with_clashes(documents(spark, texts))
    for run, replaced in ((mixing.sample, ()), (mixing.mix, ("tokens", "probability")), (line_runs.remove_repeated_lines, ("n_removed",)),
                          (simhash.keep_one_per_group, ()), (personal_data.find_personal_data, ())):
        rows = run(docs).collect()
        assert rows and unchanged(rows, replaced), run
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), "_id")
    assert unchanged(toxicity.with_toxicity(docs, toxicity.train(docs, labels)).collect(), ("toxicity",))


def test_stages(spark, texts, tmp_path):
    # Every fourth text is made toxic by an invented insult.
    bad = {i for i in range(1, 60, 4)}
    texts = [f"{t}\nYou utter scumbag" if i in bad else t for i, t in enumerate(texts)]
    docs = with_clashes(documents(spark, texts))
    docs.select("doc_id", F.col("doc_id").isin(*bad).cast("int").alias("toxic")).distinct().write.parquet(f"{tmp_path}/labels.parquet")
    kept, left = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert unchanged(rows)
        left.append({r.doc_id: r.text for r in rows})
        kept = spark.createDataFrame(rows, docs.schema)
    toxic, lines, near, mixed = left
    copied = {i for i, t in enumerate(texts) if t and "scumbag" in t}
    assert set(range(len(texts))) - set(toxic) == copied
    assert all(len(t or "") >= 0.2 * len(texts[i] or "") for i, t in lines.items()) and lines[0] == texts[0]
    assert 60 in lines and 60 not in near and near[0] == texts[0] and set(mixed) <= set(near)
    pieces = corpus_pipeline.pack_sequences(spark, kept, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == set(mixed)
