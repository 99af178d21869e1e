"""Text operators against brute-force versions, on small rows that hold odd cases."""

import os
import random
import re

import numpy as np
import pytest

from cifharvest.llm import line_runs, mixing, packing, personal_data, simhash, substrings, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, key int"


def documents(spark, texts):
    """Rows with a null id, a repeated row, and extra columns named like inner ones."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or ""), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["é,", "A"]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=60))
    made = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(30)]
    made += [shared, "x " + shared + "\ny", shared, "a b " * 60, "b a " * 70, "", None, "  \n ", "one", " ".join(rng.choices(words, k=5000))]
    return made


@pytest.mark.parametrize("frequent", [20_000, 2])
def test_repeated_passages(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(substrings, "FREQUENT_PIECES", frequent)
    phrase = "one phrase that all of these texts do share "
    texts = texts + [f"{' '.join(f'a{i}x{j}' for j in range(30))} {phrase * (i % 3 + 1)} {' '.join(f'b{i % 7}x{j}' for j in range(40))}"
                     for i in range(20)]
    words = [(t or "").encode().split() for t in texts]
    seen = {}
    for ws in words:
        for i in range(len(ws) - 34):
            seen[tuple(ws[i:i + 35])] = seen.get(tuple(ws[i:i + 35]), 0) + 1
    got = {r.doc_id: r for r in substrings.remove_repeated_passages(documents(spark, texts)).collect()}
    for n, ws in enumerate(words):
        gone = set()
        for i in range(len(ws) - 34):
            if seen[tuple(ws[i:i + 35])] > 1:
                gone |= set(range(i, i + 35))
        kept = b" ".join(w for i, w in enumerate(ws) if i not in gone).decode()
        assert (got[n].text, got[n].n_words, got[n].n_removed) == (kept, len(ws), len(gone))


@pytest.mark.parametrize("min_words,frequent", [(50, 500), (3, 500), (3, 2)])
def test_repeated_lines(spark, texts, monkeypatch, min_words, frequent):
    monkeypatch.setattr(line_runs, "FREQUENT_RUNS", frequent)
    got = {r.doc_id: r for r in line_runs.remove_repeated_lines(documents(spark, texts), min_words=min_words).collect()}
    seen = set()
    for n, text in enumerate(texts):
        if text is None:
            assert (got[n].text, got[n].n_lines) == (None, 0)
            continue
        lines, gone = text.split("\n"), set()
        for i in range(len(lines)):
            total = 0
            for j in range(i, len(lines)):
                total += len(re.findall(r"\S+", lines[j]))
                if total >= min_words:
                    run = tuple(lines[i:j + 1])
                    gone |= set(range(i, j + 1)) if run in seen else set()
                    seen.add(run)
                    break
        assert got[n].text == "\n".join(x for i, x in enumerate(lines) if i not in gone)
        assert got[n].n_removed == len(gone) and got[n].source == f"s{n % 2}"


def test_short_header_stays_only_once(spark):
    header = "All rights reserved."
    texts = [f"before {i} x{i}\n{header}\nafter {i} y{i}\nYes." for i in range(30)]
    got = {r.doc_id: r.text for r in line_runs.remove_repeated_lines(documents(spark, texts)).collect()}
    assert got == {i: t if i == 0 else t.replace(f"{header}\n", "") for i, t in enumerate(texts)}


def test_simhash_groups_and_representatives(spark, texts):
    near = " ".join(f"t{i}" for i in range(900))
    texts = texts + [near, near.replace("t450 ", "other "), near.upper()]
    rows = simhash.simhash_groups(documents(spark, texts)).collect()
    prints = np.array([r.fp for r in rows]).view(np.uint64)
    ids = np.array([r.doc_id for r in rows])
    linked, group = np.bitwise_count(prints[:, None] ^ prints) <= 3, ids
    for _ in ids:
        group = np.where(linked, group, 1 << 40).min(axis=1)
    assert group.tolist() == [r.component_id for r in rows]
    assert len({r.component_id for r in rows if r.doc_id >= len(texts) - 3}) == 1
    docs = documents(spark, texts)
    kept = simhash.keep_one_per_group(docs.union(docs.limit(5)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.tolist()))
    assert kept.columns == docs.columns


def test_packing_round_trip(spark, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    texts = texts + ["It's 3|4 | <|endoftext|> ΑΣ. (x).,", "a\tb\x1cc  d"]
    pieces = packing.pack(documents(spark, texts), path, length=128).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert len(by_doc.setdefault(p.doc_id, [])) == p.start
        by_doc[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert by_sequence.get(p.sequence_id, 0) == p.offset
        by_sequence[p.sequence_id] = p.offset + p.length
    assert all(n == 128 for s, n in by_sequence.items() if s != max(by_sequence))
    plain = Tokenizer.from_file(path)
    for n, text in enumerate(texts):
        assert by_doc[n] == plain.encode(text or "", add_special_tokens=False).ids + [1]


def test_personal_data_formats(spark):
    # All addresses and numbers here are made up for the test.
    texts = ["a.b@c.de_x@y.z, 1.2.3.4 é 1.2.3.999 +1 (504) 555-2652 4111 1111 1111 1111", None, "", "9" * 20000 + "@" + "b." * 3000]
    got = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts))
           .withColumn("said", personal_data.as_text("base")).collect()}
    assert got[0].said == "email:0:8,email:8:14,ip:16:23"
    assert got[1].said == got[2].said == ""
    assert got[3].said.startswith("email:0:")


def test_toxicity_ignores_who_is_mentioned(spark):
    # The sentences are invented; one group's name is made to go with insults.
    rng = random.Random(1)
    rows = []
    for i in range(1200):
        bad = i % 4 == 0
        who = "muslims" if rng.random() < (0.9 if bad else 0.1) else "christians"
        filler = " ".join(rng.choices("river house tree walk sing bread cloud".split(), k=6))
        rows.append((i, f"{who} {filler} {rng.choice(['idiot', 'scum']) if bad else 'neighbour'}", int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic").filter("doc_id % 5 > 0"))
    scored = toxicity.with_toxicity(table, model).filter("doc_id % 5 = 0").collect()
    assert sum((r.toxicity >= 0.3) == r.toxic for r in scored) > 0.97 * len(scored)
    a, b = model.scores([b"muslims sing neighbour", b"christians sing neighbour"], {})
    assert abs(a - b) < 0.05 and max(a, b) < 0.3
    empty = toxicity.train(table.select("doc_id", "text").limit(0), table.limit(0))
    assert toxicity.with_toxicity(table, empty).filter("toxicity > 0.01").count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "word " * rng.randint(1, 40), rng.choice(["en", "de", None]), "big" if i % 3 else "small", 1, "x", 1) for i in range(9000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(docs, {"source": 0.0, "lang": 1.0}, kept_share=0.5)
    share = {r.source: r.t for r in mixed.groupBy("source").agg({"tokens": "sum"}).toDF("source", "t").collect()}
    assert abs(share["big"] / sum(share.values()) - 0.5) < 0.03
    assert set(docs.columns) < set(mixed.columns)


def test_mix_meets_targets_of_rare_topics(spark):
    forms = {"prose": "word " * 20, "table": "a | b " * 7, "contact": "me@home " * 20, "licence": "License " * 20}
    topics = ["prose"] * 90 + ["table"] * 5 + ["contact"] * 3 + ["licence"] * 2
    rows = [(i, forms[topics[i % 100]], "en", "big" if i // 100 % 10 else "small", 1, "x", 1) for i in range(20000)]
    rates = mixing.mix(spark.createDataFrame(rows, SCHEMA)).groupBy("topic").agg({"tokens": "sum"}).toDF("topic", "t").collect()
    wanted = {t: (topics.count(t) * (21 if t == "table" else 20)) ** 0.8 for t in forms}
    for r in rates:
        assert r.t / sum(x.t for x in rates) == pytest.approx(wanted[r.topic] / sum(wanted.values()), rel=0.1)


def test_empty_tables(spark, texts):
    none = documents(spark, texts).limit(0)
    for run in (substrings.remove_repeated_passages, line_runs.remove_repeated_lines, simhash.simhash_groups,
                simhash.keep_one_per_group, packing.pack, personal_data.find_personal_data, mixing.mix):
        assert run(none).count() == 0, run
