"""Quality rules, periodic runs and token alignment against brute-force versions."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from cifharvest.llm import alignment, periodic, quality

SCHEMA = "doc_id long, text string, words int, runs string, block long, pair int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts):
    """A repeated row, a null id, and columns named like inner and added ones."""
    rows = [(i, t, 1, "x", 2, 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, texts[0], 1, "x", 2, 3)], SCHEMA)


def compared(found, texts, value):
    """The values by id, after checking that equal texts have equal ones."""
    rows = found.collect()
    got = {r.doc_id: value(r) for r in rows}
    assert len(rows) == len(texts) + 2 and len(got) == len(texts) + 1
    assert all(value(r) == got[0] for r in rows if r.doc_id in (0, None))
    return got


def repeats(rng, words):
    unit = rng.choices(words, k=rng.choice([1, 2, 3, 7, 9, 20]))
    return (unit * rng.randint(2, 9))[:-rng.randrange(1, len(unit) + 1)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)] + ["Été,", "the", "$5", "|", "a\x1cb", "x　y"]
    made = []
    for i in range(40):
        parts = [repeats(rng, words) if rng.random() < 0.4 else rng.choices(words, k=rng.randint(1, 40)) for _ in range(rng.randint(1, 5))]
        made.append("\n".join(" ".join(p) for p in parts) + rng.choice(["", "\n", "\r\n \n"]))
    return made + [made[3], "", None, " \n\t", "one", "la " * 30_000, " ".join(rng.choices(words, k=20_000))]


def test_measures_of_quality(spark, texts):
    found = quality.judge_quality(documents(spark, texts))
    assert found.columns == ["doc_id", "text", "words", "runs", "block", "pair", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                             "n_repeat_words", "base_failed", "failed"]
    got = compared(found, texts, lambda r: (*r[6:11], r.base_failed, r.words))
    for i, text in enumerate(texts):
        words, places = WORD.findall(text or ""), {}
        for at in range(len(words) - 7):
            places.setdefault(tuple(words[at:at + 8]), []).append(at)
        again = {k for ats in places.values() if len(ats) > 1 for at in ats for k in range(at, at + 8)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        base = ["n_words"] * (len(words) < 20) + ["repeat_words_share"] * (100 * len(again) > 30 * len(words))
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                          len(again), base, 1)


def test_quality_rules_part_prose_from_junk(spark):
    # The sentences are invented.
    prose = " ".join(f"The river number {i} is long and it runs to the sea of stone{i}." for i in range(9))
    junk = {"symbols_per_word": prose.replace(" ", " # "), "capital_share": prose.upper(), "stop_word_share": " ".join(f"item{i}" for i in range(50)),
            "repeated_line_share": "\n".join(["The end of it is here."] * 3 + ["It was not the end of the song."]), "mean_word_length": "a b " * 40}
    got = quality.judge_quality(documents(spark, [prose, *junk.values()])).filter("doc_id is not null").collect()
    failed = {r.doc_id: r.failed for r in got}
    assert failed[0] == [] and all(name in failed[i] for i, name in enumerate(junk, 1))
    strict = quality.judge_quality(documents(spark, [prose]), rules=[quality.Rule("n_words", most=5)]).first()
    assert strict.failed == ["n_words"]


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = [i + period < len(words) and words[i] == words[i + period] for i in range(len(words))]
        start = None
        for i, s in enumerate([*same, False]):
            if s and start is None:
                start = i
            elif not s and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs(spark, texts):
    short = texts[:-2] + ["la " * 900]
    found = periodic.collapse_periodic_runs(documents(spark, short))
    assert sorted(found.columns) == sorted(SCHEMA.split()[::2])
    got = compared(found, short, lambda r: ([tuple(x) for x in r.runs], r.text, r.words))
    for i, text in enumerate(short):
        words = WORD.findall(text or "")
        runs = runs_of(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert got[i] == (runs, " ".join(w for k, w in enumerate(words) if k not in gone), 1)
    assert any(len(runs) > 1 for runs, *_ in got.values())


@pytest.mark.parametrize("kinds", [2, 40])
def test_runs_of_random_sequences(kinds):
    rng = random.Random(kinds)
    for _ in range(300):
        texts = [sum((repeats(rng, range(kinds)) for _ in range(rng.randint(0, 6))), []) for _ in range(3)]
        texts.append(texts[0])
        firsts = np.cumsum([0, *map(len, texts)])
        want = [(start + first, start + length + first, period) for text, first in zip(texts, firsts.tolist()) for start, length, period in runs_of(text)]
        found = periodic.find_runs(np.array(sum(texts, []), np.int64), np.repeat(np.arange(4), list(map(len, texts))))
        assert sorted(zip(*(f.tolist() for f in found))) == want


def test_a_long_run_among_long_texts():
    words = np.r_[np.arange(1000), np.arange(200_000) % 12_345 + 2000, np.arange(500)]
    found = periodic.find_runs(words, np.zeros(len(words), np.int64))
    assert [f.tolist() for f in found] == [[1000], [201_000], [12_345]]


def test_aligned_tokens(spark, texts):
    import os

    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    texts = texts[:20] + ["", None, "two  spaces ", "<|endoftext|> <s> 🙂 ▁x", "naïve\ttabs\x00", "It's 1234567", "ﬁ", " lead"]
    plain, pieces = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    spans, counts = {}, Counter()
    for i, text in enumerate([*texts, texts[0], texts[0]]):
        whole, sides = f" {text}".encode(), []
        tokens = plain.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(t, bytes(byte_of[c] for c in plain.id_to_token(t))) for t in tokens.ids] if text else []
        b = [(t, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p := pieces.id_to_piece(t)) else p.replace("▁", " ").encode())
             for t in (pieces.encode(text) if text else [])]
        for side in (a, b):
            ends = np.cumsum([0, *(len(data) for _, data in side)]).tolist()
            sides.append([(t, start, end) for (t, _), start, end in zip(side, ends, ends[1:])])
        lossless = text and all(b"".join(d for _, d in side) == whole for side in (a, b))
        links = [(x[0], y[0]) for x in sides[0] for y in sides[1] if x[1] < y[2] and y[1] < x[2]] if lossless else []
        counts.update(links)
        spans[i] = (sides if lossless else [[], []], links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    got = compared(alignment.align_tokens(documents(spark, texts)), texts, lambda r: tuple(r)[1:])
    for i in range(len(texts)):
        (a, b), links = spans[i]
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = ["|".join(",".join(str(t) for t, _, end in side if low < end <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        assert got[i] == (len(a), len(b), len(cuts), len(links), sum(counts[x] == best[x[1]] for x in links),
                          sum(counts[x] for x in links), ";".join(groups))
    assert sum(row[0] == 0 for row in got.values()) >= 3


def test_empty_tables(spark, texts):
    none = documents(spark, texts).limit(0)
    for run in (quality.judge_quality, periodic.collapse_periodic_runs, alignment.align_tokens):
        assert run(none).count() == 0, run
