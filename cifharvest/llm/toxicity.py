"""A toxicity score that does not depend on which group a text mentions."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.llm.common import blocks, raw_texts

TRAINING_ROWS = 10_000
MAX_TERMS = 4_096
THRESHOLD = 0.3
#: Words for groups of people; the terms of a line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "natives", "refugees"), ("old", "young"), ("deaf", "blind", "disabled"),
)
SWAPS = {a: b for group in IDENTITY_TERMS for a, b in zip(group, group[1:] + group[:1])}
_BLANKS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def words_of(text: bytes) -> set[str]:
    """The different words of a UTF-8 text in lower case."""
    return set(text.decode().lower().encode().translate(_BLANKS).decode().split())


def terms_of(word: str) -> tuple[int, ...]:
    """A word's features: itself and its stems of four and five letters."""
    return tuple(zlib.crc32(t.encode()) for t in (word, word[:4] + "*", word[:5] + "*"))


def _terms(words: set[str]) -> bytes:
    return np.unique(np.fromiter((t for w in words for t in terms_of(w)), np.uint32)).tobytes()


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the terms that matter, at most ``MAX_TERMS``, and the bias."""

    weights: dict[int, float]
    bias: float

    def scores(self, texts: list[bytes], known: dict[str, tuple[int, ...]]) -> np.ndarray:
        """Scores from 0 to 1; ``known`` remembers words between calls."""
        if len(known) > 200_000:
            known.clear()
        sums = np.empty(len(texts))
        for i, text in enumerate(texts):
            hits: set[int] = set()
            for word in words_of(text):
                found = known.get(word)
                if found is None:
                    found = known[word] = tuple(t for t in terms_of(word) if t in self.weights)
                if found:
                    hits.update(found)
            sums[i] = self.bias + sum(self.weights[t] for t in sorted(hits))
        return 1 / (1 + np.exp(-np.clip(sums, -30, 30)))


def _matrix(rows: list[bytes], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and term numbers of the chosen terms that occur."""
    ids = np.frombuffer(b"".join(rows), np.uint32)
    row = np.repeat(np.arange(len(rows)), [len(r) // 4 for r in rows])
    at = np.minimum(np.searchsorted(terms, ids), len(terms) - 1)
    hit = terms[at] == ids
    return row[hit], at[hit]


def fit(rows: list[tuple[int, bytes, bytes | None]], swap_penalty: float = 10.0, ridge: float = 1e-3,
        steps: int = 400) -> ToxicityModel:
    """Logistic regression on (label, terms, terms with identity words swapped or None).

    The loss adds the squared change of the raw score under the swap, so that
    a group's name carries no weight that another group's name lacks.
    """
    labels = np.array([r[0] for r in rows], float)
    n, positive = len(rows), int(labels.sum()) if len(rows) else 0
    if not positive or positive == n:
        return ToxicityModel({}, -30.0 if not positive else 30.0)
    ids, where = np.unique(np.frombuffer(b"".join(r[1] for r in rows), np.uint32), return_inverse=True)
    of = np.repeat(labels, [len(r[1]) // 4 for r in rows])
    seen, bad = np.bincount(where), np.bincount(where, of)
    rate = positive / n
    strength = (bad - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    chosen = np.argsort(-np.abs(strength), kind="stable")[:MAX_TERMS]
    chosen = ids[chosen[np.abs(strength[chosen]) > 4]]
    identity = np.array([t for w in SWAPS for t in terms_of(w)], np.uint32)
    terms = np.union1d(chosen, identity)
    row, at = _matrix([r[1] for r in rows], terms)
    pairs = [r for r in rows if r[2] is not None]
    a_row, a_at = _matrix([r[1] for r in pairs], terms)
    b_row, b_at = _matrix([r[2] for r in pairs], terms)
    w, bias = np.zeros(len(terms)), np.log(rate / (1 - rate))
    m1, m2 = np.zeros(len(terms) + 1), np.zeros(len(terms) + 1)
    for step in range(1, steps + 1):  # Adam over all rows
        raw = np.bincount(row, w[at], n) + bias
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / n
        slope = np.bincount(at, error[row], len(terms)) + ridge * w / n
        if pairs:
            change = (np.bincount(a_row, w[a_at], len(pairs)) - np.bincount(b_row, w[b_at], len(pairs))) * 2 * swap_penalty / n
            slope += np.bincount(a_at, change[a_row], len(terms)) - np.bincount(b_at, change[b_row], len(terms))
        slope = np.r_[slope, error.sum()]
        m1, m2 = 0.9 * m1 + 0.1 * slope, 0.999 * m2 + 0.001 * slope ** 2
        move = 0.05 * (m1 / (1 - 0.9 ** step)) / (np.sqrt(m2 / (1 - 0.999 ** step)) + 1e-9)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel({int(t): float(v) for t, v in zip(terms, w) if v}, float(bias))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
          rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    Null ids and labels other than 0 and 1 are left out; a repeated row counts
    as often as it is there.  Without any toxic row, as in an empty table, all
    documents score 0.
    """
    sample = (labels.filter(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(rows))
    texts = docs.select(F.col(id_col).alias("of"), F.col(text).alias("text"))
    picked = texts.join(F.broadcast(sample), F.col("of") == F.col("_id")).select("_id", "_label", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = [words_of(t) for t in raw_texts(block)]
            swapped = [None if SWAPS.keys().isdisjoint(w) else _terms({SWAPS.get(x, x) for x in w}) for w in words]
            yield pa.RecordBatch.from_arrays(
                [block.column("_id"), block.column("_label"), pa.array([_terms(w) for w in words], pa.binary()),
                 pa.array(swapped, pa.binary())], ["id", "label", "terms", "swapped"])

    id_type = docs.schema[id_col].dataType.simpleString()
    found = picked.mapInArrow(features, f"id {id_type}, label int, terms binary, swapped binary").toArrow()
    order = sorted(zip(*(found.column(c).to_pylist() for c in ("id", "label", "terms", "swapped"))), key=lambda r: r[:3])
    return fit([r[1:] for r in order[:rows]])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text as ``out``, in place of a column of that name.

    Null and empty texts get the score of a text without known words.  Repeated
    rows score alike; an empty table gives an empty result.
    """
    docs = docs.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for block in blocks(batches, text):
            scores = model.scores(raw_texts(block, text), known)
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(scores)], [*block.schema.names, out])

    return docs.mapInArrow(run, docs.withColumn(out, F.lit(0.0)).schema)
