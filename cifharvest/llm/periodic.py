"""Find stretches of text that repeat the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.llm.common import blocks, raw_texts

MIN_WORDS, MIN_ROUNDS = 24, 3
#: Words that a run of the least size surely repeats on one side of any of its middles.
SEED_BITS = 2
#: Pairs are replaced until a round shortens the texts by less than this.
LEAST_GAIN = 0.01
CHUNK = 1 << 20
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Names:
    """Numbers for all stretches of 1, 2, 4, ... words, equal for equal stretches (64-bit hashes)."""

    def __init__(self, words: np.ndarray, longest: int):
        self.levels = [words.astype(np.uint64)]
        while 1 << len(self.levels) <= longest:
            half, low = 1 << len(self.levels) - 1, self.levels[-1]
            mixed = low[:-half] * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) + low[half:]
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            self.levels.append(mixed ^ mixed >> np.uint64(32))

    def common(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on, or right before them, up to ``limit``."""
        agreed = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            size, names = 1 << level, self.levels[level]
            some = np.flatnonzero(agreed + size <= limit)
            step = -agreed[some] - size if back else agreed[some]
            agreed[some[names[a[some] + step] == names[b[some] + step]]] += size
        return agreed


def crossing_runs(names: Names, at: np.ndarray, left: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of each stretch of words that cross its boundary, ``left`` words from its start ``at``.

    A run has its longer half on one side of the boundary, and there the words
    next to the boundary come again one period away.  Periods for which four
    words do so are tried in full.  Returns the stretch, its run's first word
    and end counted from ``at``, and the smallest period.
    """
    found = [np.empty((4, 0), np.int64)]
    seed = names.levels[SEED_BITS]
    for side in (0, 1):
        room = np.maximum(np.minimum((size - left if side else left) - (1 << SEED_BITS), size // MIN_ROUNDS), 0)
        ends = np.cumsum(room)
        cuts = [0]
        while cuts[-1] < len(room):
            cuts.append(max(cuts[-1] + 1, int(np.searchsorted(ends, (ends[cuts[-1] - 1] if cuts[-1] else 0) + CHUNK))))
        for start, end in zip(cuts, cuts[1:]):
            which = np.repeat(np.arange(start, min(end, len(room))), room[start:end])
            period = np.arange(1, len(which) + 1) - (ends - room - (ends[start] - room[start]))[which]
            middle = (at + left)[which]
            near = middle if side else middle - (1 << SEED_BITS)
            hit = seed[near] == seed[near + period if side else near - period]
            which, period, middle = which[hit], period[hit], middle[hit]
            base = middle if side else middle - period
            first = names.common(base, base + period, base - at[which], back=True)
            last = names.common(base, base + period, (at + size)[which] - base - period)
            run = np.stack([which, base - first - at[which], base + period + last - at[which], period])
            found.append(run[:, run[2] - run[1] >= np.maximum(MIN_WORDS, MIN_ROUNDS * period)])
    runs = np.concatenate(found, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    return tuple(runs[:, np.r_[True, (runs[:3, 1:] != runs[:3, :-1]).any(axis=0)][:runs.shape[1]]])


def _frequent_pairs(pair: np.ndarray) -> np.ndarray:
    """Where to replace pairs (-1: none): more frequent ones first, never two that overlap."""
    code, _ = pd.factorize(pair)
    code = np.where(pair < 0, -1, code)
    times = np.bincount(code[code >= 0], minlength=1)
    # Among equally frequent neighbours the order is random, so that many can go at once.
    rank = np.where(code >= 0, times[code] << 32 | code * 0x9E3779B1 & 0xFFFFFFFF, -1)
    edge = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])  # a repeated word overlaps itself
    around = np.r_[-1, rank[edge], -1]
    best = (around[1:-1] > around[:-2]) & (around[1:-1] > around[2:]) & (around[1:-1] >> 32 > 1)
    length = np.diff(np.r_[edge, len(rank)])
    chosen = np.repeat(best, length) & ((np.arange(len(rank)) - np.repeat(edge, length)) % 2 == 0)
    chosen[chosen] = np.bincount(code[chosen], minlength=len(times))[code[chosen]] > 1
    return np.flatnonzero(chosen)


def find_runs(words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and period of all runs in some texts, given each word's number and text.

    The words are compressed to a grammar: the most frequent pairs of
    neighbours become symbols of their own, again and again, and what is left
    of each text is joined pair by pair.  A run lies in some symbol and
    crosses its boundary, so each different symbol is searched once, and what
    it holds is moved to all places where the symbol stands.
    """
    none = np.empty(0, np.int64)
    if len(words) < MIN_WORDS:
        return none, none, none
    bounds = np.flatnonzero(np.r_[True, text_of[1:] != text_of[:-1], True])
    names = Names(words, max(int(np.diff(bounds).max()), 1 << SEED_BITS))
    symbol, at, size, text = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64), text_of
    found, replacing = [], True
    while True:
        inside = text[1:] == text[:-1]
        if not inside.any():
            break
        pair = np.where(inside, symbol[:-1] * (symbol.max() + 1) + symbol[1:], -1)
        if replacing:
            chosen = _frequent_pairs(pair)
            replacing = len(chosen) >= LEAST_GAIN * len(symbol)
        if not replacing:
            first = np.flatnonzero(np.r_[True, ~inside])
            place = np.arange(len(symbol)) - np.repeat(first, np.diff(np.r_[first, len(symbol)]))
            chosen = np.flatnonzero(inside & (place[:-1] % 2 == 0))
        code, different = pd.factorize(pair[chosen])
        left, whole = size[chosen], size[chosen] + size[chosen + 1]
        one = np.empty(len(different), np.int64)
        one[code[::-1]] = np.arange(len(code))[::-1]
        one = one[whole[one] >= MIN_WORDS]
        which, start, end, period = crossing_runs(names, at[chosen][one], left[one], whole[one])
        if len(which):
            runs = pd.DataFrame({"code": code[one][which], "start": start, "end": end, "period": period})
            places = pd.DataFrame({"code": code, "at": at[chosen]}).merge(runs, on="code")
            found.append(np.stack([places["at"] + places["start"], places["at"] + places["end"], places["period"]]))
        symbol = symbol.copy()
        size = size.copy()
        symbol[chosen], size[chosen] = symbol.max() + 1 + code, whole
        keep = np.ones(len(symbol), bool)
        keep[chosen + 1] = False
        symbol, at, size, text = symbol[keep], at[keep], size[keep], text[keep]
        symbol = pd.factorize(symbol)[0]
    if not found:
        return none, none, none
    start, end, period = np.unique(np.concatenate(found, axis=1), axis=1)
    # Parts of a longer run end where their symbol does; the whole run was found in a larger one.
    before, after = np.maximum(start - 1, 0), np.minimum(end, len(words) - 1)
    more = (start > 0) & (text_of[before] == text_of[start]) & (words[before] == words[before + period])
    more |= (end < len(words)) & (text_of[after] == text_of[start]) & (words[after] == words[after - period])
    return start[~more], end[~more], period[~more]


def collapse_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with periodic runs cut down to their first period.

    A run is a stretch of at least 24 words that repeats one sequence of words
    three times or more, the last perhaps in part, and that no neighbouring
    word continues.  ``runs`` lists the runs of each text by first word, then
    period: ``start`` (from 0), ``length`` and the smallest ``period``, all in
    words.  The words of a run after its first period are dropped, and the
    others joined by single spaces.  Words are parted by ASCII white space and
    compared in every character.

    Null texts count as empty and have no runs; repeated rows are treated
    alike; an empty table gives an empty result.  A column named ``runs`` is
    replaced, all others are kept.
    """
    kept = [c for c in docs.columns if c != "runs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            words = [t.split() for t in raw_texts(block, text)]
            sizes = np.array(list(map(len, words)), np.int64)
            known: dict[bytes, int] = {}
            ids = np.fromiter((known.setdefault(w, len(known)) for w in chain.from_iterable(words)), np.int64, int(sizes.sum()))
            ends = np.cumsum(sizes)
            text_of = np.repeat(np.arange(len(words)), sizes)
            start, end, period = find_runs(ids, text_of)
            row = text_of[start]
            order = np.lexsort((period, start))
            start, end, period, row = start[order], end[order], period[order], row[order]
            gone = np.cumsum(np.bincount(start + period, minlength=len(ids) + 1) - np.bincount(end, minlength=len(ids) + 1)) > 0
            first = ends - sizes
            for r in np.unique(row).tolist():
                words[r] = [w for w, g in zip(words[r], gone[first[r]:ends[r]].tolist()) if not g]
            offsets = np.searchsorted(row, np.arange(len(words) + 1)).astype(np.int32)
            runs = pa.StructArray.from_arrays([pa.array(c) for c in (start - first[row], end - start, period)], ["start", "length", "period"])
            columns = {c: block.column(c) for c in kept} | {text: pa.array(map(b" ".join, words), pa.binary()).cast(pa.string())}
            yield pa.RecordBatch.from_pydict({**columns, "runs": pa.ListArray.from_arrays(pa.array(offsets), runs)})

    return docs.select(kept).mapInArrow(run, docs.select(kept).withColumn("runs", F.lit(None).cast(RUNS)).schema)
