"""Accept or reject texts by a table of thresholds for simple measures."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifharvest.llm.common import free_names

WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
#: The most frequent function words of English, German, French and Spanish; they count with a capital first letter, too.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "dans", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "qui", "sur", "un", "une",
    "al", "con", "de", "del", "el", "las", "lo", "los", "para", "por", "que", "se", "su", "y",
)


class Rule(NamedTuple):
    """A text fails if ``measure`` is below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


BASE_RULES = (Rule("n_words", least=20), Rule("repeat_words_share", most=0.3))
RULES = (
    Rule("mean_word_length", 2, 15), Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.05), Rule("repeated_line_share", most=0.3), Rule("capital_share", most=0.4),
)


def failed(rules: Sequence[Rule], measures: dict[str, Column]) -> Column:
    """The table as one expression: the names of the measures that are out of bounds."""
    def out(rule: Rule) -> Column:
        value = measures[rule.measure]
        low = F.lit(False) if rule.least is None else value < rule.least
        return low if rule.most is None else low | (value > rule.most)

    return F.array_compact(F.array(*(F.when(out(rule), rule.measure) for rule in rules)))


def _covered(places: Column) -> Column:
    """How many words lie in the windows that start at ``places``, in order."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(places, start, lambda s, at: F.struct(
        (at + WINDOW_WORDS).alias("end"), (s["n"] + at + WINDOW_WORDS - F.greatest(at, s["end"])).alias("n")), lambda s: s["n"])


def judge_quality(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
                  base_rules: Sequence[Rule] = BASE_RULES) -> DataFrame:
    """``docs`` with the measures of each whole text and the rules that it fails.

    Adds ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in windows of eight that occur twice or more in
    the text (compared by 64-bit hashes); ``base_failed`` and ``failed``, the
    names of the measures out of the bounds of ``base_rules`` and ``rules``.
    Words are parted by ASCII white space.

    Null and empty texts have no words: all counts and shares are zero.
    Repeated rows are judged alike; an empty table gives an empty result.
    Columns named like the added ones are replaced, all others kept.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "failed"]
    kept = [c for c in docs.columns if c not in added]
    whole, words, lines, windows, sorted_windows = free_names(docs, "whole", "words", "lines", "windows", "sorted_windows")
    rows = docs.withColumn(whole, F.coalesce(F.col(text), F.lit(""))).withColumns({
        words: F.regexp_extract_all(whole, F.lit(f"{WORD}+"), F.lit(0)),
        lines: F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long")})
    size = F.size(words)
    window = F.transform(F.sequence(F.lit(0), size - WINDOW_WORDS),
                         lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))
    rows = rows.withColumn(windows, F.when(size >= WINDOW_WORDS, window))
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    rows = rows.withColumn(sorted_windows, F.when(repeats, F.sort_array(F.transform(
        windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    again = F.filter(sorted_windows, lambda w, i: F.coalesce(w["h"] == F.get(sorted_windows, i + 1)["h"], F.lit(False))
                     | F.coalesce(w["h"] == F.get(sorted_windows, i - 1)["h"], F.lit(False)))
    stops = F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS, *map(str.capitalize, STOP_WORDS))))
    rows = rows.withColumns({
        "n_words": size.cast("long"), "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": F.coalesce(_covered(F.sort_array(F.transform(again, lambda w: w["at"]))), F.lit(0)).cast("long")})

    def per(part: Column, total: Column) -> Column:
        return F.coalesce(F.try_divide(part, total), F.lit(0.0))

    n = F.col("n_words")
    measures = {
        "n_words": n, "repeat_words_share": per(F.col("n_repeat_words"), n), "mean_word_length": per(F.col("word_chars"), n),
        "symbols_per_word": per(F.col("n_symbols"), n),
        "stop_word_share": per(stops, n), "repeated_line_share": per(F.col("n_dup_lines"), F.size(lines)),
        "capital_share": per(F.regexp_count(whole, F.lit(r"\p{Lu}")), F.col("word_chars")),
    }
    return rows.select(*kept, *added[:5], failed(base_rules, measures).alias("base_failed"), failed(rules, measures).alias("failed"))
