"""Judge urls by rules for hosts and paths, and by boosted trees, trained on people's verdicts, where no rule fits."""

from __future__ import annotations

import string

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifharvest.llm.boosting import fit_score
from cifharvest.llm.common import staged

#: Host and path prefix, and the verdict; a rule fits the host and all its subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BLOCK_FROM = 0.5


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + F.lit(3)))


def host_of(url: Column) -> Column:
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{prefix}")
        found = F.when(fits, rule).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character of a host name."""
    share = F.transform(F.array_distinct(F.split(text, "")), lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text))
    return F.when(F.length(text) > 0, F.aggregate(share, F.lit(0.0), lambda total, s: total - F.when(s > 0, s * F.log2(s)).otherwise(0.0))).otherwise(0.0)


def _count(text: Column, marks: str) -> Column:
    return F.length(text) - F.length(F.translate(text, marks, ""))


def lexical_features(usual_rate: float | None) -> dict[str, Column]:
    """Lengths, depth, digit and hyphen counts, entropy, parameters and suffix rate of a url in its parts."""
    host, path, whole = F.col("host"), F.col("path"), F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(whole), F.lit(1))
    return {
        "url_length": F.length(whole), "host_length": F.length(host), "path_length": F.length(path), "path_depth": _count(path, "/"),
        "host_labels": _count(host, "."), "host_hyphens": _count(host, "-"), "host_digits": _count(host, string.digits),
        "path_digits": _count(path, string.digits), "digit_ratio": _count(whole, string.digits) / size,
        "host_entropy": _entropy(host), "parameters": _count(whole, "=&"), "suffix_rate": F.coalesce("rate", F.lit(usual_rate or 0.0)),
    }


def agreed_verdicts(verdicts: DataFrame) -> DataFrame:
    """One row per url on which most people agree: ``url``, ``host``, ``wanted`` and ``votes``.

    ``verdicts`` holds ``url``, ``judge``, ``wanted``, ``judged_at`` and
    ``verdict_id``.  A person's last verdict counts; null ones (unsure) do not.
    """
    last = verdicts.filter(F.col("wanted").isNotNull()).groupBy("url", "judge").agg(
        F.max(F.struct("judged_at", "verdict_id", "wanted")).alias("last"))
    votes = last.groupBy("url").agg(F.count("*").cast("int").alias("votes"), F.count_if("last.wanted").alias("yes"))
    after = F.coalesce(_after_scheme(F.col("url")), F.col("url"))
    return votes.filter(2 * F.col("yes") != F.col("votes")).select(
        "url", F.lower(F.regexp_extract(after, "^[^/?#]*", 0)).alias("host"), (2 * F.col("yes") > F.col("votes")).alias("wanted"), "votes")


class UrlModel(NamedTuple):
    """Trees as SQL over a struct ``form`` (None if all labels are alike), unwanted shares by suffix, and in all."""

    trees: str | None
    rates: DataFrame
    usual: float | None


def _with_parts(rows: DataFrame, url: str) -> DataFrame:
    """The rows as one column ``row``, so that their names are free, with the parts of their urls."""
    return rows.select(F.struct("*").alias("row"), F.col(url).alias("url")).withColumns(
        {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).withColumn("suffix", F.substring_index("host", ".", -1))


def train(labelled: DataFrame, url: str = "url", wanted: str = "wanted") -> UrlModel:
    """Fit boosted trees to urls that people want or not.

    The share of unwanted urls below a suffix is a feature too.  For training
    it comes from the other half of the hosts, so no url sees its own label.
    """
    rows = _with_parts(labelled, url).withColumn("bad", F.when(F.col(f"row.{wanted}"), 0.0).otherwise(1.0))
    rows = rows.filter(F.col(f"row.{wanted}").isNotNull()).withColumn("half", F.pmod(F.xxhash64("host"), F.lit(2)))
    sums = staged(rows.groupBy("suffix", "half").agg(F.sum("bad").alias("sum"), F.count("*").alias("n")), "suffix-rates")
    total = sums.agg(F.sum("sum") / F.sum("n")).first()[0]
    others = sums.select("suffix", (1 - F.col("half")).alias("half"), (F.col("sum") / F.col("n")).alias("rate"))
    rows = rows.join(others, ["suffix", "half"], "left")
    trees = fit_score(rows, lexical_features(total), "bad", "form", key="url")
    return UrlModel(trees, sums.groupBy("suffix").agg((F.sum("sum") / F.sum("n")).alias("rate")), total)


def _with_chance(rows: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``chance``, how likely each url is unwanted; null if the model has seen no labels."""
    if model.trees is None:
        return rows.withColumn("chance", F.lit(model.usual).cast("double"))
    rated = rows.join(model.rates, "suffix", "left")
    form = F.struct(*(c.cast("double").alias(n) for n, c in lexical_features(model.usual).items()))
    return rated.withColumn("form", form).withColumn("chance", F.expr(model.trees))


def predict_held_out(labelled: DataFrame, folds: int = 4) -> DataFrame:
    """``labelled`` (with ``url``, ``host`` and ``wanted``) with ``predicted``, by trees that saw no url of the same host.

    One host is a fold of its own and the others are dealt out, so each fold
    has others to learn from unless there is only one host.
    """
    first = labelled.agg(F.min("host")).first()[0]
    fold = F.when(F.col("host") == first, 0).otherwise(1 + F.pmod(F.xxhash64("host"), F.lit(folds)))
    rows = staged(labelled.withColumn("fold", fold.cast("int")), "labelled-urls")
    found = None
    for i in range(folds + 1):
        held = _with_chance(_with_parts(rows.filter(F.col("fold") == i), "url"), train(rows.filter(F.col("fold") != i)))
        judged = held.select("row.*", (F.col("chance") < BLOCK_FROM).alias("predicted"))
        found = judged if found is None else found.unionByName(judged)
    return found.drop("fold")


def judge(pages: DataFrame, labelled: DataFrame, url: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits and the ``verdict`` allow or block.

    The longest fitting rule decides.  Other urls are judged by their form:
    lengths, depth, digits, entropy, parameters and suffix, as boosted trees
    have learned from ``labelled`` urls (``url``, ``wanted``).  A null url or
    one without ``://`` has an empty host and path and is allowed, as is
    everything when nothing is labelled.  Repeated rows are judged alike; an
    empty table gives an empty result.  Columns named like the added ones are
    replaced; all others are kept.
    """
    kept = [F.col("row")[c].alias(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = _with_chance(_with_parts(pages, url), train(labelled)).withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")]
    by_form = F.when((F.col("host") != "") & (F.col("chance") >= BLOCK_FROM), "block").otherwise("allow")
    return judged.select(*kept, "host", "path", "rule", F.coalesce(by_rule, by_form).alias("verdict"))
