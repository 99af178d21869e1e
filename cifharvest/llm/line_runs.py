"""Delete later copies of line runs that repeat across a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cifharvest.llm.common import blocks, free_names, raw_texts, staged, text_key

#: Enough to take single boilerplate lines, and to spare one- and two-word lines between unique ones.
MIN_WORDS = 3
#: A run with more copies than this, and more than this share of all, meets its first place without a shuffle.
FREQUENT_RUNS, FREQUENT_SHARE = 500, 1e-5
PLACE = ["doc", "text_key", "pos"]


def _ranked(runs_at: DataFrame, names: list[str]) -> DataFrame:
    """Replace the columns ``names`` by one rank in their sorted order; rows alone in their class go."""
    classes = staged(runs_at.groupBy(*names).count().filter("count > 1").drop("count").orderBy(*names)
                     .withColumn("rank", F.monotonically_increasing_id()), "line-ranks")
    return runs_at.join(classes, names).drop(*names)


def _line_ids(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """The repeated lines of each document with their ids: place, ``rank`` and ``words``."""
    lines = docs.select(F.col(id_col).alias("doc"), text_key(text).alias("text_key"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    lines = staged(lines.select(*PLACE, F.xxhash64("line").alias("h"), F.hash("line").alias("g"),
                                F.regexp_count("line", F.lit(r"\S+")).alias("words")), "lines")
    return _ranked(lines, ["h", "g"]).repartition("doc", "text_key").dropDuplicates(PLACE)


def _with_run_lengths(lines: DataFrame, min_words: int) -> DataFrame:
    """Add ``size``: how many lines from here hold ``min_words``; null if the repeated lines end first."""
    stretch = Window.partitionBy("doc", "text_key").orderBy("pos")
    lines = lines.withColumn("island", F.col("pos") - F.row_number().over(stretch))
    island = Window.partitionBy("doc", "text_key", "island")
    so_far = island.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
    after = F.min("pos").over(island.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing))
    to_end = F.when(F.sum("words").over(island) - F.col("before") >= min_words, F.max("pos").over(island) + 1)
    return lines.withColumn("size", F.coalesce(after, to_end) - F.col("pos")).select(*PLACE, "rank", "size")


def _with_first(runs: DataFrame, first: DataFrame, names: list[str]) -> DataFrame:
    """Give each run the first place of its name; runs of a very frequent name stay where they are."""
    most = max(FREQUENT_RUNS, int(runs.count() * FREQUENT_SHARE))
    frequent = F.broadcast(first.filter(F.col("n") > most))  # at most 1 / FREQUENT_SHARE rows
    others = runs.join(frequent.select(names), names, "left_anti").join(first, names)
    return runs.join(frequent, names).unionByName(others)


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """The maximal runs of lines that are later copies: ``doc``, ``text_key``, ``first_line`` and ``n_lines``.

    Lines become ids, and the suffixes of the id sequences are sorted by
    prefix doubling: the ranks of blocks of 1, 2, 4, ... lines come from pairs
    of ranks of half the length.  Suffixes that are alone in their class drop
    out.  From each line, the shortest run of ``min_words`` words is named by
    two overlapping ranked blocks; equal names are an interval of suffixes
    whose common prefix holds the run.  Its first place, by id, text and line,
    is the original, and the others' union is the maximal copied runs.
    """
    runs_at = staged(_with_run_lengths(_line_ids(docs, id_col, text), min_words), "line-blocks")
    longest = runs_at.agg(F.max("size")).first()[0] or 0
    runs, width = None, 1
    while width <= longest:
        last = runs_at.select(F.col("doc").alias("d"), F.col("text_key").alias("k"), F.col("pos").alias("at"), F.col("rank").alias("last"))
        named = (runs_at.filter(F.col("size").between(width, 2 * width - 1))
                 .join(last, F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k"))
                       & (F.col("pos") + F.col("size") - width == F.col("at")))
                 .select(*PLACE, "size", "rank", "last"))
        runs = named if runs is None else runs.union(named)
        width *= 2
        if width <= longest:
            ahead = Window.partitionBy("doc", "text_key").orderBy("pos").rangeBetween(width // 2, width // 2)
            doubled = runs_at.withColumn("next", F.first("rank").over(ahead)).filter("next is not null").withColumnRenamed("rank", "half")
            runs_at = staged(_ranked(doubled, ["half", "next"]), "line-blocks")
    if runs is None:
        return runs_at.select("doc", "text_key", F.col("pos").alias("first_line"), F.col("size").cast("long").alias("n_lines")).limit(0)
    runs = staged(runs, "line-runs")
    place = F.struct(F.col("doc").isNull(), "doc", "text_key", "pos")
    names = ["size", "rank", "last"]
    first = runs.groupBy(*names).agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = _with_first(runs, staged(first, "first-runs"), names).filter(place != F.col("first"))
    order = Window.partitionBy("doc", "text_key").orderBy("pos")
    reach = F.max(F.col("pos") + F.col("size")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = later.withColumn("new", (F.coalesce(reach, F.lit(-1)) < F.col("pos")).cast("int"))
    numbered = opened.withColumn("run", F.sum("new").over(order))
    return numbered.groupBy("doc", "text_key", "run").agg(
        F.min("pos").alias("first_line"), (F.max(F.col("pos") + F.col("size")) - F.min("pos")).cast("long").alias("n_lines")).drop("run")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text",
                          min_words: int = MIN_WORDS, counts: tuple[str, str] = ("n_lines", "n_removed")) -> DataFrame:
    """``docs`` without the later copies of repeated line runs of ``min_words`` words or more.

    Adds the numbers of lines and of removed ones, named by ``counts``, in place
    of columns of these names.  Lines end at line feeds and must be
    equal in every character.  The first copy of a run stays, by id (null
    last), then text.  Null texts stay null with no lines; empty texts have
    one empty line; rows that repeat both id and text count as one document
    and lose the same lines.  An empty table gives an empty result.  All other
    columns are kept.
    """
    names = docs.columns
    key, first, length = free_names(docs, "key", "first", "length")
    runs = repeated_runs(docs, id_col, text, min_words).groupBy("doc", "text_key").agg(
        F.collect_list("first_line").alias(first), F.collect_list("n_lines").alias(length))
    keyed = docs.withColumn(key, text_key(text))
    rows = keyed.join(runs, keyed[id_col].eqNullSafe(runs["doc"]) & (keyed[key] == runs["text_key"]), "left").select(
        *(keyed[c] for c in names), first, length)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            kept, sizes, removed = [], [], []
            for raw, valid, starts, sizes_of in zip(raw_texts(block, text), block.column(text).is_valid().to_pylist(),
                                                  block.column(first), block.column(length)):
                n, gone = (raw.count(b"\n") + 1) * valid, 0
                if starts.is_valid:
                    lines, stays = raw.split(b"\n"), np.ones(n, bool)
                    for a, c in zip(starts.as_py(), sizes_of.as_py()):
                        stays[a:a + c] = False
                    gone = n - int(stays.sum())
                    raw = b"\n".join([line for line, s in zip(lines, stays.tolist()) if s])
                kept.append(raw if valid else None)
                sizes.append(n)
                removed.append(gone)
            columns = {c: block.column(c) for c in names}
            columns[text] = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict({**columns, counts[0]: pa.array(sizes, pa.int64()), counts[1]: pa.array(removed, pa.int64())})

    schema = docs.withColumns({name: F.lit(0).cast("long") for name in counts}).schema
    return rows.mapInArrow(keep, schema)
