"""The download ledger: reading it, resuming against it, and what it must gain.

The raw ledger is an append-only text file of finished ids, one per line,
landed as ``ledger_lines (line, run_id, logged_at)``.  Lines are trimmed of
spaces, tabs and carriage returns; blank lines mean nothing.  The typed
ledger records one row per finished (id, kind).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.operators.common import id_order, normal_runs, test_runs, with_day

LEDGER_TRIM = " \t\r"
SAMPLE_SIZE = 5


def trimmed_lines(lines: DataFrame) -> DataFrame:
    """Non-blank ledger lines with the id trimmed: (id, run_id, logged_at)."""
    return (lines.select(F.btrim("line", F.lit(LEDGER_TRIM)).alias("id"), "run_id", "logged_at")
            .filter(F.col("id") != ""))


def ledger_scan(lines: DataFrame) -> DataFrame:
    """The set of finished ids: (id, first_logged_at, lines)."""
    return (trimmed_lines(lines).groupBy("id")
            .agg(F.min("logged_at").alias("first_logged_at"), F.count(F.lit(1)).alias("lines")))


def ledger_compaction(lines: DataFrame) -> DataFrame:
    """A clean typed ledger: one row per id with the run of its earliest line
    (carried-over lines, with no run, first among equal times)."""
    first = F.min(F.struct("logged_at", F.col("run_id").isNotNull().alias("has_run"), "run_id"))
    return (trimmed_lines(lines).groupBy("id").agg(first.alias("f"))
            .select("id", F.lit("cif").alias("kind"), F.col("f.run_id").alias("run_id"),
                    F.col("f.logged_at").alias("first_logged_at")))


def held_before(ids: DataFrame, ledger: DataFrame, time_col: str = "started_at") -> DataFrame:
    """Rows of ``ids`` whose id the ledger did not hold before ``time_col``.

    An id is held once its first line is older than the row's time; a ledger
    without times (the plain text form) holds its ids from the start.
    """
    held = ledger.select(F.col("id").alias("_lid"), "first_logged_at")
    cond = (F.col("id") == F.col("_lid")) & F.coalesce(
        F.col("first_logged_at") < F.col(time_col), F.lit(True))
    return ids.join(held, cond, "left_anti")


def pending_ids(distinct_hits: DataFrame, runs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each normal run's distinct found ids that its ledger did not hold when it started."""
    timed = distinct_hits.select("run_id", "id").join(
        normal_runs(runs).select("run_id", "started_at"), "run_id")
    return held_before(timed, ledger).select("run_id", "id")


def sample_ledger_ids(runs: DataFrame, ledger: DataFrame, k: int = SAMPLE_SIZE) -> DataFrame:
    """The ``k`` first ledger ids (by length, then text) for each test run that
    names no ids, over the ledger as it was when the run started.

    Of each day's ids only the ``k`` first can be in a later day's sample, so
    runs meet those, and all ids of their own day.
    """
    sampling = (test_runs(runs).filter(F.size("test_ids") == 0)
                .select("run_id", "started_at"))
    starts = with_day(sampling, "started_at")
    logged = with_day(ledger.select("id", "first_logged_at"), "first_logged_at")
    first_of_day = top_k_by_id(logged, "day", k).select("id", F.col("day").alias("earlier"))
    before = starts.join(first_of_day, F.col("earlier") < F.col("day")).select("run_id", "id")  # days by runs
    same_day = logged.join(starts, "day").filter(F.col("first_logged_at") < F.col("started_at")).select("run_id", "id")
    per_run = before.union(same_day)
    return top_k_by_id(per_run, "run_id", k).withColumnRenamed("_rank", "rank").select("run_id", "rank", "id")


def top_k_by_id(df: DataFrame, group: str, k: int, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` first ids per ``group`` by (length, text), ranked 1..k.

    A hot group is cut down in ``salt_buckets`` parallel slices first, so no
    task ever ranks more than one slice of a group.
    """
    from pyspark.sql import Window
    salted = df.withColumn("_salt", F.pmod(F.xxhash64("id"), F.lit(salt_buckets)))
    w1 = Window.partitionBy(group, "_salt").orderBy(*id_order())
    local = salted.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k)
    w2 = Window.partitionBy(group).orderBy(*id_order())
    return (local.drop("_salt", "_r").withColumn("_rank", F.row_number().over(w2))
            .filter(F.col("_rank") <= k))


def ledger_append(ledger: DataFrame, payloads: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Rows the typed ledger must gain: for each (id, kind) with a stored
    payload and not yet recorded, its earliest candidate (ties: smaller
    response_id).  ``typed`` holds (id, kind) rows already recorded; the raw
    ledger's ids count as kind ``cif``."""
    known = ledger.select("id", F.lit("cif").alias("kind"))
    if typed is not None:
        known = known.unionByName(typed.select("id", "kind"))
    first = F.min(F.struct("received_at", "response_id", "run_id"))
    candidates = (payloads.filter(F.col("status") == 200)
                  .groupBy("id", "kind").agg(first.alias("c")))
    return (candidates.join(known, ["id", "kind"], "left_anti")
            .select("id", "kind", F.col("c.run_id").alias("run_id"),
                    F.col("c.received_at").alias("received_at")))
