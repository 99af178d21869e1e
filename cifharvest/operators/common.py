"""Helpers shared by the operators: run selection and distributed ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cifharvest.session import fresh_output_dir

NORMAL, TEST = "normal", "test"

# Bits of monotonically_increasing_id() that hold the row number in a partition.
_ROW_BITS = 33


def spread_scan(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work over a scan at least one partition per core.

    A large table already scans as many splits and is returned unchanged; a
    small one (a single row group) would otherwise run on one core.  Only call
    this on plans without a shuffle: it asks the plan for its partition count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back, so that the planner
    knows its true size."""
    path = fresh_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def normal_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("mode") == NORMAL)


def test_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("mode") == TEST)


def with_day(df: DataFrame, time: str) -> DataFrame:
    """Add ``day``, the date of ``time``; the year 1 where there is no time, before all others."""
    return df.withColumn("day", F.coalesce(F.to_date(time), F.lit("0001-01-01").cast("date")))


def id_order(id_col: str = "id") -> list[Column]:
    """The request order of ids: shorter first, then by text."""
    return [F.length(id_col), F.col(id_col)]


def integer_text(id_col: Column) -> Column:
    """An id's integer value as text, without leading zeros (``007`` -> ``7``)."""
    return F.regexp_replace(id_col, "^0+(?=[0-9])", "")


def rank_within(df: DataFrame, group: str, order: list[Column], partitions: int | None = None,
                out: str = "rank") -> DataFrame:
    """Add a 0-based ``out`` rank of each row within ``group`` by ``order``.

    A window partitioned by the group would put a whole group (one run's
    pending ids can be a large share of all rows) in one task.  Instead the
    rows are range-partitioned on (group, order) so a big group spreads over
    many tasks, numbered within each partition, and shifted by the counts of
    the same group in earlier partitions.  The offset table has at most one
    row per (partition, group).  Rows must be unique in (group, order), which
    makes the numbering deterministic if a task is recomputed.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group)] + order
    numbered = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                .withColumn("_mid", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright(F.col("_mid"), _ROW_BITS))
                .withColumn("_local", F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1)))
    w = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (numbered.groupBy(group, "_part")
               .agg(F.min("_local").alias("_lo"), F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))))
    return (numbered.join(F.broadcast(offsets.select(group, "_part", "_lo", "_off")), [group, "_part"])
            .withColumn(out, (F.col("_off") + F.col("_local") - F.col("_lo")).cast("long"))
            .drop("_mid", "_part", "_local", "_lo", "_off"))
