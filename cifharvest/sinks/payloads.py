"""Stored payloads: one row per (run, kind, id) with its artifact path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifharvest.functions.paths import artifact_path, run_folder
from cifharvest.operators.triage import first_moved

#: Payloads in one file of the store, about.
FILE_ROWS = 20_000
STORE_COLUMNS = ["run_id", "id", "path", "content"]


def stored_payloads(payloads: DataFrame, runs: DataFrame, kind: str) -> DataFrame:
    """Status-200 responses of one kind for the given runs; see :func:`stored_for`.
    The kind is filtered on the scan itself, so Parquet skips other kinds."""
    return stored_for(payloads.filter(F.col("kind") == kind),
                      runs.select("run_id", "anions", "num_elements", F.lit(kind).alias("kind")))


def stored_for(payloads: DataFrame, wanted: DataFrame) -> DataFrame:
    """Status-200 responses of the (run, kind) pairs in ``wanted``, one per
    (run, kind, id): the latest received (ties: larger response_id), with
    its artifact path.  ``payloads`` have a ``place``, so that landed copies
    count once.  ``wanted`` holds run configurations (run_id, anions,
    num_elements, kind).

    The rows are dealt out as the store's files, each with a share of one run's
    ids.  The latest response of an id is found there, so content moves once."""
    ok = payloads.filter(F.col("status") == 200)
    files = ok.groupBy("run_id", "kind").agg(F.ceil(F.count("*") / FILE_ROWS).alias("files"))
    folders = wanted.select("run_id", "kind", run_folder(F.col("anions"), F.col("num_elements")).alias("folder"))
    folders = F.broadcast(folders.join(files, ["run_id", "kind"]))  # a row for each run and kind
    dealt = (ok.join(folders, ["run_id", "kind"]).withColumn("file", F.pmod(F.xxhash64("id"), "files"))
             .repartition("run_id", "kind", "file"))
    latest = first_moved(dealt, ["run_id", "kind", "file", "id"], F.desc("received_at"), F.desc("response_id"))
    return latest.select("run_id", "id", "kind", artifact_path(F.col("folder"), F.col("kind"), F.col("id")).alias("path"),
                         "content")


class PayloadStore:
    """Parquet store of payloads partitioned by ``run_id`` and ``kind``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, rows: DataFrame) -> None:
        """Replace what is stored for the runs and kinds of ``rows``, as :func:`stored_for` dealt them out."""
        (rows.select("run_id", "kind", "id", "path", "content").write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id", "kind").parquet(self.root))

    def read(self, kind: str | None = None) -> DataFrame:
        df = (self.spark.read.schema("id string, path string, content binary, run_id string, kind string")
              .option("basePath", self.root).parquet(self.root))
        if kind is not None:
            df = df.filter(F.col("kind") == kind)
        return df
