"""The typed ledger and its plain one-id-per-line text form."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifharvest.schemas import TYPED_LEDGER
from cifharvest.sinks.versioned import no_rows


class LedgerStore:
    """Append-only typed ledger below ``root``.

    ``typed/`` holds (id, kind, run_id, received_at) rows in one folder per
    append batch; ``text/`` holds the same appends as plain lines of structure
    file ids, which the raw ledger reader understands.  An append computes its
    rows before writing them, so repeating it adds nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def typed(self) -> DataFrame:
        try:
            df = self.spark.read.schema(TYPED_LEDGER).parquet(f"{self.root}/typed")
            return df.select(*TYPED_LEDGER.fieldNames())
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return no_rows(self.spark, TYPED_LEDGER)

    def append(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new batch and return that batch as read back.

        The batch is written to its own folder first; the text form follows,
        so the text never names an id the typed ledger lacks.
        """
        batch = f"{self.root}/typed/batch={uuid.uuid4().hex[:12]}"
        rows.select(*TYPED_LEDGER.fieldNames()).write.mode("error").parquet(batch)
        written = self.spark.read.schema(TYPED_LEDGER).parquet(batch)
        (written.filter(F.col("kind") == "cif").select("id").write.mode("append").text(f"{self.root}/text"))
        return written

    def text_lines(self) -> DataFrame:
        """The text form as ledger lines (line, run_id, logged_at)."""
        try:
            df = self.spark.read.text(f"{self.root}/text")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], "line string, run_id string, logged_at timestamp")
        return df.select(F.col("value").alias("line"), F.lit(None).cast("string").alias("run_id"),
                         F.lit(None).cast("timestamp").alias("logged_at"))
