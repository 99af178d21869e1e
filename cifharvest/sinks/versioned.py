"""A table that is replaced as a whole, never in place."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def no_rows(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """An empty table that the optimiser recognises, so it removes joins and unions with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(1).filter(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; no rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return no_rows(spark, schema)


class VersionedTable:
    """Versions of a table below ``root``; readers see the last complete one.

    A version becomes current when its name is added to ``versions``, after all
    its files are written, so a crash leaves the old version in force.  With
    ``text_column``, each version also has that column as plain lines.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, text_column: str | None = None):
        self.spark, self.root, self.schema, self.text_column = spark, root.rstrip("/"), schema, text_column

    def _current(self) -> str | None:
        return read_or_empty(self.spark, f"{self.root}/versions", "name string").agg(F.max("name")).first()[0]

    def read(self) -> DataFrame:
        current = self._current()
        if current is None:
            return no_rows(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/data/{current}")

    def read_text(self) -> DataFrame:
        """The current version's lines (``value``)."""
        current = self._current()
        return self.spark.read.text(f"{self.root}/text/{current}") if current else no_rows(self.spark, "value string")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version, make it current and read it back."""
        number = int((self._current() or "0").split("-")[0]) + 1
        name = f"{number:08d}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.root}/data/{name}")
        written = self.spark.read.schema(self.schema).parquet(f"{self.root}/data/{name}")
        if self.text_column:
            written.select(self.text_column).write.text(f"{self.root}/text/{name}")
        self.spark.range(1).select(F.lit(name).alias("name")).write.mode("append").parquet(f"{self.root}/versions")
        return written
