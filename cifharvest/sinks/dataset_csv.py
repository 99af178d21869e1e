"""Per-run dataset CSV: header, no index, one directory per run."""

from __future__ import annotations

from posixpath import dirname
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Options under which a written value reads back unchanged: nulls are empty
# fields, quotes are doubled, and leading or trailing spaces survive.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
DATASET_SCHEMA = "id string, CollectionCode bigint, StructuredFormula string, reduced_formula string"


class DatasetCsv:
    """CSV datasets below ``root``, partitioned by ``run_id``; writing a run
    again replaces only that run's directory."""

    def __init__(self, spark: SparkSession, root: str, schema: str = DATASET_SCHEMA):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.columns = [field.split()[0] for field in schema.split(", ")]

    def write(self, rows: DataFrame, covered: DataFrame | None = None) -> None:
        """Write the rows of each run; ``covered`` lists the runs (``run_id``)
        they come from, so that one which no longer has rows loses its old ones."""
        before = {} if covered is None else self._files(covered)
        (rows.select(*self.columns, "run_id").hint("rebalance", "run_id").write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
         .partitionBy("run_id").csv(self.root))
        if before:
            after = self._files(covered)
            none = self.spark.createDataFrame([], self.schema)
            for run, file in before.items():
                if after.get(run) == file:  # a rewritten run has new files only
                    none.write.mode("overwrite").options(**CSV_OPTIONS).csv(unquote(dirname(file)))

    def _files(self, runs: DataFrame) -> dict[str, str]:
        """One data file of each of these runs that has rows."""
        try:
            rows = self._read()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        files = rows.select("run_id", F.col("_metadata.file_path").alias("file")).groupBy("run_id").agg(F.max("file").alias("file"))
        return {r["run_id"]: r["file"] for r in files.join(runs, "run_id", "left_semi").collect()}

    def _read(self) -> DataFrame:
        return (self.spark.read.schema(f"{self.schema}, run_id string").options(**CSV_OPTIONS)
                .option("basePath", self.root).csv(self.root))

    def read(self) -> DataFrame:
        return self._read().select("run_id", *self.columns)
