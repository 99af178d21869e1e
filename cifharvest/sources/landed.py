"""The landed tables of a harvest, read with explicit schemas.

A harvest lands seven tables in one folder, one Parquet file or folder each:
``catalog_entries``, ``search_responses``, ``property_responses``,
``payload_responses``, ``ledger_lines``, ``harvest_runs`` and ``chem_elements``.
:class:`Landed` reads them lazily; operators take the DataFrames they need.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from cifharvest.schemas import LANDED_SCHEMAS


@dataclass
class Landed:
    """Lazy handle on the landed tables of one folder (or on given frames)."""

    spark: SparkSession
    path: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Landed":
        return cls(spark=spark, path=path.rstrip("/"))

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Landed":
        """Build from DataFrames, e.g. small tables made in a test."""
        return cls(spark=spark, frames=dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.path is None:
                raise KeyError(f"no table {name!r} given")
            location = f"{self.path}/{name}.parquet"
            try:
                self.frames[name] = self.spark.read.schema(LANDED_SCHEMAS[name]).parquet(location)
            except AnalysisException as err:
                # A harvest that has finished nothing yet has no ledger file.
                if name != "ledger_lines" or err.getCondition() != "PATH_NOT_FOUND":
                    raise
                self.frames[name] = self.spark.createDataFrame([], LANDED_SCHEMAS[name])
        return self.frames[name]

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a landed table as a file stream (new files become new rows)."""
        if self.path is None:
            raise KeyError("streams need a landed folder")
        reader = self.spark.readStream.schema(LANDED_SCHEMAS[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A glob keeps the reader working whether the table is one file or a folder.
        return reader.parquet(f"{self.path}/{name}.parquet*")

    def _config(self, name: str) -> DataFrame:
        """A configuration table; the planner broadcasts it by its size."""
        return self.table(name)

    @property
    def catalog(self) -> DataFrame:
        return self.table("catalog_entries")

    @property
    def searches(self) -> DataFrame:
        return self.table("search_responses")

    @property
    def properties(self) -> DataFrame:
        return self.table("property_responses")

    @property
    def payloads(self) -> DataFrame:
        return self.table("payload_responses")

    @property
    def placed_payloads(self) -> DataFrame:
        """The payload responses with ``place``, which tells apart even identical rows."""
        in_files = F.struct("_metadata.file_path", "_metadata.row_index")
        return self.payloads.withColumn("place", in_files if self.path else F.monotonically_increasing_id())

    @property
    def ledger_lines(self) -> DataFrame:
        return self.table("ledger_lines")

    @property
    def runs(self) -> DataFrame:
        """Run configurations."""
        return self._config("harvest_runs")

    @property
    def elements(self) -> DataFrame:
        return self._config("chem_elements")
