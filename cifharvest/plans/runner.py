"""Running a harvest: compute, then write in a safe order.

:class:`HarvestRunner` dispatches each run configuration by its mode.  Normal
runs store their landed payloads, then their datasets, then append stored ids
to the typed ledger; test runs write a lookup dataset and pattern artifacts
but never touch the ledger.  Every write replaces only the partitions of the
runs it covers, so a rerun of one run leaves the others' output alone.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.operators.common import normal_runs, test_runs
from cifharvest.operators.ledger import ledger_append
from cifharvest.operators.properties import rejected_chunks
from cifharvest.plans.harvest import Harvest
from cifharvest.sinks.dataset_csv import DatasetCsv
from cifharvest.sinks.ledger_store import LedgerStore
from cifharvest.sinks.payloads import PayloadStore, stored_for
from cifharvest.sinks.versioned import VersionedTable
from cifharvest.sources.landed import Landed


CURRENT_SCHEMA = ("id string, run_id string, started_at timestamp, CollectionCode bigint, "
                  "StructuredFormula string, reduced_formula string")


class HarvestRunner:
    """Writes the outputs of one landed harvest below ``root``.

    The ledger kept there counts as well as the landed one: a run skips what
    earlier runs on the same root had stored when it started.
    """

    def __init__(self, landed: Landed, root: str):
        self.landed, self.root = landed, root.rstrip("/")
        spark = landed.spark
        self.payloads = PayloadStore(spark, f"{self.root}/payloads")
        self.datasets = DatasetCsv(spark, f"{self.root}/datasets")
        self.lookups = DatasetCsv(spark, f"{self.root}/lookups")
        self.ledger = LedgerStore(spark, f"{self.root}/ledger")
        self.current = VersionedTable(spark, f"{self.root}/current", CURRENT_SCHEMA)

    def harvest(self, run_ids: list[str] | None = None) -> Harvest:
        """The plans over the landed tables and the kept ledger, reading only the given runs' chunks and pages."""
        landed = self.landed
        if run_ids is not None:
            own = {t: landed.table(t).filter(F.col("run_id").isin(run_ids)) for t in ("property_responses", "search_responses")}
            landed = replace(landed, frames={**landed.frames, **own})
        return Harvest(landed, self.ledger.typed())

    def _runs(self, run_ids: list[str] | None, mode: str | None = None) -> DataFrame:
        runs = self.landed.runs
        if mode is not None:
            runs = runs.filter(F.col("mode") == mode)
        return runs if run_ids is None else runs.filter(F.col("run_id").isin(run_ids))

    def store_payloads(self, run_ids: list[str] | None = None, mode: str | None = None) -> None:
        """Structure files of normal runs; images and XY exports of runs that ask."""
        runs = self._runs(run_ids, mode).select("run_id", "mode", "anions", "num_elements",
                                                 "download_ppimg", "get_xy_export")
        wanted = (normal_runs(runs).withColumn("kind", F.lit("cif"))
                  .unionByName(runs.filter("download_ppimg").withColumn("kind", F.lit("image")))
                  .unionByName(runs.filter("get_xy_export").withColumn("kind", F.lit("xy")))
                  .select("run_id", "anions", "num_elements", "kind"))
        self.payloads.write(stored_for(self.landed.placed_payloads, wanted))

    def write_rejects(self, run_ids: list[str] | None = None) -> None:
        runs = self._runs(run_ids).select("run_id")
        (rejected_chunks(self.landed.properties).join(runs, "run_id", "left_semi")
         .hint("rebalance", "run_id").write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
         .parquet(f"{self.root}/rejected_chunks"))

    def write_datasets(self, run_ids: list[str] | None = None, dedupe: bool = False) -> None:
        runs = self._runs(run_ids).select("run_id")
        self.datasets.write(self.harvest(run_ids).harvest_dataset(dedupe).join(runs, "run_id", "left_semi"), runs)

    def update_current(self, run_ids: list[str] | None = None) -> DataFrame:
        """Merge the runs' rows into the current dataset, one row per id, later runs winning.

        What these runs had put there before is replaced; the other runs' rows stay."""
        runs = normal_runs(self._runs(run_ids)).select("run_id", "started_at")
        new = self.harvest(run_ids).harvest_dataset().join(runs, "run_id")
        kept = self.current.read().join(runs, "run_id", "left_anti")
        row = F.struct("started_at", "run_id", "CollectionCode", "StructuredFormula", "reduced_formula")
        merged = kept.unionByName(new).groupBy("id").agg(F.max(row).alias("r"))
        return self.current.replace(merged.select("id", "r.run_id", "r.started_at", "r.CollectionCode",
                                                  "r.StructuredFormula", "r.reduced_formula"))

    def write_lookups(self, run_ids: list[str] | None = None) -> None:
        runs = test_runs(self._runs(run_ids)).select("run_id")
        self.lookups.write(self.harvest(run_ids).lookup_dataset().join(runs, "run_id", "left_semi"), runs)

    def append_ledger(self) -> DataFrame:
        """Record stored structure files not yet in the ledger; last step of a run."""
        stored = (self.payloads.read("cif").select("run_id", "id", "kind")
                  .join(self.landed.payloads.select("run_id", "id", "kind", "received_at", "response_id",
                                                    "status"),
                        ["run_id", "id", "kind"]))
        delta = ledger_append(self.harvest().ledger, stored, self.ledger.typed())
        return self.ledger.append(delta)

    def run(self, run_ids: list[str] | None = None, dedupe: bool = False) -> DataFrame:
        """Full run: payloads, rejects, datasets and lookups, then the ledger.
        Returns the normal-mode datasets as read back."""
        self.store_payloads(run_ids)
        self.write_rejects(run_ids)
        self.write_datasets(run_ids, dedupe)
        self.write_lookups(run_ids)
        self.append_ledger()
        return self.datasets.read()
