"""Normal runs one after another on one store, each resuming from its ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.operators.common import normal_runs
from cifharvest.operators.ledger import trimmed_lines
from cifharvest.operators.search import union_search_results
from cifharvest.sinks.payloads import PayloadStore, stored_payloads
from cifharvest.sinks.versioned import read_or_empty
from cifharvest.sources.landed import Landed


class ResumableHarvest:
    """Replays the landed normal runs, in order of their start, on the store below ``root``.

    Each run judges its ids by the ledger that earlier ones wrote there, stores
    its structure files, then adds its own ledger batch and is marked as
    finished.  A new session on the same root goes on with the
    first unfinished run, and repeating a run rewrites only its own output.
    """

    def __init__(self, landed: Landed, root: str):
        self.landed, self.spark, self.root = landed, landed.spark, root.rstrip("/")
        self.payloads = PayloadStore(self.spark, f"{self.root}/payloads")

    def ledger(self) -> DataFrame:
        """Finished ids with the run that stored them; batch 0 was carried over."""
        return read_or_empty(self.spark, f"{self.root}/ledger", "id string, run_id string, batch int")

    def report(self) -> DataFrame:
        """What each finished run skipped, stored and left open."""
        return read_or_empty(self.spark, f"{self.root}/report", "run_id string, id string, state string, stored_by string, batch int")

    def run(self, runs: int | None = None) -> DataFrame:
        """Finish all runs, or the next ``runs`` unfinished ones, and return the report."""
        order = [r["run_id"] for r in normal_runs(self.landed.runs).orderBy("started_at", "run_id").select("run_id").collect()]
        finished = {r["batch"] for r in read_or_empty(self.spark, f"{self.root}/finished", "batch int").collect()}
        if not finished:
            carried = trimmed_lines(self.landed.ledger_lines.filter(F.col("run_id").isNull()))
            self._write(carried.select("id", "run_id").distinct(), "ledger", 0)
        left = [(batch, run_id) for batch, run_id in enumerate(order, 1) if batch not in finished]
        for batch, run_id in left[:runs]:
            self._harvest(batch, run_id)
        return self.report().drop("batch")

    def _write(self, rows: DataFrame, table: str, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch}")

    def _harvest(self, batch: int, run_id: str) -> None:
        own = F.col("run_id") == run_id
        found = union_search_results(self.landed.searches.filter(own)).select("id").distinct()
        held = self.ledger().filter(F.col("batch") < batch).select("id", F.col("run_id").alias("stored_by"), F.lit(True).alias("held"))
        files = self.landed.placed_payloads.filter(own & (F.col("kind") == "cif") & (F.col("status") == 200))
        landed = files.select("id", F.lit(True).alias("landed")).distinct()
        state = F.when(F.col("held"), "skipped").when(F.col("landed"), "stored").otherwise("open")
        judged = found.join(held, "id", "left").join(landed, "id", "left").withColumn("state", state)
        self._write(judged.select(F.lit(run_id).alias("run_id"), "id", "state", F.when(
            F.col("state") == "stored", run_id).otherwise(F.col("stored_by")).alias("stored_by")), "report", batch)
        stored = self.report().filter((F.col("batch") == batch) & (F.col("state") == "stored")).select("id", "run_id")
        self.payloads.write(stored_payloads(files.join(stored.select("id"), "id", "left_semi"), self.landed.runs, "cif"))
        self._write(stored, "ledger", batch)
        self.spark.range(1).select(F.lit(batch).alias("batch")).write.mode("append").parquet(f"{self.root}/finished")
