"""The harvest and lookup plans over one set of landed tables.

:class:`Harvest` holds the derived tables every plan shares (found ids, the
ledger, pending ids, attached property rows) so that one plan builds each of
them once.  All results are lazy DataFrames; writes live in
:mod:`cifharvest.plans.runner`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.functions.formula import electronegativity_map
from cifharvest.functions.paths import artifact_path, run_folder
from cifharvest.operators import ledger as ledger_ops
from cifharvest.operators import search, triage
from cifharvest.operators.common import normal_runs, spread_scan, test_runs
from cifharvest.operators.enrich import DATASET_COLUMNS, null_fill_properties, with_reduced
from cifharvest.operators.properties import attach_ids_by_position
from cifharvest.sources.landed import Landed


class Harvest:
    """Derived tables and dataset plans of one landed harvest."""

    def __init__(self, landed: Landed, stored: DataFrame | None = None):
        """``stored`` holds typed ledger rows that count beside the landed ledger."""
        self.landed, self.stored = landed, stored

    @cached_property
    def en_map(self):
        return electronegativity_map(self.landed.elements)

    @cached_property
    def hits(self) -> DataFrame:
        """Accepted search hits of every run, one row per occurrence."""
        return search.union_search_results(self.landed.searches)

    @cached_property
    def normal_hits(self) -> DataFrame:
        return self.hits.join(normal_runs(self.landed.runs).select("run_id"), "run_id", "left_semi")

    @cached_property
    def ledger(self) -> DataFrame:
        lines = self.landed.ledger_lines
        if self.stored is not None:
            lines = lines.unionByName(self.stored.filter(F.col("kind") == "cif").select(
                F.col("id").alias("line"), "run_id", F.col("received_at").alias("logged_at")))
        return ledger_ops.ledger_scan(lines)

    @cached_property
    def distinct_hits(self) -> DataFrame:
        return self.normal_hits.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("n_hits"))

    @cached_property
    def pending(self) -> DataFrame:
        return ledger_ops.pending_ids(self.distinct_hits, self.landed.runs, self.ledger)

    @cached_property
    def payload_index(self) -> DataFrame:
        return triage.payload_index(self.landed.payloads)

    @cached_property
    def quota_runs(self) -> DataFrame:
        return triage.quota_runs(self.landed.payloads)

    @cached_property
    def properties(self) -> DataFrame:
        """Id-attached property rows of accepted chunks."""
        return attach_ids_by_position(spread_scan(self.landed.properties), self.landed.runs)

    @cached_property
    def reduced_properties(self) -> DataFrame:
        """Property rows with their reduced formula, computed where the rows
        are produced (spread over the cores) rather than after a join."""
        return self._reduced(self.properties)

    def _reduced(self, props: DataFrame) -> DataFrame:
        return with_reduced(props.select("run_id", "id", "CollectionCode", "StructuredFormula"), self.en_map)

    @cached_property
    def explicit_ids(self) -> DataFrame:
        """Each test run's given ids exactly as given: (run_id, pos, id)."""
        return (test_runs(self.landed.runs).filter(F.size("test_ids") > 0)
                .select("run_id", F.posexplode("test_ids").alias("pos", "id"))
                .withColumn("pos", F.col("pos").cast("int")))

    @cached_property
    def sampled_ids(self) -> DataFrame:
        return ledger_ops.sample_ledger_ids(self.landed.runs, self.ledger)

    @cached_property
    def test_driving_ids(self) -> DataFrame:
        """Distinct resolved ids of test runs: given ids, or the ledger sample."""
        return (self.explicit_ids.select("run_id", "id")
                .unionByName(self.sampled_ids.select("run_id", "id")).distinct())

    @cached_property
    def driving_ids(self) -> DataFrame:
        """Ids each run requests properties for: pending (normal) or resolved (test)."""
        return self.pending.unionByName(self.test_driving_ids)

    @cached_property
    def stored_cif_ids(self) -> DataFrame:
        """(run_id, id) with a status-200 structure file."""
        return (self.landed.payloads.filter((F.col("kind") == "cif") & (F.col("status") == 200))
                .select("run_id", "id").distinct())

    def harvest_dataset(self, dedupe: bool = False) -> DataFrame:
        """Normal-mode dataset of every run not stopped by the quota: each hit
        occurrence of a pending id joined to its property rows, rows with a
        formula that does not reduce dropped."""
        # Stopped runs leave the small run table first, so hits are not shuffled by run.
        runs = normal_runs(self.landed.runs).select("run_id", "started_at").join(self.quota_runs, "run_id", "left_anti")
        pending_hits = ledger_ops.held_before(self.hits.join(runs, "run_id"), self.ledger).select("run_id", "id")
        valid = self.reduced_properties.filter(F.col("reduced_formula").isNotNull())
        rows = pending_hits.join(valid, ["run_id", "id"]).select(*DATASET_COLUMNS)
        return rows.distinct() if dedupe else rows

    def lookup_dataset(self, keep_invalid: bool = False) -> DataFrame:
        """Test-mode dataset: resolved ids of each test run left-joined to its
        property rows, one row per distinct value; without ``keep_invalid``
        ids with no valid reduced formula are dropped."""
        # Keep test-run rows before reducing: the reduction is the costly part.
        test = test_runs(self.landed.runs).select("run_id")
        props = self._reduced(self.properties.join(test, "run_id", "left_semi"))
        rows = self.test_driving_ids.join(props, ["run_id", "id"], "left")
        if not keep_invalid:
            rows = rows.filter(F.col("reduced_formula").isNotNull())
        return rows.select(*DATASET_COLUMNS).distinct()

    def null_fill(self) -> DataFrame:
        return null_fill_properties(self.driving_ids, self.properties, self.landed.runs, self.quota_runs)

    def enrich_left_join(self) -> DataFrame:
        props = self.properties.select("run_id", "id", "CollectionCode", "StructuredFormula")
        return self.normal_hits.select("run_id", "id").join(props, ["run_id", "id"], "left")

    def formula_drift(self) -> DataFrame:
        """Attached property rows whose reduced formula differs from the
        catalogue's for the same id.

        Property lines carry no id and are matched to ids by position, so a
        reordered response is silently mislabelled; comparing each attached
        formula with the catalogue entry of its id exposes such chunks.  Only
        pairs whose texts differ are reduced.
        """
        catalog = self.landed.catalog.select("id", F.col("StructuredFormula").alias("catalog_formula"))
        props = self.properties.select("run_id", "id", F.col("StructuredFormula").alias("property_formula"))
        pairs = props.join(catalog, "id").filter(~F.col("property_formula").eqNullSafe(F.col("catalog_formula")))
        pairs = with_reduced(pairs, self.en_map, "catalog_formula", "catalog_reduced")
        return (with_reduced(pairs, self.en_map, "property_formula", "property_reduced")
                .filter(~F.col("property_reduced").eqNullSafe(F.col("catalog_reduced")))
                .select("run_id", "id", "catalog_formula", "property_formula", "catalog_reduced",
                        "property_reduced"))

    def complete_search_dataset(self) -> DataFrame:
        """Every entry each normal run found, in the ledger or not, with its
        latest properties and structure file from any run.

        ``accepted`` is false where the entry has no valid formula.
        """
        received = self.landed.properties.select("chunk_id", "received_at")
        props = self.properties.join(received, "chunk_id").groupBy("id").agg(F.max(F.struct(
            "received_at", "chunk_id", "pos", "CollectionCode", "StructuredFormula")).alias("p"))
        found = self.distinct_hits.select("run_id", "id")
        latest = with_reduced(props.select("id", "p.CollectionCode", "p.StructuredFormula"), self.en_map)
        folders = self.landed.runs.select("run_id", run_folder(F.col("anions"), F.col("num_elements")).alias("folder"))
        files = (self.landed.payloads.filter((F.col("kind") == "cif") & (F.col("status") == 200))
                 .select("run_id", "id", "received_at", "response_id").join(folders, "run_id")
                 .groupBy("id").agg(F.max(F.struct("received_at", "response_id", "folder")).alias("f"))
                 .select("id", artifact_path(F.col("f.folder"), F.lit("cif"), F.col("id")).alias("cif_path")))
        return (found.join(latest, "id", "left").join(files, "id", "left")
                .withColumn("accepted", F.col("reduced_formula").isNotNull()))

    def resume_after_stop(self) -> DataFrame:
        """Pending ids of each normal run that it did not store."""
        return self.pending.join(self.stored_cif_ids, ["run_id", "id"], "left_anti")

    def run_history_replay(self) -> DataFrame:
        """Pending ids per normal run with the ledger rebuilt by replaying runs.

        The replayed ledger before run R holds the carried-over lines plus
        every id stored by an earlier normal run, whatever was pending then,
        so the replay has a closed form: one anti join against the earliest
        replay time of each id, instead of a loop over runs.
        """
        runs = normal_runs(self.landed.runs).select("run_id", "started_at")
        carried = (ledger_ops.trimmed_lines(self.landed.ledger_lines.filter(F.col("run_id").isNull()))
                   .select("id", F.lit(None).cast("timestamp").alias("t")))
        stored = (self.stored_cif_ids.join(runs, "run_id")
                  .select("id", F.col("started_at").alias("t")))
        # Carried-over ids are held from the start: a null time sorts first.
        replayed = (carried.unionByName(stored).groupBy("id")
                    .agg(F.min(F.struct(F.col("t").isNotNull().alias("k"), "t")).alias("m"))
                    .select("id", F.col("m.t").alias("first_logged_at")))
        timed = self.distinct_hits.select("run_id", "id").join(runs, "run_id")
        return ledger_ops.held_before(timed, replayed).select("run_id", "id")
