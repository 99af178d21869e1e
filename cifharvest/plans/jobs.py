"""Runnable jobs: each takes a session and the folder of landed tables and
returns a DataFrame.  Jobs that write put their output in a fresh folder
below the session's shared folder and return what they read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cifharvest.operators import catalog as cat
from cifharvest.operators import ledger as led
from cifharvest.operators import lattices, patterns, peaks, planning, properties as props, realignment, reports, search, structures, triage
from cifharvest.operators.common import spread_scan, written
from cifharvest.operators.custom_properties import custom_property_rows
from cifharvest.plans.harvest import Harvest
from cifharvest.plans.resume import ResumableHarvest
from cifharvest.plans.runner import HarvestRunner
from cifharvest.session import fresh_output_dir
from cifharvest.sinks.dataset_csv import DATASET_SCHEMA, DatasetCsv
from cifharvest.sinks.ledger_store import LedgerStore
from cifharvest.sinks.payloads import PayloadStore, STORE_COLUMNS, stored_for, stored_payloads
from cifharvest.sources.landed import Landed


def _h(spark: SparkSession, data_dir: str) -> Harvest:
    return Harvest(Landed.load(spark, data_dir))


def _catalog(h: Harvest) -> DataFrame:
    """The catalogue scan, spread over the cores for per-entry formula work."""
    return spread_scan(h.landed.catalog)


def _set_apart(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` with a folder each for accepted and rejected ones; read them back."""
    out = fresh_output_dir(rows.sparkSession, name)
    rows.write.partitionBy("accepted").parquet(out)
    return rows.sparkSession.read.schema(rows.schema).parquet(out).select(rows.columns)


def _accepted(rows: DataFrame, name: str) -> DataFrame:
    return _set_apart(rows, name).filter("accepted")


# --- datasets -------------------------------------------------------------

def harvest_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every configuration (payloads, rejects, datasets, lookups, ledger)
    and return the normal-mode datasets as written."""
    runner = HarvestRunner(Landed.load(spark, data_dir), fresh_output_dir(spark, "harvest"))
    return runner.run()


def harvest_dataset_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    runner = HarvestRunner(Landed.load(spark, data_dir), fresh_output_dir(spark, "harvest-dedupe"))
    runner.write_datasets(dedupe=True)
    return runner.datasets.read()


def lookup_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    runner = HarvestRunner(Landed.load(spark, data_dir), fresh_output_dir(spark, "lookup"))
    runner.write_lookups()
    runner.store_payloads(mode="test")
    return runner.lookups.read()


def lookup_dataset_keep_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).lookup_dataset(keep_invalid=True)


def write_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    runner = HarvestRunner(Landed.load(spark, data_dir), fresh_output_dir(spark, "datasets"))
    runner.write_datasets()
    return runner.datasets.read()


def dataset_latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every run into a kept current dataset and return it."""
    runner = HarvestRunner(Landed.load(spark, data_dir), fresh_output_dir(spark, "current-dataset"))
    return runner.update_current().drop("started_at")


def formula_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).formula_drift()


def null_fill_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).null_fill()


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).enrich_left_join()


def drop_invalid_formulas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the property rows, those whose formula does not reduce apart, and return the valid ones."""
    rows = _h(spark, data_dir).reduced_properties
    return _accepted(rows.withColumn("accepted", F.col("reduced_formula").isNotNull()), "valid-formulas").drop("accepted")


def complete_search_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's complete dataset as CSV, found ids without a valid formula apart."""
    rows = _accepted(_h(spark, data_dir).complete_search_dataset(), "complete-rows").drop("accepted")
    datasets = DatasetCsv(spark, fresh_output_dir(spark, "complete-datasets"), f"{DATASET_SCHEMA}, cif_path string")
    datasets.write(rows)
    return datasets.read()


def custom_property_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows of runs with their own properties, rejected chunks and rows apart; return the valid rows."""
    h = _h(spark, data_dir)
    chunks = h.landed.table("custom_property_responses")
    props.rejected_chunks(chunks).write.parquet(fresh_output_dir(spark, "custom-rejected-chunks"))
    return _accepted(custom_property_rows(spread_scan(chunks), h.en_map), "custom-properties").drop("accepted")


def resumable_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all normal runs on one store, each resuming from the ledger written there."""
    return ResumableHarvest(Landed.load(spark, data_dir), fresh_output_dir(spark, "resumable")).run()


# --- search side ----------------------------------------------------------

def search_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_grid(Landed.load(spark, data_dir).runs).select("run_id", "anion", "num_elements", "query")


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return search.catalog_search(landed.runs, landed.catalog)


def xml_extract_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.xml_extract_ids(Landed.load(spark, data_dir).searches)


def filter_numeric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.filter_numeric_ids(search.xml_extract_ids(Landed.load(spark, data_dir).searches))


def union_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).hits


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).distinct_hits


def hit_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return search.hit_multiplicity(landed.searches, landed.runs)


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return triage.response_triage(landed.searches, landed.properties, landed.payloads)


def search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return planning.search_plan(h.landed.catalog, h.ledger)


# --- ledger and resume ----------------------------------------------------

def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).ledger


def explicit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).explicit_ids


def sample_ledger_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).sampled_ids


def pending_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).pending


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).resume_after_stop()


def run_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).run_history_replay()


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every payload kind, then append the ledger rows it must gain."""
    landed = Landed.load(spark, data_dir)
    h = Harvest(landed)
    root = fresh_output_dir(spark, "ledger-append")
    store = PayloadStore(spark, f"{root}/payloads")
    runs = landed.runs.select("run_id", "anions", "num_elements")
    wanted = (runs.withColumn("kind", F.lit("cif")).unionByName(runs.withColumn("kind", F.lit("image")))
              .unionByName(runs.withColumn("kind", F.lit("xy"))))
    store.write(stored_for(landed.placed_payloads, wanted))
    ledger = LedgerStore(spark, f"{root}/ledger")
    return ledger.append(led.ledger_append(h.ledger, landed.payloads, ledger.typed()))


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compacted typed ledger and its text form; return the typed rows."""
    from cifharvest.sinks.ledger_compact import compact_ledger
    return compact_ledger(Landed.load(spark, data_dir).ledger_lines, fresh_output_dir(spark, "ledger-compact"))


# --- property chunks ------------------------------------------------------

def parse_property_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    return props.parse_property_tsv(Landed.load(spark, data_dir).properties)


def project_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return props.project_properties(landed.properties, landed.runs)


def validate_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the verdict on every chunk, rejected chunks in a folder of their own with their bodies."""
    chunks = Landed.load(spark, data_dir).properties
    judged = props.validate_chunk_counts(chunks, keep=("body",))
    return _set_apart(judged.withColumn("body", F.when(~F.col("accepted"), F.col("body"))), "chunk-counts").drop("body")


def attach_ids_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).properties


def chunk_realignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all property lines, those without a place apart, and return the others with their ids."""
    landed = Landed.load(spark, data_dir)
    rows = realignment.realigned_lines(spread_scan(landed.properties), landed.catalog)
    return _accepted(rows.withColumn("accepted", F.col("id").isNotNull()), "realigned-lines").drop("accepted")


def union_property_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _h(spark, data_dir).properties.select("run_id", "id", "CollectionCode", "StructuredFormula")


def rejected_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return props.rejected_chunks(Landed.load(spark, data_dir).properties)


def property_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    from cifharvest.operators.chunks import chunk_manifest
    h = _h(spark, data_dir)
    return chunk_manifest(h.driving_ids, 500, "chunk_no")


def cif_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    from cifharvest.operators.chunks import chunk_manifest
    return chunk_manifest(_h(spark, data_dir).pending, 1000, "batch_no")


# --- formulas and catalogue -----------------------------------------------

def formula_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return cat.formula_elements(h.landed.catalog, h.en_map)


def reduced_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return cat.reduced_formula_table(h.landed.catalog, h.en_map)


def catalog_reduced_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return cat.catalog_reduced_formulas(_catalog(h), h.en_map)


def formula_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return cat.formula_rejects(_catalog(h), h.en_map)


def polymorph_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return cat.polymorph_groups(_catalog(h), h.en_map)


def chemical_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return cat.chemical_systems(_catalog(h), h.en_map)


def element_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return cat.element_frequency(_catalog(h), h.en_map)


def element_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return cat.element_count_mismatch(_catalog(h), h.en_map)


def element_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return cat.element_substitutions(_catalog(h), h.en_map)


def approx_top_formulas(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return cat.approx_top_formulas(_catalog(h), h.en_map)


# --- pattern artifacts ----------------------------------------------------

def merge_pattern_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.merge_pattern_params(Landed.load(spark, data_dir).runs)


def _requests(h: Harvest) -> DataFrame:
    return patterns.pattern_requests(h.landed.runs, h.driving_ids, h.quota_runs)


def pattern_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _requests(_h(spark, data_dir))


def artifact_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return patterns.artifact_paths(h.landed.runs, h.pending, _requests(h))


def _store(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    store = PayloadStore(spark, fresh_output_dir(spark, f"store-{kind}"))
    store.write(stored_payloads(landed.placed_payloads, landed.runs, kind))
    return store.read(kind).select(*STORE_COLUMNS)


def store_cifs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "cif")


def store_pattern_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "image")


def store_xy_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _store(spark, data_dir, "xy")


# --- reports --------------------------------------------------------------

def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    landed = h.landed
    return reports.run_summary(landed.runs, h.ledger, h.hits, h.distinct_hits, h.pending, landed.properties,
                               props.validate_chunk_counts(landed.properties), h.payload_index)


def payload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payload_outcomes(_h(spark, data_dir).payload_index)


def quota_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return reports.quota_stop_report(h.payload_index, h.pending)


def never_downloaded(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return reports.never_downloaded(h.hits, h.ledger, h.payload_index)


def missing_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return reports.missing_artifacts(_requests(h), h.payload_index)


def ledger_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return reports.ledger_consistency(h.ledger, h.stored_cif_ids)


def landing_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated payload table and return it as read back."""
    landed = Landed.load(spark, data_dir)
    out = fresh_output_dir(spark, "payloads-dedupe")
    triage.landing_dedupe(landed.placed_payloads).write.parquet(out)
    from cifharvest.schemas import PAYLOAD_RESPONSES
    return spark.read.schema(PAYLOAD_RESPONSES).parquet(out)


def id_token_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return reports.id_token_anomalies(landed.searches, landed.catalog)


def late_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    timed = triage.response_triage(landed.searches, landed.properties, landed.payloads, with_time=True)
    return reports.late_responses(timed, landed.runs)


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return reports.run_throughput(triage.response_triage(landed.searches, landed.properties, landed.payloads, with_time=True))


def payload_dedupe_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return reports.repeated_downloads(landed.payloads, landed.table("rerun_payload_responses"))


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the verdict on every payload, with the content of invalid ones in a quarantine folder."""
    landed = Landed.load(spark, data_dir)
    checked = reports.payload_checks(landed.payloads).select(
        "response_id", "run_id", "id", "kind", F.when(~F.col("valid"), F.col("content")).alias("content"), "reason", "valid").distinct()
    out = fresh_output_dir(spark, "payload-validation")
    checked.write.partitionBy("valid").parquet(out)
    back = spark.read.schema("response_id bigint, run_id string, id string, kind string, content binary, "
                             "reason string, valid boolean").parquet(out)
    return back.select("response_id", "run_id", "id", "kind", "valid", "reason")


def structure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return structures.structure_table(Landed.load(spark, data_dir).placed_payloads)


def structure_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only formulas of entries with a structure file are reduced."""
    h = _h(spark, data_dir)
    found = written(structures.structure_table(h.landed.placed_payloads), "structures")
    asked = _catalog(h).join(found.select("id"), "id", "left_semi")
    return lattices.structure_duplicates(found, cat.catalog_reduced_formulas(asked, h.en_map))


def pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return structures.pattern_matches(landed.placed_payloads, landed.runs)


def pattern_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    checked = reports.payload_checks(spread_scan(landed.payloads.filter(F.col("kind") == "xy")))
    return peaks.pattern_peaks(checked.filter("valid"), landed.runs)


def cif_size_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return reports.cif_size_by_run(triage.payload_index(landed.payloads, with_size=True))


def payload_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return reports.payload_size_quantiles(triage.payload_index(landed.payloads, with_size=True))


def incomplete_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return reports.incomplete_searches(landed.searches, landed.runs)


def new_entries_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = Landed.load(spark, data_dir)
    return reports.new_entries_per_run(landed.runs, landed.catalog)


def grid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return reports.grid_coverage(h.landed.runs, h.landed.catalog, h.hits, h.stored_cif_ids, h.ledger)


def pending_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return reports.pending_by_cell(h.landed.runs, h.landed.catalog, h.ledger)


def approx_distinct_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _h(spark, data_dir)
    return reports.approx_distinct_hits(h.hits, h.landed.runs)
