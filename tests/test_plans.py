"""Plan shape: native expressions only, and no window over a whole table."""

import pytest
from pyspark.sql import functions as F

from cifharvest.operators.triage import first_of_each, landing_dedupe
from cifharvest.plans import jobs
from cifharvest.sources.landed import Landed

PLANNED = ["harvest_dataset_dedupe", "pending_ids", "property_chunks", "cif_batches", "catalog_reduced_formulas",
           "polymorph_groups", "sample_ledger_ids", "pattern_requests", "run_summary", "never_downloaded",
           "id_token_anomalies", "store_cifs"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_in_plan(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_formula_filters_stay_above_the_formula(spark, data_root):
    """A filter on the reduced formula must not be pushed below it (that would
    copy the whole expression into the filter)."""
    df = jobs.polymorph_groups(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("aggregate(reverse(") == 1


def test_only_places_are_shuffled_to_leave_out_copies(spark, data_root):
    placed = Landed.load(spark, f"{data_root}/sf0.001").placed_payloads
    for df in (landing_dedupe(placed), first_of_each(placed, ["run_id", "kind", "id"], F.desc("received_at"))):
        text = plan_text(df)
        assert "BroadcastHashJoin" in text and "Exchange hashpartitioning" not in text


def test_scans_prune_columns(spark, data_root):
    df = jobs.pending_ids(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<line:string,logged_at:timestamp>" in text
