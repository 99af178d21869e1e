"""Reruns, resume, kept versions and datasets of freely chosen properties."""

import datetime as dt
import uuid

import pytest

from cifharvest import schemas
from cifharvest.plans import jobs
from cifharvest.plans.harvest import Harvest
from cifharvest.plans.resume import ResumableHarvest
from cifharvest.plans.runner import HarvestRunner
from cifharvest.reference_sql import reference_sql
from cifharvest.session import shared_dir
from cifharvest.sinks.ledger_compact import compact_ledger, compacted_ledger
from cifharvest.sources.landed import Landed
from compare import diff, duck, rows_of_duck, rows_of_spark

T = dt.datetime(2025, 1, 1)
DAY, HOUR = dt.timedelta(days=1), dt.timedelta(hours=1)


def fresh(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def landed_runs(spark, payloads):
    """Two made-up runs, a day apart, that both find the entries 1 and 2."""
    runs = [(r, "normal", T + i * DAY, ["O-2"], [3], ["CollectionCode", "StructuredFormula"], None, False, "{}", False, "{}")
            for i, r in enumerate("AB")]
    pages = [(i, r, "O-2", 3, 0, 200, "application/xml", "<r><idnums>1 2</idnums></r>", T + i * DAY + HOUR)
             for i, r in enumerate("AB")]
    body = "CollectionCode\tStructuredFormula\t\n7\tNa Cl\t\n8\tFe O\t\n"
    chunks = [(i, r, ["1", "2"], 200, body, T + i * DAY + HOUR) for i, r in enumerate("AB")]
    elements = [("Na", 11, 0.93), ("Cl", 17, 3.16), ("Fe", 26, 1.83), ("O", 8, 3.44)]
    return Landed.of(
        spark, harvest_runs=spark.createDataFrame(runs, schemas.HARVEST_RUNS),
        search_responses=spark.createDataFrame(pages, schemas.SEARCH_RESPONSES),
        property_responses=spark.createDataFrame(chunks, schemas.PROPERTY_RESPONSES),
        payload_responses=spark.createDataFrame(payloads, schemas.PAYLOAD_RESPONSES),
        ledger_lines=spark.createDataFrame([], schemas.LEDGER_LINES),
        chem_elements=spark.createDataFrame(elements, "symbol string, atomic_number int, electronegativity double")
        .selectExpr("symbol", "atomic_number", "cast(electronegativity as decimal(3,2)) electronegativity"))


STORED = (1, "A", "1", "cif", 200, None, b"data_1", T + HOUR)
STOPPED = (2, "A", "2", "cif", 403, None, b"Cif download limit exceeded", T + 2 * HOUR)


def ids(df):
    return sorted((r.run_id, r.id) for r in df.collect())


def test_later_run_skips_what_an_earlier_one_stored(spark):
    root = fresh(spark, "resume")
    assert ids(HarvestRunner(landed_runs(spark, [STORED]), root).run(["A"])) == [("A", "1"), ("A", "2")]
    both = HarvestRunner(landed_runs(spark, [STORED]), root).run(["B"])
    assert ids(both) == [("A", "1"), ("A", "2"), ("B", "2")]
    # A rerun that meets the quota stop has no rows and loses its old ones.
    assert ids(HarvestRunner(landed_runs(spark, [STORED, STOPPED]), root).run(["A"])) == [("B", "2")]


def test_current_dataset_takes_later_runs_and_survives_reruns(spark):
    runner = HarvestRunner(landed_runs(spark, [STORED]), fresh(spark, "current"))
    assert ids(runner.update_current(["B"])) == [("B", "1"), ("B", "2")]
    assert ids(runner.update_current(["A"])) == [("B", "1"), ("B", "2")]
    assert ids(runner.update_current(["B"])) == ids(runner.current.read()) == [("B", "1"), ("B", "2")]


def test_compaction_replaces_the_old_ledger(spark):
    root = fresh(spark, "compact")
    for lines in (["1", "1 "], ["2", "3\r", ""]):
        compact_ledger(spark.createDataFrame([(line, None, T) for line in lines], schemas.LEDGER_LINES), root)
    kept = compacted_ledger(spark, root)
    assert sorted(r.id for r in kept.read().collect()) == sorted(r.value for r in kept.read_text().collect()) == ["2", "3"]


def test_resumable_harvest_goes_on_where_it_ended(spark):
    late = (3, "B", "2", "cif", 200, None, b"data_2", T + 2 * DAY)
    landed, root = landed_runs(spark, [STORED, STOPPED, late]), fresh(spark, "resumable")
    first = {("A", "1", "stored", "A"), ("A", "2", "open", None)}
    both = first | {("B", "1", "skipped", "A"), ("B", "2", "stored", "B")}
    for runs, want in ((1, first), (None, both), (None, both)):
        got = ResumableHarvest(landed, root).run(runs)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("name", ["run_throughput", "payload_dedupe_by_content"])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_against_reference_sql(spark, data_root, name, folder):
    got = getattr(jobs, name)(spark, f"{data_root}/{folder}")
    want = rows_of_duck(duck(f"{data_root}/{folder}"), reference_sql()[name], got.columns)
    assert want and rows_of_spark(got) == want, diff(rows_of_spark(got), want)


def test_complete_dataset_keeps_what_the_ledger_holds(spark):
    late = (3, "B", "2", "cif", 200, None, b"data_2", T + 2 * DAY)
    rows = Harvest(landed_runs(spark, [STORED, late])).complete_search_dataset().collect()
    assert sorted((r.run_id, r.id, r.reduced_formula, r.cif_path, r.accepted) for r in rows) == [
        (run, i, formula, f"O-2_elements_3/cifs/{i}.cif", True) for run in "AB" for i, formula in (("1", "NaCl"), ("2", "FeO"))]


def test_custom_properties(spark):
    # Made-up chunks: columns in any order, one requested property absent.
    chunks = [(1, "A", ["Title", "StructuredFormula", "Year", None], ["1", "2"], 200,
               "StructuredFormula\tTitle\t\nNa Cl\tSalt\t\n??\t\t\n", T),
              (2, "A", ["Title"], ["3"], 200, "Title\t\nx\t\n", T), (3, "B", ["Title"], ["4"], 200, "Title\t\ny\t\n", T),
              (4, "B", ["Title"], ["5", "6"], 200, "Title\t\ny\t\n", T)]
    from cifharvest.operators.custom_properties import custom_property_rows
    h = Harvest(landed_runs(spark, [STORED]))
    rows = custom_property_rows(spark.createDataFrame(chunks, schemas.CUSTOM_PROPERTY_RESPONSES), h.en_map).collect()
    got = {r.id: (r.properties, r.reduced_formula, r.accepted) for r in rows}
    assert got == {"1": ({"Title": "Salt", "StructuredFormula": "Na Cl", "Year": None}, "NaCl", True),
                   "2": ({"Title": None, "StructuredFormula": "??", "Year": None}, None, False),
                   "3": ({"Title": "x"}, None, False), "4": ({"Title": "y"}, None, True)}
