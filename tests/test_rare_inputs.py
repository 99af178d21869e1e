"""Inputs that the landed tables hardly hold, and the values of the formula reports."""

import datetime as dt
from collections import Counter

import pytest

from cifharvest import schemas
from cifharvest.operators import triage
from cifharvest.operators.properties import project_properties
from cifharvest.operators.reports import new_entries_per_run
from cifharvest.operators.search import xml_extract_ids
from cifharvest.operators.triage import landing_dedupe
from cifharvest.functions.params import overrides
from cifharvest.plans import jobs
from cifharvest.sinks.payloads import stored_payloads
from cifharvest.sources.landed import Landed
from compare import duck, norm
from formula_model import amounts, reduce

T = dt.datetime(2025, 1, 1)


def test_markup_in_character_data_is_text(spark):
    bodies = ["<r><![CDATA[<idnums>9</idnums>]]><idnums>1 <![CDATA[2 <b> 3]]> 4</idnums></r>", "<r><idnums><![CDATA[5]]></idnums></r>",
              "<r><![CDATA[<idnums>9</idnums>", "<![CDATA[" * 3 + "x" * 100_000 + "]]><idnums>6</idnums>"]
    rows = [(i, "r", "O-2", 3, 0, 200, "application/xml", b, T) for i, b in enumerate(bodies)]
    found = xml_extract_ids(spark.createDataFrame(rows, schemas.SEARCH_RESPONSES)).orderBy("response_id", "pos").collect()
    assert [(r.response_id, r.token) for r in found] == [(0, "1"), (0, "2"), (0, "<b>"), (0, "3"), (0, "4"), (1, "5"), (3, "6")]


def test_a_number_before_a_carriage_return_is_no_number(spark):
    landed = Landed.of(spark, property_responses=spark.createDataFrame(
        [(1, "r", ["1", "2"], 200, "StructuredFormula\tCollectionCode\nNa Cl\t123\r\t\nNa Cl\t123\t\n", T)], schemas.PROPERTY_RESPONSES))
    runs = spark.createDataFrame([("r", ["CollectionCode"])], "run_id string, property_list array<string>")
    assert [r.CollectionCode for r in project_properties(landed.properties, runs).orderBy("line_no").collect()] == [None, 123]


@pytest.mark.parametrize("given,shown", [("1e-20", "0." + "0" * 19 + "1"), ("1e25", "1" + "0" * 25 + ".0"), ("-1.25e-7", "-0.000000125"),
                                         ("1.23456789e12", "1234567890000.0"), ("12345678.9", "12345678.9"), ("1.50", "1.5")])
def test_numbers_of_any_size_are_plain_decimals(spark, given, shown):
    rows = spark.createDataFrame([(f'{{"xmin": {given}, "plot": "{given}"}}',)], "j string")
    assert rows.select(overrides(rows.j)).first()[0] == {"xmin": shown, "plot": given}


def test_runs_that_start_together_have_the_same_previous_run(spark):
    runs = [(r, "normal", t, ["O-2"], [3], [], None, False, "{}", False, "{}")
            for r, t in (("a", T), ("b", T + dt.timedelta(days=2)), ("c", T + dt.timedelta(days=2)))]
    entry = [("1", ["O-2"], 3, "EXPERIMENTAL_INORGANIC", None, None, T + dt.timedelta(days=1))]
    found = new_entries_per_run(spark.createDataFrame(runs, schemas.HARVEST_RUNS), spark.createDataFrame(entry, schemas.CATALOG_ENTRIES))
    assert sorted((r.run_id, r.prev_run_id, r.new_entries) for r in found.collect()) == [("a", None, 0), ("b", "a", 1), ("c", "a", 1)]


def test_content_moves_once(spark, data_root):
    landed = Landed.load(spark, f"{data_root}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = stored_payloads(landed.placed_payloads, landed.runs, "cif").select("run_id", "kind", "content")
        plan = stored._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    line = next(i for i, text in enumerate(plan.split("\n")) if "BroadcastHashJoin" in text)
    assert sum(" Exchange " in text for text in plan.split("\n")[:line]) == 1 and "SortMergeJoin" not in "".join(plan.split("\n")[:line])


def test_many_copies_are_left_out_like_few(spark, data_root, monkeypatch):
    placed = Landed.load(spark, f"{data_root}/odd").placed_payloads
    few = sorted(landing_dedupe(placed).drop("content").collect(), key=str)
    monkeypatch.setattr(triage, "BROADCAST_ROWS", 0)
    assert few == sorted(landing_dedupe(placed).drop("content").collect(), key=str) and len(few) < placed.count()


@pytest.fixture(scope="module")
def catalogue(data_root):
    """Entries of the small odd tables with the amounts that a plain model finds in their formulas."""
    con = duck(f"{data_root}/odd")
    known = dict(con.sql("SELECT symbol, electronegativity FROM chem_elements").fetchall())
    rows = con.sql("SELECT id, StructuredFormula, num_elements, content_type, added_at FROM catalog_entries").fetchall()
    return [(*row, amounts(row[1], known), reduce(row[1], known)) for row in rows]


def test_values_of_formula_reports(spark, data_root, catalogue):
    def rows(job, *columns):
        return Counter(tuple(norm(r[c]) for c in columns) for r in getattr(jobs, job)(spark, f"{data_root}/odd").collect())

    valid = [row for row in catalogue if row[5] is not None]
    assert rows("chemical_systems", "system", "n_elements", "entries") == Counter(
        (*key, n) for key, n in Counter(("-".join(sorted(a)), len(a)) for *_, a, _ in valid if a).items())
    entries, totals = Counter(e for *_, a, _ in valid for e in a), Counter()
    for *_, a, _ in valid:
        totals.update(a)
    assert rows("element_frequency", "element", "entries", "total_amount") == Counter((e, n, norm(totals[e])) for e, n in entries.items())
    assert rows("element_count_mismatch", "id", "num_elements", "formula_count") == Counter(
        (row[0], row[2], len(row[5])) for row in valid if row[2] != len(row[5]))
    groups = {}
    for row in catalogue:
        if row[6] is not None:
            groups.setdefault(row[6], []).append(row)
    assert rows("polymorph_groups", "reduced_formula", "entries", "experimental", "first_added") == Counter(
        (f, len(g), sum(r[3] == "EXPERIMENTAL_INORGANIC" for r in g), norm(min(r[4] for r in g))) for f, g in groups.items())
    assert rows("formula_rejects", "id", "StructuredFormula") == Counter(row[:2] for row in catalogue if row[6] is None)
