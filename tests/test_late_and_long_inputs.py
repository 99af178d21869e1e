"""Late files, very long formulas and markup that hides an element."""

import datetime as dt

from pyspark.sql import functions as F
from cifharvest.functions.formula import FORMULA_PATTERN
from cifharvest.functions.ids import idnums_tokens
from cifharvest.operators.reports import late_responses, payload_outcomes
from cifharvest.operators.triage import payload_index


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_outcomes_leave_content_unread(spark, data_root):
    payloads = spark.read.parquet(f"{data_root}/sf0.001/payload_responses.parquet")
    plan = payload_outcomes(payload_index(payloads))._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert any("content:" not in line for line in schemas)


def test_long_formula_and_trailing_newline(spark):
    texts = spark.createDataFrame([("Na Cl " * 3000,), ("Na Cl\n",), ("Na Cl",)], "t string")
    assert [r[0] for r in texts.select(F.col("t").rlike(FORMULA_PATTERN)).collect()] == [True, False, True]


def test_ids_in_comments_and_cdata(spark):
    # The documents are made up for the test.
    bodies = ["<r><!-- <idnums>1</idnums> --><idnums>2&#32;3</idnums></r>", "<idnums><![CDATA[4 5]]></idnums>"]
    df = spark.createDataFrame([(b,) for b in bodies], "b string").select(idnums_tokens(F.col("b")))
    assert [r[0] for r in df.collect()] == [["2", "3"], ["4", "5"]]


def test_next_run_starts_later(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 5)]
    runs = spark.createDataFrame([("a", day[0]), ("b", day[0]), ("c", day[2])], "run_id string, started_at timestamp")
    landed = spark.createDataFrame([("search", 1, "a", day[1]), ("search", 2, "b", day[3])],
                                   "source string, row_id long, run_id string, received_at timestamp")
    assert [(r.row_id, r.next_run_id) for r in late_responses(landed, runs).collect()] == [(2, "c")]
