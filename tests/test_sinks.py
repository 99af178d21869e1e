"""Writers: reruns replace only their own output, appends never repeat."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from cifharvest import schemas
from cifharvest.operators import ledger as led
from cifharvest.plans.runner import HarvestRunner
from cifharvest.session import shared_dir
from cifharvest.sinks.dataset_csv import DatasetCsv
from cifharvest.sinks.ledger_store import LedgerStore
from cifharvest.sources.landed import Landed


def fresh(spark, name):
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def test_csv_round_trip_keeps_odd_values(spark):
    # Values made up for the test: quotes, padding, commas and nulls.
    rows = [("a", "1", 5, 'Na "x" Cl', "NaCl"), ("a", "2", None, "  Fe O  ", "FeO"),
            ("b", "3", 7, "K, Br", None), ("b", "3", 7, "K, Br", None)]
    df = spark.createDataFrame(rows, "run_id string, id string, CollectionCode bigint, "
                                     "StructuredFormula string, reduced_formula string")
    sink = DatasetCsv(spark, fresh(spark, "csv"))
    sink.write(df)
    assert sorted(sink.read().collect()) == sorted(df.collect())
    # Rewriting run a replaces only its directory; run b survives.
    sink.write(df.filter("run_id = 'a'").withColumn("reduced_formula", F.lit("X")))
    back = sink.read()
    assert back.filter("run_id = 'b'").count() == 2
    assert {r.reduced_formula for r in back.filter("run_id = 'a'").collect()} == {"X"}


def test_payload_rerun_replaces_only_its_run(spark, data_root):
    landed = Landed.load(spark, f"{data_root}/odd")
    runner = HarvestRunner(landed, fresh(spark, "runner"))
    runner.store_payloads()
    before = {r.run_id: r["count"] for r in runner.payloads.read().groupBy("run_id").count().collect()}
    runner.store_payloads(run_ids=["r2501-oxide3"])
    after = {r.run_id: r["count"] for r in runner.payloads.read().groupBy("run_id").count().collect()}
    assert before == after


def test_ledger_append_is_idempotent(spark, data_root):
    landed = Landed.load(spark, f"{data_root}/odd")
    store = LedgerStore(spark, fresh(spark, "ledger"))
    ledger = led.ledger_scan(landed.ledger_lines)
    first = store.append(led.ledger_append(ledger, landed.payloads, store.typed()))
    assert first.count() > 0
    again = store.append(led.ledger_append(ledger, landed.payloads, store.typed()))
    assert again.count() == 0
    # The text form reads back as a ledger holding exactly the appended structure files.
    text_ids = {r.id for r in led.ledger_scan(store.text_lines()).collect()}
    assert text_ids == {r.id for r in first.filter("kind = 'cif'").collect()}


def test_replay_equals_pending_when_ledger_complete(spark):
    t = dt.datetime(2025, 1, 1)
    runs = spark.createDataFrame([
        ("r1", "normal", t, ["O-2"], [3], [], None, False, "{}", False, "{}"),
        ("r2", "normal", t + dt.timedelta(days=1), ["O-2"], [3], [], None, False, "{}", False, "{}"),
    ], schemas.HARVEST_RUNS)
    body = "<r><idnums>1 2 3</idnums></r>"
    searches = spark.createDataFrame([(1, "r1", "O-2", 3, 0, 200, "application/xml", body, t),
                                      (2, "r2", "O-2", 3, 0, 200, "application/xml", body, t)],
                                     schemas.SEARCH_RESPONSES)
    payloads = spark.createDataFrame([(1, "r1", "1", "cif", 200, None, b"data_1", t)], schemas.PAYLOAD_RESPONSES)
    lines = spark.createDataFrame([("3", None, t - dt.timedelta(days=1)), ("1", "r1", t + dt.timedelta(hours=1))],
                                  schemas.LEDGER_LINES)
    from cifharvest.plans.harvest import Harvest
    h = Harvest(Landed.of(spark, harvest_runs=runs, search_responses=searches, payload_responses=payloads,
                          ledger_lines=lines))
    assert sorted(h.run_history_replay().collect()) == sorted(h.pending.collect())
    assert sorted((r.run_id, r.id) for r in h.pending.collect()) == [("r1", "1"), ("r1", "2"), ("r2", "2")]
