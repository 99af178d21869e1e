"""Literal edge cases on small tables made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cifharvest import schemas
from cifharvest.functions import params as P
from cifharvest.functions.paths import artifact_path, run_folder
from cifharvest.operators import ledger as led
from cifharvest.operators import patterns, properties as props, search
from cifharvest.operators.chunks import chunk_manifest
from cifharvest.operators.common import rank_within, id_order
from cifharvest.sources.landed import Landed

T0 = dt.datetime(2025, 1, 1)


def searches(spark, rows):
    full = [(i, "r1", "O-2", 3, 0, st, ct, body, T0) for i, (st, ct, body) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.SEARCH_RESPONSES)


def test_idnums_extraction(spark):
    rows = [(200, "application/xml", "<r><idnums> 1  2\n3 </idnums></r>"),
            (200, "application/xml", "<r><a><idnums>1</idnums></a><idnums>2</idnums></r>"),
            (200, "application/xml", "<r><idnums>007 -1 1.0 abc １２ 5　6</idnums></r>"),
            (200, "application/xml", "<r/>"), (200, "application/xml", "<r><idnums/><idnums>9</idnums></r>"),
            (200, "application/xml; charset=UTF-8", '<r xmlns:ws="u"><ws:idnums>\t8\t</ws:idnums></r>'),
            (200, "text/xml", "<r><idnums>4</idnums></r>"), (500, "application/xml", "<r><idnums>4</idnums></r>"),
            (None, None, None), (200, None, "<r><idnums>4</idnums></r>")]
    df = searches(spark, rows)
    tokens = search.xml_extract_ids(df)
    got = {}
    for r in tokens.collect():
        got.setdefault(r.response_id, []).append((r.pos, r.token))
    assert got[0] == [(0, "1"), (1, "2"), (2, "3")]
    assert got[1] == [(0, "1")]
    assert [t for _, t in got[2]] == ["007", "-1", "1.0", "abc", "１２", "5", "6"]
    assert 3 not in got and 4 not in got
    # Accepted pages only (status 200 with an XML content type), digit tokens only.
    kept = sorted(r.id for r in search.union_search_results(df).collect())
    assert kept == sorted(["1", "2", "3", "1", "007", "5", "6", "8"])


def test_ledger_trimming_and_missing_file(spark, tmp_path):
    lines = spark.createDataFrame([("1", None, T0), ("2", None, T0), ("2", "r", T0), (" 3\r", None, T0),
                                   ("", None, T0), ("  \t", None, T0)], schemas.LEDGER_LINES)
    assert sorted(r.id for r in led.ledger_scan(lines).collect()) == ["1", "2", "3"]
    empty = Landed.load(spark, str(tmp_path))
    assert led.ledger_scan(empty.ledger_lines).count() == 0


@pytest.mark.parametrize("n,chunks", [(0, 0), (500, 1), (501, 2), (1234, 3)])
def test_chunk_counts(spark, n, chunks):
    ids = spark.createDataFrame([("r1", str(10000 + i)) for i in range(n)], "run_id string, id string")
    manifest = chunk_manifest(ids, 500, "chunk_no")
    got = manifest.groupBy("chunk_no").count().collect()
    assert len(got) == chunks
    assert all(r["count"] == 500 for r in got if r.chunk_no < chunks - 1)


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_rank_matches_sort(spark, partitions):
    """The distributed rank equals a plain sort, at any partition count."""
    rnd = random.Random(partitions)
    rows = {(f"r{rnd.randint(1, 3)}", str(rnd.randint(1, 99999)).zfill(rnd.choice([1, 6]))) for _ in range(3000)}
    df = spark.createDataFrame(sorted(rows), "run_id string, id string")
    got = {(r.run_id, r.id): r.rank for r in rank_within(df, "run_id", id_order(), partitions).collect()}
    for run in {r for r, _ in rows}:
        ordered = sorted((i for r, i in rows if r == run), key=lambda i: (len(i), i))
        assert [got[(run, i)] for i in ordered] == list(range(len(ordered)))


def prop_frame(spark, rows):
    full = [(cid, "r1", ids, st, body, T0) for cid, ids, st, body in rows]
    return spark.createDataFrame(full, schemas.PROPERTY_RESPONSES)


def test_property_chunks(spark):
    rows = [(1, ["10", "11"], 200, "CollectionCode\tStructuredFormula\t\n5\tNa Cl\t\n"),
            (2, ["10", "11"], 200, "CollectionCode\tStructuredFormula\t\n5\tNa Cl\t\n6\tK Br\t\n7\tO\t\n"),
            (3, ["20", "21"], 200, "StructuredFormula\tCollectionCode\t\r\nFe O\t+7\t\r\n\r\n   \n\t\t\r\n"),
            (4, ["30"], 500, "error"), (5, ["31"], None, None), (6, ["32"], 200, None),
            (7, ["40"], 200, "CollectionCode\tStructuredFormula\t\nx12\tNaN\t\n")]
    df = prop_frame(spark, rows)
    counts = {r.chunk_id: (r.n_ids, r.n_rows, r.accepted) for r in props.validate_chunk_counts(df).collect()}
    assert counts == {1: (2, 1, False), 2: (2, 3, False), 3: (2, 2, True), 7: (1, 1, True)}
    runs = spark.createDataFrame([("r1", "normal", T0, ["O-2"], [3], ["CollectionCode", "StructuredFormula"], None,
                                   False, "{}", False, "{}")], schemas.HARVEST_RUNS)
    attached = {(r.chunk_id, r.pos): (r.id, r.CollectionCode, r.StructuredFormula)
                for r in props.attach_ids_by_position(df, runs).collect()}
    assert attached == {(3, 0): ("20", 7, "Fe O"), (3, 1): ("21", None, None), (7, 0): ("40", None, "NaN")}
    reasons = {r.chunk_id: r.reason for r in props.rejected_chunks(df).collect()}
    assert reasons == {1: "count_mismatch", 2: "count_mismatch", 4: "http_error", 5: "network_error", 6: "no_body"}


def test_pattern_parameters(spark):
    runs = spark.createDataFrame([
        ("a", "normal", T0, ["O-2"], [3], [], None, True, '{"width": 500, "height": 500, "xmax": 90}', True, "{bad"),
        ("b", "normal", T0, ["O-2"], [3], [], None, True, '{"lambda_val": 0.7107, "color": true}', True, "3"),
        ("c", "normal", T0, ["O-2"], [3], [], None, True, '{"xzero": 0.5}', True, '{"xzero": 0.5}'),
    ], schemas.HARVEST_RUNS)
    got = {(r.run_id, r.kind): (r.params, r.unknown_keys) for r in patterns.merge_pattern_params(runs).collect()}
    params, unknown = got[("a", "image")]
    assert (params["width"], params["height"], params["xmax"], len(params), unknown) == ("500", "500", "90", 17, [])
    assert got[("a", "xy")][0] == P.XY_DEFAULTS
    assert got[("b", "image")][0]["lambda_val"] == "0.7107" and got[("b", "image")][0]["color"] == "true"
    assert got[("c", "image")] == (P.IMAGE_DEFAULTS, ["xzero"])
    assert got[("c", "xy")][0]["xzero"] == "0.5"
    wire = runs.select(P.wire_params(P.literal_map(P.IMAGE_DEFAULTS)).alias("w")).first().w
    assert "lambda" in wire and "lambda_val" not in wire


def test_paths(spark):
    df = spark.createDataFrame([(["O-2", "S-2"], [3, 4], "007")], "anions array<string>, n array<int>, id string")
    folder = run_folder(F.col("anions"), F.col("n"))
    row = df.select(folder.alias("f"), *[artifact_path(folder, F.lit(k), F.col("id")).alias(k)
                                         for k in ("cif", "image", "xy")]).first()
    assert row.f == "O-2_S-2_elements_3_4"
    assert row.cif == "O-2_S-2_elements_3_4/cifs/007.cif"
    assert row.image == "O-2_S-2_elements_3_4/images/7_powder_pattern.jpg"
    assert row.xy == "O-2_S-2_elements_3_4/xy_exports/7_xy_export.csv"


def test_sample_respects_run_start(spark):
    lines = spark.createDataFrame([(str(i), None, T0 + dt.timedelta(days=i)) for i in range(1, 12)],
                                  schemas.LEDGER_LINES)
    runs = spark.createDataFrame([
        ("t1", "test", T0 + dt.timedelta(days=3, hours=1), ["O-2"], [3], [], [], False, "{}", False, "{}"),
        ("t2", "test", T0 + dt.timedelta(days=30), ["O-2"], [3], [], [], False, "{}", False, "{}"),
        ("t3", "test", T0 + dt.timedelta(days=30), ["O-2"], [3], [], ["5"], False, "{}", False, "{}"),
    ], schemas.HARVEST_RUNS)
    got = sorted((r.run_id, r.rank, r.id) for r in led.sample_ledger_ids(runs, led.ledger_scan(lines)).collect())
    assert got == [("t1", 1, "1"), ("t1", 2, "2"), ("t1", 3, "3"),
                   ("t2", 1, "1"), ("t2", 2, "2"), ("t2", 3, "3"), ("t2", 4, "4"), ("t2", 5, "5")]
