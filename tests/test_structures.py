"""Structure files and powder patterns against plain-Python versions."""

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from cifharvest import schemas
from cifharvest.operators.structures import pattern_matches, structure_table
from cifharvest.plans import jobs
from cifharvest.sources.landed import Landed
from compare import duck

# The file is made up to hold every way of hiding or writing a value.
ODD = """data_1
# _cell_length_a 1
_publ_section_title
;
_cell_length_a 2
;
LOOP_ # names follow
_cell_length_b # a column
_x
1 2 '_cell_length_b 4'
_CELL_Length_A
  5.4310(2) _cell_length_c '7.5' _cell_angle_alpha ? _cell_angle_beta '?' _cell_angle_gamma x9
_cell_volume -1.5E2(3)
_space_group_name_H-M_alt 'P 2'/m'  _space_group_IT_number
;
14
;
_journal_year
data_2
_journal_year 1999
"""
T = dt.datetime(2025, 1, 1)


def test_odd_structure_files(spark):
    files = {"1": ODD, "2": "data_2", "3": "data_x\n_journal_year 2001.\n_cell_length_a " + "9" * 5000 + "x\n_x\n;" + "long\n" * 50000 + ";\n_cell_volume 3",
             "4": "data_4 _journal_year 1"}
    rows = [(i, "r", n, "cif", 200, None, text.encode(), T) for i, (n, text) in enumerate(files.items())]
    rows += [rows[0], (90, "s", "4", "cif", 200, None, b"data_4 _journal_year 2", T), (91, "s", "4", "cif", 200, None, b"<html>", T),
             (92, "s", "5", "cif", 200, None, None, T)]
    landed = Landed.of(spark, payload_responses=spark.createDataFrame(rows, schemas.PAYLOAD_RESPONSES))
    got = {r.id: tuple(r)[1:] for r in structure_table(landed.placed_payloads).collect()}
    assert got == {"1": (5.431, None, 7.5, None, None, None, -150.0, "P 2'/m", 14, None), "2": (None,) * 10,
                   "3": (None,) * 6 + (3.0, None, None, 2001), "4": (None,) * 9 + (2,)}


def test_structures_of_landed_files(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = {}
    for n, content in duck(folder).sql("SELECT id, content FROM payload_responses WHERE kind = 'cif' AND status = 200 "
                                       "AND content IS NOT NULL ORDER BY received_at, response_id").fetchall():
        text = bytes(content).decode()
        if text.startswith("data_"):
            want[n] = (float(re.search(r"^_cell_length_a ([0-9.]+)", text, re.M)[1]),
                       re.search(r"^_space_group_name_H-M_alt '(.*)'$", text, re.M)[1])
    assert {r.id: (r.a, r.space_group) for r in jobs.structure_table(spark, folder).collect()} == want


def test_empty_patterns_match_nothing(spark):
    runs = [(r, mode, T, ["O-2"], [3], [], None, False, "{}", True, "{}") for r, mode in (("N", "normal"), ("T", "test"))]
    patterns = [("T", "01", b"10.04 3\n10.01 1\n20 3"), ("T", "2", b""), ("N", "1", b"10.04 9"), ("N", "3", b""), ("N", "4", b"\n"),
                ("N", "5", b"10.0,8\n20.09\t6\n"), ("N", "6", b"10 0"), ("N", "12", b"20 1"), ("N", "7", b"20 2\r\n")]
    rows = [(i, r, n, "xy", 200, None, content, T) for i, (r, n, content) in enumerate(patterns)]
    landed = Landed.of(spark, payload_responses=spark.createDataFrame(rows + rows[:6], schemas.PAYLOAD_RESPONSES),
                       harvest_runs=spark.createDataFrame(runs, schemas.HARVEST_RUNS))
    got = pattern_matches(landed.placed_payloads, landed.runs).orderBy("rank").collect()
    assert [(r.run_id, r.n, r["rank"], r.match_id, round(r.similarity, 9)) for r in got] == [
        ("T", "1", 1, "5", 1.0), ("T", "1", 2, "7", 0.6), ("T", "1", 3, "12", 0.6)]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_pattern_matches(spark, data_root, size):
    folder = f"{data_root}/{size}"
    con = duck(folder)
    setups = {}
    for run, mode, given in con.sql("SELECT DISTINCT run_id, mode, xy_export_params FROM harvest_runs WHERE get_xy_export").fetchall():
        try:
            given = json.loads(given or "{}")
        except ValueError:
            given = {}
        given = given if isinstance(given, dict) else {}
        setups[run] = mode, given.get("radiation", "XRAY"), float(given.get("lambda_val", 1.5418))
    asked, others = {}, []
    valid = {r.response_id for r in jobs.payload_validation(spark, folder).filter("valid and kind = 'xy'").collect()}
    for response, run, n, content in con.sql("SELECT DISTINCT response_id, run_id, id, content, received_at FROM payload_responses WHERE "
                                             "kind = 'xy' AND status = 200 ORDER BY received_at, response_id").project(
                                                 "response_id, run_id, id, content").fetchall():
        if response not in valid or run not in setups or not n.isdigit():
            continue
        profile = defaultdict(float)
        for line in filter(None, bytes(content).decode().split("\n")):
            x, y = re.split(r"[\s,]+", line.strip())
            profile[math.floor(Decimal(x) * 10)] += float(y)
        if setups[run][0] == "test":
            asked[run, str(int(n))] = profile
        else:
            others.append((run, str(int(n)), profile))
    want = {}
    for (run, n), p in asked.items():
        best = {}
        for other, m, q in others:
            product = sum(v * q.get(x, 0) for x, v in p.items())
            if m != n and product > 0 and setups[run][1:] == setups[other][1:]:
                near = product / math.sqrt(sum(v * v for v in p.values()) * sum(v * v for v in q.values()))
                best[m] = max(best.get(m, 0), near)
        for rank, m in enumerate(sorted(best, key=lambda m: (-round(best[m], 12), int(m)))[:10], 1):
            want[run, n, rank] = m, pytest.approx(best[m])
    got = {(r.run_id, r.n, r["rank"]): (r.match_id, r.similarity) for r in jobs.pattern_matches(spark, folder).collect()}
    assert want and got == want
