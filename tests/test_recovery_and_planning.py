"""Realigned chunks, search plans and peak lists against plain-Python versions."""

import datetime as dt
import math
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from cifharvest import schemas
from cifharvest.operators.peaks import peaks_of
from cifharvest.operators.planning import search_plan
from cifharvest.operators.realignment import realigned_lines
from cifharvest.plans import jobs
from compare import duck

T = dt.datetime(2025, 1, 1)
CODES = {str(i): (100 + i, f"Na{i} Cl") for i in range(12)} | {"20": (None, "K Cl"), "21": (None, "K Cl"), "22": (None, "Fe O")}


def placed(lines, ids, entries):
    """The place of each (code, formula) line in a chunk, by the definition."""
    places = [entries.get(i, (None, None)) for i in ids]

    def fit(line, place):
        if line[0] is None or place[0] is None:
            return line[1] is not None and line[1] == place[1]
        return line[0] == place[0]

    fits = {(i, k) for i, line in enumerate(lines) for k, place in enumerate(places) if fit(line, place)}
    by_line, by_place = defaultdict(list), defaultdict(list)
    for i, k in fits:
        by_line[i].append(k)
        by_place[k].append(i)
    found = {i: ks[0] for i, ks in by_line.items() if len(ks) == 1 and len(by_place[ks[0]]) == 1}
    anchors = [(-1, -1), *sorted(found.items()), (len(lines), len(ids))]
    taken = set(found.values())
    for (i, k), (j, m) in zip(anchors, anchors[1:]):
        if j - i == m - k and taken.isdisjoint(range(k + 1, m)):
            for step in range(1, j - i):
                if places[k + step][0] in (None, lines[i + step][0]):
                    found[i + step] = k + step
    return found


def realigned(spark, bodies):
    """Chunks that all ask for the entries in ``bodies``' keys."""
    rows = [(n, "r", list(ids), 200, "CollectionCode\tStructuredFormula\t\n" + "".join(
        f"{'' if c is None else c}\t{f or ''}\t\n" for c, f in lines), T) for n, (ids, lines) in enumerate(bodies)]
    catalog = [(i, ["Cl-1"], 2, "EXPERIMENTAL_INORGANIC", c, f, T) for i, (c, f) in CODES.items()]
    found = realigned_lines(spark.createDataFrame(rows, schemas.PROPERTY_RESPONSES), spark.createDataFrame(catalog, schemas.CATALOG_ENTRIES))
    got = defaultdict(dict)
    for r in found.collect():
        got[r.chunk_id][r.line_no] = r.id
        assert r.id is None or r.moved == (bodies[r.chunk_id][0].index(r.id) != r.line_no or len(set(bodies[r.chunk_id][0])) < len(bodies[r.chunk_id][0]))
    return got


def test_shifted_and_swapped_lines_return_to_their_ids(spark):
    ids = [str(i) for i in range(10)]
    whole = [CODES[i] for i in ids]
    lost, swapped = whole[:4] + whole[5:], whole[:2] + [whole[3], whole[2]] + whole[4:]
    gained, unknown = whole[:6] + [(None, None)] + whole[6:], whole[:5] + [(None, None)] + whole[6:]
    equal = ["20", "0", "21"], [(None, "K Cl"), (100, "x"), (None, "K Cl")]
    got = realigned(spark, [(ids, lost), (ids, swapped), (ids, gained), (ids, unknown), (ids + ["99"], whole + [(None, None)]), equal, (ids, [])])
    assert list(got[0][i] for i in range(9)) == ids[:4] + ids[5:]
    assert [got[1][i] for i in range(10)] == ["0", "1", "3", "2", *ids[4:]]
    assert [got[2][i] for i in range(11)] == [*ids[:6], None, *ids[6:]]
    assert got[3][5] is None and got[4][10] == "99"
    assert got[5] == {0: "20", 1: "0", 2: "21"} and 6 not in got


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_chunk_realignment(spark, data_root, size):
    folder = f"{data_root}/{size}"
    con = duck(folder)
    entries = {i: (c, f) for i, c, f in con.sql("SELECT id, CollectionCode, StructuredFormula FROM catalog_entries").fetchall()}
    want = set()
    for chunk, ids, body in con.sql("SELECT chunk_id, ids, body FROM property_responses WHERE status = 200 AND body IS NOT NULL").fetchall():
        head, *rest = [line for line in re.split("\r?\n", body) if line.strip(" ")] or [""]
        names = head.split("\t")
        lines = []
        for line in rest:
            row = dict(zip(names[::-1], (line.split("\t") + [""] * len(names))[:len(names)][::-1]))
            code = row.get("CollectionCode") or ""
            lines.append((int(code) if re.fullmatch("[+-]?[0-9]+", code) else None, row.get("StructuredFormula") or None))
        want |= {(chunk, i, ids[k], *lines[i], i != k) for i, k in placed(lines, ids, entries).items()}
    got = jobs.chunk_realignment(spark, folder).select("chunk_id", "line_no", "id", "CollectionCode", "StructuredFormula", "moved").collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def plan_of(entries):
    """Greedy cover of (anions, element count) rows, one search after another."""
    left, plan, total = [(set(a or ()) - {None}, n) for a, n in entries], [], 0
    while True:
        gains = defaultdict(int)
        for tags, n in left:
            for tag in tags:
                gains[tag, n] += 1
        if not gains:
            return plan
        best = min(gains, key=lambda s: (-gains[s], s))
        total += gains[best]
        plan.append((len(plan) + 1, *best, gains[best], total))
        left = [(tags, n) for tags, n in left if n != best[1] or best[0] not in tags]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_search_plan(spark, data_root, size):
    missing = duck(f"{data_root}/{size}").sql("SELECT anions, num_elements FROM catalog_entries WHERE content_type = 'EXPERIMENTAL_INORGANIC' "
                                              "AND id NOT IN (SELECT trim(line, ' \t\r') FROM ledger_lines)").fetchall()
    plan = plan_of(missing)
    assert plan and sorted(map(tuple, jobs.search_plan(spark, f"{data_root}/{size}").collect())) == plan


def test_search_plan_of_odd_entries(spark):
    entries = [(["O-2", "O-2", None], 3), (["S-2", "O-2"], 3), (["S-2"], 3), (None, 3), ([], 2), ([None], 2), (["S-2"], 2), (["O-2"], 2)]
    rows = [(str(i), a, n, "EXPERIMENTAL_INORGANIC", None, None, T) for i, (a, n) in enumerate(entries)]
    catalog = spark.createDataFrame([*rows, ("9", ["F-1"], 3, "THEORETICAL_STRUCTURES", None, None, T)], schemas.CATALOG_ENTRIES)
    none = spark.createDataFrame([], "id string")
    assert sorted(map(tuple, search_plan(catalog, none).collect())) == plan_of(entries) == [
        (1, "O-2", 3, 2, 2), (2, "O-2", 2, 1, 3), (3, "S-2", 2, 1, 4), (4, "S-2", 3, 1, 5)]
    assert search_plan(catalog, catalog).count() == 0


def plain_peaks(text):
    points = {}
    for line in filter(str.strip, text.replace("\r", "").split("\n")):
        x, y = map(Fraction, re.split(r"[\s,]+", line.strip()))
        points[x] = max(y, points.get(x, y))
    curve = []
    for x in sorted(points):
        if not curve or curve[-1][1] != points[x]:
            curve.append((x, points[x]))
    found = []
    for i, (x, y) in list(enumerate(curve))[1:-1]:
        if curve[i - 1][1] < y > curve[i + 1][1]:
            sides = []
            for side in (curve[:i][::-1], curve[i + 1:]):
                higher = next((k for k, p in enumerate(side) if p[1] > y), len(side))
                sides.append(min(p[1] for p in side[:higher]))
            if 20 * (y - max(sides)) >= max(p[1] for p in curve):
                found.append((float(x), float(y), float(y - max(sides))))
    return found


def test_planted_peaks_are_found_and_noise_is_not():
    flat = {i: 100 + i % 2 for i in range(60)}
    text = "\n".join(f"{i / 2} {h}" for i, h in (flat | {10: 300, 30: 900, 31: 900, 50: 146}).items())
    assert [(a, h) for a, h, _ in peaks_of(text)] == [(5.0, 300.0), (15.0, 900.0), (25.0, 146.0)]
    assert peaks_of("") == peaks_of("1 2\n") == peaks_of("1 1\n2 2\n3 3") == []
    # Exactly a twentieth of 0.3 above its low, which rounded numbers would miss.
    assert peaks_of("1 0\n2 .3\n3 0.1\n4 0.115\n5 +0.1\n-6, 0")[-1] == (4.0, 0.115, 0.015)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_pattern_peaks(spark, data_root, size):
    folder = f"{data_root}/{size}"
    valid = {r.response_id for r in jobs.payload_validation(spark, folder).filter("valid and kind = 'xy'").collect()}
    waves = {r.run_id: r.params for r in jobs.merge_pattern_params(spark, folder).filter("kind = 'xy'").collect()}
    want = {}
    for response, run, content in duck(folder).sql("SELECT DISTINCT response_id, run_id, content FROM payload_responses WHERE kind = 'xy'").fetchall():
        if response in valid:
            params = waves.get(run, {"plot": None})
            for n, (angle, height, prominence) in enumerate(plain_peaks(bytes(content).decode()), 1):
                spacing = None
                if params["plot"] == "THETA2" and 0 < angle < 180 and float(params["lambda_val"]) > 0:
                    spacing = pytest.approx(float(params["lambda_val"]) / 2 / math.sin(math.radians(angle) / 2))
                want[response, n] = run, angle, height, prominence, spacing
    got = {(r.response_id, r.peak): (r.run_id, r.angle, r.intensity, r.prominence, r.d_spacing) for r in jobs.pattern_peaks(spark, folder).collect()}
    assert want and got == want
