"""Payload validation against a plain-Python model, and approximate queries
against exact answers within their allowed error."""

import math
import re
from collections import Counter

import pytest

from cifharvest.plans import jobs
from compare import duck
from formula_model import reduce as model_reduce

NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
XY_LINE = re.compile(rf"[ \t]*{NUMBER}(?:[ \t]+|[ \t]*,[ \t]*){NUMBER}[ \t]*")


def model_valid(kind, content):
    if content is None:
        return False
    if kind == "image":
        return content[:2] == b"\xff\xd8" and content[-2:] == b"\xff\xd9"
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return False
    if kind == "cif":
        return text.startswith("data_")
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    return all(XY_LINE.fullmatch(ln) for ln in lines if ln != "")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_root):
    sf_dir = f"{data_root}/{request.param}"
    return spark, sf_dir, duck(sf_dir)


def test_payload_validation(case):
    spark, sf_dir, con = case
    rows = con.sql("SELECT DISTINCT response_id, kind, content FROM payload_responses WHERE status = 200").fetchall()
    want = {rid: model_valid(kind, None if c is None else bytes(c)) for rid, kind, c in rows}
    got = {r.response_id: r.valid for r in jobs.payload_validation(spark, sf_dir).collect()}
    assert got == want
    assert any(not v for v in want.values())


def test_payload_size_quantiles(case):
    spark, sf_dir, con = case
    sizes = {}
    for kind, n in con.sql("SELECT kind, octet_length(content) FROM (SELECT DISTINCT response_id, kind, content "
                           "FROM payload_responses WHERE status = 200 AND content IS NOT NULL)").fetchall():
        sizes.setdefault(kind, []).append(n)
    got = {r.kind: r for r in jobs.payload_size_quantiles(spark, sf_dir).collect()}
    assert got.keys() == sizes.keys()
    for kind, values in sizes.items():
        values.sort()
        assert got[kind].n == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * len(values)) - 1)]
            assert abs(got[kind][col] - exact) <= 0.05 * exact


def test_approx_top_formulas(case):
    spark, sf_dir, con = case
    en = {s: e for s, e in con.sql("SELECT symbol, electronegativity FROM chem_elements").fetchall()}
    counts = Counter(model_reduce(f, en) for (f,) in con.sql("SELECT StructuredFormula FROM catalog_entries").fetchall())
    counts.pop(None, None)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = {r.reduced_formula: r.approx_entries for r in jobs.approx_top_formulas(spark, sf_dir).collect()}
    assert set(got) == {f for f, _ in top}
    assert all(abs(got[f] - n) <= 0.02 * n for f, n in top)
