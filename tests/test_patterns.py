"""Pattern parameters and requests against a plain-Python model of the runs."""

import json

import pytest
from pyspark.sql import functions as F

from cifharvest.functions.params import ENDPOINTS, IMAGE_DEFAULTS, XY_DEFAULTS, overrides
from cifharvest.plans import jobs
from compare import duck


def model_overrides(text):
    try:
        value = json.loads(text) if text is not None else None
    except ValueError:
        return {}
    if not isinstance(value, dict):
        return {}
    return {k: (v if isinstance(v, str) else json.dumps(v)) for k, v in value.items() if v is not None}


def model_params(defaults, text):
    given = model_overrides(text)
    merged = dict(defaults)
    merged.update({k: v for k, v in given.items() if k in defaults})
    return merged, sorted(k for k in given if k not in defaults)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_root):
    sf_dir = f"{data_root}/{request.param}"
    return spark, sf_dir, duck(sf_dir)


def expected_merge(con):
    out = {}
    for run_id, img, pp, xy, xp in con.sql("SELECT run_id, download_ppimg, pp_params, get_xy_export, "
                                           "xy_export_params FROM harvest_runs").fetchall():
        if img:
            out[(run_id, "image")] = model_params(IMAGE_DEFAULTS, pp)
        if xy:
            out[(run_id, "xy")] = model_params(XY_DEFAULTS, xp)
    return out


def test_merge_pattern_params(case):
    spark, sf_dir, con = case
    got = {(r.run_id, r.kind): (dict(r.params), list(r.unknown_keys))
           for r in jobs.merge_pattern_params(spark, sf_dir).collect()}
    assert got == expected_merge(con)


@pytest.mark.parametrize("text, want", [
    ('{"width": 1.50, "xmax": 9e1, "xstep": 5e-4, "plot": "5.0E-4", "color": true}',
     {"width": "1.5", "xmax": "90.0", "xstep": "0.0005", "plot": "5.0E-4", "color": "true"}),
    ("{'width': 500}", {}), ('{"width": 500} junk', {}), ('{"width": 500}] junk', {}), ('{"width": 500}} junk', {}),
    ('{"width": 1, "width": 2}', {"width": "2"}), ('{"width": 1, "width": null}', {}), ('[{"width": 1}]', {}), (None, {})])
def test_overrides(spark, text, want):
    row = spark.createDataFrame([(text,)], "t string").select(overrides(F.col("t")).alias("o")).first()
    assert row.o == want
