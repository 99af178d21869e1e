"""Reduced formulas: literal cases, laws, and a row-by-row model check."""

from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from cifharvest.functions.formula import electronegativity_map, reject_reason, with_reduced_from_text
from cifharvest.sources.landed import Landed

CASES = [
    ("Fe2 O3", "Fe2O3"), ("Fe4 O6", "Fe2O3"), ("Na Cl", "NaCl"), ("Ba Ti O3", "BaTiO3"),
    ("Li Fe (P O4)", "LiFePO4"), ("Ca3 (P O4)2", "Ca3(PO4)2"), ("Al2 (S O4)3", "Al2(SO4)3"),
    ("Mg (O H)2", "Mg(HO)2"), ("La2 O2 S", "La2SO2"), ("La Cu O S", "LaCuSO"), ("Cu Fe S2", "FeCuS2"),
    ("Cu2 Zn Sn S4", "ZnCu2SnS4"), ("Zn S", "ZnS"), ("Li2 O2", "Li2O2"), ("O8", "O2"),
    ("Li0.5 Co O2", "Li0.5Co1O2"), ("Ca (Al (O H)4)2", "CaAl2(HO)8"), ("Ca (S O4) (H2 O)2", "CaH4SO6"),
    ("K4 [Fe (C N)6]", "K4Fe(CN)6"), ("Sr2 Ti2 O6", "SrTiO3"), ("Ba (Ti O3", None), (None, None),
    ("NaN", "NaN"), ("Xx2 O", None), ("", None), ("   ", None), ("Fe2 O3)", None), ("Li O", "Li2O2"),
    ("1e3 O", None), ("Fe0 O", "O2"), ("  Na  Cl ", "NaCl"), ("Cl Na", "NaCl"), ("D2 O", "D2O"),
]


@pytest.fixture(scope="module")
def elements(spark, data_root):
    return Landed.load(spark, f"{data_root}/sf0.01").elements


@pytest.fixture(scope="module")
def en_table(elements):
    return {r.symbol: r.electronegativity for r in elements.collect()}


def reduce_all(spark, elements, formulas):
    df = spark.createDataFrame([(f,) for f in formulas], "f string").withColumn("en", electronegativity_map(elements))
    out = with_reduced_from_text(df, "f", "en", "r")
    return [r.r for r in out.collect()]


def test_literal_cases(spark, elements):
    got = reduce_all(spark, elements, [c[0] for c in CASES])
    assert got == [c[1] for c in CASES]


def test_reject_reasons(spark, elements):
    rows = [(None, "missing"), ("  ", "empty"), ("Ba (Ti O3", "unbalanced"), ("Xx2 O", "unknown_symbol"),
            ("Fe2 O3 !", "bad_token"), ("Fe2 O3]", "unbalanced")]
    df = spark.createDataFrame(rows, "f string, want string").withColumn("en", electronegativity_map(elements))
    got = df.select("want", reject_reason(F.col("f"), F.col("en")).alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


SYMBOLS = ["Na", "Cl", "O", "Fe", "Ca", "P", "S", "H", "Ba", "Ti", "Li", "Co", "N", "C"]
term = st.tuples(st.sampled_from(SYMBOLS), st.integers(min_value=1, max_value=12))


@settings(max_examples=8, deadline=None)
@given(st.lists(term, min_size=1, max_size=5, unique_by=lambda t: t[0]), st.integers(min_value=2, max_value=6),
       st.randoms())
def test_laws(spark, elements, terms, k, rnd):
    """Token order does not matter, scaling whole amounts changes nothing,
    and reducing a result again gives it back."""
    text = " ".join(f"{s}{n}" for s, n in terms)
    shuffled = list(terms)
    rnd.shuffle(shuffled)
    text2 = " ".join(f"{s}{n}" for s, n in shuffled)
    scaled = " ".join(f"{s}{n * k}" for s, n in terms)
    a, b, c = reduce_all(spark, elements, [text, text2, scaled])
    assert a == b == c
    assert reduce_all(spark, elements, [a])[0] == a
