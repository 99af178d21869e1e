"""Equal lattices in different settings, and elements that replace each other."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations
from math import gcd

import numpy as np
import pytest

from cifharvest.functions.lattice import gram, shapes
from cifharvest.operators.lattices import structure_duplicates
from cifharvest.plans import jobs
from compare import duck
from formula_model import amounts

STRUCTURES = "id string, a double, b double, c double, alpha double, beta double, gamma double, space_group string, space_group_number int"


def setting(cell, change):
    """The same lattice with its cell vectors replaced by whole-number sums."""
    a, b, c, *angles = cell
    ca, cb, cg = np.cos(np.radians(angles))
    products = np.array([[a * a, a * b * cg, a * c * cb], [a * b * cg, b * b, b * c * ca], [a * c * cb, b * c * ca, c * c]])
    products = np.array(change) @ products @ np.array(change).T
    x, y, z = np.sqrt(np.diag(products))
    cosines = products[1, 2] / y / z, products[0, 2] / x / z, products[0, 1] / x / y
    return [float(v) for v in (x, y, z, *np.degrees(np.arccos(cosines)))]


def test_settings_of_one_lattice_group_together(spark):
    odd, edge = [5.1, 6.3, 7.9, 83.0, 97.0, 101.0], 5.64 / 2 ** 0.5
    rows = [("10", *odd, "P -1", 2), ("9", *setting(odd, [[1, 0, 0], [3, 1, 0], [-2, 4, 1]]), "P -1", 2),
            ("11", *setting(odd, [[0, 1, 1], [1, 0, 0], [0, 0, 1]]), "P -1", 2),
            ("12", *[x * 1.03 for x in odd[:3]], *odd[3:], "P -1", 2),
            # Rock salt in its cubic and its primitive cell, and twice with other lengths, the last linked through the first.
            ("20", 5.64, 5.64, 5.64, 90.0, 90.0, 90.0, "F m -3 m", 225), ("21", edge, edge, edge, 60.0, 60.0, 60.0, "P m", 225),
            ("22", 5.68, 5.68, 5.68, 90.0, 90.0, 90.0, "F m -3 m", 225), ("23", 5.72, 5.72, 5.72, 90.0, 90.0, 90.0, "F m -3 m", 225),
            ("24", 5.64, 5.64, 5.64, 90.0, 90.0, 90.0, "P m -3 m", 225), ("25", 5.64, 5.64, 5.64, 90.0, 90.0, 90.0, "F m -3 m", 1),
            ("26", 5.64, 5.64, 5.64, 90.0, 90.0, 90.0, "F m -3 m", 225),
            # A cell that cannot exist, twice, and others with a value missing.
            ("30", 4.0, 4.0, 4.0, 30.0, 30.0, 90.0, "P 1", 1), ("31", 4.0, 4.0, 4.0, 30.0, 30.0, 90.0, "P 1", 1),
            ("32", 4.0, 4.0, 4.0, 90.0, 90.0, None, "P 1", 1), ("33", 4.0, 4.0, 4.0, 90.0, 90.0, 90.0, None, 1)]
    formulas = [(r[0], None if r[0] == "26" else "A") for r in rows]
    # Hexagonal and rhombohedral axes of one lattice.
    rhombohedral = [4.0, 4.0, 4.0, 70.0, 70.0, 70.0]
    rows += [("40", *rhombohedral, "R -3 m R", 166), ("41", *setting(rhombohedral, [[1, -1, 0], [0, 1, -1], [1, 1, 1]]), "R -3 m H", 166)]
    formulas += [("40", "B"), ("41", "B")]
    got = structure_duplicates(spark.createDataFrame(rows, STRUCTURES), spark.createDataFrame(formulas, "id string, reduced_formula string"))
    assert {(r.id, r.group_id, r.entries) for r in got.collect()} == {
        ("9", "9", 3), ("10", "9", 3), ("11", "9", 3), *((i, "20", 4) for i in ("20", "21", "22", "23")), ("40", "40", 2), ("41", "40", 2)}


def groups(spark, rows, formulas):
    got = structure_duplicates(spark.createDataFrame(rows, STRUCTURES), spark.createDataFrame(formulas, "id string, reduced_formula string"))
    return {(r.id, r.group_id, r.entries) for r in got.collect()}


def test_axes_of_a_body_centred_cell_in_any_order(spark):
    """The cell's centre is as far from both ends of an edge, yet the shortest basis is found."""
    rows = [(str(n), *map(float, axes), 90.0, 90.0, 90.0, "I m m m", 71) for n, axes in enumerate(permutations((4.2711, 7.5651, 10.5979)))]
    assert groups(spark, rows, [(r[0], "A") for r in rows]) == {(str(n), "0", 6) for n in range(6)}


def test_crowded_cells_link_where_only_their_outer_members_agree(spark):
    sides = [float(np.exp(x)) for x in (1.6005, 1.6075, 1.6125, 1.6195, 1.6355, 1.638)]
    rows = [(str(100 + 10 * f + n), a, a, a, 90.0, 90.0, 90.0, "P m -3 m", 221) for f in range(40) for n, a in enumerate(sides)]
    got = groups(spark, rows, [(r[0], f"A{r[0][:-1]}") for r in rows])
    assert got == {(str(100 + 10 * f + n), str(100 + 10 * f + (0 if n < 4 else 4)), 4 if n < 4 else 2) for f in range(40) for n in range(6)}


def test_groups_are_those_of_a_comparison_of_all_pairs(spark):
    random = np.random.default_rng(3)
    spread = random.uniform(-1, 1, (500, 6)) * [0.03, 0.03, 0.03, 2, 2, 2]
    cells = np.array([5.0, 5.1, 7.0, 90, 90, 90]) * np.hstack([1 + spread[:, :3], np.ones((500, 3))]) + np.hstack([np.zeros((500, 3)), spread[:, 3:]])
    centrings = [str(c) for c in random.choice(list("PIF"), 500)]
    products, _ = gram(cells, centrings)
    row, shape, shortest = shapes(products)
    group = np.arange(500)
    for one, basis in zip(row[shortest], shape[shortest]):
        near = (np.abs(shape[:, :3] - basis[:3]) <= 0.01 * np.maximum(shape[:, :3], basis[:3])).all(axis=1) & (np.abs(shape[:, 3:] - basis[3:]) <= 1).all(axis=1)
        joined = np.isin(group, group[np.append(row[near], one)])
        group[joined] = group[joined].min()
    sizes = Counter(group.tolist())
    assert len([n for n in sizes.values() if n > 1]) > 5
    rows = [(str(1000 + n), *map(float, cell), f"{c} 1", 1) for n, (cell, c) in enumerate(zip(cells, centrings))]
    assert groups(spark, rows, [(r[0], "A") for r in rows]) == {
        (str(1000 + n), str(1000 + g), sizes[g]) for n, g in enumerate(group.tolist()) if sizes[g] > 1}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_element_substitutions(spark, data_root, size):
    con = duck(f"{data_root}/{size}")
    symbols = dict.fromkeys(s for (s,) in con.sql("SELECT symbol FROM chem_elements").fetchall())
    different = set()
    for (formula,) in con.sql("SELECT DISTINCT StructuredFormula FROM catalog_entries").fetchall():
        found = {e: Fraction(n) for e, n in (amounts(formula, symbols) or {}).items() if n}
        if len(found) > 1:
            whole = all(n.denominator == 1 for n in found.values())
            divisor = gcd(*(int(n) for n in found.values())) if whole else 1
            different.add(frozenset((e, n / divisor) for e, n in found.items()))
    want = Counter()
    for one, other in combinations(different, 2):
        if len(one) == len(other) and len(one - other) == 1:
            (x, n), (y, m) = *(one - other), *(other - one)
            if x != y and n == m:
                want[min(x, y), max(x, y)] += 1
    got = {(r.element_a, r.element_b): r.pairs for r in jobs.element_substitutions(spark, f"{data_root}/{size}").collect()}
    assert want and got == want
