"""Entries that describe the same structure, also in different cell settings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifharvest.functions.lattice import PRIMITIVE, gram, shapes
from cifharvest.operators.common import id_order, spread_scan, written
from cifharvest.operators.components import connected_components

LENGTH_SHARE, ANGLE_DEGREES = 0.01, 1.0
CELL = ["a", "b", "c", "alpha", "beta", "gamma"]
_SHAPE = ["x", "y", "z", "yz", "xz", "xy"]
_BINS, _TILE = ["i", "j", "k"], [f"tile_{c}" for c in _SHAPE]
#: Width of the bins of lengths, as a logarithm; wider than the tolerance.
_BIN = 0.05


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each cell's shortest bases in their own bin, and in all bins in reach those that can agree with a shortest one."""
    for batch in batches:
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in CELL]
        products, cells = gram(np.column_stack(columns), batch.column("centring").to_pylist())
        row, shape, shortest = shapes(products)
        # A shortest basis has its lengths in order and two angles of at most 90 degrees.
        ordered = (shape[:, :2] * (1 - LENGTH_SHARE) ** 2 <= shape[:, 1:3] + 2e-5).all(axis=1)
        near = np.flatnonzero(ordered & (shape[:, 3:5] <= 90 + ANGLE_DEGREES + 2e-5).all(axis=1))
        reach, own = 1.01 * LENGTH_SHARE, np.flatnonzero(shortest)
        low, high = (np.floor((np.log(shape[near, :3]) + r) / _BIN).astype("int32") for r in (-reach, reach))
        found = [(own, True, np.floor(np.log(shape[own, :3]) / _BIN).astype("int32"))]
        for upper in np.ndindex(2, 2, 2):
            other = (np.array(upper, bool) <= (low != high)).all(axis=1)
            found.append((near[other], False, np.where(upper, high, low)[other]))
        at, bins = np.concatenate([f[0] for f in found]), np.concatenate([f[2] for f in found])
        kind = np.repeat([f[1] for f in found], [len(f[0]) for f in found])
        ids = batch.column("cell").to_numpy()[cells[row[at]]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, kind, *bins.T, *shape[at].T)], ["cell", "shortest", *_BINS, *_SHAPE])


def _agree(length_share: float, degrees: float) -> Column:
    """Whether a basis and the ``other_`` one agree in lengths and angles."""
    agree = F.col("cell") != F.col("other")
    for c in _SHAPE[:3]:
        agree &= F.abs(F.col(c) - F.col(f"other_{c}")) <= length_share * F.greatest(c, f"other_{c}")
    for c in _SHAPE[3:]:
        agree &= F.abs(F.col(c) - F.col(f"other_{c}")) <= degrees
    return agree


def _linked(placed: DataFrame, same: list[str]) -> DataFrame:
    """Cells joined by matches, with their component.

    Shortest bases are laid in tiles as wide as the tolerance, so those of one
    tile all agree and one of them stands for the tile.  Every basis is compared
    with these; with the others of a tile only if it can reach them and its cell
    is not yet joined to theirs.  So very many cells that nearly agree are not
    compared pair by pair.
    """
    tiles = [F.floor(F.log(c) / LENGTH_SHARE) for c in _SHAPE[:3]] + [F.floor(F.col(c) / ANGLE_DEGREES + 0.5) for c in _SHAPE[3:]]
    shortest = placed.filter("shortest").select("cell", *same, *_BINS, *_SHAPE, *(t.alias(n) for t, n in zip(tiles, _TILE)))
    tile = [*same, *_BINS, *_TILE]
    heads = shortest.groupBy(*tile).agg(F.min(F.struct("cell", *_SHAPE)).alias("head"), F.count("*").alias("members"))
    heads = written(heads.select(*tile, "head.*", "members"), "tiles")
    crowded = heads.filter("members > 1").select(*tile, F.col("cell").alias("head"))
    members = written(shortest.join(crowded, tile), "tile-members")

    near = placed.filter("not shortest").select(F.col("cell").alias("other"), *same, *_BINS, *(F.col(c).alias(f"other_{c}") for c in _SHAPE))
    others = [f"other_{c}" for c in _SHAPE]
    agree = _agree(LENGTH_SHARE, ANGLE_DEGREES)
    met = heads.join(near, [*same, *_BINS]).withColumn("agree", agree)
    met = written(met.filter(F.col("agree") | (F.col("members") > 1) & _agree(2 * LENGTH_SHARE, 2 * ANGLE_DEGREES)), "met-tiles")
    links = met.filter("agree").select(F.col("cell").alias("a"), F.col("other").alias("b"))
    links = links.union(members.select("head", "cell"))
    groups = written(connected_components(links), "linked-cells")

    def component(cell: str) -> DataFrame:
        return groups.select(F.col("node").alias(cell), F.col("component").alias(f"{cell}_component"))

    apart = met.filter("not agree").select(*tile, "cell", "other", *others).join(component("cell"), "cell").join(component("other"), "other", "left")
    apart = apart.filter(~F.col("cell_component").eqNullSafe(F.col("other_component"))).drop("cell")
    more = written(apart.join(members, tile).filter(agree).select(
        F.col("cell_component").alias("a"), F.coalesce("other_component", "other").alias("b")).distinct(), "more-links")
    if more.isEmpty():
        return groups
    return connected_components(more.union(groups.select("node", "component")))


def structure_duplicates(structures: DataFrame, formulas: DataFrame) -> DataFrame:
    """Groups of two or more entries with one formula, space group and lattice.

    ``structures`` is a structure table and ``formulas`` holds ``id`` and
    ``reduced_formula``.  A cell's lattice includes its centring.  Two lattices
    match if a shortest basis of one agrees with any basis of the other, in
    lengths within 1 % and in angles within one degree; matches join entries
    into groups.  Equal cells are compared once, and only cells whose bases
    have similar lengths meet.

    Entries without a formula, space group number, known centring or possible
    cell are left out.
    """
    letter = F.substring("space_group", 1, 1)
    centring = F.when(letter != "R", letter).when(F.col("space_group").endswith("H"), "RH").when(letter == "R", "P")
    entries = structures.withColumn("centring", centring).filter(F.col("centring").isin(*PRIMITIVE)).dropna(subset=[*CELL, "space_group_number"])
    entries = entries.join(formulas.filter("reduced_formula is not null").select("id", "reduced_formula"), "id")
    same = ["reduced_formula", "space_group_number"]
    entries = written(entries.select("id", *same, "centring", *CELL, F.xxhash64(*same, "centring", *CELL).alias("cell")), "structure-cells")

    shared = written(entries.groupBy(*same).count().filter("count > 1").select(*same), "shared-formulas")
    entries = entries.join(shared, same, "left_semi")

    cells = entries.select("cell", *same, "centring", *CELL).distinct()
    found = spread_scan(written(cells, "different-cells")).select("cell", "centring", *CELL).mapInArrow(
        _described, "cell long, shortest boolean, i int, j int, k int, " + ", ".join(f"{c} double" for c in _SHAPE))
    found = written(found, "cell-shapes")
    groups = _linked(found.join(cells.select("cell", *same), "cell"), same)

    possible = found.filter("shortest").select("cell").distinct()
    grouped = entries.join(possible, "cell").join(groups.withColumnRenamed("node", "cell"), "cell", "left")
    grouped = grouped.select("id", *same, F.coalesce("component", "cell").alias("g"))
    sizes = grouped.groupBy("g").agg(F.min(F.struct(*(c.alias(f"_{i}") for i, c in enumerate(id_order())))).alias("first"), F.count("*").alias("entries"))
    sizes = sizes.filter("entries > 1").select("g", F.col("first._1").alias("group_id"), "entries")
    return grouped.join(sizes, "g").select("id", "group_id", *same, "entries")
