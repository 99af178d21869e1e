"""Near-duplicate vectors by a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.llm.common import staged
from cifharvest.operators.components import connected_components
from cifharvest.llm.vectors import by_length, cosines, matrix, unit, usable

LEAST_COSINE = 0.93
TREES, LEAF_ROWS, BLOCK_ROWS = 8, 1_024, 1_500
#: Rows this close to a split go to both sides.  In standard deviations of a
#: projection; two vectors at the least cosine differ by 0.37 of them.
OVERLAP = 0.2
#: How often a row can go to both sides on its way down.  It bounds the copies
#: of a row to 4 in each tree, however deep the trees grow.
SPILLS = 2


def _leaves(rows: DataFrame, levels: int) -> DataFrame:
    """The leaves of each row (``rep``, ``leaf``) in all trees.

    The trees start with the labels and vector lengths.  At each level every
    node splits at the median along a random line.  A node stays whole when it
    is small, or so dense that half of it would go to both sides.  A label that
    fits into one leaf has a single tree.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = {}
        for batch in batches:
            for places, data in by_length(batch.column("vector")):
                size = data.shape[1]
                if size not in lines:
                    lines[size] = np.random.default_rng((5, size)).standard_normal((size, TREES * levels))
                at = (unit(data) @ lines[size]).reshape(-1, levels)
                tree = np.tile(np.arange(TREES, dtype=np.int32), len(data))
                row = pa.array(np.repeat(places, TREES))
                spots = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * levels), pa.array(at.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("rep").take(row), batch.column("root").take(row), pa.array(tree), spots], ["rep", "root", "tree", "at"])

    rows = rows.select("rep", F.xxhash64("label", F.size("vector")).alias("root"), "vector")
    large = staged(rows.groupBy("root").count().filter(F.col("count") > LEAF_ROWS).select("root"), "large-labels")
    small = rows.join(large, "root", "left_anti").select("rep", F.col("root").alias("leaf"))
    nodes = rows.join(large, "root", "left_semi").select("rep", "root", "vector").mapInArrow(project, "rep long, root long, tree int, at array<double>")
    nodes = staged(nodes.select("rep", F.xxhash64("tree", "root").alias("leaf"), F.lit(SPILLS).alias("spills"), "at"), "tree-nodes")
    for level in range(levels):
        spot = F.col("at")[level]
        middle = nodes.groupBy("leaf").agg(F.count("*").alias("n"), F.percentile_approx(spot, [0.25, 0.5, 0.75], 1000).alias("q"))
        middle = middle.filter((F.col("n") > LEAF_ROWS) & (F.col("q")[2] - F.col("q")[0] > 2 * OVERLAP)).select("leaf", F.col("q")[1].alias("middle"))
        spilled = (F.col("spills") > 0) & (F.abs(spot - F.col("middle")) < OVERLAP)
        sides = F.when(spilled, F.array(F.lit(0), F.lit(1))).otherwise(F.array((spot > F.col("middle")).cast("int")))
        split = nodes.join(middle, "leaf", "left").withColumn("side", F.explode(F.when(F.col("middle").isNull(), F.array(F.lit(-1))).otherwise(sides)))
        nodes = staged(split.select("rep", F.when(F.col("side") < 0, F.col("leaf")).otherwise(F.xxhash64("leaf", "side")).alias("leaf"),
                                    (F.col("spills") - F.coalesce(spilled, F.lit(False)).cast("int")).alias("spills"), "at"), "tree-nodes")
    return nodes.select("rep", "leaf").union(small)


def _forest_edges(linked: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of a symmetric matrix of links."""
    left, edges = linked.any(axis=1), []
    while left.any():
        reached = [int(np.argmax(left))]
        left[reached[0]] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            edges += [(at, int(i)) for i in new]
            reached.extend(new.tolist())
    return edges


def _links(rows: pa.Table, least: float) -> tuple[list, list, list] | None:
    """Verified links in one cell of a leaf: counts for its rows and edges that connect them."""
    data, block = matrix(rows.column("vector").combine_chunks(), len(rows.column("vector")[0])), rows.column("block").to_numpy()
    reps, copies = rows.column("rep").to_numpy(), rows.column("copies").to_numpy()
    near = unit(data)
    near = near @ near.T
    a, b = np.nonzero(np.abs(near - least) < 1e-9)
    near[a, b] = cosines(data[a], data[b])
    linked = near >= least
    np.fill_diagonal(linked, False)
    if block.min() != block.max():
        linked &= block[:, None] != block
    some = np.flatnonzero(linked.any(axis=1))
    if not len(some):
        return None
    linked, leaf = linked[np.ix_(some, some)], rows.column("leaf")[0].as_py()
    lists = rows.column("leaves").combine_chunks().take(pa.array(some))
    row, other = np.repeat(np.arange(len(some)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
    row, other = row[other < leaf], other[other < leaf]
    names, at = np.unique(other, return_inverse=True)
    member = np.zeros((len(some), len(names)), np.float32)
    member[row, at] = 1
    new = linked & (member @ member.T == 0)  # a pair counts in the first leaf that it shares
    edges = _forest_edges(new)
    counts = new @ copies[some]
    return ([*reps[some], *(reps[some[i]] for i, _ in edges)], [*[None] * len(some), *(reps[some[j]] for _, j in edges)],
            [*counts, *[0] * len(edges)])


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label",
                           least: float = LEAST_COSINE) -> DataFrame:
    """Each row's number of links and its component: ``id_col``, ``n_links``, ``component_id``, ``kept``.

    Rows of one label are linked when their cosine is ``least`` or more.  Equal
    vectors are compared once.  Vectors that share a leaf of any tree are
    compared, leaves too large for one task in blocks; only counts and a
    spanning forest leave a task, never pairs.  Labels of up to ``LEAF_ROWS``
    different vectors are compared completely.

    Only vectors of equal length are compared.  Rows with a null label or id,
    or a vector that is null, zero or not finite, have no links and stand for
    themselves.  A repeated row is linked to its copy.  An empty table gives an
    empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    rows = rows.withColumn("ok", usable("vector") & F.col("label").isNotNull() & F.col("id").isNotNull())
    rows = rows.withColumn("h", F.when(F.col("ok"), F.xxhash64("vector"))).withColumn("g", F.hash("vector"))
    same = ["label", "h", "g"]
    classes = staged(rows.filter("h is not null").groupBy(*same).agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")), "vectors")
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    levels = max(1, ceil(log2(largest / LEAF_ROWS)) + 2) if largest > LEAF_ROWS else 1
    leaves = _leaves(classes, levels)
    blocks = leaves.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")).filter("blocks > 1")
    listed = leaves.groupBy("rep").agg(F.collect_set("leaf").alias("leaves")).join(classes.select("rep", "label", "copies", "vector"), "rep")
    spread = listed.withColumn("leaf", F.explode("leaves")).join(staged(blocks, "large-leaves"), "leaf", "left")
    spread = spread.withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    cells = spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "leaf", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "rep", "copies", "vector", "leaves")

    def compare(rows_in: pa.Table) -> pa.Table:
        found = _links(rows_in, least) or ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in found], ["a", "b", "links"])

    found = staged(cells.groupBy("leaf", "low", "high").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = found.filter("b is null").groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.filter("b is not null").select("a", "b")).withColumnRenamed("node", "rep")
    known = classes.select(*same, "rep", "copies").join(counts, "rep", "left").join(parts, "rep", "left")
    result = rows.select("id", *same).join(known, same, "left")
    component = F.coalesce("component", "rep", "id")
    return result.select(F.col("id").alias(id_col), F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
