"""Approximate nearest neighbours by multiprobe hashing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cifharvest.llm.common import staged
from cifharvest.llm.vectors import by_length, cosines, matrices, unit, usable

TABLES, WIDTH, PROBES = 6, 2.0, 48
#: Numbers of hash functions a table can have, the most selective first.
FUNCTIONS = (24, 20, 16, 14, 12, 10, 8, 7, 6, 5, 4)
#: The index must find this share of the true neighbours of the sampled queries.
RECALL, SAMPLED_QUERIES = 0.95, 200
SLICE_ROWS = 4_096


class Hashes:
    """p-stable hash functions: Gaussian projections cut into slots of equal width."""

    def __init__(self, size: int, functions: int, tables: int, width: float):
        random = np.random.default_rng((1, size))
        self.lines = random.standard_normal((size, tables * functions))
        self.shifts = random.uniform(0, width, tables * functions)
        self.mix = random.integers(1, 1 << 62, functions + 1).astype(np.uint64) | np.uint64(1)
        self.size, self.functions, self.tables, self.width = size, functions, tables, width
        # Each perturbation moves no slot, one or two; moves 2f and 2f + 1 lower and raise slot f.
        none = 2 * functions
        moves = [(none, none), *((i, none) for i in range(none)), *((i, j) for i in range(none) for j in range(i) if i // 2 != j // 2)]
        self.moves = np.array(moves)
        shift = np.zeros((none + 1, functions))
        shift[np.arange(none), np.arange(none) // 2] = np.tile([-1, 1], functions)
        self.steps = shift[self.moves].sum(axis=1)

    def slots(self, rows: np.ndarray) -> np.ndarray:
        """Positions in units of slots, by row, table and function."""
        return ((unit(rows) @ self.lines + self.shifts) / self.width).reshape(len(rows), self.tables, self.functions)

    def keys(self, slots: np.ndarray) -> np.ndarray:
        """One number for each bucket; the second axis is the table."""
        table = np.arange(self.tables, dtype=np.uint64).reshape((1, -1) + (1,) * (slots.ndim - 3))
        mixed = (slots.astype(np.int64).view(np.uint64) * self.mix[:-1]).sum(axis=-1)
        return (mixed + (table + np.uint64(self.tables * self.size)) * self.mix[-1]).view(np.int64)

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """Each row's own bucket in every table."""
        return self.keys(np.floor(self.slots(rows)))

    def probes(self, rows: np.ndarray, count: int) -> np.ndarray:
        """The buckets most likely to hold neighbours, best first, by row and table.

        A perturbed bucket's chance falls with the sum of the squared distances
        to the slot borders that lie between.
        """
        at = self.slots(rows)
        low = at - np.floor(at)
        cost = np.stack([low ** 2, (1 - low) ** 2], axis=-1).reshape(len(rows), self.tables, -1)
        cost = np.concatenate([cost, np.zeros((len(rows), self.tables, 1))], axis=-1)
        total = cost[:, :, self.moves[:, 0]] + cost[:, :, self.moves[:, 1]]
        best = np.argsort(total, axis=-1, kind="stable")[:, :, :count]
        return self.keys(np.floor(at)[:, :, None, :] + self.steps[best])


@lru_cache(maxsize=64)
def hashes_of(size: int, functions: int, tables: int, width: float) -> Hashes:
    return Hashes(size, functions, tables, width)


def _true_neighbours(rows: DataFrame, queries: list[Row], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query's vector and one of its ``k`` nearest, from one scan of all rows."""
    asked = {}
    for size in {len(q.vector) for q in queries}:
        same = [q for q in queries if len(q.vector) == size]
        asked[size] = np.array([q.id for q in same]), np.array([q.vector for q in same], np.float64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, data in by_length(batch.column("vector")):
                if data.shape[1] in asked:
                    found = _nearest(*asked[data.shape[1]], batch.column("id").to_numpy()[places], data, k)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    best = rows.select("id", "vector").mapInArrow(scan, "query_id long, id long, score double").distinct()
    best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    vectors = {(q.id, len(q.vector)): q.vector for q in queries}
    pairs = rows.join(F.broadcast(best), "id").select("query_id", "vector").collect()  # k for each sampled query
    return [(np.array(vectors[p.query_id, len(p.vector)], np.float64), np.array(p.vector, np.float64))
            for p in pairs if (p.query_id, len(p.vector)) in vectors]


def _functions(pairs: list[tuple[np.ndarray, np.ndarray]], tables: int, width: float, probes: int) -> int:
    """The largest number of hash functions with which enough of the pairs still meet."""
    for functions in FUNCTIONS[:-1]:
        met = 0
        for size in {len(q) for q, _ in pairs}:
            hashes = hashes_of(size, functions, tables, width)
            queries, near = (np.array(side) for side in zip(*(p for p in pairs if len(p[0]) == size)))
            met += (hashes.probes(queries, probes) == hashes.buckets(near)[:, :, None]).any(axis=(1, 2)).sum()
        if met >= RECALL * len(pairs):
            return functions
    return FUNCTIONS[-1]


def _search(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """Compare each probe with the rows of its bucket; large buckets are cut into slices."""
    slices = index.groupBy("key").agg(F.ceil(F.count("*") / SLICE_ROWS).cast("int").alias("slices")).filter("slices > 1")
    slices = staged(slices, "large-buckets")
    one = F.coalesce("slices", F.lit(1))
    held = index.join(slices, "key", "left").select("key", F.pmod(F.xxhash64("id"), one).cast("int").alias("slice"), F.lit(False).alias("asks"), "id", "vector")
    asked = probes.join(slices, "key", "left").select("key", F.explode(F.sequence(F.lit(0), one - 1)).alias("slice"), F.lit(True).alias("asks"), "id", "vector")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, rows = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            key, part, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "slice", "asks"))
            cuts = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1]) | (asks[1:] != asks[:-1])) + 1
            names, found = batch.column("id").to_numpy(), []
            starts = [0, *cuts]
            for a, b, part_rows in zip(starts, [*cuts, batch.num_rows], matrices(batch.column("vector"), starts)):
                if (key[a], part[a]) != place:
                    place, ids, rows = (key[a], part[a]), [], []
                if not asks[a]:
                    ids.append(names[a:b])
                    rows.append(part_rows)
                elif ids:
                    if len(ids) > 1:
                        ids, rows = [np.concatenate(ids)], [np.concatenate(rows)]
                    found += [_nearest(names[i:min(i + 512, b)], part_rows[i - a:i - a + 512], ids[0], rows[0], k) for i in range(a, b, 512)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])

    together = held.union(asked).repartition("key", "slice").sortWithinPartitions("key", "slice", "asks")
    return together.mapInArrow(compare, "query_id long, vec_id long, score double")


def _nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best rows of each query, and all that tie with the last."""
    near = unit(queries) @ unit(rows).T
    near[query_ids[:, None] == ids] = -np.inf
    last = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -2.0)
    q, r = np.nonzero(near >= np.maximum(last, -2.0)[:, None] - 1e-9)
    score = cosines(queries[q], rows[r])
    order = np.lexsort((ids[r], -score, q))
    q, r, score = q[order], r[order], score[order]
    first = np.searchsorted(q, q)
    top = np.arange(len(q)) - first < k
    return query_ids[q[top]], ids[r[top]], score[top]


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector: str = "embedding", k: int = 5,
                       tables: int = TABLES, width: float = WIDTH, probes: int = PROBES) -> DataFrame:
    """The ``k`` rows with the largest cosine found for each query row, nearest first.

    Every usable row is hashed into one bucket of each table.  A query visits
    the buckets around its own in the order of their estimated chance, and all
    rows met are ranked by their exact cosine.  The number of hash functions
    follows the data: ``SAMPLED_QUERIES`` queries are first compared with all
    rows, and the index takes the smallest buckets in which ``RECALL`` of their
    true neighbours are still met.  The closer neighbours lie, as they do in a
    larger table, the fewer rows a query is compared with.  A query that meets
    fewer than ``k`` rows is compared with all rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to
    the smaller id.  Only vectors of equal length are compared.  Rows that are
    null, zero, not finite or without an id take no part; repeated ids count
    once, with their best score, and never as their own neighbour.  An empty
    table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable("vector"))
    queries = rows.filter("asks").select("id", "vector")
    sampled = queries.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(SAMPLED_QUERIES).collect()
    functions = _functions(_true_neighbours(rows, sampled, k), tables, width, probes)
    kind = rows.schema["vector"].dataType.simpleString()

    def hashed(count: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for start in range(0, whole.num_rows, 1024):
                    batch = whole.slice(start, 1024)
                    for places, data in by_length(batch.column("vector")):
                        hashes = hashes_of(data.shape[1], functions, tables, width)
                        keys = (hashes.probes(data, count) if count else hashes.buckets(data)).reshape(len(data), -1)
                        row = pa.array(np.repeat(places, keys.shape[1]))
                        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), batch.column("id").take(row), batch.column("vector").take(row)], ["key", "id", "vector"])
        return run

    schema = f"key long, id long, vector {kind}"
    found = _search(rows.select("id", "vector").mapInArrow(hashed(None), schema), queries.mapInArrow(hashed(probes), schema), k)
    best = staged(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), "neighbours")
    enough = best.groupBy("query_id").count().filter(F.col("count") >= k).select(F.col("query_id").alias("id"))
    short = staged(queries.join(enough, "id", "left_anti"), "short-queries")
    if not short.isEmpty():
        length = F.size("vector").cast("long").alias("key")
        rest = _search(rows.select(length, "id", "vector"), short.select(length, "id", "vector"), k)
        best = best.union(rest).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
