"""Plan the next harvest: which searches reach most of what the ledger lacks."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cifharvest.operators.search import EXPERIMENTAL_INORGANIC


def _picked(rows: pa.Table) -> pa.Table:
    """The searches for one element count in the order of what each adds to those before it."""
    left = [(set(tags), n) for tags, n in zip(rows.column("tags").to_pylist(), rows.column("n").to_pylist())]
    picked = []
    while left:
        gains: dict[str, int] = {}
        for tags, n in left:
            for tag in tags:
                gains[tag] = gains.get(tag, 0) + n
        best = min(gains, key=lambda tag: (-gains[tag], tag))
        picked.append((best, gains[best]))
        left = [(tags, n) for tags, n in left if best not in tags]
    anions, entries = zip(*picked)
    count = pa.array([rows.column("num_elements")[0].as_py()] * len(picked), pa.int32())
    return pa.table([pa.array(anions), count, pa.array(entries, pa.int64())], ["anion", "num_elements", "new_entries"])


def search_plan(catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    """The searches (anion and element count) that find all missing entries, most useful first.

    Each search is picked for the most entries that those before it do not
    find; ties go to the smaller anion, then the smaller count.  Only the
    number of missing entries for each element count and set of anions
    matters, so the entries are counted first; there are at most as many rows
    as sets of anions in the catalogue.  Searches for different element counts
    find different entries, so each count is planned on its own, and the gains
    merge the plans.
    """
    missing = catalog.filter(F.col("content_type") == EXPERIMENTAL_INORGANIC).join(ledger.select("id"), "id", "left_anti")
    tags = F.array_sort(F.array_distinct(F.array_compact("anions")))
    counted = missing.select("num_elements", tags.alias("tags")).filter(F.size("tags") > 0).groupBy("num_elements", "tags").agg(F.count("*").alias("n"))
    picked = counted.groupBy("num_elements").applyInArrow(_picked, "anion string, num_elements int, new_entries long")
    order = Window.orderBy(F.desc("new_entries"), "anion", "num_elements")  # over the searches only
    return picked.select(F.row_number().over(order).alias("rank"), "anion", "num_elements", "new_entries",
                         F.sum("new_entries").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("total_entries"))
