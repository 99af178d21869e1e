"""Classify landed responses and remove landed copies.

Every response gets one ``outcome``: ``ok``, ``bad_content_type`` (a search
page that is not XML), ``quota_exceeded`` (the structure-file download limit),
``http_error`` or ``network_error`` (no response at all).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cifharvest.operators.common import written

OK, BAD_TYPE, QUOTA, HTTP_ERROR, NETWORK_ERROR = (
    "ok", "bad_content_type", "quota_exceeded", "http_error", "network_error")

# Body of the 403 response that ends a run's structure-file downloads.
QUOTA_TEXT = "Cif download limit exceeded"
#: The most places of rows that are sent to all tasks, about 10 MB.
BROADCAST_ROWS = 100_000
SEARCH_CONTENT_TYPE = "application/xml"


def search_outcome() -> Column:
    ct = F.col("content_type")
    return (F.when(F.col("status").isNull(), NETWORK_ERROR)
            .when(F.col("status") == 200,
                  F.when(ct.isNull() | ~ct.contains(SEARCH_CONTENT_TYPE), BAD_TYPE).otherwise(OK))
            .otherwise(HTTP_ERROR))


def property_outcome() -> Column:
    return (F.when(F.col("status").isNull(), NETWORK_ERROR)
            .when(F.col("status") == 200, OK).otherwise(HTTP_ERROR))


def payload_outcome() -> Column:
    quota = ((F.col("kind") == "cif") & (F.col("status") == 403)
             & F.coalesce(F.col("content").cast("string").contains(QUOTA_TEXT), F.lit(False)))
    return (F.when(F.col("status").isNull(), NETWORK_ERROR)
            .when(F.col("status") == 200, OK)
            .when(quota, QUOTA).otherwise(HTTP_ERROR))


def with_search_outcome(searches: DataFrame) -> DataFrame:
    return searches.withColumn("outcome", search_outcome())


def payload_index(payloads: DataFrame, with_size: bool = False) -> DataFrame:
    """One narrow row per payload response: landed copies removed, content
    reduced to its outcome (and byte length) before the dedupe shuffle."""
    cols = [F.col(c) for c in ("response_id", "run_id", "id", "kind", "status", "received_at")]
    # Copies are identical in every column, so distinct() keeps one per
    # response_id, as a hash aggregate on the narrow columns.
    if with_size:
        return payloads.select(*cols, payload_outcome().alias("outcome"),
                               F.length("content").cast("long").alias("n_bytes")).distinct()
    # Only a refused structure file needs its content read, to tell a quota stop.
    refused = F.coalesce((F.col("kind") == "cif") & (F.col("status") == 403), F.lit(False))
    by_status = payloads.filter(~refused).select(*cols, property_outcome().alias("outcome"))
    return by_status.union(payloads.filter(refused).select(*cols, payload_outcome().alias("outcome"))).distinct()


def _ranked(responses: DataFrame, keys: list[str], *order: Column) -> DataFrame:
    return responses.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order, "place")))


def first_moved(responses: DataFrame, keys: list[str], *order: Column) -> DataFrame:
    """One row per ``keys``, the first in ``order``; ``place`` settles ties and is dropped.

    Whole rows move once, and not at all if they are already dealt out by some of the keys.
    """
    return _ranked(responses, keys, *order).filter("_rank = 1").drop("_rank", "place")


def first_of_each(responses: DataFrame, keys: list[str], *order: Column) -> DataFrame:
    """As :func:`first_moved`, but without moving any content while few rows are left out.

    Only keys and places are shuffled to find the rows to leave out.  Up to
    ``BROADCAST_ROWS`` of them are filtered out on the scan.
    """
    others = written(_ranked(responses, keys, *order).filter("_rank > 1").select("place"), "replaced-rows")
    if others.count() > BROADCAST_ROWS:
        return first_moved(responses, keys, *order)
    return responses.join(F.broadcast(others), "place", "left_anti").drop("place")


def landing_dedupe(payloads: DataFrame) -> DataFrame:
    """Payload responses (with ``place``) with landed copies removed: one row per
    response_id.  Copies are identical in every column, so any of them may be kept."""
    return first_of_each(payloads, ["response_id"])


def quota_runs(payloads: DataFrame) -> DataFrame:
    """Runs stopped by the download quota (at most one row per run).  Reads
    raw payloads: the kind and status filters reach the scan, and copies do
    not matter for a distinct run list."""
    return (payloads.filter((F.col("kind") == "cif") & (F.col("status") == 403))
            .filter(payload_outcome() == QUOTA).select("run_id").distinct())


def response_triage(searches: DataFrame, properties: DataFrame, payloads: DataFrame,
                    with_time: bool = False) -> DataFrame:
    """One row per landed response: (source, row_id, run_id, outcome), plus
    ``received_at`` when ``with_time``."""
    extra = ["received_at"] if with_time else []
    s = searches.select(F.lit("search").alias("source"), F.col("response_id").alias("row_id"),
                        "run_id", search_outcome().alias("outcome"), *extra)
    p = properties.select(F.lit("property").alias("source"), F.col("chunk_id").alias("row_id"),
                          "run_id", property_outcome().alias("outcome"), *extra)
    y = payload_index(payloads).select(F.lit("payload").alias("source"),
                                       F.col("response_id").alias("row_id"), "run_id", "outcome", *extra)
    return s.unionByName(p).unionByName(y)
