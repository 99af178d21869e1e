"""Request manifests: cut each run's ids into consecutive chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.operators.common import id_order, rank_within

PROPERTY_CHUNK = 500
CIF_BATCH = 1000


def chunk_manifest(ids: DataFrame, size: int, name: str) -> DataFrame:
    """(run_id, ``name``, pos, id): each run's distinct ids ordered by length,
    then text, cut into chunks of ``size`` (all full but the last)."""
    ranked = rank_within(ids.select("run_id", "id").distinct(), "run_id", id_order())
    return ranked.select("run_id", (F.col("rank") / size).cast("int").alias(name),
                         (F.col("rank") % size).cast("int").alias("pos"), "id")
