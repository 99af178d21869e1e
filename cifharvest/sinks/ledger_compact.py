"""Rewrite the raw ledger as a compact typed ledger with a text form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cifharvest.operators.ledger import ledger_compaction
from cifharvest.sinks.versioned import VersionedTable

TYPED_SCHEMA = "id string, kind string, run_id string, first_logged_at timestamp"


def compacted_ledger(spark: SparkSession, root: str) -> VersionedTable:
    """The compacted ledger kept below ``root``, typed and one id per line."""
    return VersionedTable(spark, root, TYPED_SCHEMA, text_column="id")


def compact_ledger(lines: DataFrame, root: str) -> DataFrame:
    """Replace the compacted ledger below ``root`` once the new one is complete; returns its typed rows."""
    return compacted_ledger(lines.sparkSession, root).replace(ledger_compaction(lines))
