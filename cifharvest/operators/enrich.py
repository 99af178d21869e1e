"""Joining found ids to property rows and normalising their formulas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifharvest.functions.formula import with_reduced_from_text

DATASET_COLUMNS = ["run_id", "id", "CollectionCode", "StructuredFormula", "reduced_formula"]


def with_reduced(df: DataFrame, en_map: Column, formula: str = "StructuredFormula",
                 out: str = "reduced_formula") -> DataFrame:
    """Add the reduced formula of ``formula`` (null when it does not reduce)."""
    return with_reduced_from_text(df.withColumn("_en", en_map), formula, "_en", out)


def null_fill_properties(driving: DataFrame, props: DataFrame, runs: DataFrame, excluded_runs: DataFrame) -> DataFrame:
    """For runs with driving ids but no property row at all: each distinct
    driving id with every property null.  ``excluded_runs`` are left out."""
    bare = (runs.select("run_id").join(props.select("run_id").distinct(), "run_id", "left_anti")
            .join(excluded_runs, "run_id", "left_anti"))
    ids = driving.select("run_id", "id").join(bare, "run_id").distinct()
    return ids.select("run_id", "id", F.lit(None).cast("bigint").alias("CollectionCode"),
                      F.lit(None).cast("string").alias("StructuredFormula"),
                      F.lit(None).cast("string").alias("reduced_formula"))
