"""Datasets of runs that requested properties of their own choice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cifharvest.operators.enrich import with_reduced
from cifharvest.operators.properties import field_of, parsed_chunks

FORMULA = "StructuredFormula"


def custom_property_rows(responses: DataFrame, en_map: Column) -> DataFrame:
    """One row per data line of an accepted chunk, with whatever was requested.

    ``properties`` maps each name in the chunk's ``property_list`` to its field,
    null if empty or absent.  ``accepted`` is false for rows without a valid
    formula in runs that requested and received formulas.
    """
    names = F.array_distinct(F.filter("property_list", lambda n: n.isNotNull()))
    chunks = parsed_chunks(responses, keep=("property_list",)).filter(F.size("ids") == F.size("data")).withColumn("names", names)
    with_formulas = (chunks.filter(F.array_contains("names", FORMULA) & F.array_contains("header", FORMULA))
                     .select("run_id", F.lit(True).alias("_formulas")).distinct())
    lines = chunks.select("run_id", "chunk_id", "ids", "header", "names", F.posexplode("data").alias("pos", "line"))
    fields = F.split("line", "\t", -1)
    values = F.transform("names", lambda name: field_of(fields, F.col("header"), name))
    rows = lines.select("run_id", "chunk_id", "pos", F.get("ids", F.col("pos")).alias("id"),
                        F.map_from_arrays("names", values).alias("properties"))
    rows = with_reduced(rows.withColumn("_formula", F.try_element_at("properties", F.lit(FORMULA))), en_map, "_formula")
    valid = F.col("reduced_formula").isNotNull() | F.col("_formulas").isNull()
    return rows.join(with_formulas, "run_id", "left").withColumn("accepted", valid).select(
        "run_id", "chunk_id", "pos", "id", "properties", "reduced_formula", "accepted")
