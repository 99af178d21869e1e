"""Unit cells, space groups and similar powder patterns from stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cifharvest.functions.cif import first_block, number_of, token_after, tokens_of, value_of, whole_number_of
from cifharvest.operators.common import NORMAL, TEST, id_order, integer_text, spread_scan, written
from cifharvest.operators.patterns import merge_pattern_params
from cifharvest.operators.reports import NUMBER, valid_content
from cifharvest.operators.triage import first_moved, landing_dedupe

CELL = {"a": "_cell_length_a", "b": "_cell_length_b", "c": "_cell_length_c", "alpha": "_cell_angle_alpha",
        "beta": "_cell_angle_beta", "gamma": "_cell_angle_gamma", "volume": "_cell_volume"}
OTHERS = {"space_group": "_space_group_name_H-M_alt", "space_group_number": "_space_group_IT_number",
          "publication_year": "_journal_year"}
MATCHES = 10


def structure_table(payloads: DataFrame) -> DataFrame:
    """Cell, space group and year of each entry, from the valid file received last."""
    files = spread_scan(payloads.filter((F.col("kind") == "cif") & (F.col("status") == 200))).filter(valid_content())
    kept = ["id", "received_at", "response_id", "place"]
    tokens = files.select(*kept, tokens_of(F.col("content").cast("string")).alias("tokens"))
    named = tokens.withColumn("tokens", first_block(F.col("tokens"))).withColumn("names", F.transform("tokens", F.lower))
    found = named.select(*kept, *(token_after(F.col("tokens"), F.col("names"), name).alias(column)
                                 for column, name in (CELL | OTHERS).items()))
    found = first_moved(found, ["id"], F.desc("received_at"), F.desc("response_id"))
    values = found.select("id", *(value_of(F.col(column)).alias(column) for column in CELL | OTHERS))
    return values.select("id", *(number_of(F.col(column)).alias(column) for column in CELL), "space_group",
                         *(whole_number_of(F.col(column)).alias(column) for column in ("space_group_number", "publication_year")))


def _points(patterns: DataFrame) -> DataFrame:
    """Patterns with their points (tenth of a degree, intensity) in order of angle, and their sum of squares."""
    numbers = F.regexp_extract_all(F.col("content").cast("string"), F.lit(NUMBER), F.lit(0))
    pairs = F.array_compact(F.transform("numbers", lambda x, i: F.when(i % 2 == 0, F.struct(
        F.floor(x.try_cast("decimal(38,18)") * 10).cast("long").alias("angle"),
        F.get("numbers", i + 1).try_cast("double").alias("height")))))
    read = patterns.withColumn("numbers", numbers).drop("content")
    read = read.withColumn("points", F.array_sort(pairs)).drop("numbers")
    return read.withColumn("squares", _squares("points"))  # before the points become rows


def _squares(points: str):
    """Sum of squares of the intensities summed per angle; equal angles are neighbours."""
    zero = F.lit(0.0)
    start = F.struct(F.lit(None).cast("long").alias("angle"), zero.alias("height"), zero.alias("squares"))

    def add(so_far, point):
        same = so_far["angle"].eqNullSafe(point["angle"])
        return F.struct(point["angle"].alias("angle"),
                        (F.when(same, so_far["height"]).otherwise(zero) + point["height"]).alias("height"),
                        (so_far["squares"] + F.when(same, zero).otherwise(so_far["height"] * so_far["height"])).alias("squares"))

    return F.aggregate(points, start, add, lambda s: s["squares"] + s["height"] * s["height"])


def pattern_matches(payloads: DataFrame, runs: DataFrame, k: int = MATCHES) -> DataFrame:
    """The ``k`` entries of normal runs whose patterns resemble each test pattern most.

    Patterns are compared by the cosine of their intensities per tenth of a
    degree, and only if measured with the same radiation and wavelength.  The
    points of the test patterns, few, meet those of all others by angle; one
    row for each pattern and test pattern is shuffled.
    """
    xy = payloads.filter((F.col("kind") == "xy") & (F.col("status") == 200) & F.col("id").rlike(r"^[0-9]+\z"))
    params = merge_pattern_params(runs).filter(F.col("kind") == "xy").join(runs.select("run_id", "mode"), "run_id")
    value = {name: F.col("params")[name] for name in ("radiation", "lambda_val")}
    same = [F.coalesce(v.try_cast("double").cast("string"), v).alias(name) for name, v in value.items()]
    valid = landing_dedupe(spread_scan(xy).filter(valid_content())).join(params.select("run_id", "mode", *same), "run_id")
    valid = valid.select("response_id", "run_id", "mode", *value, integer_text(F.col("id")).alias("n"), "received_at", "content")

    last = Window.partitionBy("run_id", "n").orderBy(F.desc("received_at"), F.desc("response_id"))
    asked = valid.filter(F.col("mode") == TEST).withColumn("_r", F.row_number().over(last)).filter("_r = 1")
    asked = _points(asked).select("run_id", "n", *value, "squares", F.inline_outer("points"))
    asked = written(asked.groupBy("run_id", "n", *value, "squares", "angle").agg(F.sum("height").alias("height")), "asked-patterns")

    others = _points(valid.filter(F.col("mode") == NORMAL)).select(
        "response_id", F.col("n").alias("match_id"), *value, F.col("squares").alias("other_squares"), F.inline_outer("points"))
    others = others.withColumnRenamed("height", "other_height")
    met = others.join(asked, [*value, "angle"]).filter(F.col("n") != F.col("match_id"))
    pairs = met.groupBy("run_id", "n", "match_id", "response_id", "squares", "other_squares").agg(
        F.sum(F.col("height") * F.col("other_height")).alias("product"))
    norm = F.sqrt("squares") * F.sqrt("other_squares")
    best = (pairs.filter("product > 0").groupBy("run_id", "n", "match_id")
            .agg(F.max(F.col("product") / norm).alias("similarity")))
    # Sums of equal patterns can differ in the last digits; these must not order ties.
    order = Window.partitionBy("run_id", "n").orderBy(F.desc(F.round("similarity", 12)), *id_order("match_id"))
    return (best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("run_id", "n", "rank", "match_id", "similarity"))
