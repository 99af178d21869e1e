"""Give property lines the ids they belong to when a chunk lost, gained or swapped lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cifharvest.operators.properties import parsed_chunks, property_lines, typed_collection_code


def _fits(rows: DataFrame) -> DataFrame:
    """Add ``fits``, how many rows of the other kind fit a line or place, and ``partner``, the first of them."""
    def others(window: Window, which: Column) -> tuple[Column, Column]:
        of_lines, of_places = (F.when((F.col("is_line") == kind) & which, F.col("no")) for kind in (True, False))
        return (F.when(F.col("is_line"), F.count(of_places).over(window)).otherwise(F.count(of_lines).over(window)),
                F.when(F.col("is_line"), F.min(of_places).over(window)).otherwise(F.min(of_lines).over(window)))

    code, formula = F.col("code"), F.col("formula")
    same_code, same_formula = (Window.partitionBy("chunk_id", c) for c in ("code", "formula"))
    by_code = others(same_code, F.lit(True))
    by_formula = others(same_formula, F.lit(True))
    without_code = others(same_formula, code.isNull())
    found = [F.when(code.isNotNull(), a) for a in by_code], [
        F.when(formula.isNotNull(), F.when(code.isNull(), a).otherwise(b)) for a, b in zip(by_formula, without_code)]
    return rows.withColumns({"fits": F.coalesce(found[0][0], F.lit(0)) + F.coalesce(found[1][0], F.lit(0)),
                             "partner": F.coalesce(found[0][1], found[1][1])})


def realigned_lines(properties: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every property line with the place in its chunk that it belongs to, null if there is none.

    Lines carry no id and normally take the ids in the order of the request,
    which a lost, repeated or swapped line breaks.  Here a line fits a place if
    its CollectionCode is that of the requested id's catalogue entry or, where
    one of the two is null, if their formulas are equal.  A line and a place
    that fit only each other are an anchor.  Lines between two neighbouring
    anchors take the places between theirs if there are equally many and none
    is anchored, unless the catalogue has another code for that place.

    Works on whole chunks, a few hundred lines each, so all windows share one
    shuffle by chunk.  Returns chunk_id, line_no, run_id, id, CollectionCode,
    StructuredFormula and ``moved``, whether place and line number differ.
    """
    chunks = parsed_chunks(properties)
    lines = property_lines(chunks.withColumn("n_ids", F.size("ids")), ["chunk_id", "run_id", "n_ids"]).select(
        "chunk_id", F.lit(True).alias("is_line"), F.col("line_no").alias("no"), "run_id", "n_ids",
        typed_collection_code(F.col("CollectionCode")).alias("code"), F.col("StructuredFormula").alias("formula"))
    entries = catalog.select("id", F.col("CollectionCode").alias("code"), F.col("StructuredFormula").alias("formula"))
    places = chunks.select("chunk_id", F.posexplode("ids").alias("no", "id")).join(entries, "id", "left")
    both = lines.unionByName(places.select("chunk_id", F.lit(False).alias("is_line"), "no", "code", "formula"), allowMissingColumns=True)

    rows = _fits(both.repartition("chunk_id"))
    rows = rows.withColumn("place", F.when(~F.col("is_line"), F.col("no")).when(F.col("fits") == 1, F.col("partner")))
    of_place = F.max(F.when(~F.col("is_line"), F.col("fits"))).over(Window.partitionBy("chunk_id", "place"))
    rows = rows.withColumn("anchor", F.when((F.col("fits") == 1) & (of_place == 1), F.col("place"))).filter("is_line")

    chunk = Window.partitionBy("chunk_id")
    rows = rows.withColumn("following", F.lead("anchor").over(chunk.orderBy("anchor")))
    anchor = F.when(F.col("anchor").isNotNull(), F.struct("no", F.col("anchor").alias("place"), "following"))
    by_line = chunk.orderBy("no")
    before = F.last(anchor, ignorenulls=True).over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(anchor, ignorenulls=True).over(by_line.rowsBetween(1, Window.unboundedFollowing))
    start = F.struct(F.lit(-1).alias("no"), F.lit(-1).alias("place"), F.min("anchor").over(chunk).alias("following"))
    end = F.struct(F.count("*").over(chunk).cast("int").alias("no"), F.col("n_ids").alias("place"), F.lit(None).cast("int").alias("following"))
    rows = rows.withColumns({"before": F.coalesce(before, start), "after": F.coalesce(after, end)})
    steps = F.col("after.place") - F.col("before.place")
    even = (steps == F.col("after.no") - F.col("before.no")) & (F.coalesce("before.following", "n_ids") == F.col("after.place"))
    between = F.when(even, F.col("before.place") + F.col("no") - F.col("before.no"))
    rows = rows.select("chunk_id", "run_id", "no", "code", "formula", "anchor", F.coalesce("anchor", between).alias("place"))

    asked = places.select("chunk_id", F.col("no").alias("place"), "id", F.col("code").alias("place_code"))
    fitting = F.col("anchor").isNotNull() | F.col("place_code").isNull() | F.col("place_code").eqNullSafe(F.col("code"))
    return rows.join(asked, ["chunk_id", "place"], "left").select(
        "chunk_id", F.col("no").alias("line_no"), "run_id", F.when(fitting, F.col("id")).alias("id"),
        F.col("code").alias("CollectionCode"), F.col("formula").alias("StructuredFormula"),
        F.when(fitting, F.col("place") != F.col("no")).alias("moved"))
