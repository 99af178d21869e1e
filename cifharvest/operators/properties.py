"""Property chunks: parse landed tab-separated bodies and attach ids.

A property request names up to 500 ids; its response body is tab-separated
text with a header line and one data line per requested id, in request order,
with no id column.  A chunk is accepted only when its data line count equals
its id count, and then line *i* is given the *i*-th requested id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROPERTY_NAMES = ("CollectionCode", "StructuredFormula")
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _lines(body: Column) -> Column:
    """Lines of a body split at LF (one CR before it dropped), blank lines removed."""
    return F.filter(F.split(body, "\r?\n", -1), lambda ln: ~ln.rlike(r"^ *\z"))


def parsed_chunks(properties: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Status-200 chunks with a body: (chunk_id, run_id, ids, header, data) and the columns ``keep``."""
    ok = properties.filter((F.col("status") == 200) & F.col("body").isNotNull())
    with_lines = ok.select("chunk_id", "run_id", "ids", *keep, _lines(F.col("body")).alias("_l"))
    return with_lines.select(
        "chunk_id", "run_id", "ids", *keep,
        F.split(F.try_element_at("_l", F.lit(1)), "\t", -1).alias("header"),
        F.slice("_l", 2, F.greatest(F.size("_l") - 1, F.lit(0))).alias("data"))


def validate_chunk_counts(properties: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(chunk_id, run_id, n_ids, n_rows, accepted) per status-200 chunk with a body."""
    return parsed_chunks(properties, keep).select(
        "chunk_id", "run_id", F.size("ids").alias("n_ids"), F.size("data").alias("n_rows"),
        (F.size("ids") == F.size("data")).alias("accepted"), *keep)


def field_of(fields: Column, header: Column, name: str) -> Column:
    idx = F.array_position(header, name).cast("int")
    return F.when(idx > 0, F.nullif(F.try_element_at(fields, idx), F.lit("")))


def property_lines(chunks: DataFrame, keep: list[str]) -> DataFrame:
    exploded = chunks.select(*keep, "header", F.posexplode("data").alias("line_no", "_line"))
    fields = F.split("_line", "\t", -1)
    return exploded.select(*keep, "line_no", *[field_of(fields, F.col("header"), n).alias(n)
                                                  for n in PROPERTY_NAMES])


def parse_property_tsv(properties: DataFrame) -> DataFrame:
    """One row per data line: (chunk_id, line_no, CollectionCode, StructuredFormula) as text."""
    return property_lines(parsed_chunks(properties), ["chunk_id"])


def typed_collection_code(text: Column) -> Column:
    """A 64-bit integer when the text is an optionally signed run of ASCII digits in range."""
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))


def _project(df: DataFrame, requested: Column | None) -> DataFrame:
    cc = typed_collection_code(F.col("CollectionCode"))
    sf = F.col("StructuredFormula")
    if requested is not None:
        cc = F.when(F.array_contains(requested, "CollectionCode"), cc)
        sf = F.when(F.array_contains(requested, "StructuredFormula"), sf)
    return df.withColumn("CollectionCode", cc).withColumn("StructuredFormula", sf)


def project_properties(properties: DataFrame, runs: DataFrame) -> DataFrame:
    """Requested properties with their types: (chunk_id, line_no, CollectionCode, StructuredFormula)."""
    rows = property_lines(parsed_chunks(properties), ["chunk_id", "run_id"])
    rows = rows.join(runs.select("run_id", "property_list"), "run_id", "left")
    return _project(rows, F.col("property_list")).select(
        "chunk_id", "line_no", "CollectionCode", "StructuredFormula")


def attach_ids_by_position(properties: DataFrame, runs: DataFrame) -> DataFrame:
    """Data lines of accepted chunks with the id requested at the same position:
    (run_id, chunk_id, pos, id, CollectionCode, StructuredFormula)."""
    accepted = parsed_chunks(properties).filter(F.size("ids") == F.size("data"))
    rows = property_lines(accepted, ["chunk_id", "run_id", "ids"])
    rows = rows.join(runs.select("run_id", "property_list"), "run_id", "left")
    rows = _project(rows, F.col("property_list"))
    return rows.select("run_id", "chunk_id", F.col("line_no").alias("pos"),
                       F.get("ids", F.col("line_no")).alias("id"), "CollectionCode", "StructuredFormula")


def rejected_chunks(properties: DataFrame) -> DataFrame:
    """Chunks that yield no rows, with the reason: network_error, http_error,
    no_body or count_mismatch."""
    lines = _lines(F.col("body"))
    n_rows = F.greatest(F.size(lines) - 1, F.lit(0))
    n_ids = F.size("ids")
    reason = (F.when(F.col("status").isNull(), "network_error")
              .when(F.col("status") != 200, "http_error")
              .when(F.col("body").isNull(), "no_body")
              .when(n_rows != n_ids, "count_mismatch"))
    return (properties.select("chunk_id", "run_id", reason.alias("reason"), n_ids.alias("n_ids"),
                              F.when(reason == "count_mismatch", n_rows).alias("n_rows"))
            .filter(F.col("reason").isNotNull()))
