"""Search side: the grid of searches, catalogue matching and id extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.functions.ids import idnums_tokens, is_ascii_digits
from cifharvest.operators.common import normal_runs
from cifharvest.operators.triage import OK, search_outcome

EXPERIMENTAL_INORGANIC = "EXPERIMENTAL_INORGANIC"


def search_grid(runs: DataFrame) -> DataFrame:
    """Every distinct (anion, element count) pair of each normal run, with the
    query text the service is sent for it."""
    grid = (normal_runs(runs)
            .select("run_id", "started_at", F.explode("anions").alias("anion"), "num_elements")
            .select("run_id", "started_at", "anion", F.explode("num_elements").alias("num_elements"))
            .dropDuplicates(["run_id", "anion", "num_elements"]))
    query = F.concat(F.lit("composition : "), F.col("anion"), F.lit(" AND numberofelements : "),
                     F.col("num_elements").cast("string"))
    return grid.withColumn("query", query)


def search_cells(runs: DataFrame) -> DataFrame:
    """Distinct (anion, num_elements) cells searched by any normal run."""
    return search_grid(runs).select("anion", "num_elements").distinct()


def catalog_by_cell(catalog: DataFrame) -> DataFrame:
    """Experimental inorganic entries, one row per distinct anion tag."""
    return (catalog.filter(F.col("content_type") == EXPERIMENTAL_INORGANIC)
            .select("id", "num_elements", "added_at",
                    F.explode(F.array_distinct("anions")).alias("anion")))


def catalog_search(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalogue entries each normal run's grid selects: the anion among the
    entry's tags, the same element count, added before the run started.

    The grid is small (runs x anions x counts) and is broadcast; the
    catalogue is streamed through once.
    """
    grid = search_grid(runs).select("run_id", "started_at", "anion", "num_elements")
    return (catalog_by_cell(catalog).join(grid, ["anion", "num_elements"])
            .filter(F.col("added_at") < F.col("started_at"))
            .select("run_id", "anion", "num_elements", "id"))


def xml_extract_ids(searches: DataFrame) -> DataFrame:
    """Tokens of the first idnums element of every non-null search body."""
    return (searches.filter(F.col("body").isNotNull())
            .select("response_id", F.posexplode(idnums_tokens(F.col("body"))).alias("pos", "token")))


def filter_numeric_ids(tokens: DataFrame) -> DataFrame:
    """Keep tokens made of ASCII digits only; zero padding is kept."""
    return tokens.filter(is_ascii_digits(F.col("token"))).withColumnRenamed("token", "id")


def union_search_results(searches: DataFrame) -> DataFrame:
    """All ids of accepted search pages, one row per occurrence."""
    accepted = searches.filter(search_outcome() == OK).filter(F.col("body").isNotNull())
    return (accepted.select("run_id", "anion", "num_elements",
                            F.explode(idnums_tokens(F.col("body"))).alias("id"))
            .filter(is_ascii_digits(F.col("id"))))


def normal_hits(searches: DataFrame, runs: DataFrame) -> DataFrame:
    """union_search_results restricted to normal runs."""
    return union_search_results(searches).join(normal_runs(runs).select("run_id"), "run_id", "left_semi")


def distinct_ids(searches: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct found ids per normal run with their number of occurrences."""
    return (normal_hits(searches, runs).groupBy("run_id", "id")
            .agg(F.count(F.lit(1)).alias("n_hits")))


def hit_multiplicity(searches: DataFrame, runs: DataFrame) -> DataFrame:
    """Ids found in more than one cell of the same normal run."""
    return (normal_hits(searches, runs).groupBy("run_id", "id")
            .agg(F.count_distinct("anion", "num_elements").cast("int").alias("n_cells"),
                 F.count(F.lit(1)).alias("n_hits"))
            .filter(F.col("n_cells") > 1))
