"""Pattern request manifests and artifact paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cifharvest.functions import params as P
from cifharvest.functions.paths import artifact_path, run_folder
from cifharvest.operators.common import integer_text


def merge_pattern_params(runs: DataFrame) -> DataFrame:
    """One row per run and requested kind with merged params and unknown keys."""
    image = runs.filter("download_ppimg").select(
        "run_id", F.lit("image").alias("kind"), P.literal_map(P.IMAGE_DEFAULTS).alias("_d"),
        P.overrides(F.col("pp_params")).alias("_o"))
    xy = runs.filter("get_xy_export").select(
        "run_id", F.lit("xy").alias("kind"), P.literal_map(P.XY_DEFAULTS).alias("_d"),
        P.overrides(F.col("xy_export_params")).alias("_o"))
    both = image.unionByName(xy)
    return both.select("run_id", "kind", P.merged(F.col("_d"), F.col("_o")).alias("params"),
                       P.unknown_keys(F.col("_d"), F.col("_o")).alias("unknown_keys"))


def pattern_requests(runs: DataFrame, driving_ids: DataFrame, excluded_runs: DataFrame) -> DataFrame:
    """One request per (run, kind, distinct driving id) with endpoint and wire
    params.  Excluded runs leave the small run table before it meets the ids."""
    merged = merge_pattern_params(runs.join(excluded_runs, "run_id", "left_anti"))
    ids = driving_ids.select("run_id", "id").distinct()
    endpoint = F.concat(F.when(F.col("kind") == "image", F.lit(P.ENDPOINTS["image"]))
                        .otherwise(F.lit(P.ENDPOINTS["xy"])), integer_text(F.col("id")))
    return (ids.join(merged, "run_id")
            .select("run_id", "kind", "id", endpoint.alias("endpoint"),
                    P.wire_params(F.col("params")).alias("params")))


def artifact_paths(runs: DataFrame, pending: DataFrame, requests: DataFrame) -> DataFrame:
    """(run_id, id, kind, path) for each pending structure file and pattern request."""
    folders = runs.select("run_id", run_folder(F.col("anions"), F.col("num_elements")).alias("folder"))
    cif = pending.select("run_id", "id", F.lit("cif").alias("kind"))
    arts = cif.unionByName(requests.select("run_id", "id", "kind"))
    return (arts.join(folders, "run_id")
            .select("run_id", "id", "kind", artifact_path(F.col("folder"), F.col("kind"), F.col("id")).alias("path")))
