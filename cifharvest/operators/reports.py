"""Operational reports over landed responses, the ledger and the catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cifharvest.functions.ids import idnums_tokens, is_ascii_digits
from cifharvest.operators.common import normal_runs, with_day
from cifharvest.operators.search import catalog_by_cell, search_cells, search_grid
from cifharvest.operators.triage import NETWORK_ERROR, OK, QUOTA, search_outcome

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 100_000


def payload_outcomes(index: DataFrame) -> DataFrame:
    """Distinct responses and distinct ids per (run_id, kind, outcome)."""
    return (index.groupBy("run_id", "kind", "outcome")
            .agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("id").alias("ids")))


def cif_size_by_run(index_with_size: DataFrame) -> DataFrame:
    stored = index_with_size.filter((F.col("kind") == "cif") & (F.col("status") == 200))
    return (stored.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("n_bytes").alias("total_bytes"),
                 F.max("n_bytes").alias("max_bytes"))
            .withColumn("mean_bytes", F.col("total_bytes") / F.col("files")))


def payload_size_quantiles(index_with_size: DataFrame) -> DataFrame:
    ok = index_with_size.filter((F.col("status") == 200) & F.col("n_bytes").isNotNull())
    q = F.percentile_approx("n_bytes", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (ok.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("kind", "n", *[F.col("q")[i].cast("double").alias(c)
                                   for i, c in enumerate(["p50", "p90", "p99"])]))


def quota_stop_report(index: DataFrame, pending: DataFrame) -> DataFrame:
    """For runs stopped by the quota: when it hit, what was stored before it,
    and how many pending ids were never requested."""
    quota = (index.filter(F.col("outcome") == QUOTA).groupBy("run_id")
             .agg(F.min("received_at").alias("first_quota_at"), F.count(F.lit(1)).alias("quota_responses")))
    cif = index.filter(F.col("kind") == "cif")
    before = (cif.filter(F.col("status") == 200).join(quota.select("run_id", "first_quota_at"), "run_id")
              .filter(F.col("received_at") < F.col("first_quota_at"))
              .groupBy("run_id").agg(F.count_distinct("id").alias("cif_ok_before")))
    never = (pending.join(quota.select("run_id"), "run_id", "left_semi")
             .join(cif.select("run_id", "id"), ["run_id", "id"], "left_anti")
             .groupBy("run_id").agg(F.count(F.lit(1)).alias("not_requested")))
    return (quota.join(before, "run_id", "left").join(never, "run_id", "left")
            .select("run_id", "first_quota_at", "quota_responses",
                    F.coalesce("cif_ok_before", F.lit(0)).alias("cif_ok_before"),
                    F.coalesce("not_requested", F.lit(0)).alias("not_requested")))


def never_downloaded(hits: DataFrame, ledger: DataFrame, index: DataFrame) -> DataFrame:
    """Found ids never stored anywhere, with attempts and the last outcome."""
    cif = index.filter(F.col("kind") == "cif")
    attempts = (cif.groupBy("id")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.max(F.struct("received_at", "response_id", "outcome")).alias("last"),
                     F.max(F.coalesce(F.col("status") == 200, F.lit(False)).cast("int")).alias("stored")))
    found = (hits.select("id").distinct()
             .join(ledger.select("id"), "id", "left_anti"))
    return (found.join(attempts, "id", "left")
            .filter(F.coalesce(F.col("stored"), F.lit(0)) == 0)
            .select("id", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.col("last.outcome").alias("last_outcome")))


def missing_artifacts(requests: DataFrame, index: DataFrame) -> DataFrame:
    """Pattern requests no response of the run delivered: failed or absent."""
    got = (index.filter(F.col("kind").isin("image", "xy")).groupBy("run_id", "kind", "id")
           .agg(F.max(F.coalesce(F.col("status") == 200, F.lit(False)).cast("int")).alias("ok")))
    return (requests.select("run_id", "kind", "id").join(got, ["run_id", "kind", "id"], "left")
            .filter(F.coalesce(F.col("ok"), F.lit(0)) == 0)
            .select("run_id", "kind", "id",
                    F.when(F.col("ok").isNull(), "absent").otherwise("failed").alias("reason")))


def ledger_consistency(ledger: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Ids on one side only: in the ledger without a stored structure file, or
    stored without a ledger line."""
    left = ledger.select("id", F.lit(1).alias("_l"))
    right = stored_ids.select("id").distinct().select("id", F.lit(1).alias("_s"))
    both = left.join(right, "id", "full")
    return (both.filter(F.col("_l").isNull() | F.col("_s").isNull())
            .select("id", F.when(F.col("_s").isNull(), "ledger_only").otherwise("payload_only").alias("side")))


def id_token_anomalies(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Odd tokens of accepted pages: non-digit tokens, and digit tokens that
    are not catalogue ids.  Tokens are aggregated before the catalogue join."""
    accepted = searches.filter(search_outcome() == OK).filter(F.col("body").isNotNull())
    tokens = accepted.select("response_id", F.explode(idnums_tokens(F.col("body"))).alias("token"))
    per_response = tokens.groupBy("token", "response_id").agg(F.count(F.lit(1)).alias("n"))
    per_token = (per_response.groupBy("token")
                 .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("responses"))
                 .withColumn("kind", F.when(is_ascii_digits(F.col("token")), "unknown_id").otherwise("non_digit")))
    digits = (per_token.filter(F.col("kind") == "unknown_id")
              .join(catalog.select(F.col("id").alias("token")), "token", "left_anti"))
    odd = per_token.filter(F.col("kind") == "non_digit").unionByName(digits)
    return odd.select("token", "kind", "occurrences", "responses")


def late_responses(triage_timed: DataFrame, runs: DataFrame) -> DataFrame:
    """Responses landing at or after the start of the run after their own."""
    order = Window.orderBy("started_at")  # over the start times only
    starts = (runs.groupBy("started_at").agg(F.min("run_id").alias("first_run_id"))
              .withColumn("next_run_id", F.lead("first_run_id").over(order))
              .withColumn("next_started_at", F.lead("started_at").over(order)))
    nxt = runs.select("run_id", "started_at").join(starts, "started_at").filter(F.col("next_run_id").isNotNull())
    return (triage_timed.join(nxt.select("run_id", "next_run_id", "next_started_at"), "run_id")
            .filter(F.col("received_at") >= F.col("next_started_at"))
            .select("source", "row_id", "run_id", "received_at", "next_run_id"))


NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
XY_LINE = rf"^[ \t]*{NUMBER}(?:[ \t]+|[ \t]*,[ \t]*){NUMBER}[ \t]*$"


def valid_content() -> Column:
    """Whether a response's ``content`` is what its ``kind`` promises."""
    c = F.col("content")
    text = c.cast("string")
    utf8 = c.isNotNull() & F.is_valid_utf8(text)
    lines = F.filter(F.split(text, "\n", -1), lambda ln: F.regexp_replace(ln, "\r$", "") != "")
    cif = utf8 & text.startswith("data_")
    jpeg = (c.isNotNull() & (F.substring(c, 1, 2) == F.lit(bytes([0xFF, 0xD8])))
            & (F.substring(c, -2, 2) == F.lit(bytes([0xFF, 0xD9]))))
    xy = utf8 & F.forall(lines, lambda ln: F.regexp_replace(ln, "\r$", "").rlike(XY_LINE))
    kind = F.col("kind")
    return F.coalesce(F.when(kind == "cif", cif).when(kind == "image", jpeg).when(kind == "xy", xy), F.lit(False))


def payload_checks(payloads: DataFrame) -> DataFrame:
    """Status-200 responses, landed copies included, with ``valid`` and ``reason``."""
    ok = payloads.filter(F.col("status") == 200)
    kind, valid = F.col("kind"), valid_content()
    reason = F.when(~valid, F.when(kind == "cif", "not_cif").when(kind == "image", "not_jpeg")
                    .when(kind == "xy", "not_xy").otherwise("unknown_kind"))
    return ok.withColumn("valid", valid).withColumn("reason", reason)


def incomplete_searches(searches: DataFrame, runs: DataFrame) -> DataFrame:
    """Cells of normal runs with at least one page that never came back usable."""
    pages = (searches.join(normal_runs(runs).select("run_id"), "run_id", "left_semi")
             .groupBy("run_id", "anion", "num_elements", "page")
             .agg(F.max((search_outcome() == OK).cast("int")).alias("ok")))
    cells = (pages.groupBy("run_id", "anion", "num_elements")
             .agg(F.count(F.lit(1)).cast("int").alias("pages"), F.sum("ok").cast("int").alias("accepted"),
                  F.array_sort(F.collect_list(F.when(F.col("ok") == 0, F.col("page")))).alias("failed_pages")))
    return cells.filter(F.size("failed_pages") > 0)


def new_entries_per_run(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Entries each normal run could newly find per cell since the previous
    run that searched it.  Windows of one cell do not overlap, so each entry
    meets at most one (run, cell) window per cell."""
    grid = search_grid(runs).select("run_id", "started_at", "anion", "num_elements")
    w = Window.partitionBy("anion", "num_elements").orderBy("started_at")  # over the small grid
    starts = grid.groupBy("anion", "num_elements", "started_at").agg(F.min("run_id").alias("first_run_id"))
    starts = starts.select("anion", "num_elements", "started_at", F.lag("first_run_id").over(w).alias("prev_run_id"),
                           F.lag("started_at").over(w).alias("prev_started_at"))
    windows = grid.join(starts, ["anion", "num_elements", "started_at"])
    entries = catalog_by_cell(catalog)
    cond = ((entries["anion"] == windows["anion"]) & (entries["num_elements"] == windows["num_elements"])
            & (entries["added_at"] < windows["started_at"])
            & (windows["prev_started_at"].isNull() | (entries["added_at"] >= windows["prev_started_at"])))
    counts = (entries.join(windows, cond)
              .groupBy(windows["run_id"], windows["anion"], windows["num_elements"])
              .agg(F.count(F.lit(1)).alias("new_entries")))
    return (windows.join(counts, ["run_id", "anion", "num_elements"], "left")
            .select("run_id", "anion", "num_elements", "prev_run_id",
                    F.coalesce("new_entries", F.lit(0)).alias("new_entries")))


def grid_coverage(runs: DataFrame, catalog: DataFrame, hits: DataFrame, stored_ids: DataFrame,
                  ledger: DataFrame) -> DataFrame:
    cells = search_cells(runs)
    size = (catalog_by_cell(catalog).join(cells, ["anion", "num_elements"])
            .groupBy("anion", "num_elements").agg(F.count(F.lit(1)).alias("catalogue_entries")))
    found = hits.join(cells, ["anion", "num_elements"]).select("anion", "num_elements", "id").distinct()
    have = stored_ids.select("id").unionByName(ledger.select("id")).distinct().withColumn("_h", F.lit(1))
    counts = (found.join(have, "id", "left").groupBy("anion", "num_elements")
              .agg(F.count(F.lit(1)).alias("found"), F.count("_h").alias("stored")))
    return (cells.join(size, ["anion", "num_elements"], "left").join(counts, ["anion", "num_elements"], "left")
            .select("anion", "num_elements",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("catalogue_entries", "found", "stored")]))


def pending_by_cell(runs: DataFrame, catalog: DataFrame, ledger: DataFrame) -> DataFrame:
    cells = search_cells(runs)
    return (catalog_by_cell(catalog).join(cells, ["anion", "num_elements"])
            .join(ledger.select("id"), "id", "left_anti")
            .select("anion", "num_elements", "id"))


def approx_distinct_hits(hits: DataFrame, runs: DataFrame) -> DataFrame:
    return (hits.join(normal_runs(runs).select("run_id"), "run_id", "left_semi")
            .groupBy("run_id", "anion", "num_elements")
            .agg(F.approx_count_distinct("id", DISTINCT_RSD).cast("double").alias("approx_ids")))


def _count_rows(df: DataFrame, metric: str, group_key: Column) -> DataFrame:
    return (df.select("run_id", F.lit(metric).alias("metric"), group_key.alias("group_key"))
            .groupBy("run_id", "metric", "group_key").agg(F.count(F.lit(1)).alias("n")))


def run_summary(runs: DataFrame, ledger: DataFrame, hits: DataFrame, distinct_hits: DataFrame,
                pending: DataFrame, properties: DataFrame, validated: DataFrame,
                index: DataFrame) -> DataFrame:
    """Per-run counts (run_id, metric, group_key, n), zero counts omitted.

    ``ledger_ids`` counts ledger ids first logged before each run started:
    ids of earlier days are counted by day, and only those of a run's own day
    meet its start time.
    """
    from cifharvest.operators.triage import property_outcome

    starts = with_day(runs.select("run_id", "started_at"), "started_at")
    logged = with_day(ledger.select("first_logged_at"), "first_logged_at")
    by_day = logged.groupBy(F.col("day").alias("earlier")).agg(F.count("*").alias("n"))
    before = starts.join(by_day, F.col("earlier") < F.col("day")).select("run_id", "n")  # days by runs
    same_day = logged.join(starts, "day").filter(F.col("first_logged_at") < F.col("started_at")).groupBy("run_id").agg(F.count("*").alias("n"))
    ledger_ids = before.union(same_day).groupBy("run_id").agg(F.sum("n").alias("n")).select(
        "run_id", F.lit("ledger_ids").alias("metric"), F.lit("").alias("group_key"), "n")
    normal = normal_runs(runs).select("run_id")
    nhits = hits.join(normal, "run_id", "left_semi")
    cell = F.concat(F.col("anion"), F.lit("|"), F.col("num_elements").cast("string"))
    parts = [
        ledger_ids,
        _count_rows(nhits, "hits", cell),
        _count_rows(nhits, "hits_total", F.lit("")),
        _count_rows(distinct_hits, "distinct_hits", F.lit("")),
        _count_rows(pending, "pending", F.lit("")),
        _count_rows(validated, "chunks", F.when(F.col("accepted"), "accepted").otherwise("rejected")),
        _count_rows(properties.filter(~((F.col("status") == 200) & F.col("body").isNotNull())),
                    "chunks", property_outcome()),
        _count_rows(index, "payloads", F.concat(F.col("kind"), F.lit("|"), F.col("outcome"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n") > 0)


def run_throughput(timed_triage: DataFrame) -> DataFrame:
    """Responses landed per run and minute: answered, failed among them, and unanswered."""
    outcome = F.col("outcome")
    return (timed_triage.groupBy("run_id", F.date_trunc("minute", "received_at").alias("minute"))
            .agg(F.count_if(outcome != NETWORK_ERROR).alias("responses"),
                 F.count_if(~outcome.isin(OK, NETWORK_ERROR)).alias("failed"),
                 F.count_if(outcome == NETWORK_ERROR).alias("unanswered")))


def repeated_downloads(payloads: DataFrame, reruns: DataFrame) -> DataFrame:
    """Structure files whose bytes an earlier response had already delivered.

    Only digests are shuffled.  The earliest response of each digest comes from
    a partial aggregation, so one error page saved for many ids is no hot group.
    """
    def files(responses: DataFrame, source: str) -> DataFrame:
        ok = responses.filter((F.col("kind") == "cif") & (F.col("status") == 200) & F.col("content").isNotNull())
        return ok.select(F.lit(source).alias("source"), "response_id", "run_id", "id", "received_at",
                         F.sha2("content", 256).alias("digest"), F.length("content").cast("long").alias("bytes")).distinct()

    landed = files(payloads, "payload").union(files(reruns, "rerun"))
    first = (landed.groupBy("digest").agg(F.min(F.struct("received_at", "source", "response_id", "id")).alias("first"),
                                          F.count("*").alias("n")).filter("n > 1"))
    again = (F.col("source") != F.col("first.source")) | (F.col("response_id") != F.col("first.response_id"))
    return landed.join(first, "digest").filter(again).select(
        "source", "response_id", "run_id", "id", F.col("first.source").alias("first_source"),
        F.col("first.response_id").alias("first_response_id"), (F.col("id") == F.col("first.id")).alias("same_id"), "bytes")
