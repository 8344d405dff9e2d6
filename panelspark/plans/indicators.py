"""Indicator loading and country scoring, as queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the Parquet tables
(``indicator_catalog``, ``country_alias``, ``ignore_names``, ``indicator_obs``,
``indicator_file_rows``) and returns a lazy DataFrame. The chain is

    pull ingest -> latest values -> 0-100 scaling -> indicator scores
        -> pillar scores -> overall score -> income adjustment, coverage, scorecard

Jobs that store results (``load_indicator_pulls``, ``load_indicator_files``,
``promote_indicators``, ``run_scorecard``) live in ``panelspark.plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.scalars import has_value, table_name
from panelspark.operators import entities, indicators, panel, scoring
from panelspark.operators.joins import lookup_join
from panelspark.plans.spreads import last_year_spreads, monthly_spread_means
from panelspark.session import materialize
from panelspark.sources import tables


def _inputs(spark: SparkSession, root: str):
    return (tables.indicator_obs(spark, root), tables.indicator_catalog(spark, root),
            tables.country_alias(spark, root))


def catalog_table_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct catalog rows with each indicator's storage name (dots to underscores)."""
    return indicators.catalog_entries(tables.indicator_catalog(spark, root))


def alias_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Names listed under exactly one code, with that code."""
    return entities.alias_lookup(tables.country_alias(spark, root))


def alias_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Names listed under two or more codes."""
    return entities.alias_conflicts(tables.country_alias(spark, root))


def label_resolution(spark: SparkSession, root: str) -> DataFrame:
    """How every distinct API label resolves and whether it passes the ISO test."""
    return entities.label_resolution(tables.indicator_obs(spark, root),
                                     tables.country_alias(spark, root))


def indicator_pull_ingest(spark: SparkSession, root: str, which: str = "latest") -> DataFrame:
    """Cleaned panel ``(indicator_id, country, year, value)`` of the current pulls."""
    obs, catalog, aliases = _inputs(spark, root)
    return indicators.pull_panel(obs, catalog, aliases, which)


def annotated_latest_pull(spark: SparkSession, root: str) -> DataFrame:
    obs, catalog, aliases = _inputs(spark, root)
    rows = indicators.pull_rows(obs, catalog)
    annotated = indicators.annotate_pull_rows(rows, aliases)
    ignore = tables.ignore_names(spark, root).select(F.col("name").alias("_ignored")).distinct()
    return (lookup_join(annotated, ignore, on=F.col("country") == F.col("_ignored"), how="left")
            .withColumn("unmapped", ~F.col("is_iso") & F.col("_ignored").isNull())
            .drop("_ignored"))


def unmapped_of_pull(annotated: DataFrame) -> DataFrame:
    return (annotated.where("unmapped")
            .select("indicator_id", F.col("country").alias("label")).distinct())


def unmapped_labels_report(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog indicator, labels failing the ISO test that are not ignored."""
    return unmapped_of_pull(annotated_latest_pull(spark, root))


def indicator_load_report(spark: SparkSession, root: str) -> DataFrame:
    """One status row per catalog indicator of a load run.

    All counts come from one aggregation over the annotated latest pull.
    """
    return load_report_of_pull(annotated_latest_pull(spark, root),
                               tables.indicator_catalog(spark, root))


def load_report_of_pull(annotated: DataFrame, catalog: DataFrame) -> DataFrame:
    kept = F.col("is_iso") & F.col("year").isNotNull()
    counts = annotated.groupBy("indicator_id").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(kept & has_value("value")).alias("rows_with_value"),
        F.count_distinct(F.when(F.col("unmapped"), F.col("country"))).alias("n_unmapped"),
        F.max("fetched_at").alias("fetched_at"))
    ids = indicators.catalog_ids(catalog)
    out = ids.join(counts, "indicator_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "indicator_id",
        F.when(F.col("rows_in").isNotNull(), F.lit("loaded")).otherwise(F.lit("no_data"))
        .alias("status"),
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ("rows_in", "rows_kept", "rows_with_value", "n_unmapped")],
        "fetched_at")


def indicator_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines of the extra indicator files in panel shape."""
    return indicators.file_panel(tables.indicator_file_rows(spark, root),
                                 tables.country_alias(spark, root))


def indicator_file_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Extra-file keys occurring more than once with values that are not all equal."""
    rows = indicator_file_ingest(spark, root)
    return (rows.groupBy("indicator", "country", "year")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 (F.count_distinct("value")
                  + F.max(F.col("value").isNull().cast("int"))).cast("bigint").alias("n_distinct"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value"))
            .where((F.col("n_rows") >= 2) & (F.col("n_distinct") >= 2)))


def indicator_file_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of extra files sharing identical (country, date, value) lines.

    Contents are grouped by the set of files holding them, so each distinct file
    set expands into its file pairs once, however many contents share it, and row by
    row: first its files, then for each the files after it.
    """
    rows = tables.indicator_file_rows(spark, root)
    lines = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    contents = (rows.where(F.col("value").isNotNull())
                .select("file_name", "country", "date", "value").distinct())
    file_sets = (contents.groupBy("country", "date", "value")
                 .agg(F.sort_array(F.collect_set("file_name")).alias("files"))
                 .where(F.size("files") >= 2)
                 .groupBy("files").agg(F.count(F.lit(1)).alias("n")))
    firsts = file_sets.select("n", "files", F.posexplode("files").alias("at", "file_a"))
    pairs = firsts.select("n", "file_a", F.explode(F.slice("files", F.col("at") + 2, F.size("files"))).alias("file_b"))
    shared = (pairs.groupBy("file_a", "file_b")
              .agg(F.sum("n").alias("n_shared")))
    la = lines.select(F.col("file_name").alias("file_a"), F.col("n_lines").alias("lines_a"))
    lb = lines.select(F.col("file_name").alias("file_b"), F.col("n_lines").alias("lines_b"))
    return shared.join(la, "file_a").join(lb, "file_b").select(
        "file_a", "file_b", "n_shared", "lines_a", "lines_b")


def staged_indicators(spark: SparkSession, root: str) -> DataFrame:
    """API and file indicators together in the panel shape ``(indicator, ...)``."""
    api = indicator_pull_ingest(spark, root).withColumnRenamed("indicator_id", "indicator")
    return api.unionByName(indicator_file_ingest(spark, root))


def promotion_audit(staged: DataFrame, aliases: DataFrame) -> DataFrame:
    codes = aliases.select(F.col("country_code").alias("_code")).distinct()
    flagged = lookup_join(staged, codes, on=F.col("country") == F.col("_code"), how="left")
    per_key = (flagged.groupBy("indicator", "country", "year")
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.count_if(F.col("_code").isNull()).alias("_bad"),
                    F.count("value").alias("_with")))
    audit = per_key.groupBy("indicator").agg(
        F.sum("_n").alias("n_rows"), F.count_if(F.col("_n") > 1).alias("dup_keys"),
        F.sum("_bad").alias("bad_codes"), F.sum("_with").alias("with_value"))
    passed = (F.col("dup_keys") == 0) & (F.col("bad_codes") == 0) & (F.col("with_value") > 0)
    return audit.withColumn("passed", passed)


def indicator_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Audit of every staged indicator; ``passed`` ones may be published."""
    return promotion_audit(staged_indicators(spark, root), tables.country_alias(spark, root))


def promoted_panel(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows of the indicators that pass the audit. The staged panel is stored
    once, as both the audit and the selection read it."""
    staged = materialize(staged_indicators(spark, root), "staged-indicators")
    audit = promotion_audit(staged, tables.country_alias(spark, root))
    return staged.join(audit.where("passed").select("indicator"), "indicator", "left_semi")


def production_scores(spark: SparkSession, root: str) -> DataFrame:
    """0-100 scaling of the latest values of every promoted indicator."""
    promoted = materialize(promoted_panel(spark, root), "promoted-panel")
    latest = panel.latest_rows(promoted, key="indicator")
    return (panel.minmax_scale(latest, key="indicator")
            .select("indicator", "country", "year", "normalized_value"))


def indicator_revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """How each re-fetched catalog indicator changed between its two latest pulls."""
    obs, catalog, _ = _inputs(spark, root)
    cat_obs = indicators.catalog_obs(obs, catalog)
    times = indicators.pull_times(cat_obs)
    two = times.where((F.col("pull_rank") <= 2) & (F.col("n_pulls") >= 2))
    rows = cat_obs.join(two, ["indicator_id", "fetched_at"])
    valued = F.when(has_value("value"), F.col("value"))
    per_key = rows.groupBy("indicator_id", "country_name", "date").agg(
        F.avg(F.when(F.col("pull_rank") == 1, valued)).alias("_new"),
        F.avg(F.when(F.col("pull_rank") == 2, valued)).alias("_old"))
    new, old = F.col("_new"), F.col("_old")
    counts = per_key.groupBy("indicator_id").agg(
        F.count_if(new.isNotNull() & old.isNotNull() & (new != old)).alias("n_changed"),
        F.count_if(new.isNotNull() & old.isNull()).alias("n_added"),
        F.count_if(new.isNull() & old.isNotNull()).alias("n_removed"))
    fetches = two.groupBy("indicator_id").agg(
        F.max("fetched_at").alias("latest_fetch"), F.min("fetched_at").alias("previous_fetch"))
    return fetches.join(counts, "indicator_id", "left").select(
        "indicator_id", "latest_fetch", "previous_fetch",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("n_changed", "n_added", "n_removed")])


def indicator_year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator and year: panel rows and countries reporting a value."""
    return indicator_pull_ingest(spark, root).groupBy("indicator_id", "year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("country")))
        .alias("n_countries"))


def latest_indicator_values(spark: SparkSession, root: str, which: str = "latest") -> DataFrame:
    """Every panel row at each (indicator, country)'s latest year with a value."""
    pulled = materialize(indicator_pull_ingest(spark, root, which), "pull-panel")
    return panel.latest_rows(pulled)


def latest_year_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Latest year with a value per (indicator, country) and valued rows at it."""
    return panel.latest_year(indicator_pull_ingest(spark, root))


def latest_value_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Minimum and maximum latest value per indicator."""
    return panel.value_bounds(latest_indicator_values(spark, root))


def minmax_scores(spark: SparkSession, root: str, which: str = "latest") -> DataFrame:
    """Latest values scaled to 0-100 within each indicator."""
    return (panel.minmax_scale(latest_indicator_values(spark, root, which))
            .select("indicator_id", "country", "year", "normalized_value"))


def indicator_scores(spark: SparkSession, root: str, which: str = "latest") -> DataFrame:
    """Scaled values turned so that 100 is always best."""
    return scoring.indicator_scores(minmax_scores(spark, root, which),
                                    tables.indicator_catalog(spark, root))


def pillar_scores(spark: SparkSession, root: str, which: str = "latest") -> DataFrame:
    """Weighted E, S and G pillar scores per country."""
    return scoring.pillar_scores(indicator_scores(spark, root, which),
                                 tables.indicator_catalog(spark, root))


def overall_scores(spark: SparkSession, root: str, which: str = "latest") -> DataFrame:
    """Equal-weight mean of each country's pillar scores."""
    return scoring.overall_scores(pillar_scores(spark, root, which))


def score_history(spark: SparkSession, root: str) -> DataFrame:
    """Pillar and overall scores of every past year, from what was known of the years up to it."""
    catalog = tables.indicator_catalog(spark, root)
    pulled = materialize(indicator_pull_ingest(spark, root), "pull-panel")
    # Each year is scored by itself: bounds per indicator and year, scores per country and year.
    latest = panel.latest_rows_as_of_years(pulled).withColumn("scale", F.struct("indicator_id", "as_of"))
    scaled = panel.minmax_scale(latest, key="scale").withColumn("country", F.struct("as_of", "country"))
    pillars = materialize(scoring.pillar_scores(scoring.indicator_scores(scaled, catalog), catalog), "pillar-history")
    by_pillar = [F.max(F.when(F.col("pillar") == p, F.col("pillar_score"))).alias(f"score_{p.lower()}") for p in scoring.PILLARS]
    rows = pillars.groupBy("country").agg(*by_pillar, F.avg("pillar_score").alias("overall_score"))
    return rows.select(F.col("country.as_of").alias("year"), "country.country", "score_e", "score_s", "score_g", "overall_score")


def gdp_adjusted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Overall score minus its fit on log GDP per head."""
    catalog = tables.indicator_catalog(spark, root)
    latest = materialize(latest_indicator_values(spark, root), "latest-values")
    overall = scoring.overall_scores(_pillars_of(latest, catalog))
    return scoring.gdp_adjusted_scores(overall, scoring.income_levels(latest, catalog))


def score_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of catalog indicators scored per country, by pillar and overall."""
    catalog = tables.indicator_catalog(spark, root)
    latest = materialize(latest_indicator_values(spark, root), "latest-values")
    return scoring.score_coverage(latest, _scores_of(latest, catalog), catalog)


def _scores_of(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    scaled = panel.minmax_scale(latest).select("indicator_id", "country", "year",
                                               "normalized_value")
    return scoring.indicator_scores(scaled, catalog)


def _pillars_of(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    return scoring.pillar_scores(_scores_of(latest, catalog), catalog)


def scorecard_from_latest(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """The scorecard built from a panel's latest rows.

    Pass stored latest rows (see ``panelspark.session.materialize``): the pillar
    scores feed four branches and the indicator scores two, and each branch would
    otherwise replay the whole ingest lineage.
    """
    scores = _scores_of(latest, catalog)
    pillars = materialize(scoring.pillar_scores(scores, catalog), "pillar-scores")
    overall = scoring.overall_scores(pillars)
    adjusted = scoring.gdp_adjusted_scores(overall, scoring.income_levels(latest, catalog))
    coverage = scoring.score_coverage(latest, scores, catalog)
    return scoring.scorecard(coverage, pillars, overall, adjusted)


def country_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per country: pillar, overall, income-adjusted scores and coverage.

    The latest values are computed once, stored, and shared by every branch.
    """
    latest = materialize(latest_indicator_values(spark, root), "latest-values")
    return scorecard_from_latest(latest, tables.indicator_catalog(spark, root))


def pillar_rankings(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top-k countries of each pillar and overall, ties sharing a rank."""
    pillars = materialize(pillar_scores(spark, root), "pillar-scores")
    return scoring.rankings(pillars, scoring.overall_scores(pillars), k)


def overall_score_changes(spark: SparkSession, root: str) -> DataFrame:
    """Overall scores from the previous and the latest pulls side by side."""
    latest = overall_scores(spark, root, "latest").select(
        "country", F.col("overall_score").alias("latest_score"))
    previous = overall_scores(spark, root, "previous").select(
        "country", F.col("overall_score").alias("previous_score"))
    both = previous.join(latest, "country", "full")
    return both.select("country", "previous_score", "latest_score",
                       (F.col("latest_score") - F.col("previous_score")).alias("change"))


def indicator_views(spark: SparkSession, root: str) -> DataFrame:
    """Register ``<table_name>_LATEST`` and ``<table_name>_RENORMALIZED`` per stored
    indicator and return the names. View names are quoted, so names beginning with
    a digit work; re-running replaces views of the same name."""
    latest = latest_indicator_values(spark, root)
    scaled = panel.minmax_scale(latest).select("indicator_id", "country", "year",
                                               "normalized_value")
    names = (indicator_pull_ingest(spark, root).select("indicator_id").distinct()
             .select("indicator_id",
                     F.concat(table_name("indicator_id"), F.lit("_LATEST")).alias("latest_view"),
                     F.concat(table_name("indicator_id"), F.lit("_RENORMALIZED"))
                     .alias("score_view")))
    register_indicator_views(spark, names, latest, scaled)
    return names


def register_indicator_views(spark: SparkSession, names: DataFrame, latest: DataFrame,
                             scaled: DataFrame) -> None:
    """Drop and recreate both views of every indicator listed in ``names``.

    ``names`` has one row per stored indicator (a catalog-sized list), so reading it
    on the driver is bounded; the views themselves stay lazy plans.
    """
    for row in names.collect():
        for view, source in ((row.latest_view, latest), (row.score_view, scaled)):
            quoted = f"`{view}`"
            spark.catalog.dropTempView(view)
            source.where(F.col("indicator_id") == row.indicator_id).createOrReplaceTempView(quoted)


def register_indicator_functions(spark: SparkSession, latest: DataFrame) -> None:
    """SQL table functions over a panel's latest rows, for any stored indicator.

    ``latest_values(id)`` gives country, year and value, ``scaled_values(id)`` country, year and
    the value on the indicator's 0-100 scale: ``SELECT * FROM latest_values('AB.CDE.FG')``.
    """
    for name, source, column in (("latest_values", latest, "value"), ("scaled_values", panel.minmax_scale(latest), "normalized_value")):
        source.createOrReplaceTempView(f"{name}_of_all")
        spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}(wanted STRING) RETURNS TABLE (country STRING, year INT, {column} DOUBLE)
                      RETURN SELECT country, year, {column} FROM {name}_of_all WHERE indicator_id = wanted""")


def score_spread_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest overall and income-adjusted scores beside the mean spread of the last
    12 monthly rows, for countries with both."""
    card = country_scorecard(spark, root).select("country", "overall_score", "adjusted_score")
    spreads = last_year_spreads(monthly_spread_means(spark, root))
    return card.join(spreads, "country").select("country", "overall_score", "adjusted_score",
                                                "last_month", "spread_12m")
