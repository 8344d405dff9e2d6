"""Composite country scores built from scaled latest indicator values.

* indicator score: the scaled value, reversed (100 - x) where a low raw value is good;
* pillar score: weight-averaged indicator scores within E, S and G (X, the income
  measure, is in no pillar); repeated keys are first averaged per indicator;
* overall score: plain mean of the pillars present;
* income-adjusted score: residual of the overall score regressed on log GDP per
  head across countries;
* coverage: share of catalog indicators scored, per pillar and overall.

All steps are grouped aggregations over at most (indicators x countries) rows.
Catalog-derived tables have one row per catalog entry and join by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators.joins import lookup_join

PILLARS = ["E", "S", "G"]
INCOME_CATEGORY = "X"


def indicator_scores(scaled: DataFrame, catalog: DataFrame) -> DataFrame:
    """score = normalized_value, or 100 - normalized_value where lower is better."""
    direction = catalog.select("indicator_id", "higher_is_better").distinct()
    joined = lookup_join(scaled, direction, on="indicator_id", how="inner")
    score = F.when(F.col("higher_is_better"), F.col("normalized_value")) \
        .otherwise(F.lit(100.0) - F.col("normalized_value"))
    return joined.select("indicator_id", "country", "year", score.alias("score"))


def pillar_weights(catalog: DataFrame) -> DataFrame:
    return (catalog.where(F.col("category").isin(PILLARS))
            .select("indicator_id", F.col("category").alias("pillar"), "weight").distinct())


def pillar_scores(scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """sum(weight * avg score) / sum(weight) per country and pillar."""
    per_indicator = (scores.where(F.col("score").isNotNull())
                     .groupBy("indicator_id", "country").agg(F.avg("score").alias("_avg")))
    weighted = lookup_join(per_indicator, pillar_weights(catalog), on="indicator_id")
    return weighted.groupBy("country", "pillar").agg(
        (F.sum(F.col("weight") * F.col("_avg")) / F.sum("weight")).alias("pillar_score"),
        F.count(F.lit(1)).alias("n_indicators"))


def overall_scores(pillars: DataFrame) -> DataFrame:
    """Equal-weight mean of the pillar scores present."""
    return pillars.groupBy("country").agg(
        F.avg("pillar_score").alias("overall_score"),
        F.count(F.lit(1)).cast("int").alias("n_pillars"))


def income_levels(latest: DataFrame, catalog: DataFrame) -> DataFrame:
    """Mean non-null latest value of the income indicator(s) per country."""
    income_ids = (catalog.where(F.col("category") == INCOME_CATEGORY)
                  .select("indicator_id").distinct())
    rows = lookup_join(latest, income_ids, on="indicator_id", how="left_semi")
    return rows.groupBy("country").agg(F.avg("value").alias("gdp"))


def gdp_adjusted_scores(overall: DataFrame, gdp: DataFrame) -> DataFrame:
    """Residual of overall_score = a + b * ln(gdp), fitted by least squares over the
    countries with a positive income level.

    The two coefficients are scalar subqueries over the sample, so the fit is one
    partial-then-final aggregation and no data gathers in a single task.
    """
    joined = overall.join(gdp, "country", "left")
    in_sample = F.col("gdp") > 0
    sample = (joined.where(in_sample)
              .select("overall_score", F.ln("gdp").alias("lg")))
    fit = sample.agg(F.struct(F.regr_slope("overall_score", "lg").alias("b"),
                              F.regr_intercept("overall_score", "lg").alias("a"),
                              F.count_distinct("lg").alias("k"))).scalar()
    a, b, k = fit["a"], fit["b"], fit["k"]
    adjusted = F.when(in_sample & (k >= 2),
                      F.col("overall_score") - (a + b * F.ln("gdp")))
    return joined.select("country", "overall_score", "gdp", adjusted.alias("adjusted_score"))


def score_coverage(latest: DataFrame, scores: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of each pillar's catalog indicators with a score, plus 'ALL'."""
    members = pillar_weights(catalog).select("indicator_id", "pillar").distinct()
    member_ids = members.select("indicator_id").distinct()
    countries = (lookup_join(latest, member_ids, on="indicator_id", how="left_semi")
                 .select("country").distinct())
    scored = (scores.where(F.col("score").isNotNull())
              .select("indicator_id", "country").distinct())
    scored = lookup_join(scored, members, on="indicator_id")
    numer = (scored.groupBy("country", "pillar")
             .agg(F.count_distinct("indicator_id").alias("_num"))
             .unionByName(scored.groupBy("country")
                          .agg(F.count_distinct("indicator_id").alias("_num"))
                          .withColumn("pillar", F.lit("ALL"))))
    denom = (members.groupBy("pillar").agg(F.count_distinct("indicator_id").alias("_den"))
             .unionByName(members.agg(F.count_distinct("indicator_id").alias("_den"))
                          .withColumn("pillar", F.lit("ALL"))))
    grid = countries.select("country", F.explode(F.array(*[F.lit(p) for p in PILLARS + ["ALL"]]))
                            .alias("pillar"))
    out = (grid.join(numer, ["country", "pillar"], "left")
           .join(F.broadcast(denom), "pillar", "left"))
    coverage = F.when(F.coalesce(F.col("_den"), F.lit(0)) > 0,
                      F.coalesce(F.col("_num"), F.lit(0)) / F.col("_den")).otherwise(F.lit(0.0))
    return out.select("country", "pillar", coverage.cast("double").alias("coverage"))


def scorecard(coverage: DataFrame, pillars: DataFrame, overall: DataFrame,
              adjusted: DataFrame) -> DataFrame:
    """One row per country of ``coverage`` with its pillar, overall and adjusted scores."""
    wide = (pillars.groupBy("country")
            .pivot("pillar", PILLARS).agg(F.first("pillar_score"))
            .select("country", *[F.col(p).alias(f"score_{p.lower()}") for p in PILLARS]))
    base = coverage.where(F.col("pillar") == "ALL").select("country", "coverage")
    return (base.join(wide, "country", "left")
            .join(overall.select("country", "overall_score"), "country", "left")
            .join(adjusted.select("country", "adjusted_score"), "country", "left")
            .select("country", "score_e", "score_s", "score_g", "overall_score",
                    "adjusted_score", "coverage"))


def rankings(pillars: DataFrame, overall: DataFrame, k: int = 10) -> DataFrame:
    """Top-k countries per pillar and overall; ties share a rank, so ties can add rows."""
    rows = (pillars.select(F.col("pillar").alias("ranking"), "country",
                           F.col("pillar_score").alias("score"))
            .unionByName(overall.select(F.lit("overall").alias("ranking"), "country",
                                        F.col("overall_score").alias("score"))))
    w = Window.partitionBy("ranking").orderBy(F.col("score").desc())
    ranked = (rows.withColumn("rank", F.rank().over(w).cast("int"))
              .withColumn("n_ranked", F.count(F.lit(1)).over(Window.partitionBy("ranking"))))
    return ranked.where(F.col("rank") <= k)
