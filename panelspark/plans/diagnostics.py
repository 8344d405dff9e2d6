"""Series diagnostics, naive one-step errors and the straight-line backtest, as
queries over a folder holding ``spread_quotes``.

Series are the monthly means of ``panelspark.plans.spreads``, stored once per
query so that the many branches of a backtest plan read a small table. A series
feeds the decomposition and PACF when it has no empty month, at least 24 months
and is not constant; ACF and ADF need 12 months. Unusable series give no rows here and a
status row in ``series_run_report`` / ``series_diagnostics``, so one bad series
never fails a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.scalars import day_number
from panelspark.operators import backtest, diagnostics, series
from panelspark.plans.spreads import stored_monthly_spread_means

DECOMPOSE_MIN = 24
ACF_MIN = 12
PACF_MIN = 24
ADF_MIN = 12
TAIL_MONTHS = 72


def seasonal_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Additive trend, yearly seasonal and residual parts of each eligible series."""
    monthly = stored_monthly_spread_means(spark, root)
    return diagnostics.decompose(series.eligible_series(monthly, DECOMPOSE_MIN))


def spread_acf(spark: SparkSession, root: str) -> DataFrame:
    """Autocorrelation at lags 0-10 with 95% bands."""
    monthly = stored_monthly_spread_means(spark, root)
    return diagnostics.acf(series.eligible_series(monthly, ACF_MIN))


def spread_pacf(spark: SparkSession, root: str) -> DataFrame:
    """Partial autocorrelation at lags 0-10 with 95% bands."""
    monthly = stored_monthly_spread_means(spark, root)
    return diagnostics.pacf(series.eligible_series(monthly, PACF_MIN))


def adf_stationarity(spark: SparkSession, root: str) -> DataFrame:
    """Augmented Dickey-Fuller test per series, lag chosen by AIC."""
    monthly = stored_monthly_spread_means(spark, root)
    return diagnostics.adf(series.eligible_series(monthly, ADF_MIN))


def series_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per series: size, gaps, status, ADF and first autocorrelations."""
    return diagnose(stored_monthly_spread_means(spark, root))


def diagnose(monthly: DataFrame) -> DataFrame:
    """``series_diagnostics`` of monthly means."""
    profile = series.series_profile(monthly)
    status = (F.when((F.col("n_missing") == 0) & (F.col("n_rows") >= ADF_MIN)
                     & ~F.col("is_constant"), F.lit("ok"))
              .when(F.col("n_missing") > 0, F.lit("gaps"))
              .when(F.col("n_rows") < ADF_MIN, F.lit("short"))
              .otherwise(F.lit("constant")))
    base = profile.select("country", F.col("n_rows").alias("n_months"), "n_missing",
                          status.alias("status"))
    adf = diagnostics.adf(series.eligible_series(monthly, ADF_MIN)) \
        .select("country", "adf_stat", "p_value")
    acf1 = diagnostics.acf(series.eligible_series(monthly, ACF_MIN)) \
        .where(F.col("lag") == 1).select("country", F.col("acf").alias("acf_1"))
    pacf2 = diagnostics.pacf(series.eligible_series(monthly, PACF_MIN)) \
        .where(F.col("lag") == 2).select("country", F.col("pacf").alias("pacf_2"))
    return (base.join(adf, "country", "left").join(acf1, "country", "left")
            .join(pacf2, "country", "left"))


def backtest_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    """Rolling-origin cutoffs with training and test sizes."""
    return backtest.cutoffs(series.valued_series(stored_monthly_spread_means(spark, root)))


def backtest_folds(spark: SparkSession, root: str) -> DataFrame:
    """Training and test rows of every cutoff."""
    valued = series.valued_series(stored_monthly_spread_means(spark, root))
    return backtest.folds(valued, backtest.cutoffs(valued))


def linear_backtest_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Straight-line model refitted at every cutoff, predicted on its test months."""
    valued = series.valued_series(stored_monthly_spread_means(spark, root))
    return backtest.linear_predictions(valued, backtest.cutoffs(valued))


def linear_horizon_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rolling error metrics by horizon of the straight-line backtest."""
    return backtest.horizon_metrics(linear_backtest_predictions(spark, root))


def linear_horizon_mdape(spark: SparkSession, root: str) -> DataFrame:
    """Rolling median absolute percentage error by horizon."""
    return backtest.horizon_mdape(linear_backtest_predictions(spark, root))


def linear_backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of rmse, mae and mape across horizons per country."""
    return backtest.backtest_summary(linear_horizon_metrics(spark, root))


def series_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Status per series: whether it can feed decomposition, models and backtests."""
    monthly = stored_monthly_spread_means(spark, root)
    profile = series.series_profile(monthly)
    status = (F.when(F.col("n_months") == 0, F.lit("no_values"))
              .when(F.col("is_constant"), F.lit("constant"))
              .when(F.col("n_months") < DECOMPOSE_MIN, F.lit("short"))
              .when(F.col("n_missing") > 0, F.lit("gaps"))
              .otherwise(F.lit("ok")))
    n_cut = (backtest.cutoffs(series.valued_series(monthly)).groupBy("country")
             .agg(F.count(F.lit(1)).alias("n_cutoffs")))
    return (profile.select("country", "n_months", "n_missing", status.alias("status"))
            .join(n_cut, "country", "left")
            .withColumn("n_cutoffs", F.coalesce("n_cutoffs", F.lit(0).cast("bigint"))))


def linear_trend_insample_rmse(spark: SparkSession, root: str) -> DataFrame:
    """In-sample error of a straight-line trend per series (t = day number)."""
    valued = series.valued_series(stored_monthly_spread_means(spark, root))
    t = day_number("month").cast("double")
    w = Window.partitionBy("country")
    fitted = (valued.withColumn("_t", t)
              .withColumn("_b", F.regr_slope("value", "_t").over(w))
              .withColumn("_a", F.regr_intercept("value", "_t").over(w)))
    resid = F.col("value") - (F.col("_a") + F.col("_b") * F.col("_t"))
    return (fitted.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_months"), F.first("_b").alias("slope_per_day"),
                 F.sqrt(F.avg(resid * resid)).alias("rmse"))
            .where(F.col("n_months") >= 2))


def _one_step_error(monthly: DataFrame, prediction, n: int = TAIL_MONTHS) -> DataFrame:
    tail = series.tail_months(monthly, n).select("country", "month")
    paired = (monthly.withColumn("_pred", prediction)
              .join(tail, ["country", "month"], "left_semi")
              .where(F.col("mean_value").isNotNull() & F.col("_pred").isNotNull()))
    err = F.col("mean_value") - F.col("_pred")
    agg = paired.groupBy("country").agg(F.count(F.lit(1)).alias("n_pairs"),
                                        F.avg(err * err).alias("_mse"))
    return agg.select("country", "n_pairs", F.bround("_mse", 2).alias("mse"),
                      F.bround(F.sqrt("_mse"), 2).alias("rmse"))


def _random_walk_error(monthly: DataFrame) -> DataFrame:
    w = (Window.partitionBy("country").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, -1))
    return _one_step_error(monthly, F.last("mean_value", ignorenulls=True).over(w))


def _seasonal_error(monthly: DataFrame) -> DataFrame:
    w = (Window.partitionBy("country", F.month("month")).orderBy("month")
         .rowsBetween(Window.unboundedPreceding, -1))
    return _one_step_error(monthly, F.last("mean_value", ignorenulls=True).over(w))


def random_walk_one_step_error(spark: SparkSession, root: str) -> DataFrame:
    """One-step error of the random walk over each series' last 72 months."""
    return _random_walk_error(stored_monthly_spread_means(spark, root))


def seasonal_naive_one_step_error(spark: SparkSession, root: str) -> DataFrame:
    """One-step error of the seasonal random walk (same month, nearest earlier year)."""
    return _seasonal_error(stored_monthly_spread_means(spark, root))


def naive_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Random walk against seasonal random walk, per country."""
    monthly = stored_monthly_spread_means(spark, root)
    rw = _random_walk_error(monthly).select("country", F.col("rmse").alias("rw_rmse"))
    sn = _seasonal_error(monthly).select("country", F.col("rmse").alias("seasonal_rmse"))
    both = rw.join(sn, "country", "full")
    a, b = F.col("rw_rmse"), F.col("seasonal_rmse")
    better = (F.when(b.isNull() | (a < b), F.lit("random_walk"))
              .when(a.isNull() | (b < a), F.lit("seasonal"))
              .otherwise(F.lit("tie")))
    return both.select("country", "rw_rmse", "seasonal_rmse", better.alias("better"))
