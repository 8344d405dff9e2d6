"""Forecasting queries over a folder holding ``spread_quotes``: the additive model
and seasonal ARIMA, their backtests, and model comparisons.

Series are the monthly means; empty months are skipped, not filled. Each fit is per series (or
per series and cutoff, or per series and candidate order) inside ``mapInPandas``;
Spark spreads those units over the cluster and shuffles only arrays of a few
hundred numbers per unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators import additive, backtest, holdout, sarima, series
from panelspark.operators.models import fit_and_predict, standard_models, with_lowest_error
from panelspark.plans.diagnostics import diagnose
from panelspark.plans.spreads import stored_monthly_spread_means
from panelspark.session import materialize

FORECAST_MONTHS = 36


def _valued(spark: SparkSession, root: str) -> DataFrame:
    return series.valued_series(stored_monthly_spread_means(spark, root))


def _regular(monthly: DataFrame) -> DataFrame:
    """Gap-free monthly series for the seasonal random walk: empty months filled forward,
    leading empty months dropped."""
    return (series.fill_forward(monthly).where(F.col("filled_value").isNotNull())
            .select("country", "month", F.col("filled_value").alias("value")))


def _with_gaps(monthly: DataFrame) -> DataFrame:
    """Every month between the first and the last of a series, its value null where it has none."""
    return monthly.select("country", "month", F.col("mean_value").alias("value"))


def _sarima_arrays(spark: SparkSession, root: str) -> DataFrame:
    return series.series_arrays(_with_gaps(stored_monthly_spread_means(spark, root)))


def additive_fit(spark: SparkSession, root: str) -> DataFrame:
    """Posterior-mode parameters of the additive model, one row per series."""
    return additive.fit_models(series.series_arrays(_valued(spark, root)))


def additive_forecast(spark: SparkSession, root: str,
                      periods: int = FORECAST_MONTHS) -> DataFrame:
    """Trend, seasonal part, prediction and 95% interval for history and future months."""
    return additive.forecast(series.series_arrays(_valued(spark, root)), periods)


def additive_insample_rmse(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the additive fit over each history, pairing months by date."""
    valued = _valued(spark, root)
    return additive.insample_rmse(additive.forecast(series.series_arrays(valued)), valued)


def additive_forecast_job(spark: SparkSession, root: str,
                          periods: int = FORECAST_MONTHS) -> DataFrame:
    """Per series: fit status, history size, in-sample RMSE and forecast span.

    Series that cannot be fitted keep a row with their status and message.
    """
    valued = _valued(spark, root)
    arrays = series.series_arrays(valued)
    models = additive.fit_models(arrays).select("country", "status", "message", "n_obs",
                                                "converged")
    fc = materialize(additive.forecast(arrays, periods), "additive-forecast")
    rmse = (additive.insample_rmse(fc, valued)
            .select("country", F.col("rmse").alias("insample_rmse")))
    span = (fc.where("is_future").groupBy("country")
            .agg(F.min("month").alias("forecast_start"), F.max("month").alias("forecast_end"),
                 F.max_by("yhat", "month").alias("last_yhat")))
    return models.join(rmse, "country", "left").join(span, "country", "left")


def additive_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Refits at every backtest cutoff with predictions and intervals for its test months."""
    valued = _valued(spark, root)
    return additive.backtest(series.series_arrays(valued), backtest.cutoffs(valued))


def additive_horizon_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rolling error metrics and interval coverage by horizon for the additive backtest."""
    preds = materialize(additive_backtest(spark, root), "additive-backtest")
    return backtest.horizon_metrics(preds, with_coverage=True)


def additive_backtest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of rmse, mae and mape across horizons, per series."""
    return backtest.backtest_summary(additive_horizon_metrics(spark, root))


def _stored_best(arrays: DataFrame, grid: DataFrame | None) -> DataFrame:
    """Winning order per series, stored: the grid search is the costliest step and
    its small result is read by refits and backtests without running it again."""
    if grid is None:
        grid = sarima.order_grid(arrays.sparkSession)
    search = sarima.search(arrays, grid)
    return materialize(sarima.best_orders(search), "sarima-best")


def sarima_candidate_search(spark: SparkSession, root: str,
                            grid: DataFrame | None = None) -> DataFrame:
    """AIC of every grid order for every series; failed fits keep a status."""
    arrays = _sarima_arrays(spark, root)
    return sarima.search(arrays, grid if grid is not None else sarima.order_grid(spark))


def sarima_best_order(spark: SparkSession, root: str, grid: DataFrame | None = None) -> DataFrame:
    """Lowest-AIC candidate per series, ties to the lowest grid index."""
    return sarima.best_orders(sarima_candidate_search(spark, root, grid))


def sarima_refit(spark: SparkSession, root: str, grid: DataFrame | None = None) -> DataFrame:
    """Maximum-likelihood refit of each series' winning order."""
    arrays = _sarima_arrays(spark, root)
    return sarima.refit(arrays, _stored_best(arrays, grid))


def sarima_coefficients(spark: SparkSession, root: str,
                        grid: DataFrame | None = None) -> DataFrame:
    """Estimate, standard error, z, p-value and 95% interval per model term."""
    return sarima.coefficients(sarima_refit(spark, root, grid))


def sarima_one_step_predictions(spark: SparkSession, root: str, last: int = 72,
                                grid: DataFrame | None = None) -> DataFrame:
    """In-sample one-step predictions with 95% intervals over the last months."""
    models = sarima_refit(spark, root, grid)
    return sarima.one_step_predictions(models, last)


def sarima_forecast_job(spark: SparkSession, root: str, last: int = 72,
                        grid: DataFrame | None = None) -> DataFrame:
    """The whole run, a row for every series: diagnosis, order, AIC, refit and one-step MSE and RMSE.

    A series that has no model keeps its row, with status ``failed`` and the reason.
    """
    monthly = stored_monthly_spread_means(spark, root)
    arrays = series.series_arrays(_with_gaps(monthly))
    models = materialize(sarima.refit(arrays, _stored_best(arrays, grid)), "sarima-models")
    diagnosis = diagnose(monthly).withColumnRenamed("status", "diagnosis")
    err = sarima.one_step_error(sarima.one_step_predictions(models, last))
    return (diagnosis.join(models.select("country", "status", "message", "order", "seasonal_order", "aic", "converged"), "country")
            .join(err, "country", "left"))


def model_fit_report(spark: SparkSession, root: str, grid: DataFrame | None = None) -> DataFrame:
    """For every series and model whether the fit reached its optimum, and if not, why.

    status is ``fitted``, ``not_converged`` (there are parameters, but the search stopped
    early) or ``failed``.
    """
    monthly = stored_monthly_spread_means(spark, root)
    sizes = monthly.groupBy("country").agg(F.count("mean_value").alias("n_months"))
    arrays = series.series_arrays(_with_gaps(monthly))
    fits = {"sarima": sarima.refit(arrays, _stored_best(arrays, grid)),
            "additive": additive.fit_models(series.series_arrays(series.valued_series(monthly)))}
    found = None
    for name, models in fits.items():
        own = models.select("country", F.lit(name).alias("model"), "status", "message", "converged")
        found = own if found is None else found.unionByName(own)
    expected = sizes.select("country", F.explode(F.array(*map(F.lit, fits))).alias("model"), "n_months")
    ok = F.coalesce(F.col("status") == "ok", F.lit(False))
    status = F.when(ok & F.col("converged"), "fitted").when(ok, "not_converged").otherwise("failed")
    reason = (F.when(status == "not_converged", "the search stopped before the optimum")
              .when(status == "failed", F.coalesce("message", F.lit("no month has a value"))))
    return expected.join(found, ["country", "model"], "left").select(
        "country", "model", "n_months", status.alias("status"), reason.alias("message"))


def spread_forecast_run(spark: SparkSession, root: str, out: str, periods: int = FORECAST_MONTHS,
                        grid: DataFrame | None = None) -> DataFrame:
    """Test every model on each series' last year, refit the best one on all months and forecast.

    The test months are those after the latest backtest cutoff; orders are chosen and models
    fitted without them. A series too short for a cutoff uses the random walk, and so does one
    whose best model can't be refitted. Writes ``test_errors`` (each model's error),
    ``status`` (each model's outcome, failures with their reason) and ``forecast`` under
    ``out``, and returns the forecast: country, month, model, test_rmse, yhat and its 95 % interval.
    """
    monthly, models = stored_monthly_spread_means(spark, root), standard_models(spark, grid)
    valued = series.valued_series(monthly)
    ends = valued.groupBy("country").agg(F.max("month").alias("last"))
    gapped = _with_gaps(monthly).join(ends, "country").where(F.col("month") <= F.col("last"))
    latest = materialize(backtest.cutoffs(valued).groupBy("country").agg(F.max("cutoff").alias("cutoff")), "last-cutoffs")
    names = F.explode(F.array(*(F.lit(m.name) for m in models))).alias("model")

    cut = gapped.join(latest, "country")
    ahead = cut.where("month > cutoff").groupBy("country").agg(F.array_sort(F.collect_list("month")).alias("ahead"))
    training = materialize(series.series_arrays(cut.where("month <= cutoff").select("country", "month", "value"))
                           .join(ahead, "country"), "forecast-training")
    tested = materialize(fit_and_predict(training, training.select("country", names), models), "forecast-tests")
    error = F.col("value") - F.col("yhat")
    errors = tested.where("status = 'ok'").join(valued, ["country", "month"]).groupBy("country", "model").agg(
        F.sqrt(F.avg(error * error)).alias("test_rmse"))
    errors.write.mode("overwrite").parquet(f"{out}/test_errors")
    errors = spark.read.parquet(f"{out}/test_errors")

    best = with_lowest_error(errors)
    walk = F.lit("random_walk").alias("model")
    wanted = best.select("country", "model").union(ends.select("country", walk)).distinct()
    steps = F.transform(F.sequence(F.lit(1), F.lit(periods)), lambda i: F.add_months(F.element_at("months", -1), i))
    whole = series.series_arrays(gapped.select("country", "month", "value")).withColumn("ahead", steps)
    final = materialize(fit_and_predict(whole, wanted, models), "forecast-refits")
    outcome = tested.select("country", "model", F.lit("test").alias("stage"), "status", "message").distinct().unionByName(
        final.select("country", "model", F.lit("forecast").alias("stage"), "status", "message").distinct())
    outcome.write.mode("overwrite").parquet(f"{out}/status")

    made = final.where("status = 'ok'")
    used = (made.select("country", "model").distinct().join(errors, ["country", "model"], "left")
            .groupBy("country").agg(F.min_by(F.struct("model", "test_rmse"), F.coalesce("test_rmse", F.lit(float("inf")))).alias("u"))
            .select("country", "u.model", "u.test_rmse"))
    forecast = made.join(used, ["country", "model"]).select(
        "country", "month", "model", "test_rmse", "yhat", "yhat_lower", "yhat_upper")
    forecast.write.mode("overwrite").parquet(f"{out}/forecast")
    return spark.read.parquet(f"{out}/forecast")


def residual_diagnostics(spark: SparkSession, root: str,
                         grid: DataFrame | None = None) -> DataFrame:
    """Standardized residuals, histogram and density, normal Q-Q pairs and correlogram."""
    return sarima.residual_diagnostics(sarima_refit(spark, root, grid))


def sarima_backtest_predictions(spark: SparkSession, root: str,
                                grid: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Forecasts of each series' selected order for the test months of every cutoff, and the cutoffs.

    Only months with an observed mean are scored.
    """
    monthly = stored_monthly_spread_means(spark, root)
    valued, arrays = series.valued_series(monthly), series.series_arrays(_with_gaps(monthly))
    cuts = materialize(backtest.cutoffs(valued), "cutoffs")
    preds = sarima.backtest(arrays, cuts, _stored_best(arrays, grid))
    return materialize(preds.join(valued, ["country", "month"], "left_semi"), "sarima-backtest"), cuts


def sarima_backtest(spark: SparkSession, root: str, grid: DataFrame | None = None) -> DataFrame:
    """Rolling-origin backtest of each series' selected order, with horizon metrics."""
    preds, _ = sarima_backtest_predictions(spark, root, grid)
    return backtest.horizon_metrics(preds, with_coverage=True)


def model_holdout_comparison(spark: SparkSession, root: str, months: int = 12,
                             grid: DataFrame | None = None) -> DataFrame:
    """Random walk, seasonal random walk, straight line, additive model and seasonal
    ARIMA fitted without the last ``months`` months and ranked on them by RMSE."""
    monthly = stored_monthly_spread_means(spark, root)
    return holdout.compare_models(series.valued_series(monthly), _regular(monthly),
                                  grid if grid is not None else sarima.order_grid(spark), months)
