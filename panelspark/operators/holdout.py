"""Hold-out comparison of forecasting models on the last months of each series.

Each series is cut before its final months. Every model sees only the months up to the cut and
forecasts the later ones: the random walk, the seasonal random walk, a straight line, the
additive model, and seasonal ARIMA with its order chosen by AIC on the training part. The order
search and the refits are the distributed ones of the forecasting jobs. Errors are measured on
months with an observed value, and models are ranked by RMSE within each series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.operators import additive, backtest, sarima
from panelspark.operators.series import series_arrays
from panelspark.session import materialize

MODELS = ("random_walk", "seasonal_naive", "linear_trend", "additive", "sarima")


def _naive(observed: DataFrame, regular: DataFrame, cuts: DataFrame, tests: DataFrame) -> DataFrame:
    """Forecasts that repeat the last value, and the value of the same month a year before the cut."""
    last = (observed.join(cuts, "country").where(F.col("month") <= F.col("cutoff"))
            .groupBy("country").agg(F.max_by("value", "month").alias("yhat")))
    walk = tests.join(last, "country").select("country", F.lit("random_walk").alias("model"), "month", "yhat")
    years = F.ceil(F.months_between("month", "cutoff") / 12).cast("int")
    wanted = tests.join(cuts, "country").select("country", F.col("month").alias("_month"),
                                                F.add_months("month", -12 * years).alias("month"))
    seasonal = wanted.join(regular, ["country", "month"]).select(
        "country", F.lit("seasonal_naive").alias("model"), F.col("_month").alias("month"), F.col("value").alias("yhat"))
    return walk.unionByName(seasonal)


def compare_models(observed: DataFrame, regular: DataFrame, grid: DataFrame, months: int = 12) -> DataFrame:
    """(country, model, n_train, n_test, rmse, mae, mape, status, rank, best), five rows per series.

    ``observed`` holds the months with a value and ``regular`` the same series without gaps,
    both as (country, month, value). ``status`` is ``ok``, ``no_observed_month`` where the last
    ``months`` months hold no value, or ``not_fitted`` where the training part is too short for
    the model or its fit failed. ``mape`` is null where an observed value is zero.
    """
    ends = regular.groupBy("country").agg(F.add_months(F.max("month"), -months).alias("cutoff"))
    before, after = F.col("month") <= F.col("cutoff"), F.col("month") > F.col("cutoff")
    sizes = materialize(observed.join(ends, "country").groupBy("country", "cutoff").agg(
        F.count_if(before).cast("int").alias("n_train"), F.count_if(after).cast("int").alias("n_test")), "holdout-sizes")
    cuts = sizes.where("n_train >= 2").select("country", "cutoff")
    tests = observed.join(cuts, "country").where(after).select("country", "month", F.col("value").alias("y"))
    gapped = regular.select("country", "month").join(observed, ["country", "month"], "left")
    training = gapped.join(cuts, "country").where(before).drop("cutoff")
    best = materialize(sarima.best_orders(sarima.search(series_arrays(training), grid)), "holdout-orders")
    days = 31 * months
    fitted = {"linear_trend": backtest.linear_predictions(observed, cuts, days),
              "additive": additive.backtest(series_arrays(observed), cuts, days),
              "sarima": sarima.backtest(series_arrays(gapped), cuts, best, days)}
    forecasts = _naive(observed, regular, cuts, tests)
    for name, found in fitted.items():
        forecasts = forecasts.unionByName(found.select("country", F.lit(name).alias("model"), "month", "yhat"))
    error = F.abs(F.col("y") - F.col("yhat"))
    scores = forecasts.join(tests, ["country", "month"]).groupBy("country", "model").agg(
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("mae"),
        F.when(F.min(F.abs("y")) >= 1e-8, F.avg(F.try_divide(error, F.abs("y")))).alias("mape"))
    status = (F.when(F.col("n_test") == 0, "no_observed_month")
              .when(F.col("rmse").isNull() | F.isnan("rmse"), "not_fitted").otherwise("ok"))
    expected = sizes.select("country", F.explode(F.array(*map(F.lit, MODELS))).alias("model"), "n_train", "n_test")
    rows = expected.join(scores, ["country", "model"], "left").withColumn("status", status)
    by_error = Window.partitionBy("country", F.col("status") == "ok").orderBy("rmse")
    ranked = rows.withColumn("rank", F.when(F.col("status") == "ok", F.rank().over(by_error)).cast("int"))
    return ranked.select("country", "model", "n_train", "n_test", "rmse", "mae", "mape", "status", "rank",
                         F.coalesce(F.col("rank") == 1, F.lit(False)).alias("best"))
