"""One interface for forecasting models, and one Spark job that runs any of them.

A model predicts the months after a series' last one from its history. What it needs to know
about a series before that, such as the order of a seasonal ARIMA, comes from ``settings``, a
distributed step over all series. ``fit_and_predict`` then spreads (series, model) pairs over
the cluster; a pair that fails gives a row with the reason and disturbs no other.

To add a model, write its ``predict`` and pass a ``Model`` along with the others.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.operators import additive, sarima
from panelspark.session import materialize, ship_package

HALF_WIDTH = 1.959963984540054

_SETTINGS = "country string, model string, grid_index int, order struct<p:int,d:int,q:int>, seasonal_order struct<p:int,d:int,q:int,s:int>"
_FORECASTS = ("country string, model string, status string, message string, month date, yhat double, "
              "yhat_lower double, yhat_upper double")


@dataclass(frozen=True)
class Model:
    """``predict(row, months)`` gives (prediction, lower, upper) for the months after ``row``'s last.

    ``row`` has country, months, values (NaN where there is none) and the columns of
    ``settings(arrays)``. It raises an error where the series can't be fitted.
    """

    name: str
    predict: Callable
    settings: Callable[[DataFrame], DataFrame] | None = None


def _random_walk(row, months):
    values = np.asarray(row.values, float)
    seen = np.flatnonzero(np.isfinite(values))
    if not len(seen):
        raise ValueError("no month has a value")
    last, gaps = values[seen[-1]], np.diff(seen)
    steps = len(values) - 1 - seen[-1] + np.arange(1, len(months) + 1)
    spread = np.sqrt(np.mean(np.diff(values[seen]) ** 2 / gaps)) if len(gaps) else np.nan
    point = np.full(len(months), last)
    return point, point - HALF_WIDTH * spread * np.sqrt(steps), point + HALF_WIDTH * spread * np.sqrt(steps)


def _additive(row, months):
    values = np.asarray(row.values, float)
    seen = np.isfinite(values)
    fitted = additive.fit(additive.to_days(row.months)[seen], values[seen])
    return additive.predict(fitted, additive.to_days(months), additive.stable_seed(row.country, row.months[-1]))[2:]


def _sarima(row, months):
    if pd.isna(row.grid_index):
        sarima.prepared(row.values)
        raise ValueError("no order of the grid has a likelihood")
    fitted = sarima.refit_series(row.values, sarima._candidate_from(row), tol=1e-9, steps=len(months))
    point, spread = fitted["forecast"], fitted["deviations"]
    return point, point - HALF_WIDTH * spread, point + HALF_WIDTH * spread


def standard_models(spark: SparkSession, grid: DataFrame | None = None) -> tuple[Model, ...]:
    """The random walk, the additive model, and seasonal ARIMA with the best order of ``grid``."""
    orders = grid if grid is not None else sarima.order_grid(spark)
    return (Model("random_walk", _random_walk), Model("additive", _additive),
            Model("sarima", _sarima, lambda arrays: sarima.best_orders(sarima.search(arrays, orders))))


def _predicted(predict: dict[str, Callable]):
    def run(batches):
        for pdf in batches:
            rows = []
            for row in pdf.itertuples(index=False):
                unit = {"country": row.country, "model": row.model}
                try:
                    found = predict[row.model](row, list(row.ahead))
                    if not np.isfinite(found[0]).all():
                        raise ValueError("a prediction isn't a finite number")
                    rows += [unit | {"status": "ok", "month": month, "yhat": point, "yhat_lower": low, "yhat_upper": high}
                             for month, point, low, high in zip(row.ahead, *(np.where(np.isfinite(x), x, None) for x in found))]
                except Exception as exc:  # a model may fail in any way; other pairs go on
                    rows.append(unit | {"status": "failed", "message": f"{type(exc).__name__}: {exc}"})
            yield additive.result_frame(rows, _FORECASTS)
    return run


def fit_and_predict(arrays: DataFrame, wanted: DataFrame, models: tuple[Model, ...]) -> DataFrame:
    """Predictions of the models that ``wanted`` (country, model) names for each series.

    ``arrays`` has country, months, values and ahead, the months to predict, which follow the last
    of ``months`` without a gap. Returns country, model, status, message, month, yhat and its 95 %
    interval: a row for each month, or one with the reason where the model failed.
    """
    spark = arrays.sparkSession
    ship_package(spark)
    settings = spark.createDataFrame([], _SETTINGS)
    for model in models:
        if model.settings:
            own = arrays.join(wanted.where(F.col("model") == model.name), "country", "left_semi")
            found = model.settings(own.select("country", "months", "values")).select(
                "country", F.lit(model.name).alias("model"), "grid_index", "order", "seasonal_order")
            settings = settings.unionByName(materialize(found, f"{model.name}-settings"))
    units = arrays.join(wanted.select("country", "model"), "country").join(settings, ["country", "model"], "left")
    parts = 4 * spark.sparkContext.defaultParallelism
    return units.repartition(parts, "country", "model").mapInPandas(_predicted({m.name: m.predict for m in models}), _FORECASTS)


def with_lowest_error(errors: DataFrame) -> DataFrame:
    """Per country the model (country, model, test_rmse) with the lowest error, ties to the first name."""
    order = Window.partitionBy("country").orderBy("test_rmse", "model")
    return errors.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")
