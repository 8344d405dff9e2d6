"""Additive forecasting model: piecewise-linear trend plus yearly Fourier seasonality.

The model (Taylor and Letham, 2018) on a scaled series ``y / max|y|`` with time
scaled to [0, 1] over the history:

    y(t) = m + k t + sum_j delta_j (t - s_j)_+ + sum_n (a_n cos + b_n sin)(2 pi n d / 365.25)

with 25 changepoints ``s_j`` evenly spaced over the first 80% of the rows, a Laplace
prior of scale 0.05 on the slope changes, normal priors of scale 10 on the Fourier
coefficients and of scale 5 on k and m, and a half-normal prior of scale 0.5 on the
noise. The fit is the posterior mode: an active-set search gives the exact coefficients
for a noise level, alternated with the closed-form noise update. Intervals are
quantiles of simulated paths: future slope changes at the fitted rate with Laplace
sizes of the fitted mean magnitude, plus Gaussian noise. The simulation seed comes
from a stable hash of the series key, so results do not depend on scheduling.

Spark side: each series travels as one row of arrays; ``mapInPandas`` fits the rows
of a partition with NumPy. A fit needs one series (a few hundred points) in memory,
never a whole table.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import ship_package

EPOCH = np.datetime64("1970-01-01", "D")


@dataclass(frozen=True)
class AdditiveSpec:
    n_changepoints: int = 25
    changepoint_range: float = 0.8
    changepoint_prior: float = 0.05
    yearly_order: int = 10
    yearly_period: float = 365.25
    seasonality_prior: float = 10.0
    trend_prior: float = 5.0
    noise_prior: float = 0.5
    interval_width: float = 0.95
    n_samples: int = 1000
    max_iter: int = 2_000
    tol: float = 1e-9


def stable_seed(*parts) -> int:
    digest = hashlib.blake2b("|".join(str(p) for p in parts).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "little") & 0x7FFFFFFF


def fourier(days: np.ndarray, order: int, period: float) -> np.ndarray:
    cols = []
    for n in range(1, order + 1):
        arg = 2.0 * math.pi * n * days / period
        cols.append(np.sin(arg))
        cols.append(np.cos(arg))
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def changepoint_positions(t: np.ndarray, spec: AdditiveSpec) -> np.ndarray:
    hist = int(math.floor(len(t) * spec.changepoint_range))
    n_cp = min(spec.n_changepoints, max(hist - 1, 0))
    if n_cp == 0:
        return np.zeros(0)
    idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
    return t[idx]


def _design(t, days, cps, yearly, spec):
    trend = [np.ones_like(t), t] + [np.maximum(t - s, 0.0) for s in cps]
    x = np.column_stack(trend)
    if yearly:
        x = np.column_stack([x, fourier(days, spec.yearly_order, spec.yearly_period)])
    return x


def lasso_mode(gram: np.ndarray, xty: np.ndarray, l1: np.ndarray, weight: float,
               start: np.ndarray) -> tuple[np.ndarray, bool]:
    """Minimise b'Gb/2 - b'x + weight * sum|b[l1]|, and whether the optimum was reached.

    The signs of the non-zero coefficients fix a linear system. A step that would change
    a sign stops where the cost is least on the way; at the system's solution the zero
    coefficient with the steepest slope above ``weight`` joins, until there is none.
    """
    def cost(b):
        return 0.5 * b @ gram @ b - xty @ b + weight * np.abs(b[l1]).sum()

    beta, sign = start.copy(), np.where(l1, np.sign(start), 0.0)
    for _ in range(100 * len(beta)):
        active = np.flatnonzero(~l1 | (sign != 0))
        target = np.zeros_like(beta)
        target[active] = np.linalg.lstsq(gram[np.ix_(active, active)], xty[active] - weight * sign[active], rcond=1e-14)[0]
        crossed = np.flatnonzero(l1 & (beta * target < 0))
        if len(crossed):
            shares = np.append(beta[crossed] / (beta[crossed] - target[crossed]), 1.0)
            path = beta + shares[:, None] * (target - beta)
            path[np.arange(len(crossed)), crossed] = 0.0
            beta = path[int(np.argmin([cost(b) for b in path]))]
            sign = np.where(l1, np.sign(beta), 0.0)
            continue
        beta = target
        slope = np.where(l1 & (beta == 0), xty - gram @ beta, 0.0)
        steepest = int(np.argmax(np.abs(slope)))
        if abs(slope[steepest]) <= weight * (1 + 1e-7) + 1e-12:
            return beta, True
        sign[steepest] = np.sign(slope[steepest])
    return beta, False


def fit(days: np.ndarray, y: np.ndarray, spec: AdditiveSpec = AdditiveSpec(),
        yearly: bool | None = None) -> dict:
    """Posterior-mode parameters for one series (days since 1970, values)."""
    order = np.argsort(days)
    days, y = days[order].astype(float), y[order].astype(float)
    n = len(y)
    if n < 2:
        raise ValueError("an additive fit needs at least two observations")
    t_start, t_end = days[0], days[-1]
    span = (t_end - t_start) or 1.0
    t = (days - t_start) / span
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    if yearly is None:
        yearly = (t_end - t_start) >= 2 * 365
    cps = changepoint_positions(t, spec)
    x = _design(t, days, cps, yearly, spec)
    n_cp = len(cps)
    p = x.shape[1]
    l1 = np.zeros(p, dtype=bool)
    l1[2:2 + n_cp] = True
    ridge = np.zeros(p)
    ridge[:2] = 1.0 / spec.trend_prior ** 2
    ridge[2 + n_cp:] = 1.0 / spec.seasonality_prior ** 2
    beta = np.zeros(p)
    beta[1] = ys[-1] - ys[0]
    beta[0] = ys[0]
    gram = x.T @ x
    xty = x.T @ ys
    resid = ys - x @ beta
    sigma2 = max(float(resid @ resid) / n, 1e-8)
    converged = False
    it = 0
    for it in range(1, spec.max_iter + 1):
        old = beta
        beta, exact = lasso_mode(gram + np.diag(sigma2 * ridge), xty, l1, sigma2 / spec.changepoint_prior, old)
        resid = ys - x @ beta
        rss = float(resid @ resid)
        # stationary point in sigma^2 of rss/(2 s2) + n/2 log s2 + s2/(2 prior^2)
        c = 1.0 / spec.noise_prior ** 2
        sigma2 = max((-n + math.sqrt(n * n + 4.0 * c * rss)) / (2.0 * c), 1e-10)
        if exact and np.max(np.abs(beta - old)) < spec.tol:
            converged = True
            break
    return {
        "n_obs": n, "t_start": t_start, "t_end": t_end, "y_scale": scale,
        "m": float(beta[0]), "k": float(beta[1]),
        "changepoints": [float(v) for v in cps], "deltas": [float(v) for v in beta[2:2 + n_cp]],
        "seasonal": [float(v) for v in beta[2 + n_cp:]], "sigma": math.sqrt(sigma2),
        "yearly": bool(yearly), "iterations": it, "converged": converged,
    }


def components(model: dict, days: np.ndarray, spec: AdditiveSpec = AdditiveSpec()):
    """(trend, seasonal) in original units at the given days."""
    span = (model["t_end"] - model["t_start"]) or 1.0
    t = (days - model["t_start"]) / span
    trend = model["m"] + model["k"] * t
    for s, d in zip(model["changepoints"], model["deltas"]):
        trend = trend + d * np.maximum(t - s, 0.0)
    seasonal = np.zeros_like(t)
    if model["yearly"] and model["seasonal"]:
        seasonal = fourier(days, spec.yearly_order, spec.yearly_period) @ np.asarray(model["seasonal"])
    return trend * model["y_scale"], seasonal * model["y_scale"]


def predict(model: dict, days: np.ndarray, seed: int, spec: AdditiveSpec = AdditiveSpec()):
    """trend, seasonal, yhat, lower, upper at ``days``; intervals by simulation."""
    days = np.asarray(days, dtype=float)
    trend, seasonal = components(model, days, spec)
    yhat = trend + seasonal
    span = (model["t_end"] - model["t_start"]) or 1.0
    t = (days - model["t_start"]) / span
    rng = np.random.default_rng(seed)
    n_cp = len(model["changepoints"])
    lam = float(np.mean(np.abs(model["deltas"]))) + 1e-8 if n_cp else 0.0
    t_max = float(np.max(t)) if len(t) else 1.0
    noise = rng.normal(0.0, model["sigma"], (spec.n_samples, len(days)))
    sims = noise
    if t_max > 1.0 and n_cp:
        counts = rng.poisson(n_cp * (t_max - 1.0), spec.n_samples)
        most = int(counts.max())
        if most:
            where = rng.uniform(1.0, t_max, (spec.n_samples, most))
            size = rng.laplace(0.0, lam, (spec.n_samples, most))
            size *= np.arange(most)[None, :] < counts[:, None]
            ramps = np.maximum(t[None, :, None] - where[:, None, :], 0.0)
            sims = sims + np.einsum("stm,sm->st", ramps, size)
    sims = sims * model["y_scale"]
    lo_q, hi_q = (1 - spec.interval_width) / 2, 1 - (1 - spec.interval_width) / 2
    lower = yhat + np.quantile(sims, lo_q, axis=0)
    upper = yhat + np.quantile(sims, hi_q, axis=0)
    return trend, seasonal, yhat, lower, upper


def to_days(dates) -> np.ndarray:
    arr = np.asarray(pd.to_datetime(pd.Series(dates)).values.astype("datetime64[D]"))
    return (arr - EPOCH).astype(float)


def from_days(days: np.ndarray):
    return list((EPOCH + np.asarray(days).astype("int64")).astype("datetime64[D]").astype(object))


MODEL_SCHEMA = (
    "country string, status string, message string, n_obs int, t_start date, t_end date, "
    "y_scale double, k double, m double, changepoints array<double>, deltas array<double>, "
    "seasonal array<double>, sigma double, yearly boolean, iterations int, converged boolean")

FORECAST_SCHEMA = ("country string, month date, is_future boolean, trend double, seasonal double, "
                   "yhat double, yhat_lower double, yhat_upper double")

BACKTEST_SCHEMA = ("country string, cutoff date, month date, horizon_days int, y double, "
                   "yhat double, yhat_lower double, yhat_upper double")


def result_frame(rows: list[dict], schema: str) -> pd.DataFrame:
    """Rows as a frame with the schema's columns; absent values become None, which
    Arrow writes as NULL for every type, arrays and structs included."""
    cols = [c.split()[0] for c in schema.split(", ")]
    return pd.DataFrame([[r.get(c) for c in cols] for r in rows], columns=cols, dtype=object) \
        if rows else pd.DataFrame(columns=cols)


def _fit_rows(batches, spec: AdditiveSpec):
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            base = {"country": row.country, "n_obs": len(row.values)}
            try:
                model = fit(to_days(row.months), np.asarray(row.values, float), spec)
                out.append({**base, "status": "ok", "message": None,
                            "t_start": from_days([model["t_start"]])[0],
                            "t_end": from_days([model["t_end"]])[0],
                            **{k: model[k] for k in ("y_scale", "k", "m", "changepoints",
                                                     "deltas", "seasonal", "sigma", "yearly",
                                                     "iterations", "converged")}})
            except Exception as exc:
                out.append({**base, "status": "failed", "message": str(exc)})
        yield result_frame(out, MODEL_SCHEMA)


def fit_models(arrays: DataFrame, spec: AdditiveSpec = AdditiveSpec(),
               partitions: int | None = None) -> DataFrame:
    """One model row per series row ``(country, months, values)``; failures get a status."""
    spark_parts = partitions or 4 * arrays.sparkSession.sparkContext.defaultParallelism
    ship_package(arrays.sparkSession)
    return (arrays.repartition(spark_parts, "country")
            .mapInPandas(lambda it: _fit_rows(it, spec), MODEL_SCHEMA))


def _forecast_rows(batches, periods: int, spec: AdditiveSpec):
    cols = [c.split()[0] for c in FORECAST_SCHEMA.split(", ")]
    for pdf in batches:
        frames = []
        for row in pdf.itertuples(index=False):
            if len(row.values) < 2:
                continue
            days = to_days(row.months)
            try:
                model = fit(days, np.asarray(row.values, float), spec)
            except (ValueError, np.linalg.LinAlgError):
                continue  # the table of fits has the series' status and message
            last = pd.Timestamp(max(row.months))
            future = [(last + pd.DateOffset(months=i)).date() for i in range(1, periods + 1)]
            all_days = np.concatenate([np.sort(days), to_days(future)])
            trend, seas, yhat, lo, hi = predict(model, all_days, stable_seed(row.country), spec)
            frames.append(pd.DataFrame({
                "country": row.country, "month": from_days(all_days),
                "is_future": [False] * len(days) + [True] * periods,
                "trend": trend, "seasonal": seas, "yhat": yhat, "yhat_lower": lo,
                "yhat_upper": hi}))
        yield pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=cols)


def forecast(arrays: DataFrame, periods: int = 36, spec: AdditiveSpec = AdditiveSpec(),
             partitions: int | None = None) -> DataFrame:
    """History months plus ``periods`` future months with trend, seasonal part and interval."""
    spark_parts = partitions or 4 * arrays.sparkSession.sparkContext.defaultParallelism
    ship_package(arrays.sparkSession)
    return (arrays.repartition(spark_parts, "country")
            .mapInPandas(lambda it: _forecast_rows(it, periods, spec), FORECAST_SCHEMA))


def _backtest_rows(batches, horizon: int, spec: AdditiveSpec):
    cols = [c.split()[0] for c in BACKTEST_SCHEMA.split(", ")]
    for pdf in batches:
        frames = []
        for row in pdf.itertuples(index=False):
            days = to_days(row.months)
            values = np.asarray(row.values, float)
            cut = to_days([row.cutoff])[0]
            train = days <= cut
            test = (days > cut) & (days <= cut + horizon)
            if train.sum() < 2 or not test.any():
                continue
            yearly = (days.max() - days.min()) >= 2 * 365
            try:
                model = fit(days[train], values[train], spec, yearly=yearly)
            except (ValueError, np.linalg.LinAlgError):
                continue  # other series and cutoffs go on
            _, _, yhat, lo, hi = predict(model, days[test], stable_seed(row.country, row.cutoff),
                                         spec)
            frames.append(pd.DataFrame({
                "country": row.country, "cutoff": row.cutoff, "month": from_days(days[test]),
                "horizon_days": (days[test] - cut).astype("int32"), "y": values[test],
                "yhat": yhat, "yhat_lower": lo, "yhat_upper": hi}))
        yield pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=cols)


def backtest(arrays: DataFrame, cuts: DataFrame, horizon: int = 365,
             spec: AdditiveSpec = AdditiveSpec(), partitions: int | None = None) -> DataFrame:
    """Refit at every (country, cutoff) and predict the cutoff's test months.

    Each cutoff is one row carrying its series as arrays, so the refits spread over
    all tasks by (country, cutoff) rather than by country alone.
    """
    spark_parts = partitions or 4 * arrays.sparkSession.sparkContext.defaultParallelism
    ship_package(arrays.sparkSession)
    work = cuts.select("country", "cutoff").join(arrays, "country")
    return (work.repartition(spark_parts, "country", "cutoff")
            .mapInPandas(lambda it: _backtest_rows(it, horizon, spec), BACKTEST_SCHEMA))


def insample_rmse(forecasts: DataFrame, valued: DataFrame) -> DataFrame:
    """RMSE of the fitted values against observations, paired by month."""
    hist = forecasts.where(~F.col("is_future")).select("country", "month", "yhat")
    paired = hist.join(valued, ["country", "month"])
    err = F.col("value") - F.col("yhat")
    return paired.groupBy("country").agg(F.count(F.lit(1)).alias("n_months"),
                                         F.sqrt(F.avg(err * err)).alias("rmse"))
