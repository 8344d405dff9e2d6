"""Per-series diagnostics of regular monthly series: additive decomposition,
autocorrelation, partial autocorrelation and the augmented Dickey-Fuller test.

Input rows are ``(country, month, value)`` of eligible series (no gaps). The
decomposition, ACF and PACF are window and array expressions evaluated in the JVM;
every window is partitioned by country, so the series shuffle once. The ADF test
needs least squares with lag selection and runs per series in a grouped pandas
function, with NumPy doing the algebra on one series (a few hundred rows) at a time.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import ship_package

MAX_LAG = 10


def decompose(series: DataFrame, period: int = 12) -> DataFrame:
    """Additive trend, seasonal and residual parts with a centred 2x12 moving average.

    trend: weights 1/2 on the months ``period/2`` before and after, 1 on those between,
    divided by ``period``; NULL where the full window is not available.
    seasonal: mean detrended value per calendar month, centred to sum to zero.
    """
    half = period // 2
    w = Window.partitionBy("country").orderBy("month")
    frame = w.rowsBetween(-half, half)
    full = F.count("value").over(frame) == 2 * half + 1
    ends = F.lag("value", half).over(w) + F.lead("value", half).over(w)
    trend = F.when(full, (F.sum("value").over(frame) - F.lit(0.5) * ends) / period)
    phase_w = Window.partitionBy("country", "_phase")
    staged = (series.withColumn("trend", trend)
              .withColumn("_phase", F.month("month"))
              .withColumn("_raw", F.avg(F.col("value") - F.col("trend")).over(phase_w))
              .withColumn("_share", F.col("_raw") / F.count(F.lit(1)).over(phase_w)))
    centre = F.sum("_share").over(Window.partitionBy("country")) / period
    out = staged.withColumn("seasonal", F.col("_raw") - centre)
    return out.select("country", "month", "value", "trend", "seasonal",
                      (F.col("value") - F.col("trend") - F.col("seasonal")).alias("residual"))


def _acf_row(series: DataFrame, max_lag: int) -> DataFrame:
    """One row per series: n and the array of r_0..r_max_lag (whole-series mean)."""
    w = Window.partitionBy("country").orderBy("month")
    dev = F.col("value") - F.avg("value").over(Window.partitionBy("country"))
    lagged = series.select("country", "month", dev.alias("_d")).select(
        "country", "_d", *[F.lag("_d", k).over(w).alias(f"_l{k}") for k in range(1, max_lag + 1)])
    sums = lagged.groupBy("country").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_d") * F.col("_d")).alias("_ss"),
        *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_s{k}") for k in range(1, max_lag + 1)])
    r = F.array(F.lit(1.0), *[F.col(f"_s{k}") / F.col("_ss") for k in range(1, max_lag + 1)])
    return sums.select("country", "n", r.alias("r"))


def acf(series: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """(country, lag, acf, band): autocorrelations with 95% Bartlett bands."""
    rows = _acf_row(series, max_lag)
    # band_k = 1.96 * sqrt((1 + 2 * sum_{0<j<k} r_j^2) / n), 0 at lag 0
    band = F.expr(
        "transform(r, (x, k) -> CASE WHEN k = 0 THEN 0D ELSE "
        "1.96D * sqrt((1D + 2D * aggregate(slice(r, 2, greatest(k - 1, 0)), 0D, (s, y) -> s + y * y)) / n) END)")
    zipped = rows.select("country", F.posexplode(F.arrays_zip(F.col("r").alias("acf"),
                                                              band.alias("band"))))
    return zipped.select("country", F.col("pos").cast("int").alias("lag"),
                         F.col("col.acf").alias("acf"), F.col("col.band").alias("band"))


# Durbin-Levinson recursion over r = [r_0, r_1, ...] (1-based element_at, so r_k is
# element k + 1). The state carries phi (the order-(k-1) coefficients) and the
# partial autocorrelations found so far.
_DURBIN_LEVINSON = """
aggregate(sequence(1, {m}), named_struct('phi', cast(array() as array<double>),
                                          'pacf', array(1D)),
  (acc, k) -> named_struct(
    'phi', concat(
       transform(acc.phi, (p, i) -> p - (
         (element_at(r, k + 1) - aggregate(transform(acc.phi, (q, j) -> q * element_at(r, k - j)),
                                            0D, (s, x) -> s + x))
         / (1D - aggregate(transform(acc.phi, (q, j) -> q * element_at(r, j + 2)),
                           0D, (s, x) -> s + x))) * element_at(acc.phi, k - 1 - i)),
       array((element_at(r, k + 1) - aggregate(transform(acc.phi, (q, j) -> q * element_at(r, k - j)),
                                                0D, (s, x) -> s + x))
             / (1D - aggregate(transform(acc.phi, (q, j) -> q * element_at(r, j + 2)),
                               0D, (s, x) -> s + x)))),
    'pacf', concat(acc.pacf, array(
       (element_at(r, k + 1) - aggregate(transform(acc.phi, (q, j) -> q * element_at(r, k - j)),
                                          0D, (s, x) -> s + x))
       / (1D - aggregate(transform(acc.phi, (q, j) -> q * element_at(r, j + 2)),
                         0D, (s, x) -> s + x))))),
  acc -> acc.pacf)
"""


def pacf(series: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """(country, lag, pacf, band): Yule-Walker partial autocorrelations, band 1.96/sqrt(n)."""
    rows = _acf_row(series, max_lag)
    values = rows.select("country", "n", F.expr(_DURBIN_LEVINSON.format(m=max_lag)).alias("p"))
    exploded = values.select("country", "n", F.posexplode("p"))
    band = F.when(F.col("pos") == 0, F.lit(0.0)).otherwise(F.lit(1.96) / F.sqrt("n"))
    return exploded.select("country", F.col("pos").cast("int").alias("lag"),
                           F.col("col").alias("pacf"), band.alias("band"))


# MacKinnon (1994) p-value polynomials for the constant-only Dickey-Fuller test,
# small-p side (t <= -1.61) and large-p side, and the (2010) finite-sample critical
# value coefficients b0, b1, b2, b3 at 1%, 5% and 10%.
ADF_P_SMALL = (2.1659, 1.4412, 0.038269)
ADF_P_LARGE = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_P_BOUNDS = (-18.83, 2.74)
ADF_CRITICAL = {
    "crit_1": (-3.43035, -6.5393, -16.786, -79.433),
    "crit_5": (-2.86154, -2.8903, -4.234, -40.040),
    "crit_10": (-2.56677, -1.5384, -2.809, 0.0),
}

ADF_SCHEMA = ("country string, adf_stat double, p_value double, used_lag int, n_obs int, "
              "crit_1 double, crit_5 double, crit_10 double")


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_p_value(t: float) -> float:
    if t < ADF_P_BOUNDS[0]:
        return 0.0
    if t > ADF_P_BOUNDS[1]:
        return 1.0
    coefs = ADF_P_SMALL if t <= -1.61 else ADF_P_LARGE
    return _norm_cdf(sum(c * t ** i for i, c in enumerate(coefs)))


def _adf_design(y: np.ndarray, p: int, start: int):
    """Rows t = start..n-1 of [1, y_{t-1}, dy_{t-1}, ..., dy_{t-p}] and target dy_t."""
    dy = np.diff(y)
    n = len(y)
    rows = np.arange(start, n)
    cols = [np.ones(len(rows)), y[rows - 1]]
    for j in range(1, p + 1):
        cols.append(dy[rows - 1 - j])
    return np.column_stack(cols), dy[rows - 1]


def _ols(x: np.ndarray, z: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, z, rcond=None)
    resid = z - x @ beta
    return beta, float(resid @ resid), rank


def adf_test_values(y: np.ndarray, maxlag: int | None = None, fixed_lag: int | None = None):
    """(statistic, p-value, lag used, observations N) with the lag chosen by AIC,
    or with ``fixed_lag`` lagged differences when given."""
    n = len(y)
    if fixed_lag is not None:
        return _adf_at_lag(y, int(fixed_lag))
    if maxlag is None:
        maxlag = min(math.ceil(12.0 * (n / 100.0) ** 0.25), n // 2 - 2)
    maxlag = max(int(maxlag), 0)
    best_p, best_aic = 0, math.inf
    for p in range(maxlag + 1):
        x, z = _adf_design(y, p, maxlag + 1)
        _, ssr, _ = _ols(x, z)
        nobs = len(z)
        llf = -0.5 * nobs * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1.0) \
            if ssr > 0 else math.inf
        aic = 2 * x.shape[1] - 2 * llf
        if aic < best_aic:
            best_p, best_aic = p, aic
    return _adf_at_lag(y, best_p)


def _adf_at_lag(y: np.ndarray, p: int):
    x, z = _adf_design(y, p, p + 1)
    beta, ssr, _ = _ols(x, z)
    nobs, k = x.shape
    sigma2 = ssr / (nobs - k)
    cov = sigma2 * np.linalg.pinv(x.T @ x)
    stat = float(beta[1] / math.sqrt(cov[1, 1]))
    return stat, adf_p_value(stat), p, nobs


def _adf_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("month")
    y = pdf["value"].to_numpy(dtype=float)
    stat, pval, lag, nobs = adf_test_values(y)
    crit = {name: b0 + b1 / nobs + b2 / nobs ** 2 + b3 / nobs ** 3
            for name, (b0, b1, b2, b3) in ADF_CRITICAL.items()}
    return pd.DataFrame([{"country": pdf["country"].iloc[0], "adf_stat": stat, "p_value": pval,
                          "used_lag": lag, "n_obs": nobs, **crit}])


def adf(series: DataFrame) -> DataFrame:
    """Augmented Dickey-Fuller test (constant, AIC lag choice) per series."""
    ship_package(series.sparkSession)
    return series.groupBy("country").applyInPandas(_adf_group, ADF_SCHEMA)
