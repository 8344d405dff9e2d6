"""Reference SQL (DuckDB dialect) stating what the series diagnostics and the
straight-line backtest return. Used by the tests to check
``panelspark.plans.diagnostics``; not run by the library."""

from __future__ import annotations

from panelspark.plans.spread_sql import MONTHLY_CTES


def _with(ctes: str, body: str) -> str:
    return f"WITH RECURSIVE {ctes}\n{body}"


def _eligible(min_months: int) -> str:
    return f"""elig AS (
  SELECT country FROM monthly GROUP BY country
  HAVING count(*) FILTER (WHERE mean_value IS NULL) = 0 AND count(*) >= {min_months}
     AND min(mean_value) <> max(mean_value)),
s AS (
  SELECT country, month, mean_value AS value,
         row_number() OVER (PARTITION BY country ORDER BY month) AS t,
         count(*) OVER (PARTITION BY country) AS n
  FROM monthly WHERE country IN (SELECT country FROM elig))"""


SEASONAL_DECOMPOSITION_SQL = _with(MONTHLY_CTES + ",\n" + _eligible(24) + """,
tr AS (
  SELECT a.*,
         CASE WHEN a.t > 6 AND a.t <= a.n - 6 THEN
           (SELECT sum(CASE WHEN abs(b.t - a.t) = 6 THEN 0.5 ELSE 1.0 END * b.value)
            FROM s b WHERE b.country = a.country AND abs(b.t - a.t) <= 6) / 12 END AS trend
  FROM s a),
ph AS (
  SELECT country, month(month) AS p, avg(value - trend) AS raw FROM tr
  WHERE trend IS NOT NULL GROUP BY ALL),
ctr AS (SELECT country, avg(raw) AS c FROM ph GROUP BY country)""", """
SELECT tr.country, tr.month, tr.value, tr.trend, ph.raw - ctr.c AS seasonal,
       tr.value - tr.trend - (ph.raw - ctr.c) AS residual
FROM tr JOIN ph ON ph.country = tr.country AND ph.p = month(tr.month)
JOIN ctr ON ctr.country = tr.country""")


def _acf_ctes(min_months: int) -> str:
    return MONTHLY_CTES + ",\n" + _eligible(min_months) + """,
d AS (SELECT country, t, n, value - avg(value) OVER (PARTITION BY country) AS d FROM s),
ss AS (SELECT country, sum(d * d) AS ss FROM d GROUP BY country),
r AS (
  SELECT a.country, l.lag, sum(a.d * b.d) / any_value(ss.ss) AS acf, any_value(a.n) AS n
  FROM d a CROSS JOIN (SELECT unnest(range(0, 11)) AS lag) l
  JOIN d b ON b.country = a.country AND b.t = a.t - l.lag
  JOIN ss ON ss.country = a.country
  GROUP BY a.country, l.lag)"""


SPREAD_ACF_SQL = _with(_acf_ctes(12), """
SELECT country, CAST(lag AS INTEGER) AS lag, acf,
       CASE WHEN lag = 0 THEN 0.0 ELSE 1.96 * sqrt((1 + 2 * coalesce(
         (SELECT sum(r2.acf * r2.acf) FROM r r2
          WHERE r2.country = r.country AND r2.lag > 0 AND r2.lag < r.lag), 0)) / n) END AS band
FROM r""")

# Durbin-Levinson as a recursive CTE: the state row holds the order-k coefficients.
SPREAD_PACF_SQL = _with(_acf_ctes(24) + """,
rl AS (SELECT country, any_value(n) AS n, list(acf ORDER BY lag) AS rl FROM r GROUP BY country),
dl(country, n, rl, k, phi, pacf) AS (
  SELECT country, n, rl, 0, CAST([] AS DOUBLE[]), [1.0::DOUBLE] FROM rl
  UNION ALL
  SELECT country, n, rl, k + 1,
         list_append(list_transform(phi, lambda x, i: x - kk * phi[k + 1 - i]), kk),
         list_append(pacf, kk)
  FROM (
    SELECT *, (rl[k + 2] - coalesce(list_sum(list_transform(phi, lambda x, i: x * rl[k + 2 - i])), 0))
              / (1 - coalesce(list_sum(list_transform(phi, lambda x, i: x * rl[i + 1])), 0)) AS kk
    FROM dl WHERE k < 10))""", """
SELECT country, CAST(g.i - 1 AS INTEGER) AS lag, pacf[g.i] AS pacf,
       CASE WHEN g.i = 1 THEN 0.0 ELSE 1.96 / sqrt(n) END AS band
FROM dl, (SELECT unnest(range(1, 12)) AS i) g WHERE k = 10""")

_VALUED = MONTHLY_CTES + """,
v AS (SELECT country, month, mean_value AS value FROM monthly WHERE mean_value IS NOT NULL),
sp AS (SELECT country, min(month) AS f, max(month) AS l, count(*) AS n FROM v GROUP BY country),
cand AS (
  SELECT country, l - CAST(365 + 31 * i AS INTEGER) AS cutoff
  FROM sp, range(0, 2000) t(i)
  WHERE l - CAST(365 + 31 * i AS INTEGER) >= f + CAST(floor(n * 31 * 6 / 10) AS INTEGER)),
cuts AS (
  SELECT * FROM (
    SELECT c.country, c.cutoff,
           (SELECT count(*) FROM v WHERE v.country = c.country AND v.month <= c.cutoff) AS n_train,
           (SELECT count(*) FROM v WHERE v.country = c.country AND v.month > c.cutoff
              AND v.month <= c.cutoff + 365) AS n_test
    FROM cand c) WHERE n_test > 0)"""

_PREDICTIONS = _VALUED + """,
fit AS (
  SELECT c.country, c.cutoff, regr_slope(v.value, v.month - DATE '1970-01-01') AS b,
         regr_intercept(v.value, v.month - DATE '1970-01-01') AS a,
         avg(v.value) AS m, count(*) AS k
  FROM cuts c JOIN v ON v.country = c.country AND v.month <= c.cutoff GROUP BY ALL),
preds AS (
  SELECT c.country, c.cutoff, v.month, CAST(v.month - c.cutoff AS INTEGER) AS horizon_days,
         v.value AS y,
         CASE WHEN f.k >= 2 THEN f.a + f.b * (v.month - DATE '1970-01-01') ELSE f.m END AS yhat
  FROM cuts c JOIN v ON v.country = c.country AND v.month > c.cutoff
                    AND v.month <= c.cutoff + 365
  JOIN fit f ON f.country = c.country AND f.cutoff = c.cutoff)"""

_METRICS = _PREDICTIONS + """,
p AS (
  SELECT *, y - yhat AS e,
         greatest(1, CAST(floor(count(*) OVER (PARTITION BY country) / 10) AS INTEGER)) AS w,
         max(CASE WHEN abs(y) < 1e-8 THEN 1 ELSE 0 END) OVER (PARTITION BY country) AS nz
  FROM preds),
g AS (
  SELECT country, horizon_days AS h, count(*) AS c, any_value(w) AS w, any_value(nz) AS nz,
         sum(e * e) AS s_mse, sum(abs(e)) AS s_mae, sum(abs(e / y)) AS s_mape,
         sum(2 * abs(e) / (abs(y) + abs(yhat))) AS s_smape
  FROM p GROUP BY ALL),
gc AS (SELECT *, sum(c) OVER (PARTITION BY country ORDER BY h) AS cc FROM g),
win AS (
  SELECT j.country, j.h, j.w, j.nz,
         (coalesce((SELECT sum(k.s_mse) FROM gc k WHERE k.country = j.country
                     AND k.h > i.h AND k.h <= j.h), 0)
          + (j.w - (j.cc - i.cc)) * i.s_mse / i.c) / j.w AS mse,
         (coalesce((SELECT sum(k.s_mae) FROM gc k WHERE k.country = j.country
                     AND k.h > i.h AND k.h <= j.h), 0)
          + (j.w - (j.cc - i.cc)) * i.s_mae / i.c) / j.w AS mae,
         (coalesce((SELECT sum(k.s_mape) FROM gc k WHERE k.country = j.country
                     AND k.h > i.h AND k.h <= j.h), 0)
          + (j.w - (j.cc - i.cc)) * i.s_mape / i.c) / j.w AS mape,
         (coalesce((SELECT sum(k.s_smape) FROM gc k WHERE k.country = j.country
                     AND k.h > i.h AND k.h <= j.h), 0)
          + (j.w - (j.cc - i.cc)) * i.s_smape / i.c) / j.w AS smape
  FROM gc j JOIN gc i ON i.country = j.country AND i.h <= j.h
   AND i.cc > j.cc - j.w AND i.cc - i.c <= j.cc - j.w
  WHERE j.cc >= j.w),
metrics AS (
  SELECT country, h AS horizon_days, mse, sqrt(mse) AS rmse, mae,
         CASE WHEN nz = 0 THEN mape END AS mape, smape FROM win)"""

BACKTEST_CUTOFFS_SQL = _with(_VALUED, "SELECT * FROM cuts")

BACKTEST_FOLDS_SQL = _with(_VALUED, """
SELECT c.country, c.cutoff, v.month,
       CASE WHEN v.month <= c.cutoff THEN 'train' ELSE 'test' END AS role, v.value
FROM cuts c JOIN v ON v.country = c.country AND v.month <= c.cutoff + 365""")

LINEAR_BACKTEST_PREDICTIONS_SQL = _with(_PREDICTIONS, "SELECT * FROM preds")

LINEAR_HORIZON_METRICS_SQL = _with(_METRICS, "SELECT * FROM metrics")

LINEAR_HORIZON_MDAPE_SQL = _with(_PREDICTIONS + """,
p AS (
  SELECT *, abs((y - yhat) / y) AS ape,
         row_number() OVER (PARTITION BY country ORDER BY horizon_days, cutoff) AS pos,
         greatest(1, CAST(floor(count(*) OVER (PARTITION BY country) / 10) AS INTEGER)) AS w
  FROM preds),
hspans AS (
  SELECT country, horizon_days, max(pos) AS e, count(*) AS c, any_value(w) AS w
  FROM p GROUP BY ALL)""", """
SELECT s.country, s.horizon_days, median(p.ape) AS mdape
FROM hspans s JOIN p ON p.country = s.country
 AND p.pos BETWEEN s.e - greatest(s.w, s.c) + 1 AND s.e
WHERE s.e >= s.w GROUP BY ALL""")

LINEAR_BACKTEST_SUMMARY_SQL = _with(_METRICS, """
SELECT country, avg(rmse) AS rmse_avg, stddev_samp(rmse) AS rmse_std,
       avg(mae) AS mae_avg, stddev_samp(mae) AS mae_std,
       avg(mape) AS mape_avg, stddev_samp(mape) AS mape_std
FROM metrics GROUP BY country""")

SERIES_RUN_REPORT_SQL = _with(_VALUED, """
SELECT country, count(mean_value) AS n_months,
       count(*) FILTER (WHERE mean_value IS NULL) AS n_missing,
       CASE WHEN count(mean_value) = 0 THEN 'no_values'
            WHEN min(mean_value) = max(mean_value) THEN 'constant'
            WHEN count(mean_value) < 24 THEN 'short'
            WHEN count(*) FILTER (WHERE mean_value IS NULL) > 0 THEN 'gaps'
            ELSE 'ok' END AS status,
       (SELECT count(*) FROM cuts c WHERE c.country = m.country) AS n_cutoffs
FROM monthly m GROUP BY country""")

LINEAR_TREND_INSAMPLE_RMSE_SQL = _with(MONTHLY_CTES + """,
v AS (SELECT country, month - DATE '1970-01-01' AS t, mean_value AS y FROM monthly
      WHERE mean_value IS NOT NULL),
f AS (SELECT country, count(*) AS n, regr_slope(y, t) AS b, regr_intercept(y, t) AS a
      FROM v GROUP BY country)""", """
SELECT f.country, f.n AS n_months, f.b AS slope_per_day,
       sqrt(avg((v.y - (f.a + f.b * v.t)) ^ 2)) AS rmse
FROM f JOIN v USING (country) WHERE f.n >= 2 GROUP BY f.country, f.n, f.b""")

_NAIVE = MONTHLY_CTES + """,
tail AS (
  SELECT country, month FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY month DESC) AS pos
    FROM monthly) WHERE pos <= 72),
rw AS (
  SELECT a.country, a.mean_value AS y,
         (SELECT b.mean_value FROM monthly b WHERE b.country = a.country AND b.month < a.month
            AND b.mean_value IS NOT NULL ORDER BY b.month DESC LIMIT 1) AS pred
  FROM monthly a JOIN tail USING (country, month)),
sn AS (
  SELECT a.country, a.mean_value AS y,
         (SELECT b.mean_value FROM monthly b WHERE b.country = a.country AND b.month < a.month
            AND month(b.month) = month(a.month) AND b.mean_value IS NOT NULL
          ORDER BY b.month DESC LIMIT 1) AS pred
  FROM monthly a JOIN tail USING (country, month)),
rw_err AS (
  SELECT country, count(*) AS n_pairs, avg((y - pred) ^ 2) AS m FROM rw
  WHERE y IS NOT NULL AND pred IS NOT NULL GROUP BY country),
sn_err AS (
  SELECT country, count(*) AS n_pairs, avg((y - pred) ^ 2) AS m FROM sn
  WHERE y IS NOT NULL AND pred IS NOT NULL GROUP BY country)"""

RANDOM_WALK_ONE_STEP_ERROR_SQL = _with(_NAIVE, """
SELECT country, n_pairs, round_even(m, 2) AS mse, round_even(sqrt(m), 2) AS rmse FROM rw_err""")

SEASONAL_NAIVE_ONE_STEP_ERROR_SQL = _with(_NAIVE, """
SELECT country, n_pairs, round_even(m, 2) AS mse, round_even(sqrt(m), 2) AS rmse FROM sn_err""")

NAIVE_MODEL_COMPARISON_SQL = _with(_NAIVE, """
SELECT country, a AS rw_rmse, b AS seasonal_rmse,
       CASE WHEN b IS NULL OR a < b THEN 'random_walk'
            WHEN a IS NULL OR b < a THEN 'seasonal' ELSE 'tie' END AS better
FROM (SELECT country, round_even(sqrt(r.m), 2) AS a, round_even(sqrt(s.m), 2) AS b
      FROM rw_err r FULL OUTER JOIN sn_err s USING (country))""")
