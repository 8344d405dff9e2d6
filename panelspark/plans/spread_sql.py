"""Reference SQL (DuckDB dialect) stating what the spread queries return.

The tables are expected as views under their own names. Used by the tests to
check the Spark plans in ``panelspark.plans.spreads`` and
``panelspark.plans.diagnostics``; not run by the library.
"""

from __future__ import annotations

_PARSE = """CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN
  TRY_CAST(split_part({c}, '/', 3) || '-' || lpad(split_part({c}, '/', 2), 2, '0') || '-'
           || lpad(split_part({c}, '/', 1), 2, '0') AS DATE) END"""

CLEAN_QUOTES_CTES = f"""kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY quote_id
                                 ORDER BY received_at DESC, value DESC NULLS LAST) AS rn
    FROM spread_quotes) WHERE rn = 1),
parsed AS (SELECT *, {_PARSE.format(c='quote_date')} AS pdate FROM kept),
clean AS (
  SELECT quote_id, upper(trim(country)) AS country, instrument, source, pdate AS quote_date,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value, received_at
  FROM parsed WHERE pdate IS NOT NULL)"""

MONTHLY_CTES = CLEAN_QUOTES_CTES + """,
stats AS (
  SELECT country, CAST(date_trunc('month', quote_date) AS DATE) AS month,
         count(*) AS n_quotes, count(value) AS n_values, avg(value) AS mean
  FROM clean GROUP BY ALL),
spans AS (SELECT country, min(month) AS f, max(month) AS l FROM stats GROUP BY country),
grid AS (
  SELECT country, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS month
  FROM spans),
monthly AS (
  SELECT g.country, g.month, s.mean AS mean_value, coalesce(s.n_values, 0) AS n_values
  FROM grid g LEFT JOIN stats s USING (country, month))"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


SPREAD_QUOTE_INGEST_SQL = _with(CLEAN_QUOTES_CTES, "SELECT * FROM clean")

SPREAD_QUOTE_QUARANTINE_SQL = _with(CLEAN_QUOTES_CTES, """
SELECT quote_id, country, instrument, source, quote_date, value, received_at
FROM parsed WHERE pdate IS NULL""")

QUOTE_DATE_PARSE_SQL = f"""
SELECT quote_date, {_PARSE.format(c='quote_date')} AS parsed,
       {_PARSE.format(c='quote_date')} IS NOT NULL AS valid, count(*) AS n_rows
FROM spread_quotes GROUP BY quote_date"""

SPREAD_QUOTE_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM spread_quotes),
g AS (
  SELECT quote_id, count(*) AS n_versions, min(received_at) AS first_received,
         max(received_at) AS last_received
  FROM v GROUP BY quote_id HAVING count(*) >= 2),
picked AS (
  SELECT g.*,
         (SELECT max(value) FROM v WHERE v.quote_id = g.quote_id
            AND v.received_at = g.first_received) AS fv,
         (SELECT max(value) FROM v WHERE v.quote_id = g.quote_id
            AND v.received_at = g.last_received) AS lv,
         (SELECT min(upper(trim(country))) FROM v WHERE v.quote_id = g.quote_id
            AND v.received_at = g.last_received) AS country
  FROM g)
SELECT quote_id, country, n_versions, first_received, last_received,
       CASE WHEN isnan(fv) THEN NULL ELSE fv END AS first_value,
       CASE WHEN isnan(lv) THEN NULL ELSE lv END AS final_value
FROM picked"""

LATE_QUOTE_REPORT_SQL = _with(CLEAN_QUOTES_CTES, """
SELECT country, CAST(date_trunc('month', quote_date) AS DATE) AS month, count(*) AS n_quotes,
       count(*) FILTER (WHERE delay > 7) AS n_late, CAST(max(delay) AS INTEGER) AS max_delay_days,
       max(received_at) AS last_received
FROM (SELECT *, CAST(received_at AS DATE) - quote_date AS delay FROM clean)
GROUP BY ALL""")

MONTHLY_SPREAD_MEANS_SQL = _with(MONTHLY_CTES, "SELECT * FROM monthly")

SPREAD_COUNTRIES_SQL = _with(MONTHLY_CTES, """
SELECT s.country, min(s.month) AS first_month, max(s.month) AS last_month,
       sum(s.n_quotes) AS n_quotes, sum(s.n_values) AS n_values,
       (SELECT count(mean_value) FROM monthly m WHERE m.country = s.country) AS n_months
FROM stats s GROUP BY s.country""")

SPREAD_DIFFERENCES_SQL = _with(MONTHLY_CTES, """
SELECT a.country, a.month, a.mean_value - b.mean_value AS diff_value
FROM monthly a JOIN monthly b
  ON a.country = b.country AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)""")

SPREAD_TAIL_MONTHS_SQL = _with(MONTHLY_CTES, """
SELECT country, month, mean_value, pos FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY month DESC) AS INTEGER) AS pos
  FROM monthly) WHERE pos <= 72""")

MONTHLY_SPREAD_FILLED_SQL = _with(MONTHLY_CTES, """
SELECT country, month, mean_value, filled_value,
       mean_value IS NULL AND filled_value IS NOT NULL AS was_filled
FROM (
  SELECT a.country, a.month, a.mean_value,
         coalesce(a.mean_value,
                  (SELECT b.mean_value FROM monthly b
                   WHERE b.country = a.country AND b.month < a.month
                     AND b.mean_value IS NOT NULL
                   ORDER BY b.month DESC LIMIT 1)) AS filled_value
  FROM monthly a)""")

FORECAST_FUTURE_MONTHS_SQL = _with(MONTHLY_CTES + """,
hist AS (SELECT country, month FROM monthly WHERE mean_value IS NOT NULL)""", """
SELECT country, month, false AS is_future FROM hist
UNION ALL
SELECT country, CAST(l + to_months(CAST(i AS INTEGER)) AS DATE), true
FROM (SELECT country, max(month) AS l FROM hist GROUP BY country), range(1, 37) t(i)""")

SUSPECT_SPREAD_QUOTES_SQL = _with(CLEAN_QUOTES_CTES + """,
valued AS (SELECT quote_id, country, CAST(date_trunc('month', quote_date) AS DATE) AS month, value
           FROM clean WHERE value IS NOT NULL),
middle AS (SELECT country, month, median(value) AS month_median FROM valued GROUP BY ALL
           HAVING count(*) >= 3 AND median(value) > 0)""", """
SELECT quote_id, country, month, value, month_median, value / month_median AS ratio
FROM valued JOIN middle USING (country, month)
WHERE value / month_median >= 5 OR value / month_median <= 1 / 5""")
