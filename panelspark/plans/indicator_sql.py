"""Reference SQL (DuckDB dialect) stating what the indicator queries return.

The tables are expected as views under their own names. These statements are
plain, unoptimized definitions used by the tests to check the Spark plans in
``panelspark.plans.indicators``; they are not run by the library.
"""

from __future__ import annotations

from panelspark.plans.spread_sql import MONTHLY_CTES


def _pull_ctes(which: str) -> str:
    if which == "latest":
        chosen = """chosen AS (
  SELECT indicator_id, max(fetched_at) AS fetched_at FROM cat_obs GROUP BY indicator_id)"""
    else:
        chosen = """times AS (SELECT DISTINCT indicator_id, fetched_at FROM cat_obs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY indicator_id ORDER BY fetched_at DESC) AS r,
         count(*) OVER (PARTITION BY indicator_id) AS n
  FROM times),
chosen AS (SELECT indicator_id, fetched_at FROM ranked WHERE r = least(2, n))"""
    return f"""cat_obs AS (
  SELECT * FROM indicator_obs
  WHERE indicator_id IN (SELECT indicator_id FROM indicator_catalog)),
{chosen},
pull AS (SELECT DISTINCT o.* FROM cat_obs o JOIN chosen USING (indicator_id, fetched_at)),
lookup AS (
  SELECT country_name, min(country_code) AS country_code FROM country_alias
  GROUP BY country_name HAVING count(DISTINCT country_code) = 1),
annotated AS (
  SELECT p.*, coalesce(l.country_code, p.country_name) AS country,
         length(coalesce(l.country_code, p.country_name)) <= 3
           AND NOT regexp_matches(coalesce(l.country_code, p.country_name), '[a-z]') AS is_iso,
         CASE WHEN regexp_full_match(p.date, '[+-]?[0-9]+')
              THEN TRY_CAST(p.date AS INTEGER) END AS year
  FROM pull p LEFT JOIN lookup l ON p.country_name = l.country_name),
clean_panel AS (
  SELECT indicator_id, country, year,
         CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM annotated WHERE is_iso AND year IS NOT NULL)"""


_SCORING_CTES = """latest AS (
  SELECT indicator_id, country, year, value FROM (
    SELECT *, max(CASE WHEN value IS NOT NULL THEN year END)
                OVER (PARTITION BY indicator_id, country) AS ly
    FROM clean_panel) WHERE year = ly),
scaled AS (
  SELECT indicator_id, country, year,
         CASE WHEN mx <> mn THEN 100.0 * (value - mn) / (mx - mn) END AS normalized_value
  FROM (SELECT *, min(value) OVER (PARTITION BY indicator_id) AS mn,
                  max(value) OVER (PARTITION BY indicator_id) AS mx FROM latest)),
scores AS (
  SELECT s.indicator_id, s.country, s.year,
         CASE WHEN c.higher_is_better THEN s.normalized_value
              ELSE 100 - s.normalized_value END AS score
  FROM scaled s JOIN (SELECT DISTINCT indicator_id, higher_is_better FROM indicator_catalog) c
  USING (indicator_id)),
per_indicator AS (
  SELECT indicator_id, country, avg(score) AS a FROM scores
  WHERE score IS NOT NULL GROUP BY indicator_id, country),
weights AS (
  SELECT DISTINCT indicator_id, category AS pillar, weight FROM indicator_catalog
  WHERE category IN ('E', 'S', 'G')),
pillars AS (
  SELECT country, pillar, sum(weight * a) / sum(weight) AS pillar_score,
         count(*) AS n_indicators
  FROM per_indicator JOIN weights USING (indicator_id) GROUP BY country, pillar),
overall AS (
  SELECT country, avg(pillar_score) AS overall_score, CAST(count(*) AS INTEGER) AS n_pillars
  FROM pillars GROUP BY country),
gdp AS (
  SELECT country, avg(value) AS gdp FROM latest
  WHERE indicator_id IN (SELECT indicator_id FROM indicator_catalog WHERE category = 'X')
  GROUP BY country),
with_gdp AS (
  SELECT o.country, o.overall_score, g.gdp FROM overall o LEFT JOIN gdp g USING (country)),
coef AS (
  SELECT regr_slope(overall_score, ln(gdp)) AS b, regr_intercept(overall_score, ln(gdp)) AS a,
         count(DISTINCT ln(gdp)) AS k
  FROM with_gdp WHERE gdp > 0),
adjusted AS (
  SELECT country, overall_score, gdp,
         CASE WHEN gdp > 0 AND k >= 2 THEN overall_score - (a + b * ln(gdp)) END
           AS adjusted_score
  FROM with_gdp, coef),
members AS (
  SELECT DISTINCT indicator_id, category AS pillar FROM indicator_catalog
  WHERE category IN ('E', 'S', 'G')),
cov_countries AS (
  SELECT DISTINCT country FROM latest
  WHERE indicator_id IN (SELECT indicator_id FROM members)),
scored AS (
  SELECT DISTINCT s.indicator_id, s.country, m.pillar
  FROM scores s JOIN members m USING (indicator_id) WHERE s.score IS NOT NULL),
numer AS (
  SELECT country, pillar, count(DISTINCT indicator_id) AS n FROM scored GROUP BY country, pillar
  UNION ALL
  SELECT country, 'ALL', count(DISTINCT indicator_id) FROM scored GROUP BY country),
denom AS (
  SELECT pillar, count(DISTINCT indicator_id) AS d FROM members GROUP BY pillar
  UNION ALL SELECT 'ALL', count(DISTINCT indicator_id) FROM members),
coverage AS (
  SELECT c.country, p.pillar,
         CASE WHEN coalesce(d.d, 0) > 0 THEN CAST(coalesce(n.n, 0) AS DOUBLE) / d.d
              ELSE 0.0 END AS coverage
  FROM cov_countries c
  CROSS JOIN (SELECT unnest(['E', 'S', 'G', 'ALL']) AS pillar) p
  LEFT JOIN numer n ON n.country = c.country AND n.pillar = p.pillar
  LEFT JOIN denom d ON d.pillar = p.pillar)"""

CLEAN_PANEL_CTES = _pull_ctes("latest")
PREVIOUS_CLEAN_PANEL_CTES = _pull_ctes("previous")
SCORING_CTES = CLEAN_PANEL_CTES + ",\n" + _SCORING_CTES


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


CATALOG_TABLE_NAMES_SQL = """
SELECT DISTINCT indicator_id, replace(indicator_id, '.', '_') AS table_name, category, weight,
       higher_is_better
FROM indicator_catalog"""

ALIAS_LOOKUP_SQL = """
SELECT country_name, min(country_code) AS country_code FROM country_alias
GROUP BY country_name HAVING count(DISTINCT country_code) = 1"""

ALIAS_CONFLICTS_SQL = """
SELECT country_name, list_sort(list(DISTINCT country_code)) AS codes, count(*) AS n_rows
FROM country_alias GROUP BY country_name HAVING count(DISTINCT country_code) >= 2"""

LABEL_RESOLUTION_SQL = """
WITH lookup AS (
  SELECT country_name, min(country_code) AS country_code FROM country_alias
  GROUP BY country_name HAVING count(DISTINCT country_code) = 1),
labels AS (SELECT DISTINCT country_name FROM indicator_obs)
SELECT b.country_name AS label, coalesce(l.country_code, b.country_name) AS resolved,
       l.country_code IS NOT NULL AS mapped,
       length(coalesce(l.country_code, b.country_name)) <= 3
         AND NOT regexp_matches(coalesce(l.country_code, b.country_name), '[a-z]') AS is_iso
FROM labels b LEFT JOIN lookup l ON b.country_name = l.country_name"""

INDICATOR_PULL_INGEST_SQL = _with(CLEAN_PANEL_CTES, "SELECT * FROM clean_panel")

UNMAPPED_LABELS_SQL = _with(CLEAN_PANEL_CTES, """
SELECT DISTINCT indicator_id, country AS label FROM annotated
WHERE NOT is_iso AND country NOT IN (SELECT name FROM ignore_names)""")

INDICATOR_LOAD_REPORT_SQL = _with(CLEAN_PANEL_CTES + """,
unmapped AS (
  SELECT DISTINCT indicator_id, country AS label FROM annotated
  WHERE NOT is_iso AND country NOT IN (SELECT name FROM ignore_names)),
counts AS (
  SELECT indicator_id, count(*) AS rows_in,
         count(*) FILTER (WHERE is_iso AND year IS NOT NULL) AS rows_kept,
         count(*) FILTER (WHERE is_iso AND year IS NOT NULL AND value IS NOT NULL
                          AND NOT isnan(value)) AS rows_with_value,
         max(fetched_at) AS fetched_at
  FROM annotated GROUP BY indicator_id),
n_unmapped AS (SELECT indicator_id, count(*) AS n FROM unmapped GROUP BY indicator_id)""", """
SELECT c.indicator_id,
       CASE WHEN k.rows_in IS NOT NULL THEN 'loaded' ELSE 'no_data' END AS status,
       coalesce(k.rows_in, 0) AS rows_in, coalesce(k.rows_kept, 0) AS rows_kept,
       coalesce(k.rows_with_value, 0) AS rows_with_value, coalesce(u.n, 0) AS n_unmapped,
       k.fetched_at
FROM (SELECT DISTINCT indicator_id FROM indicator_catalog) c
LEFT JOIN counts k USING (indicator_id) LEFT JOIN n_unmapped u USING (indicator_id)""")

_FILE_PANEL_CTES = """file_panel AS (
  SELECT regexp_replace(string_split(file_name, '/')[-1], '\\.csv$', '') AS indicator,
         country, date AS year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM indicator_file_rows
  WHERE country IN (SELECT country_code FROM country_alias))"""

INDICATOR_FILE_INGEST_SQL = _with(_FILE_PANEL_CTES, "SELECT * FROM file_panel")

INDICATOR_FILE_KEY_CONFLICTS_SQL = _with(_FILE_PANEL_CTES, """
SELECT indicator, country, year, count(*) AS n_rows,
       count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS n_distinct,
       min(value) AS min_value, max(value) AS max_value
FROM file_panel GROUP BY indicator, country, year
HAVING count(*) >= 2
   AND count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) >= 2""")

INDICATOR_FILE_SHARED_LINES_SQL = """
WITH contents AS (
  SELECT DISTINCT file_name, country, date, value FROM indicator_file_rows
  WHERE value IS NOT NULL),
lines AS (SELECT file_name, count(*) AS n FROM indicator_file_rows GROUP BY file_name)
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS n_shared,
       la.n AS lines_a, lb.n AS lines_b
FROM contents a JOIN contents b
  ON a.country = b.country AND a.date = b.date AND a.value = b.value
 AND a.file_name < b.file_name
JOIN lines la ON la.file_name = a.file_name JOIN lines lb ON lb.file_name = b.file_name
GROUP BY a.file_name, b.file_name, la.n, lb.n"""

_STAGED_CTES = CLEAN_PANEL_CTES + ",\n" + _FILE_PANEL_CTES + """,
staged AS (
  SELECT indicator_id AS indicator, country, year, value FROM clean_panel
  UNION ALL SELECT * FROM file_panel),
audit AS (
  SELECT indicator, count(*) AS n_rows,
         (SELECT count(*) FROM (SELECT country, year FROM staged s2
           WHERE s2.indicator = s.indicator GROUP BY country, year HAVING count(*) > 1))
           AS dup_keys,
         count(*) FILTER (WHERE country NOT IN (SELECT country_code FROM country_alias))
           AS bad_codes,
         count(value) AS with_value
  FROM staged s GROUP BY indicator)"""

INDICATOR_PROMOTION_SQL = _with(_STAGED_CTES, """
SELECT *, dup_keys = 0 AND bad_codes = 0 AND with_value > 0 AS passed FROM audit""")

PRODUCTION_SCORES_SQL = _with(_STAGED_CTES + """,
promoted AS (
  SELECT * FROM staged WHERE indicator IN (
    SELECT indicator FROM audit WHERE dup_keys = 0 AND bad_codes = 0 AND with_value > 0)),
latest AS (
  SELECT * FROM (
    SELECT *, max(CASE WHEN value IS NOT NULL THEN year END)
                OVER (PARTITION BY indicator, country) AS ly FROM promoted) WHERE year = ly)""", """
SELECT indicator, country, year,
       CASE WHEN mx <> mn THEN 100.0 * (value - mn) / (mx - mn) END AS normalized_value
FROM (SELECT *, min(value) OVER (PARTITION BY indicator) AS mn,
                max(value) OVER (PARTITION BY indicator) AS mx FROM latest)""")

INDICATOR_REVISION_CHANGES_SQL = """
WITH cat_obs AS (
  SELECT * FROM indicator_obs
  WHERE indicator_id IN (SELECT indicator_id FROM indicator_catalog)),
times AS (SELECT DISTINCT indicator_id, fetched_at FROM cat_obs),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY indicator_id ORDER BY fetched_at DESC) AS r,
         count(*) OVER (PARTITION BY indicator_id) AS n FROM times),
two AS (SELECT * FROM ranked WHERE n >= 2 AND r <= 2),
per_key AS (
  SELECT o.indicator_id, o.country_name, o.date,
         avg(CASE WHEN t.r = 1 AND NOT isnan(o.value) THEN o.value END) AS v_new,
         avg(CASE WHEN t.r = 2 AND NOT isnan(o.value) THEN o.value END) AS v_old
  FROM cat_obs o JOIN two t USING (indicator_id, fetched_at)
  GROUP BY o.indicator_id, o.country_name, o.date)
SELECT t.indicator_id, t.latest_fetch, t.previous_fetch,
       coalesce(c.n_changed, 0) AS n_changed, coalesce(c.n_added, 0) AS n_added,
       coalesce(c.n_removed, 0) AS n_removed
FROM (SELECT indicator_id, max(fetched_at) AS latest_fetch, min(fetched_at) AS previous_fetch
      FROM two GROUP BY indicator_id) t
LEFT JOIN (
  SELECT indicator_id,
         count(*) FILTER (WHERE v_new IS NOT NULL AND v_old IS NOT NULL AND v_new <> v_old)
           AS n_changed,
         count(*) FILTER (WHERE v_new IS NOT NULL AND v_old IS NULL) AS n_added,
         count(*) FILTER (WHERE v_new IS NULL AND v_old IS NOT NULL) AS n_removed
  FROM per_key GROUP BY indicator_id) c USING (indicator_id)"""

INDICATOR_YEAR_COVERAGE_SQL = _with(CLEAN_PANEL_CTES, """
SELECT indicator_id, year, count(*) AS n_rows,
       count(DISTINCT CASE WHEN value IS NOT NULL THEN country END) AS n_countries
FROM clean_panel GROUP BY indicator_id, year""")

LATEST_INDICATOR_VALUES_SQL = _with(SCORING_CTES, "SELECT * FROM latest")

LATEST_YEAR_BY_COUNTRY_SQL = _with(CLEAN_PANEL_CTES, """
SELECT indicator_id, country, max(year) AS latest_year,
       count(*) FILTER (WHERE year = ly) AS n_values
FROM (SELECT *, max(year) OVER (PARTITION BY indicator_id, country) AS ly
      FROM clean_panel WHERE value IS NOT NULL)
GROUP BY indicator_id, country""")

LATEST_VALUE_BOUNDS_SQL = _with(SCORING_CTES, """
SELECT indicator_id, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT country) AS n_countries
FROM latest GROUP BY indicator_id""")

MINMAX_SCORES_SQL = _with(SCORING_CTES, "SELECT * FROM scaled")
INDICATOR_SCORES_SQL = _with(SCORING_CTES, "SELECT * FROM scores")
PILLAR_SCORES_SQL = _with(SCORING_CTES, "SELECT * FROM pillars")
OVERALL_SCORES_SQL = _with(SCORING_CTES, "SELECT * FROM overall")
GDP_ADJUSTED_SCORES_SQL = _with(SCORING_CTES, "SELECT * FROM adjusted")
SCORE_COVERAGE_SQL = _with(SCORING_CTES, "SELECT * FROM coverage")

COUNTRY_SCORECARD_SQL = _with(SCORING_CTES, """
SELECT c.country,
       (SELECT pillar_score FROM pillars p WHERE p.country = c.country AND pillar = 'E')
         AS score_e,
       (SELECT pillar_score FROM pillars p WHERE p.country = c.country AND pillar = 'S')
         AS score_s,
       (SELECT pillar_score FROM pillars p WHERE p.country = c.country AND pillar = 'G')
         AS score_g,
       o.overall_score, a.adjusted_score, c.coverage
FROM coverage c LEFT JOIN overall o USING (country) LEFT JOIN adjusted a USING (country)
WHERE c.pillar = 'ALL'""")

PILLAR_RANKINGS_SQL = _with(SCORING_CTES + """,
ranked AS (
  SELECT ranking, country, score,
         CAST(rank() OVER (PARTITION BY ranking ORDER BY score DESC) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY ranking) AS n_ranked
  FROM (SELECT pillar AS ranking, country, pillar_score AS score FROM pillars
        UNION ALL SELECT 'overall', country, overall_score FROM overall))""", """
SELECT * FROM ranked WHERE rank <= 10""")

OVERALL_SCORE_CHANGES_SQL = f"""
WITH latest_run AS (
  WITH {SCORING_CTES} SELECT country, overall_score FROM overall),
previous_run AS (
  WITH {PREVIOUS_CLEAN_PANEL_CTES},
  {_SCORING_CTES} SELECT country, overall_score FROM overall)
SELECT country, p.overall_score AS previous_score, l.overall_score AS latest_score,
       l.overall_score - p.overall_score AS change
FROM previous_run p FULL OUTER JOIN latest_run l USING (country)"""

INDICATOR_VIEWS_SQL = _with(CLEAN_PANEL_CTES, """
SELECT DISTINCT indicator_id, replace(indicator_id, '.', '_') || '_LATEST' AS latest_view,
       replace(indicator_id, '.', '_') || '_RENORMALIZED' AS score_view
FROM clean_panel""")

SCORE_SPREAD_SNAPSHOT_SQL = "WITH " + SCORING_CTES + ",\n" + MONTHLY_CTES + """,
card AS (
  SELECT c.country, o.overall_score, a.adjusted_score
  FROM coverage c LEFT JOIN overall o USING (country) LEFT JOIN adjusted a USING (country)
  WHERE c.pillar = 'ALL'),
tail AS (
  SELECT country, month, mean_value FROM (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY month DESC) AS pos
    FROM monthly) WHERE pos <= 12)
SELECT card.country, card.overall_score, card.adjusted_score, max(tail.month) AS last_month,
       avg(tail.mean_value) AS spread_12m
FROM card JOIN tail ON tail.country = card.country
GROUP BY card.country, card.overall_score, card.adjusted_score"""

SCORE_HISTORY_SQL = _with(CLEAN_PANEL_CTES + """,
years AS (SELECT DISTINCT year AS as_of FROM clean_panel WHERE value IS NOT NULL),
latest AS (
  SELECT * FROM (
    SELECT *, max(CASE WHEN value IS NOT NULL THEN year END) OVER (PARTITION BY as_of, indicator_id, country) AS ly
    FROM clean_panel JOIN years ON year <= as_of) WHERE year = ly),
bounds AS (SELECT as_of, indicator_id, min(value) AS mn, max(value) AS mx FROM latest GROUP BY ALL),
scores AS (
  SELECT as_of, indicator_id, country, avg(CASE WHEN higher_is_better THEN 100.0 * (value - mn) / (mx - mn)
                                                ELSE 100.0 - 100.0 * (value - mn) / (mx - mn) END) AS score
  FROM latest JOIN bounds USING (as_of, indicator_id)
  JOIN (SELECT DISTINCT indicator_id, higher_is_better FROM indicator_catalog) USING (indicator_id)
  WHERE mx <> mn AND value IS NOT NULL GROUP BY ALL),
pillars AS (
  SELECT as_of, country, category, sum(weight * score) / sum(weight) AS s
  FROM scores JOIN (SELECT DISTINCT indicator_id, category, weight FROM indicator_catalog WHERE category IN ('E', 'S', 'G'))
  USING (indicator_id) GROUP BY ALL)""", """
SELECT as_of AS year, country, max(s) FILTER (category = 'E') AS score_e, max(s) FILTER (category = 'S') AS score_s,
       max(s) FILTER (category = 'G') AS score_g, avg(s) AS overall_score
FROM pillars GROUP BY as_of, country""")
