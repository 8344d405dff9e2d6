"""Latest values and 0-100 scaling on a long panel.

A country's latest year is the greatest year with a value, so years differ between
countries and can be decades apart. Every row at that year is kept, including a
null row or a repeated key with another value: nothing is silently picked.
Scaling bounds are taken over the latest rows only, per indicator.

Both steps aggregate first and join the small result back (latest year per
(indicator, country); bounds per indicator), rather than windowing over the
rows: aggregation combines map-side, so a key holding a large share of the rows
does not land whole in one task, and the join back is a broadcast or an adaptive
skew-split join. Join keys compare null-safely, so a NULL key is one group as it
would be in a grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_back(rows: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    renamed = small.select(*[F.col(k).alias(f"_{k}") for k in keys],
                           *[c for c in small.columns if c not in keys])
    cond = [rows[k].eqNullSafe(renamed[f"_{k}"]) for k in keys]
    return rows.join(renamed, cond).drop(*[f"_{k}" for k in keys])


def latest_rows(panel: DataFrame, key: str = "indicator_id", entity: str = "country",
                time: str = "year", value: str = "value") -> DataFrame:
    """All rows at each (key, entity)'s last time with a non-null value."""
    last = (panel.where(F.col(value).isNotNull()).groupBy(key, entity)
            .agg(F.max(time).alias("_latest")))
    return (_join_back(panel, last, [key, entity])
            .where(F.col(time) == F.col("_latest")).drop("_latest"))


def latest_year(panel: DataFrame, key: str = "indicator_id", entity: str = "country",
                time: str = "year", value: str = "value") -> DataFrame:
    """Last time with a value per (key, entity) and how many valued rows it has."""
    per_time = (panel.where(F.col(value).isNotNull())
                .groupBy(key, entity, time).agg(F.count(F.lit(1)).alias("_n")))
    return per_time.groupBy(key, entity).agg(
        F.max(time).alias("latest_year"), F.max_by("_n", time).alias("n_values"))


def value_bounds(latest: DataFrame, key: str = "indicator_id", entity: str = "country",
                 value: str = "value") -> DataFrame:
    """Minimum, maximum and distinct entity count per key."""
    return latest.groupBy(key).agg(F.min(value).alias("min_value"),
                                   F.max(value).alias("max_value"),
                                   F.count_distinct(entity).alias("n_countries"))


def minmax_scale(latest: DataFrame, key: str = "indicator_id", value: str = "value",
                 out: str = "normalized_value") -> DataFrame:
    """100 * (value - min) / (max - min) within each key; NULL for a constant key.

    ``try_divide`` turns the zero range of a constant indicator into NULL instead
    of failing under ANSI mode.
    """
    bounds = latest.groupBy(key).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    scaled = F.try_divide((F.col(value) - lo) * F.lit(100.0), F.when(hi != lo, hi - lo))
    return _join_back(latest, bounds, [key]).withColumn(out, scaled).drop("_lo", "_hi")


def latest_rows_as_of_years(panel: DataFrame) -> DataFrame:
    """``latest_rows`` as each year with any value would have shown them, with that year as ``as_of``.

    A row stays a country's latest from its own year to the one before the next with a value, so
    the panel is swept once and not once a year.
    """
    valued = panel.where(F.col("value").isNotNull())
    years = valued.agg(F.array_sort(F.collect_set("year"))).scalar()
    turns = Window.partitionBy("indicator_id", "country").orderBy("year")
    spans = (valued.select("indicator_id", "country", "year").distinct()
             .withColumn("_until", F.coalesce(F.lead("year").over(turns), F.lit(2**31 - 1))))
    rows = _join_back(panel, spans, ["indicator_id", "country", "year"]).withColumn("_years", years)
    shown = F.filter("_years", lambda y: (y >= F.col("year")) & (y < F.col("_until")))
    return rows.select(*panel.columns, F.explode(shown).alias("as_of"))
