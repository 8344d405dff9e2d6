"""Loading indicator pulls and extra indicator files into the long panel
``(indicator, country, year, value)``.

Pulls: every catalog indicator is fetched repeatedly; only the rows of its latest
fetch time are current. Exact repeats (overlapping API pages) count once. Labels
are resolved to codes and every label failing the ISO test is dropped, whether it
is on the ignore list (silenced) or not (reported by ``unmapped_labels``).

Files: extra sources arrive as ``country,date,value`` lines, one indicator per
file; lines whose country is not a known code are quarantined, not loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelspark.functions.scalars import is_iso_label, nan_to_null, table_name, whole_number
from panelspark.operators.entities import resolve_labels
from panelspark.operators.joins import lookup_join


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Distinct catalog rows with each indicator's storage name."""
    return (catalog.distinct()
            .select("indicator_id", table_name("indicator_id").alias("table_name"),
                    "category", "weight", "higher_is_better"))


def catalog_ids(catalog: DataFrame) -> DataFrame:
    return catalog.select("indicator_id").distinct()


def catalog_obs(obs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observations of catalog indicators only."""
    return lookup_join(obs, catalog_ids(catalog), on="indicator_id", how="left_semi")


def pull_times(obs: DataFrame) -> DataFrame:
    """Distinct fetch times per indicator, ranked 1 = latest, with the number of
    fetches of the indicator (``n_pulls``) from the same window partitioning."""
    times = obs.select("indicator_id", "fetched_at").distinct()
    w = Window.partitionBy("indicator_id").orderBy(F.col("fetched_at").desc())
    return (times.withColumn("pull_rank", F.row_number().over(w))
            .withColumn("n_pulls", F.count(F.lit(1)).over(Window.partitionBy("indicator_id"))))


def pull_rows(obs: DataFrame, catalog: DataFrame, which: str = "latest") -> DataFrame:
    """Rows of each catalog indicator's latest fetch time (``which='latest'``) or of
    its second latest, falling back to the only one (``which='previous'``).

    Exact repeats count once. The per-indicator fetch times are a tiny table (one
    row per indicator and fetch), so the semi join back to the observations is a
    broadcast once adaptive execution has measured it.
    """
    cat_obs = catalog_obs(obs, catalog)
    times = pull_times(cat_obs)
    if which == "latest":
        chosen = times.where(F.col("pull_rank") == 1)
    elif which == "previous":
        chosen = times.where(F.col("pull_rank") == F.least(F.lit(2), F.col("n_pulls")))
    else:
        raise ValueError(f"which must be 'latest' or 'previous', not {which!r}")
    chosen = chosen.select("indicator_id", "fetched_at")
    return cat_obs.join(chosen, ["indicator_id", "fetched_at"], "left_semi").distinct()


def annotate_pull_rows(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add the resolved label (``country``), ``mapped``, ``is_iso`` and ``year``."""
    resolved = resolve_labels(rows, aliases, label_col="country_name", out_col="country")
    return (resolved.withColumn("is_iso", is_iso_label("country"))
            .withColumn("year", whole_number("date")))


def panel_rows(annotated: DataFrame) -> DataFrame:
    """Keep annotated rows with ISO labels and whole-number years, as the panel."""
    return (annotated.where(F.col("is_iso") & F.col("year").isNotNull())
            .select("indicator_id", "country", "year", nan_to_null("value").alias("value")))


def clean_pull_rows(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve labels, keep ISO labels and whole-number years; one row per input row."""
    return panel_rows(annotate_pull_rows(rows, aliases))


def pull_panel(obs: DataFrame, catalog: DataFrame, aliases: DataFrame,
               which: str = "latest") -> DataFrame:
    """The cleaned panel of the current (or previous) pull of every catalog indicator."""
    return clean_pull_rows(pull_rows(obs, catalog, which), aliases)


def file_indicator_name(file_name: str = "file_name"):
    """Indicator name of an extra file: its base name without the '.csv' ending."""
    base = F.element_at(F.split(F.col(file_name), "/"), -1)
    return F.regexp_replace(base, r"\.csv$", "")


def file_lines(file_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every file line with its indicator name and whether its country is a known code."""
    codes = aliases.select(F.col("country_code").alias("_code")).distinct()
    flagged = lookup_join(file_rows, codes, on=F.col("country") == F.col("_code"), how="left")
    return (flagged.withColumn("indicator", file_indicator_name())
            .withColumn("valid", F.col("_code").isNotNull()).drop("_code"))


def file_panel(file_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Valid lines of the extra files in panel shape; repeated keys kept."""
    return (file_lines(file_rows, aliases).where("valid")
            .select("indicator", "country", F.col("date").alias("year"),
                    nan_to_null("value").alias("value")))


def file_quarantine(file_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Lines whose country is not a known code, with their file and line number."""
    return (file_lines(file_rows, aliases).where(~F.col("valid"))
            .select("file_name", "line_no", "indicator", "country", "date", "value"))
