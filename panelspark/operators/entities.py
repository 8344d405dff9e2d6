"""Name-to-code resolution of the country labels an indicator API returns.

The alias table lists several names per code. A name is resolved only when it is
listed under exactly one code; names under two or more codes are conflicts to be
fixed in the alias table and stay unresolved, so a repeated or conflicting alias
can never duplicate a panel row. Comparison is exact: case, spaces, accents and
apostrophe forms all matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.scalars import is_iso_label
from panelspark.operators.joins import lookup_join


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """(country_name, country_code) for names listed under exactly one code."""
    return (
        aliases.groupBy("country_name")
        .agg(F.count_distinct("country_code").alias("_codes"),
             F.min("country_code").alias("country_code"))
        .where(F.col("_codes") == 1)
        .select("country_name", "country_code")
    )


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Names listed under two or more codes, with the sorted codes and row count."""
    return (
        aliases.groupBy("country_name")
        .agg(F.sort_array(F.collect_set("country_code")).alias("codes"),
             F.count(F.lit(1)).alias("n_rows"))
        .where(F.size("codes") >= 2)
    )


def resolve_labels(df: DataFrame, aliases: DataFrame, label_col: str = "country_name",
                   out_col: str = "country") -> DataFrame:
    """Add ``out_col`` (the code, else the label itself) and ``mapped``."""
    lookup = alias_lookup(aliases).withColumnRenamed("country_name", "_alias_name")
    joined = lookup_join(df, lookup, on=F.col(label_col) == F.col("_alias_name"), how="left")
    return (
        joined.withColumn("mapped", F.col("country_code").isNotNull())
        .withColumn(out_col, F.coalesce(F.col("country_code"), F.col(label_col)))
        .drop("_alias_name", "country_code")
    )


def label_resolution(labels: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per distinct label: its resolution and whether it passes the ISO test."""
    distinct = labels.select(F.col("country_name")).distinct()
    resolved = resolve_labels(distinct, aliases, out_col="resolved")
    return resolved.select(
        F.col("country_name").alias("label"), "resolved", "mapped",
        is_iso_label("resolved").alias("is_iso"))


def unmapped_labels(panel_rows: DataFrame, ignore: DataFrame, key_cols: list[str],
                    label_col: str = "country") -> DataFrame:
    """Distinct non-ISO labels per key that are not on the ignore list."""
    failing = (panel_rows.where(~is_iso_label(label_col))
               .select(*key_cols, F.col(label_col).alias("label")).distinct())
    names = ignore.select(F.col("name").alias("label")).distinct()
    return lookup_join(failing, names, on="label", how="left_anti")
