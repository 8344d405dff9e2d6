"""Column expressions shared by the jobs. All are built-in Spark functions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/year text: one or two digit day and month, four-digit year.
DAY_MONTH_YEAR = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
# A whole number written in decimal digits, optionally signed.
WHOLE_NUMBER = r"^[+-]?\d+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_code(c: str | Column) -> Column:
    """A code in upper case without white space around it."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+\z", ""))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def has_value(c: str | Column) -> Column:
    """True for a non-null, non-NaN number."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def table_name(indicator_id: str | Column) -> Column:
    """Storage name of an indicator: every dot becomes an underscore."""
    return F.translate(_col(indicator_id), ".", "_")


def is_iso_label(label: str | Column) -> Column:
    """The ISO-code test on a label: at most three characters, no lower-case a-z."""
    label = _col(label)
    return (F.length(label) <= 3) & ~label.rlike("[a-z]")


def parse_day_month_year(text: str | Column) -> Column:
    """Strict day/month/year parse: NULL unless the text is a real calendar date."""
    text = _col(text)
    day = F.regexp_extract(text, DAY_MONTH_YEAR, 1)
    month = F.regexp_extract(text, DAY_MONTH_YEAR, 2)
    year = F.regexp_extract(text, DAY_MONTH_YEAR, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(DAY_MONTH_YEAR), F.try_to_date(iso, "yyyy-MM-dd"))


def whole_number(text: str | Column) -> Column:
    """Integer value of text holding a whole number, else NULL."""
    text = _col(text)
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("int"))


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")


def day_number(d: str | Column) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(_col(d))
