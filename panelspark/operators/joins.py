"""Join helpers.

Lookup tables (catalog, aliases, ignore list) and catalog-keyed aggregates are
small by nature, but they are never broadcast on trust. ``lookup_join`` leaves the
choice to Spark's planner, which broadcasts a side only when its estimated size is
under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffle join;
with adaptive execution the decision is taken again from the measured size of the
materialized side, so a lookup that grows past the threshold falls back to a
sort-merge join instead of exhausting executor memory. No eager count is needed,
so building a plan never starts a Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``big`` to a lookup table; the planner decides on broadcast by size."""
    return big.join(small, on=on, how=how)
