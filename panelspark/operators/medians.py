"""Exact medians of groups of any size.

Spark's own median holds all distinct values of a group in one task. Here a group above a given
size is narrowed first: each round counts its values in equal steps between the smallest and the
greatest one left, keeps the step that holds the middle rank, and goes on inside it. Counting
combines on the map side, so a group with most of all rows is spread over all tasks. Only the few
values left at the end meet in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import materialize

#: Values of one group that may be sorted in one task, and steps in which a larger group is counted.
SORTED_VALUES, STEPS = 100_000, 1_000
_GREATEST = 1.7976931348623157e308


def exact_medians(rows: DataFrame, keys: list[str], value: str, sorted_values: int = SORTED_VALUES) -> DataFrame:
    """``keys``, ``n_values`` and ``median`` of each group with a value.

    The median of an even number of values is the mean of the two middle ones. Null and NaN take
    no part; null keys form a group like any other. ``sorted_values`` changes the work, not the result.
    """
    data = rows.select(F.struct(*keys).alias("_key"), F.col(value).cast("double").alias("_v")).where("_v is not null and not isnan(_v)")
    spans = materialize(data.groupBy("_key").agg(
        F.count("_v").alias("n_values"), F.count("_v").alias("_inside"), F.lit(0).cast("long").alias("_below"),
        F.min("_v").alias("_low"), F.max("_v").alias("_high"), F.lit(None).cast("double").alias("_next")), "median-spans")
    wide = (F.col("_inside") > sorted_values) & (F.col("_low") < F.col("_high"))
    done = spans.where(~wide)
    while not (spans := spans.where(wide)).isEmpty():
        spans = materialize(_narrowed(data, spans), "median-spans")
        done = done.unionByName(spans.where(~wide))

    single = F.col("_low") == F.col("_high")
    inside = (data.join(done.where(~single).select("_key", "_low", "_high"), "_key").where("_v between _low and _high")
              .groupBy("_key").agg(F.sort_array(F.collect_list("_v")).alias("_sorted")))
    first = (F.floor((F.col("n_values") + 1) / 2) - F.col("_below")).cast("int")

    def ranked(place: Column) -> Column:
        found = F.when(single, F.col("_low")).otherwise(F.get("_sorted", place - 1))
        return F.when(place <= F.col("_inside"), found).otherwise(F.col("_next"))

    even = F.col("n_values") % 2 == 0
    middle = F.when(even, ranked(first) / 2 + ranked(first + 1) / 2).otherwise(ranked(first))
    return done.join(inside, "_key", "left").select("_key.*", "n_values", middle.alias("median"))


def _narrowed(data: DataFrame, spans: DataFrame) -> DataFrame:
    """Each span cut down to the step that holds the lower middle value."""
    v, low, high = F.col("_v"), F.greatest("_low", F.lit(-_GREATEST)), F.least("_high", F.lit(_GREATEST))
    share = F.when(high - low <= _GREATEST, F.try_divide(v - low, high - low)).otherwise((v / 2 - low / 2) / (high / 2 - low / 2))
    step = F.when(v < -_GREATEST, -1).when(v > _GREATEST, STEPS + 1).otherwise(F.coalesce(F.floor(share * STEPS), F.lit(0)))
    held = data.join(spans.select("_key", "_low", "_high"), "_key").where("_v between _low and _high")
    steps = held.groupBy("_key", step.alias("_step")).agg(F.count("_v").alias("_count"), F.min("_v").alias("_from"), F.max("_v").alias("_to"))
    order = Window.partitionBy("_key").orderBy("_step")
    steps = steps.withColumn("_upto", F.sum("_count").over(order)).withColumn("_after", F.lead("_from").over(order))
    rank = F.floor((F.col("n_values") + 1) / 2) - F.col("_below")
    return (spans.join(steps, "_key").where((rank <= F.col("_upto")) & (rank > F.col("_upto") - F.col("_count")))
            .select("_key", "n_values", F.col("_count").alias("_inside"), (F.col("_below") + F.col("_upto") - F.col("_count")).alias("_below"),
                    F.col("_from").alias("_low"), F.col("_to").alias("_high"), F.coalesce("_after", "_next").alias("_next")))
