"""SQL table functions over the latest values of stored indicators."""

from panelspark.plans.indicators import register_indicator_functions


def test_functions_answer_for_any_indicator(spark):
    latest = spark.createDataFrame([("A.B", "AAA", 2020, 5.0), ("A.B", "BBB", 2019, 15.0), ("8.3", "AAA", 2018, 1.0)],
                                   "indicator_id string, country string, year int, value double")
    register_indicator_functions(spark, latest)
    assert [tuple(r) for r in spark.sql("SELECT * FROM latest_values('8.3')").collect()] == [("AAA", 2018, 1.0)]
    scaled = spark.sql("SELECT country, normalized_value FROM scaled_values('A.B') ORDER BY country").collect()
    assert [tuple(r) for r in scaled] == [("AAA", 0.0), ("BBB", 100.0)]
    assert spark.sql("SELECT * FROM latest_values('none')").count() == 0
