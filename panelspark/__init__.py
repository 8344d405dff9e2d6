"""Spark jobs for scoring countries on indicator panels and forecasting many
sovereign spread series at once.

Subpackages:

* ``sources``   readers of the input tables and writers of result tables;
* ``functions`` column expressions (date parsing, label tests, NaN handling);
* ``operators`` DataFrame-to-DataFrame building blocks;
* ``plans``     the queries, each a function of (spark, table folder);
* ``streaming`` continuous ingestion of quotes with Structured Streaming.
"""

__version__ = "0.1.0"
