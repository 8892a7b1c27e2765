"""starling: batch and streaming movie-rating analytics on Spark DataFrames.

The package turns raw rating deliveries, viewer and movie files and
fixed-width housing records into typed tables, trains explicit-feedback
matrix-factorisation recommenders with ``pyspark.ml``, and produces ranked
recommendations and quality reports.  Every job is a function that takes a
``SparkSession`` and a folder of Parquet tables and returns a DataFrame, so
Catalyst plans the whole job and nothing is collected to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
