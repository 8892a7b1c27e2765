"""Jobs: each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Modules group jobs by subject.  Where a job's result can be stated exactly in
SQL, the module also holds that statement as a ``*_SQL`` constant written for
DuckDB over the same tables; the tests run both engines and compare.
"""
