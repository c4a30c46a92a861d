"""Built-in queries. Each takes a SparkSession and a data directory and returns a DataFrame.

A query that writes output also takes a dedicated ``folder``. When rerun with the same folder, a
stream resumes from its checkpoint and a batch job replaces its earlier tables. If it is omitted,
each run gets a new folder under ``spark.checkpoint.dir``.

For queries with a single correct result, the matching ``_sql`` module holds a reference
implementation in DuckDB SQL, written for clarity rather than scale. The tests compare the two.
"""
