"""Reports and table jobs exposed as ``query(spark, folder)`` functions over a folder of Parquet tables.

Input tables are never modified. A query that wraps a job runs the full job against a temporary
warehouse and returns its report, so it also serves as a dry run. Each module has a ``*_sql.py``
counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""
