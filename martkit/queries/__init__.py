"""Entry points for all jobs and reports, each taking a Spark session and a directory of Parquet exports.

The exports are never modified: each job runs in its own scratch warehouse. Each module has a matching
``*_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""
