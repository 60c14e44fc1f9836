"""Entry points for all jobs and reports, called as ``query(spark, data_dir)`` on a directory of Parquet tables.

Queries that write output also accept an ``output_dir``. If it is omitted, they write to scratch space
that lasts for the lifetime of the application. Each module has a companion ``*_sql`` module with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from datetime import datetime

# Queries never read the system clock, so results are reproducible. Scheduled runs pass their own run time.
DEFAULT_RUN_TIME = datetime(2025, 3, 9, 8, 40)
