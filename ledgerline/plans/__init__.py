"""The jobs. Each public job takes ``(spark, base_dir)`` and returns a DataFrame; the pure
stage functions beside it take and return DataFrames so they compose and test alone.

Where a job's result can be stated in plain SQL, a ``<job>.sql`` file beside its module
states it over the source tables (DuckDB dialect); the tests compare the two.
"""

from ledgerline.statements import result_sql, result_sql_names

__all__ = ["result_sql", "result_sql_names"]
