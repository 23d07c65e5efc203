"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the operators and jobs with their default settings. Job output is written to a new directory under
``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which the tests
use as an independent reference implementation.
"""
