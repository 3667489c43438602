"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query that runs a job gives it a new directory under ``spark.checkpoint.dir`` and returns the
output written there. Each module has a matching ``<module>_sql.py`` with equivalent DuckDB SQL.
"""
