"""Predefined analyses that run on a catalog directory.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write tables
also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql.py`` that defines its exact-result plans in DuckDB SQL.
These queries are the readable reference implementation that the Spark code is tested against.
"""
