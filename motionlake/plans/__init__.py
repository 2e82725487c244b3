"""Stages, audits and reports.

Each module holds functions from DataFrames to a DataFrame and, below them,
runnable jobs that take ``(spark, root)``, where ``root`` is a folder holding
the landing tables; most modules end with reference SQL (DuckDB dialect)
stating what their jobs return, which the tests compare against.
"""
