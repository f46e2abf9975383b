"""Predefined queries. Each takes a SparkSession and a directory of raw Parquet tables and returns a DataFrame.

The ``*_sql`` modules provide equivalent DuckDB SQL as an independent cross-check.
"""
