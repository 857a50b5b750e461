"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that use stored tables run their job in a new temporary warehouse under the shared scratch directory, so they
never touch production data. The ``*_sql`` modules provide independent DuckDB SQL reference implementations for tests.
"""
