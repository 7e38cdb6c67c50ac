"""Predefined queries on laptop offers.

Each query takes a SparkSession and the folder containing the ``plans.tables`` tables, and returns a DataFrame.
Each query module has a companion ``_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
