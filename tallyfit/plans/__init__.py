"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that can be expressed in plain SQL have a DuckDB reference query in an adjacent constant.
The tests compare the two results.
"""
