"""Batch jobs. Each takes a SparkSession and a data folder and returns its result as a DataFrame.

A job module's companion ``_sql`` module holds reference implementations in plain DuckDB SQL,
which the tests compare results against.
"""
