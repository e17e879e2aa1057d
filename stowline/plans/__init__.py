"""Predefined queries. Each takes a SparkSession and a directory of tables and returns a DataFrame.
All except the streaming queries also accept ``Tables``, for example with receipts from a ledger.

Queries that run a job write to a new scratch directory, so the input is never modified.
Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module, used in tests.
"""
