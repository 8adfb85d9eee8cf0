"""Batch analytics, one package per subject area.

Each package's modules define DataFrame transformations. Its ``jobs`` module binds them to a
directory of input tables, and its ``sql`` directory holds the DuckDB reference queries that
the tests compare each job's output against.
"""
