"""Batch jobs and reports.

An entry point takes a session and the folder of the input tables and returns a DataFrame. One
that stores something also takes a ``Lake``; without it, it works in a fresh scratch lake. Beside
a module ``x``, ``x_sql`` states the same results in DuckDB SQL, which the tests compare them with.
"""
