"""Runnable jobs.

A job is a function of ``(spark, data_dir)`` that reads the supplier's tables from ``data_dir`` and
returns a DataFrame. Jobs that write data also accept ``output``, the destination path prefix. If it
is omitted, they write to a temporary directory that exists for the lifetime of the application.

Each job module has a matching ``*_sql`` module with reference implementations in DuckDB SQL,
written for clarity rather than scale. The tests compare job results against those queries.
"""
