"""Predefined queries and jobs, one package per domain.

A query takes a SparkSession and the folder containing the input tables, and returns a DataFrame.
Each package's ``sql`` module reimplements the deterministic queries in DuckDB SQL as a reference
for the tests.
"""
