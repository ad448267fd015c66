"""Predefined queries: each takes a SparkSession and a source, and applies operators to the source tables.

Queries that can be expressed in SQL have a simple reference implementation in ``sql/<query>.sql``, in
DuckDB's dialect. The tests validate each query against its reference.
"""
