"""Jobs and reports, with one package per data domain.

In each package, ``queries`` runs them on a directory of input tables, and ``duckdb_sql`` provides
equivalent DuckDB queries to validate the results independently.
"""
