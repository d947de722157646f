"""Jobs and queries that apply the operators to stored tables.

Each subpackage has a `queries.py`, whose functions take `(spark, data_dir)` and return a DataFrame, alongside
equivalent DuckDB SQL that gives the expected results for tests. Subpackages that maintain tables also have a
`jobs.py`, whose functions operate on a caller-provided `Lakehouse`.
"""
