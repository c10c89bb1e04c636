"""Predefined queries with default settings. Each takes a SparkSession and a folder of input tables.

Queries that run a job write its output to a scratch folder and read it back. Each query module has a
companion `<module>_sql` with reference implementations in DuckDB SQL; the tests compare the two.
"""
