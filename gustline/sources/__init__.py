"""Readers for raw input data, and storage for tables, records and intermediate results."""
