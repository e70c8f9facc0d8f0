"""Readers and parsers that turn files and raw tables into typed DataFrames.

Parsers take *lines*: a DataFrame with ``line``, ``file_path`` and a ``line_id`` that sorts in read order.
Text files (``text``) and Parquet tables (``tables``) both provide these columns.
"""
