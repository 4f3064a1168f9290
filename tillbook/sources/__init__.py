"""Discover delivered Parquet files, validate them against the line schema and load them.

Most functions take a DataFrame with one row per file, keyed by ``object_key``. Each row contains either
the file's ``path`` (see ``listing``) or its content in ``file_bytes`` (see ``objects``).
"""
