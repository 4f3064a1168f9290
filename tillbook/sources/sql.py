"""DuckDB reference queries for the source jobs that can be expressed in SQL. Tests compare the two results."""

ALL_LINES = """
    FROM archive_transactions
    UNION ALL FROM curated_transactions
    UNION ALL SELECT * EXCLUDE (batch_id, delivered_at) FROM batch_lines"""
