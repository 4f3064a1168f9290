"""Structured Streaming jobs for incoming transaction lines and files.

Lines can arrive months late and must still be counted, so no job uses a watermark. State bounded by the
number of calendar periods is kept in Spark's state store. State that grows with the data, such as the set of
processed invoices, is kept in tables, where it uses no executor memory and commits atomically with the result.
"""
