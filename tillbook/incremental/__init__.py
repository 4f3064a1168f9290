"""Incremental updates to stored results, without rescanning previously loaded lines."""
