"""Detect data quality issues in transaction lines and measure their impact on reported metrics."""
