"""Exceptions raised when a job's input or output fails validation."""


class TillbookError(Exception):
    """Base class for user-actionable job errors."""


class SourceError(TillbookError, ValueError):
    """A source path or URI is malformed or matches no Parquet files."""


class SchemaError(TillbookError, ValueError):
    """An input does not match the ten-column invoice line schema."""


class IncompleteReportsError(TillbookError, ValueError):
    """A required report is missing, or a summary report does not have exactly one row."""


class ReconciliationError(TillbookError, ValueError):
    """Reports failed reconciliation. ``failures`` holds the result of each failed rule."""

    def __init__(self, failures):
        self.failures = list(failures)
        details = "".join(
            f"\n  rule {failure.rule_no} ({failure.rule_name}): found {failure.actual}, expected {failure.expected}"
            for failure in self.failures
        )
        super().__init__(f"The reports do not reconcile:{details}")


class StoreError(TillbookError, RuntimeError):
    """A stored table is missing, failed write verification, or hit a concurrent commit conflict."""
