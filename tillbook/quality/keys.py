"""Checks on the keys that reports group and count by: inconsistent spellings and gaps in invoice numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.operators.joins import lookup_join
from tillbook.operators.running import running_max, with_running
from tillbook.storage.workspace import checkpoint

KEY_COLUMNS = ("stock_code", "country", "customer_id")

# An invoice's number is its last run of digits. Its series is the preceding text, starting at the first digit.
_SERIES_AND_NUMBER = r"(?s)^[^0-9]*+(.*?)(?<![0-9])([0-9]++)[^0-9]*+\z"
_NUMBER_TYPE = "decimal(38,0)"


def find_spelling_variants(transactions: DataFrame) -> DataFrame:
    """Find stock codes, countries and customer IDs with multiple spellings, with row count and sales per spelling.

    Reports compare strings exactly, so a difference in case, surrounding spaces, Unicode form or invisible characters
    splits a report row in two. ``usual_spelling`` is the most frequent spelling; ties go to the one that sorts first.
    """
    spellings = checkpoint(
        transactions.unpivot(
            ["row_class", "line_amount"], KEY_COLUMNS, "column_name", "spelling"
        )
        .filter(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"), measures.gross_sales())
    ).withColumn("name", F.collate(F.trim("spelling"), "UNICODE_CI"))
    mode = F.min(F.struct(-F.col("row_count"), "spelling"))["spelling"]
    groups = spellings.groupBy("column_name", "name").agg(
        mode.alias("usual_spelling"), F.count("*").alias("spellings")
    )
    variants = lookup_join(
        spellings, groups.filter(F.col("spellings") > 1), ["column_name", "name"]
    )
    return variants.select(
        "column_name",
        "usual_spelling",
        "spelling",
        "spellings",
        "row_count",
        "gross_sales",
    )


def find_invoice_number_gaps(transactions: DataFrame) -> DataFrame:
    """Find ranges of missing invoice numbers, which can indicate a lost delivery.

    Letters and spaces around a number, such as the cancellation prefix, do not start a new sequence, and numbers may
    grow in length. ``2024-001`` is number 1 of the series ``2024-``. A ``gap`` row includes the invoices on both sides,
    whose timestamps show when the missing ones would have been issued; ``changes_length`` flags a gap that may instead
    be the boundary between two sequences. An invoice with no number, or one over 38 digits, is reported as ``unparsed``.
    """
    series, digits = (
        F.regexp_extract("invoice", _SERIES_AND_NUMBER, group) for group in (1, 2)
    )
    invoices = (
        transactions.groupBy("invoice")
        .agg(*measures.reporting_period("invoice_timestamp", "first_seen", "last_seen"))
        .withColumns({"series": series, "number": digits.try_cast(_NUMBER_TYPE)})
    )
    previous_invoice = running_max(
        F.struct("number", "last_seen", "invoice"), include_current=False
    )
    previous_number = F.col("previous.number")
    number = F.col("number")
    is_parsed = number.isNotNull()
    return (
        with_running(
            invoices,
            ["series"],
            ["number", "first_seen", "invoice"],
            previous=previous_invoice,
        )
        .filter(~is_parsed | (number - previous_number > 1))
        .select(
            F.when(is_parsed, "gap").otherwise("unparsed").alias("finding"),
            "series",
            (previous_number + 1).alias("first_missing"),
            (number - 1).alias("last_missing"),
            (number - previous_number - 1).alias("missing_invoices"),
            (F.length(previous_number) != F.length(number)).alias("changes_length"),
            F.when(is_parsed, F.col("previous.invoice")).alias("invoice_before"),
            F.when(is_parsed, F.col("previous.last_seen")).alias("last_seen_before"),
            "invoice",
            "first_seen",
        )
    )
