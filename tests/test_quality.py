"""Tests for data quality checks on keys, using hand-computed expected values. The misspellings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, shuffled_bytes
from tests.samples import line, build_line_model
from tillbook.quality import keys
from tillbook.quality.lines import compute_duplicate_lines_impact


def test_spelling_variants_normalize_case_whitespace_and_unicode_but_not_accents(spark):
    composed, decomposed = "P\u00e9rou", "Pe\u0301rou"
    countries = [composed, composed, decomposed, f" {composed.upper()}", "Perou"]
    variants_df = keys.find_spelling_variants(
        build_line_model(spark, [line(country=country) for country in countries])
    )
    assert_same_rows(
        variants_df,
        [
            ("country", composed, composed, 3, 2, 20),
            ("country", composed, decomposed, 3, 1, 10),
            ("country", composed, f" {composed.upper()}", 3, 1, 10),
        ],
    )


def test_invoice_number_gap_reports_adjacent_invoices(spark):
    day_by_invoice = {"101": 1, "C102": 2, "102": 3, "106": 7, "107": 8}
    lines = [
        line(invoice, at=f"2024-01-0{day}") for invoice, day in day_by_invoice.items()
    ]
    gaps_df = keys.find_invoice_number_gaps(build_line_model(spark, lines))
    assert_same_rows(
        gaps_df,
        [
            (
                "gap",
                "",
                103,
                105,
                3,
                False,
                "102",
                datetime(2024, 1, 3),
                "106",
                datetime(2024, 1, 7),
            )
        ],
    )


@pytest.mark.parametrize(
    ("invoices", "expected"),
    [
        (["101", "102A", "103"], []),
        (["101", "102 ", " 0103", "104"], []),
        (["997", "1003"], [("gap", "", 998, 1002, True, "1003")]),
        (
            ["2024-001", "C2024-005", "2025-009"],
            [("gap", "2024-", 2, 4, False, "C2024-005")],
        ),
        (
            [f"{10**19}", f"{10**19 + 2}"],
            [("gap", "", 10**19 + 1, 10**19 + 1, False, f"{10**19 + 2}")],
        ),
        (
            ["note", "9" * 39, "5"],
            [
                ("unparsed", "", None, None, None, invoice)
                for invoice in ("note", "9" * 39)
            ],
        ),
    ],
)
def test_gap_detection_handles_varied_invoice_number_formats(spark, invoices, expected):
    findings_df = keys.find_invoice_number_gaps(
        build_line_model(spark, map(line, invoices))
    )
    columns = [
        "finding",
        "series",
        "first_missing",
        "last_missing",
        "changes_length",
        "invoice",
    ]
    assert_same_rows(findings_df.select(*columns), expected)


def test_full_rows_are_shuffled_only_for_duplicate_lines(spark):
    numbered_df = build_line_model(spark, [line()]).withColumn(
        "id", F.expr("explode(sequence(1, 20000))")
    )
    unique_df = numbered_df.withColumn("invoice", F.expr("STRING(id)")).drop("id")
    duplicates = [line(at="2024-02-01", customer=None)] * 3 + [
        line("C1", quantity=-1, at="2024-02-02")
    ] * 2
    impact_df = compute_duplicate_lines_impact(
        unique_df.unionByName(build_line_model(spark, duplicates))
    )
    assert_same_rows(
        impact_df,
        [
            (date(2024, 1, 1), 20_000, 0, 0, 0, 0, 1),
            (date(2024, 2, 1), 5, 3, 2, 20, 10, 3),
        ],
    )
    assert 0 < shuffled_bytes(impact_df) < 20_000 * 20
