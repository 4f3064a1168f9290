"""Test each job's edge cases with small synthetic inputs and manually calculated results."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparison import assert_same_rows
from tests.samples import (
    FEBRUARY,
    JANUARY,
    SHOP_LINES,
    SHOP_REPORTS,
    make_deliveries,
    line,
    write_tables,
)
from tillbook.analysis import jobs as analysis
from tillbook.incremental import jobs as incremental
from tillbook.plans import jobs as plans
from tillbook.quality import jobs as quality
from tillbook.streaming import jobs as streaming

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in range(1, 5))


def make_case(job, expected, history=(), **tables):
    return pytest.param(
        job,
        {"curated_transactions": list(history), **tables},
        expected,
        id=job.__name__,
    )


def day(day_of_month):
    return datetime(2024, 1, day_of_month)


LOWER_CASE_FLAG = line("c1", is_cancelled=True)
OFF_BY_A_TENTH_PENNY = line(line_amount=Decimal("10.001"))
PRICES = ["10"] * 6 + ["100", "99.999", "1", "1.001"]
SAMPLED_INVOICES = sorted(
    map(str, range(26)), key=lambda invoice: hashlib.sha256(invoice.encode()).digest()
)[:25]

QUALITY_CASES = [
    make_case(
        quality.meaning_violations,
        [(*LOWER_CASE_FLAG, True, False, 10), (*OFF_BY_A_TENTH_PENNY, False, True, 10)],
        [LOWER_CASE_FLAG, OFF_BY_A_TENTH_PENNY, line("C1"), line(" C1")],
    ),
    make_case(
        quality.repeated_lines_impact,
        [(JAN, 6, 3, 2, 20, 10, 3)],
        [line(customer=None)] * 3 + [line("C1", quantity=-1)] * 2 + [line(customer="")],
    ),
    make_case(
        quality.inconsistent_invoices,
        [("1", 2, 1, 1, False, 2, 20), ("2", 1, 1, 2, False, 2, 20)],
        [
            line(),
            line(customer=None),
            line("2"),
            line("2", at="2023-01-05"),
            line("3"),
            line("3", at="2024-01-31"),
        ],
    ),
    make_case(
        quality.adjustment_breakdown,
        [(JANUARY, 0, 0, 1, 1, 0, 0), (FEBRUARY, -1, 1, 1, 1, -1, -7.5)],
        SHOP_LINES,
    ),
    make_case(
        quality.price_outlier_lines,
        [
            ("1", "A", day(1), 1, 100, 100, 10, "high"),
            ("1", "A", day(1), 1, 1, 1, 10, "low"),
        ],
        [line(price=price, at=day(1)) for price in PRICES]
        + [line(code="B", price=price) for price in PRICES[1:]],
    ),
    make_case(
        quality.sample_invoices,
        [(JAN, "sale", invoice, 1, 10, 26) for invoice in SAMPLED_INVOICES]
        + [(JAN, "cancellation", "C1", 2, 20, 1)],
        [line(str(invoice)) for invoice in range(26)] + [line("C1")] * 2,
    ),
    make_case(quality.product_net_bridge, [("ADJ", "Adjustment", 1, 0, 0)], SHOP_LINES),
    make_case(
        quality.monthly_grain_bridge,
        [(JAN, 10, 0, 0, 20, 30), (FEB, 30, 10, 20, 0, 0)],
        [
            line(at="2024-01-31 23:59"),
            line(quantity=2, at="2024-02-01"),
            line(customer=None, at="2024-02-01"),
        ],
    ),
    make_case(
        quality.batch_quality_monitor,
        [(7, 2, 1, 1, 0, 1, 0, 0, 1, 1, 0.5)],
        [line()],
        batch_lines=make_deliveries(
            7,
            day(9),
            line(description=""),
            line("C1", "a", -1, at=day(6), customer=None),
        ),
    ),
    make_case(
        quality.batch_overlap,
        [(9, 3, 1, 0, 2, 10), (2, 3, 1, 1, 1, 20)],
        [line()],
        batch_lines=make_deliveries(9, day(8), line(), line("2"), line("2"))
        + make_deliveries(2, day(9), *map(line, "123")),
    ),
]

TIED_PRODUCT_LINES = [line(code=code) for code in "KJIHGFEDCBA"]
DASHBOARD_CASES = [
    make_case(
        plans.headline_cards, [(0, 0, None, 0, 100.0)], [line("C1", quantity=-1)]
    ),
    make_case(
        plans.quality_cards,
        [
            ("curated_rows", 10),
            ("sale_rows", 7),
            ("cancellation_rows", 1),
            ("adjustment_rows", 2),
            ("missing_customer_id_rows", 3),
            ("missing_description_rows", 0),
        ],
        [*SHOP_LINES, line(customer="", description="")],
    ),
    make_case(
        plans.monthly_gross_series,
        [(JANUARY, 1, 35), (FEBRUARY, 2, 40), (JAN, 3, 0)],
        [*SHOP_LINES, line(quantity=0)],
    ),
    make_case(
        plans.country_sales_series,
        [("UK", 1, 10), ("uk", 2, 10), ("AT", 3, 0)],
        [line(country="uk"), line(), line("C1", country="AT")],
    ),
    make_case(
        plans.top_products,
        [
            (code, rank, f"Product {code}", 10)
            for rank, code in enumerate("ABCDEFGHIJ", start=1)
        ],
        TIED_PRODUCT_LINES,
    ),
    make_case(
        plans.top_products_by_country_month,
        [
            ("UK", JAN, code, rank, 10, 1, 1, 1 / 11)
            for rank, code in enumerate("ABCDEFGHIJ", start=1)
        ],
        TIED_PRODUCT_LINES,
    ),
    make_case(
        plans.new_vs_repeat_series,
        [
            (JANUARY, "new", 35),
            (JANUARY, "repeat", 0),
            (FEBRUARY, "new", 15),
            (FEBRUARY, "repeat", 10),
        ],
        SHOP_LINES,
    ),
    make_case(
        plans.month_country_cube,
        [
            ("month_country", JAN, "UK", 10, 0, 10, 1, 0, 1),
            ("month_country", FEB, "UK", 10, 0, 10, 1, 0, 1),
            ("month", JAN, None, 10, 0, 10, 1, 0, 1),
            ("month", FEB, None, 10, 0, 10, 1, 0, 1),
            ("country", None, "UK", 20, 0, 20, 1, 0, 1),
            ("total", None, None, 20, 0, 20, 1, 0, 1),
        ],
        [line(), line(at="2024-02-01")],
    ),
]

ANALYSIS_CASES = [
    make_case(
        analysis.daily_sales_trend,
        [
            (day(1).date(), 10, 10, 1, 10, 1),
            *(
                (day(day_of_month).date(), 0, 0, 0, 10, 1)
                for day_of_month in range(2, 8)
            ),
            (day(8).date(), 0, -10, 0, 0, 1),
        ],
        [line(at=day(1)), line("C1", quantity=-1, at=day(8))],
    ),
    make_case(
        analysis.monthly_growth,
        [
            ("UK", date(2023, 2, 1), 10, None, None, None, None, 10),
            ("UK", JAN, 20, None, None, None, None, 20),
            ("UK", FEB, 30, 20, 10, 0.5, 2.0, 50),
        ],
        [line(at="2023-02-28"), line(quantity=2), line(quantity=3, at="2024-02-29")],
    ),
    make_case(
        analysis.kpis_by_delivery_date,
        [(day(8).date(), 2, 20, 20, 1, 0, 1), (day(9).date(), 4, 30, 20, 2, 1, 2)],
        [line()],
        batch_lines=make_deliveries(2, "2024-01-08 23:59", line())
        + make_deliveries(
            1, day(9), line("2", customer="C2"), line("C1", quantity=-1, customer="C3")
        ),
    ),
    make_case(
        analysis.cohort_retention,
        [
            (JANUARY, 0, 2, 2, 2, 35, 1.0),
            (JANUARY, 1, 2, 1, 1, 10, 0.5),
            (FEBRUARY, 0, 1, 1, 1, 15, 1.0),
        ],
        SHOP_LINES,
    ),
    make_case(
        analysis.customer_lifecycle_monthly,
        [
            (JAN, 2, 2, 0, 0, 0),
            (FEB, 1, 0, 1, 0, 1),
            (MAR, 0, 0, 0, 0, 1),
            (APR, 1, 0, 0, 1, 0),
        ],
        [line(), line(customer="C2")]
        + [
            line("2", at="2024-02-01"),
            line("2", at="2024-03-01"),
            line("3", at="2024-04-01"),
        ],
    ),
    make_case(
        analysis.repeat_order_gaps,
        [("C1", 3, 1, 4, 2.5, 4, False), ("C2", 2, 4, 4, 4.0, 5, True)],
        [
            line(str(invoice), at=day(day_of_month))
            for invoice, day_of_month in enumerate([1, 1, 2, 6])
        ]
        + [
            line(str(day_of_month), at=day(day_of_month), customer="C2")
            for day_of_month in (1, 5)
        ]
        + [line(quantity=0, at=day(10))],
    ),
    make_case(
        analysis.product_abc_classes,
        [
            ("A", 80, 1, 80, 0.8, "A"),
            ("B", 15, 2, 95, 0.95, "B"),
            ("C", 5, 3, 100, 1.0, "C"),
        ],
        [
            line(code=code, price=price)
            for code, price in zip("ABCD", ["80", "15", "5", "0"])
        ],
    ),
    make_case(
        analysis.description_history,
        [
            ("A", 1, "cup", day(1), day(4)),
            ("A", 2, "mug", day(4), day(5)),
            ("A", 3, "cup", day(5), None),
        ],
        [
            line(at=day(day_of_month), description=description)
            for day_of_month, description in [
                (1, "cup"),
                (2, None),
                (3, "cup"),
                (4, "cup"),
                (4, "mug"),
                (5, "cup"),
            ]
        ],
    ),
    make_case(
        incremental.backfill_customer_monthly,
        [(JAN, 1, 1, 1, 0, 10, 0, 0), (FEB, 2, 2, 1, 1, 10, 20, 1)],
        [
            line("2", quantity=2, at="2024-02-01"),
            line("3", customer="C2", at="2024-02-01"),
        ],
        archive_transactions=[line()],
    ),
]

FIRST_DELIVERY = make_deliveries(9, day(8), line(), line())
STREAMING_CASES = [
    make_case(
        streaming.stream_country_performance,
        SHOP_REPORTS["country_performance"],
        batch_lines=make_deliveries(1, day(1), *SHOP_LINES),
    ),
    make_case(
        streaming.stream_daily_sales_late_lines,
        [(day(5).date(), 2, 20, 1, 10)],
        batch_lines=[
            make_deliveries(1, arrival, line())[0]
            for arrival in (day(1), "2024-01-12 23:59", day(13))
        ],
    ),
    make_case(
        streaming.stream_customer_new_repeat,
        [("C1", "10", day(1), 30, 1, 10)],
        batch_lines=make_deliveries(1, day(8), line("9", at=day(1)), line("10"))
        + make_deliveries(2, day(9), line("10", "B", 2, at=day(1))),
    ),
    make_case(
        streaming.stream_drop_resent_lines,
        FIRST_DELIVERY + make_deliveries(2, day(9), line(customer=None)),
        batch_lines=make_deliveries(2, day(9), line(), line(customer=None))
        + FIRST_DELIVERY,
    ),
    make_case(
        streaming.stream_quick_cancellations,
        [
            ("C1", "A", "1", day(2), "C2", day(2)),
            ("C1", "A", "1", day(2), "C9", day(9)),
        ],
        batch_lines=make_deliveries(2, day(21), line(at=day(2)))
        + make_deliveries(
            1,
            day(20),
            *(line(f"C{number}", at=day(number)) for number in (1, 2, 9, 10)),
        ),
    ),
    make_case(
        streaming.stream_audited_publication,
        [
            (name, len(rows), 60 if name == "customer_monthly" else 75)
            for name, rows in SHOP_REPORTS.items()
        ],
        SHOP_LINES[1::2],
        batch_lines=make_deliveries(1, day(1), *SHOP_LINES[::2]),
    ),
]


@pytest.mark.parametrize(
    ("job", "tables", "expected"),
    QUALITY_CASES + DASHBOARD_CASES + ANALYSIS_CASES + STREAMING_CASES,
)
def test_job_returns_expected_rows(spark, tmp_path, job, tables, expected):
    assert_same_rows(job(spark, write_tables(tmp_path, **tables)), expected)
