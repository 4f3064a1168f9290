"""The eleven reconciliation rules that must pass before reports are published.

A single pass aggregates a report set of any size into one row of control totals. The precondition
checks, rule results and catalog row counts are all projections of that row.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import IncompleteReportsError, ReconciliationError
from tillbook.functions.measures import money_total
from tillbook.operators.joins import union_all
from tillbook.plans.reports import REPORTS, ReportSet
from tillbook.session import run_concurrently
from tillbook.storage.workspace import checkpoint

logger = logging.getLogger(__name__)

KPI = "kpi_summary"
QUALITY = "data_quality_summary"


class ControlTotal(NamedTuple):
    """A rule operand: a SQL expression summed over all rows of one report."""

    report: str
    figure: str

    @property
    def column(self) -> str:
        """The quoted name of this total's column in the control totals row."""
        return f"`{self.figure} of {self.report}`"


@dataclass(frozen=True)
class ReconciliationRule:
    """An exact equality check between two control totals. Call it on a report set to evaluate only this rule."""

    number: int
    name: str
    actual: ControlTotal
    expected: ControlTotal

    def __call__(self, reports: ReportSet) -> DataFrame:
        required_reports = {
            operand.report: reports[operand.report]
            for operand in (self.actual, self.expected)
        }
        return _evaluate_rules(compute_control_totals(required_reports), [self])


_ROWS = ControlTotal(KPI, "curated_rows")
_GROSS = ControlTotal(KPI, "gross_sales")
_NET = ControlTotal(KPI, "net_recorded_value")

audit_class_rows = ReconciliationRule(
    1,
    "every line is in one class",
    ControlTotal(QUALITY, "sale_rows + cancellation_rows + adjustment_rows"),
    ControlTotal(QUALITY, "curated_rows"),
)
audit_class_values = ReconciliationRule(
    2,
    "class values add up to net value",
    ControlTotal(QUALITY, "sale_value + cancellation_value + adjustment_value"),
    ControlTotal(QUALITY, "net_recorded_value"),
)
audit_kpi_rows = ReconciliationRule(
    3,
    "both summaries count the same lines",
    _ROWS,
    ControlTotal(QUALITY, "curated_rows"),
)
audit_kpi_gross = ReconciliationRule(
    4, "both summaries show the same gross", _GROSS, ControlTotal(QUALITY, "sale_value")
)
audit_kpi_net = ReconciliationRule(
    5,
    "both summaries show the same net",
    _NET,
    ControlTotal(QUALITY, "net_recorded_value"),
)
audit_monthly_gross = ReconciliationRule(
    6,
    "months add up to headline gross",
    ControlTotal("monthly_sales", "gross_sales"),
    _GROSS,
)
audit_monthly_net = ReconciliationRule(
    7,
    "months add up to headline net",
    ControlTotal("monthly_sales", "net_recorded_value"),
    _NET,
)
audit_country_gross = ReconciliationRule(
    8,
    "markets add up to headline gross",
    ControlTotal("country_performance", "gross_sales"),
    _GROSS,
)
audit_country_net = ReconciliationRule(
    9,
    "markets add up to headline net",
    ControlTotal("country_performance", "net_recorded_value"),
    _NET,
)
# Product net value is not reconciled because the report excludes adjustment-only stock codes.
audit_product_gross = ReconciliationRule(
    10,
    "products add up to headline gross",
    ControlTotal("product_performance", "gross_sales"),
    _GROSS,
)
audit_customer_orders = ReconciliationRule(
    11,
    "every known order is new or repeat",
    ControlTotal("customer_monthly", "new_customer_orders + repeat_customer_orders"),
    ControlTotal("customer_monthly", "known_customer_orders"),
)

RULES = (
    audit_class_rows,
    audit_class_values,
    audit_kpi_rows,
    audit_kpi_gross,
    audit_kpi_net,
    audit_monthly_gross,
    audit_monthly_net,
    audit_country_gross,
    audit_country_net,
    audit_product_gross,
    audit_customer_orders,
)
_RULE_OPERANDS = sorted(
    {operand for rule in RULES for operand in (rule.actual, rule.expected)}
)


def _select_audit_metrics(name: str, report: DataFrame) -> DataFrame:
    metric_exprs = [
        f"CAST({operand.figure} AS DECIMAL(38, 3)) AS {operand.column}"
        for operand in _RULE_OPERANDS
        if operand.report == name
    ]
    return report.selectExpr(
        f"1 AS {name}", f"{REPORTS[name].sales} AS sales_of_{name}", *metric_exprs
    )


def _strict_sum(operand: ControlTotal) -> Column:
    """Sum an operand, returning zero for an empty report and null if any value is null."""
    has_no_nulls = f"count({operand.column}) = count({operand.report})"
    return F.expr(
        f"CASE WHEN {has_no_nulls} THEN coalesce(sum({operand.column}), 0) END AS {operand.column}"
    )


def compute_control_totals(reports: ReportSet) -> DataFrame:
    """Return one checkpointed row with each report's row count, sales total and ``ControlTotal`` values.

    Each row count column is named after its report and is null if that report is missing.
    """
    available_reports = [name for name in REPORTS if name in reports]
    if not available_reports:
        raise IncompleteReportsError(
            f"The audit needs all of {', '.join(REPORTS)}, and got none."
        )
    row_counts = [
        (
            F.count(name) if name in available_reports else F.lit(None).cast("long")
        ).alias(name)
        for name in REPORTS
    ]
    sums = [
        _strict_sum(operand)
        for operand in _RULE_OPERANDS
        if operand.report in available_reports
    ]
    sums += [
        money_total(f"sales_of_{name}").alias(f"sales_of_{name}")
        for name in available_reports
    ]
    return checkpoint(
        union_all(
            _select_audit_metrics(name, reports[name]) for name in available_reports
        ).agg(*row_counts, *sums)
    )


def _evaluate_preconditions(totals: DataFrame) -> DataFrame:
    row_count = F.col("row_count")
    is_valid = F.when(
        F.col("report").isin(KPI, QUALITY), row_count.eqNullSafe(1)
    ).otherwise(row_count.isNotNull())
    row_counts = totals.unpivot([], list(REPORTS), "report", "row_count")
    return row_counts.select(
        "report",
        row_count.isNotNull().alias("is_present"),
        row_count,
        is_valid.alias("ok"),
    )


def _require_preconditions(totals: DataFrame) -> None:
    errors = [
        (
            f"{failure.report} has {failure.row_count} rows"
            if failure.is_present
            else f"{failure.report} is absent"
        )
        for failure in _evaluate_preconditions(totals).filter("NOT ok").collect()
    ]
    if errors:
        raise IncompleteReportsError(
            f"The reports cannot be audited: {'; '.join(errors)}."
        )


def _evaluate_rules(
    totals: DataFrame, rules: Sequence[ReconciliationRule] = RULES
) -> DataFrame:
    """Return one result row per rule. A rule fails if either operand is null."""
    rule_rows = [
        (F.lit(rule.number), F.lit(rule.name), rule.actual.column, rule.expected.column)
        for rule in rules
    ]
    stack_expr = F.stack(
        F.lit(len(rules)), *(column for row in rule_rows for column in row)
    )
    comparisons = totals.select(
        stack_expr.alias("rule_no", "rule_name", "actual", "expected")
    )
    return comparisons.withColumn("passed", F.expr("(actual = expected) IS TRUE"))


def require_reconciled_totals(totals: DataFrame) -> DataFrame:
    """Run the ``reconcile_reports`` checks on precomputed control totals."""
    _require_preconditions(totals)
    results = _evaluate_rules(totals)
    if failures := results.filter("NOT passed").collect():
        raise ReconciliationError(failures)
    return results


def audit_preconditions(reports: ReportSet) -> DataFrame:
    """Return one row per report: whether it is present, its row count, and whether it meets the preconditions."""
    return _evaluate_preconditions(compute_control_totals(reports))


def reconcile_reports(reports: ReportSet) -> DataFrame:
    """Return the rule results if all pass, or raise a ``ReconciliationError`` that lists every failure.

    A failed precondition raises ``IncompleteReportsError`` before any rule is evaluated.
    """
    return require_reconciled_totals(compute_control_totals(reports))


def find_reconciliation_failures(reports: ReportSet) -> DataFrame:
    """Return the rules that would fail ``reconcile_reports``, with the difference between actual and expected."""
    totals = compute_control_totals(reports)
    _require_preconditions(totals)
    failures = _evaluate_rules(totals).filter("NOT passed")
    return failures.selectExpr(
        "rule_no", "actual", "expected", "actual - expected AS difference"
    )


def audit_report_sets(
    spark: SparkSession, report_sets: Mapping[str, ReportSet]
) -> DataFrame:
    """Audit labelled report sets and return their precondition results. Audit failures are logged, not raised."""

    def audit_report_set(label: str) -> DataFrame:
        totals = compute_control_totals(report_sets[label])
        try:
            require_reconciled_totals(totals)
        except (IncompleteReportsError, ReconciliationError) as error:
            logger.warning("The report set %r is refused. %s", label, error)
        return _evaluate_preconditions(totals).select(
            F.lit(label).alias("report_set"), "*"
        )

    return union_all(run_concurrently(spark, audit_report_set, report_sets))
