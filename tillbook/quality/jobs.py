"""Jobs that run data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.quality import batches, bridges, keys, lines
from tillbook.sources.tables import read_deliveries, read_history


def meaning_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose cancellation flag or amount violates a documented business rule."""
    return lines.find_business_rule_violations(read_history(spark, data_dir))


def repeated_lines_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each month's reported value comes from exact duplicate lines."""
    return lines.compute_duplicate_lines_impact(read_history(spark, data_dir))


def inconsistent_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices whose lines differ in customer, country, month or cancellation flag."""
    return lines.find_inconsistent_invoices(read_history(spark, data_dir))


def adjustment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's adjustment lines by quantity and price sign, with their net quantity and value."""
    return lines.compute_adjustment_breakdown(read_history(spark, data_dir))


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sale lines priced far from their product's median price."""
    return lines.find_price_outlier_lines(read_history(spark, data_dir))


def sample_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of invoices, stratified by month and row class."""
    return lines.sample_invoices(read_history(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes, countries and customer IDs that the reports split because of inconsistent spelling."""
    return keys.find_spelling_variants(read_history(spark, data_dir))


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing invoice numbers."""
    return keys.find_invoice_number_gaps(read_history(spark, data_dir))


def product_net_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock codes that explain the net value difference between the KPI summary and the product report."""
    return bridges.build_product_net_bridge(read_history(spark, data_dir))


def monthly_grain_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the monthly sales report with the customer report for each month."""
    return bridges.build_monthly_grain_bridge(read_history(spark, data_dir))


def batch_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each delivered batch, using the history as a baseline."""
    return batches.compute_batch_quality(
        read_deliveries(spark, data_dir), read_history(spark, data_dir)
    )


def batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each batch duplicates the history or an earlier batch."""
    return batches.compute_batch_overlap(
        read_deliveries(spark, data_dir), read_history(spark, data_dir)
    )
