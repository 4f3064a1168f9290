"""Checks for suspicious lines and invoices that the reports include as is."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import measures, predicates
from tillbook.operators.joins import join_on, lookup_join, bloom_prefilter, union_all
from tillbook.operators.partitioning import estimate_task_count
from tillbook.operators.ranking import lower_medians, top_per_group
from tillbook.plans import models
from tillbook.schema import LINE_COLUMNS, MONEY
from tillbook.storage.workspace import checkpoint

CANCELLATION_PREFIX = "C"


def find_business_rule_violations(lines: DataFrame) -> DataFrame:
    """Find lines whose cancellation flag contradicts the invoice prefix or whose amount is not quantity times price."""
    expected_amount = F.col("quantity") * F.col("unit_price")
    checked_lines = lines.select(
        *LINE_COLUMNS,
        (
            F.col("is_cancelled") != F.col("invoice").startswith(CANCELLATION_PREFIX)
        ).alias("flag_mismatch"),
        (F.col("line_amount") != expected_amount).alias("amount_mismatch"),
        expected_amount.cast(MONEY).alias("expected_amount"),
    )
    return checked_lines.filter(F.col("flag_mismatch") | F.col("amount_mismatch"))


def _find_duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Return all duplicated lines plus a few false positives, shuffling only a hash of each line."""
    hashed_lines = lines.select(
        *LINE_COLUMNS, F.xxhash64(*LINE_COLUMNS).alias("digest")
    )
    hashes = hashed_lines.select("digest").repartition(
        estimate_task_count(lines), "digest"
    )
    duplicate_hashes = hashes.groupBy("digest").count().filter(F.col("count") > 1)
    return bloom_prefilter(hashed_lines, duplicate_hashes, ["digest"]).drop("digest")


def compute_duplicate_lines_impact(lines: DataFrame) -> DataFrame:
    """Compute the monthly row count and value of exact duplicates, excluding each line's first occurrence."""
    candidate_counts = (
        _find_duplicate_candidates(lines)
        .groupBy(*LINE_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    unique_lines = models.analytics_transactions(candidate_counts)
    is_duplicate = F.col("copies") > 1
    extra_rows = F.col("copies") - 1
    extra_value = extra_rows * F.col("line_amount")
    # Null out the invoice on non-duplicate lines so that they aggregate to one row per month.
    invoices = unique_lines.groupBy(
        "transaction_month", F.when(is_duplicate, F.col("invoice")).alias("affected")
    ).agg(
        F.sum(extra_rows).alias("extra_rows"),
        measures.money_total(extra_value, is_duplicate & predicates.is_sale()).alias(
            "extra_gross_sales"
        ),
        measures.money_total(extra_value, is_duplicate).alias("extra_net_value"),
        F.max("copies").alias("max_copies"),
    )
    lines_by_month = models.analytics_transactions(lines).groupBy("transaction_month")
    monthly_counts = lines_by_month.agg(
        F.count("*").alias("curated_rows"), F.lit(1).alias("max_copies")
    )
    return (
        union_all([invoices, monthly_counts])
        .groupBy("transaction_month")
        .agg(
            F.sum("curated_rows").alias("curated_rows"),
            measures.total("extra_rows").alias("extra_rows"),
            F.count("affected").alias("affected_invoices"),
            measures.money_total("extra_gross_sales").alias("extra_gross_sales"),
            measures.money_total("extra_net_value").alias("extra_net_value"),
            F.max("max_copies").alias("max_copies"),
        )
    )


def find_inconsistent_invoices(transactions: DataFrame) -> DataFrame:
    """Find invoices whose lines differ in customer, country, month or cancellation flag.

    Reports count these invoices more than once.
    """
    header_columns = ["customer_id", "country", "transaction_month", "is_cancelled"]
    aggregations = F.count("*").alias("line_count"), F.sum("line_amount").alias(
        "line_amount"
    )
    variants = checkpoint(
        transactions.groupBy("invoice", *header_columns).agg(*aggregations)
    )
    # Few invoices have multiple variants, so filter to those before computing the three distinct counts.
    inconsistent_invoices = (
        variants.groupBy("invoice").count().filter(F.col("count") > 1).select("invoice")
    )
    return (
        lookup_join(variants, inconsistent_invoices, ["invoice"], "left_semi")
        .groupBy("invoice")
        .agg(
            (
                F.count_distinct("customer_id")
                + F.bool_or(~predicates.has_customer()).cast("long")
            ).alias("customers"),
            F.count_distinct("country").alias("countries"),
            F.count_distinct("transaction_month").alias("month_count"),
            (F.min("is_cancelled") != F.max("is_cancelled")).alias("mixed_flags"),
            F.sum("line_count").alias("row_count"),
            measures.net_recorded_value(),
        )
    )


def compute_adjustment_breakdown(transactions: DataFrame) -> DataFrame:
    """Aggregate adjustment counts, net quantity and value by month, quantity sign and price sign."""
    quantity_sign, price_sign = (
        F.signum(column).cast("int") for column in ("quantity", "unit_price")
    )
    return (
        transactions.filter(~F.col("is_cancelled") & ~predicates.is_billable())
        .groupBy(
            "transaction_month",
            quantity_sign.alias("quantity_sign"),
            price_sign.alias("price_sign"),
        )
        .agg(
            F.count("*").alias("adjustment_rows"),
            F.count_distinct("stock_code").alias("stock_codes"),
            F.sum("quantity").alias("net_quantity"),
            measures.money_total().alias("adjustment_value"),
        )
    )


def find_price_outlier_lines(
    transactions: DataFrame, factor: int = 10, min_lines: int = 10
) -> DataFrame:
    """Find sale lines priced at least ``factor`` times above or below their product's exact median price."""
    sales = models.filter_sales(transactions)
    medians = lower_medians(sales, ["stock_code"], "unit_price").filter(
        F.col("row_count") >= min_lines
    )
    joined = lookup_join(
        sales,
        medians.select("stock_code", F.col("median").alias("median_price")),
        ["stock_code"],
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    columns = [
        "invoice",
        "stock_code",
        "invoice_timestamp",
        "quantity",
        "unit_price",
        "line_amount",
        "median_price",
    ]
    return joined.select(*columns, direction.alias("direction")).dropna(
        subset="direction"
    )


def sample_invoices(transactions: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Sample invoices for manual review, stratified by month and row class.

    The invoices with the smallest SHA-256 hashes are selected, so the sample is reproducible across runs and tools.
    """
    stratum_keys = ["transaction_month", "row_class"]
    invoices = checkpoint(
        transactions.groupBy(*stratum_keys, "invoice").agg(
            F.count("*").alias("row_count"),
            measures.money_total().alias("recorded_value"),
        )
    )
    stratum_sizes = invoices.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_invoices")
    )
    sampled_invoices = top_per_group(
        invoices, stratum_keys, [F.sha2("invoice", 256)], per_stratum
    )
    return join_on(sampled_invoices.drop("sort_position"), stratum_sizes, stratum_keys)
