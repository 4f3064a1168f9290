"""Star schema over the transaction lines, so that visuals can share date, product, customer and country filters.

Surrogate keys are hashes of the natural keys. Building the fact table therefore needs no dimension joins
or shuffles, and keys are stable across builds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.errors import StoreError
from tillbook.functions import measures
from tillbook.operators.calendars import build_calendar
from tillbook.operators.joins import lookup_join, union_all
from tillbook.plans import models
from tillbook.session import run_concurrently, create_literal_df
from tillbook.storage.versions import Change, Version
from tillbook.storage.workspace import checkpoint, checkpoint_all

FACT_TABLE = "fact_lines"
UNKNOWN_MEMBER = -1

# Dimension table: (surrogate key, natural key).
DIMENSIONS = {
    "dim_date": ("date_key", "transaction_date"),
    "dim_product": ("product_key", "stock_code"),
    "dim_customer": ("customer_key", "customer_id"),
    "dim_country": ("country_key", "country"),
}
FACT_COLUMNS = (
    "invoice",
    "invoice_timestamp",
    "row_class",
    "is_cancelled",
    "quantity",
    "unit_price",
    "line_amount",
)

# A surrogate key is a hash followed by low-order bits that resolve collisions. The sign bit is never set.
HASH_BITS = 55
_COLLISION_BITS = 8


def _hashed_key(natural_key: str, hash_bits: int) -> Column:
    return F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(natural_key), 64 - hash_bits), _COLLISION_BITS
    )


def _build_date_members(customer_activity: DataFrame) -> DataFrame:
    """Build one row per day of the reporting period, because time filters need a calendar without gaps."""
    dates = customer_activity.select(
        F.explode(F.array("first_seen", "last_seen").cast("array<date>")).alias(
            "transaction_date"
        )
    )
    return build_calendar(dates, "transaction_date", "day").withColumns(
        {
            "transaction_month": F.trunc("transaction_date", "month"),
            "calendar_quarter": F.quarter("transaction_date"),
            "calendar_year": F.year("transaction_date"),
            "iso_weekday": F.weekday("transaction_date") + 1,
        }
    )


def _build_customer_members(customer_activity: DataFrame) -> DataFrame:
    return (
        customer_activity.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.max(F.struct("last_seen", "country"))["country"].alias("latest_country"),
        )
    )


def _build_dimension_members(transactions: DataFrame) -> dict[str, DataFrame]:
    period_exprs = measures.reporting_period(
        "invoice_timestamp", "first_seen", "last_seen"
    )
    customer_activity, products = checkpoint_all(
        transactions.groupBy("customer_id", "country").agg(*period_exprs),
        models.aggregate_product_entries(transactions)
        .groupBy("stock_code")
        .agg(measures.latest_description()),
    )
    return {
        "dim_date": _build_date_members(customer_activity),
        "dim_product": products,
        "dim_customer": _build_customer_members(customer_activity),
        "dim_country": customer_activity.select("country").distinct(),
    }


def _build_dimension(name: str, members: DataFrame, hash_bits: int) -> DataFrame:
    surrogate_key, natural_key = DIMENSIONS[name]
    key_hash = _hashed_key(natural_key, hash_bits)
    collision_offset = (
        F.row_number().over(Window.partitionBy(key_hash).orderBy(natural_key)) - 1
    )
    dimension = members.select((key_hash + collision_offset).alias(surrogate_key), "*")
    if name != "dim_customer":
        return dimension
    return union_all(
        [
            dimension,
            create_literal_df(
                members.sparkSession, [(UNKNOWN_MEMBER,)], f"{surrogate_key} long"
            ),
        ]
    )


def _build_fact_table(
    transactions: DataFrame, star_model: Version, hash_bits: int
) -> DataFrame:
    """Derive foreign keys by hashing, using a dimension lookup only for the rare keys offset by a hash collision."""
    facts = transactions
    for name, (surrogate_key, natural_key) in DIMENSIONS.items():
        key_hash = _hashed_key(natural_key, hash_bits)
        default_key = F.when(F.col(natural_key).isNull(), UNKNOWN_MEMBER).otherwise(
            key_hash
        )
        collisions = (
            star_model.read(name)
            .filter(F.col(surrogate_key) != default_key)
            .select(natural_key, surrogate_key)
        )
        if collisions.isEmpty():
            facts = facts.withColumn(surrogate_key, default_key)
        else:
            facts = lookup_join(facts, collisions, [natural_key], "left").withColumn(
                surrogate_key, F.coalesce(surrogate_key, default_key)
            )
    return facts.select(
        *(surrogate_key for surrogate_key, _ in DIMENSIONS.values()), *FACT_COLUMNS
    )


def _find_key_violations(star_model: Version) -> DataFrame:
    """Return one finding per fact or dimension key that does not match exactly one dimension row."""
    key_columns = {
        name: F.col(surrogate_key).alias(name)
        for name, (surrogate_key, _) in DIMENSIONS.items()
    }
    fact_keys = star_model.read(FACT_TABLE).unpivot(
        [], list(key_columns.values()), "dimension", "key"
    )
    dimension_keys = union_all(
        star_model.read(name).unpivot([], column, "dimension", "key")
        for name, column in key_columns.items()
    )
    return (
        union_all([fact_keys, dimension_keys.withColumn("member", F.lit(1))])
        .groupBy("dimension", "key")
        .agg(F.count("member").alias("members"))
        .filter(F.col("members") != 1)
        .select(
            F.format_string(
                "key %d has %d rows in %s", "key", "members", "dimension"
            ).alias("finding")
        )
    )


def _find_total_mismatches(star_model: Version, lines: DataFrame) -> DataFrame:
    """Return one finding if the fact table and the source lines differ in row count or total amount."""
    agg_exprs = F.count("*").alias("rows"), measures.money_total().cast("string").alias(
        "value"
    )
    mismatches = (
        star_model.read(FACT_TABLE).agg(*agg_exprs).exceptAll(lines.agg(*agg_exprs))
    )
    message = F.format_string(
        "%d facts worth %s do not match the input", "rows", "value"
    )
    return mismatches.select(message.alias("finding"))


def verify_star_model(star_model: Version, lines: DataFrame) -> None:
    """Check key uniqueness, referential integrity and fact totals against ``lines``; raise ``StoreError`` on failure."""
    findings = checkpoint(
        _find_total_mismatches(star_model, lines).union(
            _find_key_violations(star_model)
        )
    )
    if first_row := findings.first():
        raise StoreError(
            f"The star model has {findings.count()} faults, such as: {first_row.finding}."
        )


def build_star_model(
    transactions: DataFrame, destination: str, hash_bits: int = HASH_BITS
) -> Version:
    """Write the fact table and its four dimensions, and commit them atomically after validation."""
    spark = transactions.sparkSession
    members = _build_dimension_members(transactions)
    with Change(spark, destination) as star_model:
        run_concurrently(
            spark,
            lambda name: star_model.create(
                name, _build_dimension(name, members[name], hash_bits)
            ),
            DIMENSIONS,
        )
        star_model.create(
            FACT_TABLE, _build_fact_table(transactions, star_model, hash_bits)
        )
        verify_star_model(star_model, transactions)
    return star_model


def customer_totals(star_model: Version) -> DataFrame:
    """Return each known customer's dimension row with its fact row count and net recorded value."""
    facts_by_customer = star_model.read(FACT_TABLE).groupBy("customer_key")
    totals = facts_by_customer.agg(
        F.count("*").alias("fact_rows"), measures.net_recorded_value()
    )
    customers = star_model.read("dim_customer").filter(
        F.col("customer_key") != UNKNOWN_MEMBER
    )
    return customers.join(totals, "customer_key").select(
        "customer_id",
        "customer_key",
        "first_seen",
        "last_seen",
        "latest_country",
        "fact_rows",
        "net_recorded_value",
    )
