"""Pre-load checks that compare delivered batches with the much larger history table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.functions.predicates import has_customer
from tillbook.functions.scalars import default_if_null, safe_ratio
from tillbook.operators.joins import join_on, lookup_join, bloom_prefilter
from tillbook.schema import LINE_COLUMNS
from tillbook.storage.workspace import checkpoint


def compute_batch_quality(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Profile each batch's row classes, missing values and net value, and compare the batch with the history.

    The comparison covers backdated rows, new stock codes and drift in the rate of missing customer IDs.
    """
    latest_loaded_timestamp = history.agg(F.max("invoice_timestamp")).scalar()
    baseline_null_rate = history.agg(
        safe_ratio(F.count_if(~has_customer()), F.count("*"))
    ).scalar()
    profiles = (
        deliveries.withColumn(
            "backdated", F.col("invoice_timestamp") <= latest_loaded_timestamp
        )
        .groupBy("batch_id")
        .agg(
            *measures.row_class_counts(),
            *measures.quality_defect_counts(),
            measures.net_recorded_value(),
            F.count_if("backdated").alias("backdated_rows"),
        )
    )
    batch_codes = deliveries.select("batch_id", "stock_code").distinct()
    new_codes = join_on(
        batch_codes,
        history.select("stock_code").distinct(),
        ["stock_code"],
        "left_anti",
    )
    return profiles.join(
        new_codes.groupBy("batch_id").count(), "batch_id", "left"
    ).select(
        "batch_id",
        F.col("curated_rows").alias("row_count"),
        "sale_rows",
        "cancellation_rows",
        "adjustment_rows",
        "missing_customer_id_rows",
        "missing_description_rows",
        "net_recorded_value",
        "backdated_rows",
        default_if_null("count", 0).alias("new_stock_codes"),
        (
            safe_ratio("missing_customer_id_rows", "curated_rows") - baseline_null_rate
        ).alias("missing_customer_shift"),
    )


def compute_batch_overlap(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize each batch's lines that already exist in the history or an earlier batch and would double-count."""
    arrivals = deliveries.groupBy("batch_id").agg(
        F.struct(F.min("delivered_at"), "batch_id").alias("arrival")
    )
    line_counts = deliveries.groupBy("batch_id", *LINE_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    batch_lines = checkpoint(lookup_join(line_counts, arrivals, ["batch_id"]))

    history_candidates = bloom_prefilter(
        history.select(*LINE_COLUMNS), batch_lines, LINE_COLUMNS
    )
    occurrences = batch_lines.select(*LINE_COLUMNS, "arrival").unionByName(
        history_candidates, allowMissingColumns=True
    )
    duplicates = (
        occurrences.groupBy(*LINE_COLUMNS)
        .agg(
            F.bool_or(F.col("arrival").isNull()).alias("in_history"),
            F.min("arrival").alias("first_arrival"),
            F.count("*").alias("sightings"),
        )
        .filter(F.col("sightings") > 1)
    )
    in_history = default_if_null("in_history", False)
    in_earlier_batch = ~in_history & default_if_null(
        F.col("first_arrival") < F.col("arrival"), False
    )
    is_overlap = in_history | in_earlier_batch
    return (
        join_on(batch_lines, duplicates, LINE_COLUMNS, "left")
        .groupBy("batch_id")
        .agg(
            F.sum("copies").alias("row_count"),
            measures.total("copies", in_history).alias("in_history_rows"),
            measures.total("copies", in_earlier_batch).alias("in_earlier_batch_rows"),
            measures.total("copies", ~is_overlap).alias("new_rows"),
            measures.money_total(
                F.col("copies") * F.col("line_amount"), is_overlap
            ).alias("overlap_value"),
        )
    )
