"""Exact order statistics: top N per group, medians and quantile bands."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_on
from tillbook.operators.running import running_sum, with_running
from tillbook.schema import MONEY
from tillbook.storage.workspace import checkpoint


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in ``sort_position``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("sort_position", row_number).filter(
        F.col("sort_position") <= limit
    )
    return top_rows.withColumn("sort_position", F.col("sort_position").cast("long"))


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``row_count`` and exact ``median``, using the lower middle value for even counts."""
    histogram = checkpoint(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum("copies").alias("row_count"))
    cumulative = with_running(
        histogram, keys, [value_col], through=running_sum("copies")
    )
    preceding_count = F.col("through") - F.col("copies")
    cumulative_count = F.col("through")
    row_count = F.col("row_count")
    median_rows = join_on(cumulative, group_sizes, keys).filter(
        (preceding_count * 2 < row_count) & (cumulative_count * 2 >= row_count)
    )
    return median_rows.select(*keys, F.col(value_col).alias("median"), "row_count")


def with_quantile_bands(
    df: DataFrame, scores: Mapping[str, Column], bands: int
) -> DataFrame:
    """Add a quantile band for each score: ``1 + floor(bands * w / n)``, where w of the n rows have a lower score.

    Ties share a band. Only each band's lower bound is collected to the driver, and bands are then assigned by
    comparison, without a join. Scores must be integers or money values, and ``df`` should be checkpointed.
    """
    decimal_scores = {name: score.cast(MONEY) for name, score in scores.items()}
    unpivoted = df.select(
        *(score.alias(name) for name, score in decimal_scores.items())
    ).unpivot([], None, "name", "score")
    histogram = unpivoted.groupBy("name", "score").agg(F.count("*").alias("copies"))
    cumulative = with_running(
        histogram, ["name"], ["score"], through=running_sum("copies")
    )
    band = F.expr(
        f"CAST(1 + ({bands} * (through - copies)) DIV {max(df.count(), 1)} AS INT)"
    )
    lower_bounds = (
        cumulative.groupBy("name", band.alias("band"))
        .agg(F.min("score").alias("least"))
        .collect()
    )

    band_cols = {name: F.lit(1) for name in scores}
    for name, band_number, lower_bound in sorted(lower_bounds):
        band_cols[name] = F.when(
            decimal_scores[name] >= F.lit(lower_bound), band_number
        ).otherwise(band_cols[name])
    return df.withColumns(band_cols)
