"""Gap filling for time series with at most one row per day or month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.storage.workspace import checkpoint


def build_calendar(df: DataFrame, date_column: str, unit: str) -> DataFrame:
    """Build a date spine with one row per ``"day"`` or ``"month"`` from the minimum to the maximum ``date_column``."""
    range_df = df.agg(
        F.sequence(
            F.min(date_column), F.max(date_column), F.expr(f"INTERVAL 1 {unit}")
        ).alias("periods")
    )
    return range_df.select(F.explode("periods").alias(date_column))


def fill_calendar(df: DataFrame, date_column: str, unit: str) -> DataFrame:
    """Add a zero-filled row for each missing period. The output size depends only on the date range."""
    df = checkpoint(df)
    return build_calendar(df, date_column, unit).join(df, date_column, "left").fillna(0)
