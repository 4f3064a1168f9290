"""As-of join: match each row to the latest event at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_on, bloom_prefilter, union_all
from tillbook.operators.running import running_max, with_running
from tillbook.storage.workspace import checkpoint


def asof_join(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    output_column: str,
) -> DataFrame:
    """Add ``output_column``, a struct of the matching event's time and value columns, or null if there is no match.

    Ties on time go to the event with the greatest value columns. Null join keys never match.
    Rows and events are unioned into one timeline and scanned once, which avoids a pairwise range join.
    """
    df = checkpoint(df)
    value_columns = [
        column for column in events_df.columns if column not in (*keys, time_column)
    ]
    event_struct = F.struct(time_column, *value_columns).alias("_event")
    candidates_df = bloom_prefilter(events_df.dropna(subset=list(keys)), df, keys)
    timeline_df = union_all(
        [
            candidates_df.select(*keys, time_column, event_struct),
            df.select(*keys, time_column),
        ]
    )
    deduplicated_df = timeline_df.groupBy(*keys, time_column).agg(
        F.max("_event").alias("_event"),
        F.bool_or(F.col("_event").isNull()).alias("_asked"),
    )
    latest_df = with_running(
        deduplicated_df, keys, [time_column], **{output_column: running_max("_event")}
    )
    return join_on(
        df,
        latest_df.filter("_asked").select(*keys, time_column, output_column),
        [*keys, time_column],
        "left",
    )
