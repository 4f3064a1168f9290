"""Size-limited samples for model fitting. Sampling depends only on row contents, not on order or partitioning."""

import ctypes
import gc
import sys

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup_join
from tillbook.storage.workspace import scratch_tables

# Maximum fraction of a sample's byte budget that a single text may use.
_MAX_SAMPLE_FRACTION = 0.125


def _downsample_by_hash(
    df: DataFrame, key_col: str, target_rows: int, stratum_col: str | None
) -> DataFrame:
    """Sample roughly ``target_rows`` rows, adding a ``_place`` sort key derived from the hash of ``key_col``."""
    if stratum_col is None:
        weighted_df = df.withColumn("_population", F.lit(df.count()))
    else:
        counts_df = df.groupBy(stratum_col).count()
        population = (F.col("count") * counts_df.count()).alias("_population")
        weighted_df = lookup_join(
            df, counts_df.select(stratum_col, population), [stratum_col]
        )
    position = (F.xxhash64(key_col) / 2.0**64 + 0.5) * F.col("_population")
    return weighted_df.select(*df.columns, position.alias("_place")).filter(
        F.col("_place") <= target_rows
    )


def draw_rows(
    df: DataFrame, key_col: str, max_rows: int, stratum_col: str | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows by key hash, with an equal quota per stratum. Intended for small rows."""
    sampled_df = _downsample_by_hash(df, key_col, max_rows, stratum_col).distinct()
    return sampled_df.orderBy("_place", *df.columns).limit(max_rows).drop("_place")


def collect_texts(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect distinct rows in pseudorandom order up to the row or byte limit, without truncating ``text``.

    Rows are selected using only hashes and sizes, so the potentially large texts never pass through a single task.
    """
    text_bytes = F.octet_length("text")
    other_cols = df.drop("text").columns
    helper_cols = {
        "_row": F.monotonically_increasing_id(),
        "_hash": F.xxhash64(F.lit("order"), "text"),
        "_size": text_bytes,
    }
    window = Window.orderBy("_hash", *other_cols)
    with scratch_tables(df.sparkSession) as store:
        eligible_df = store(
            df.filter(text_bytes <= max_bytes * _MAX_SAMPLE_FRACTION)
            .distinct()
            .withColumns(helper_cols)
        )
        candidates_df = (
            eligible_df.drop("text").orderBy("_hash", *other_cols).limit(max_rows)
        )
        ranked_df = candidates_df.withColumns(
            {
                "_rank": F.row_number().over(window),
                "_filled": F.sum("_size").over(window),
            }
        )
        selected_df = ranked_df.filter(F.col("_filled") <= max_bytes).select(
            "_row", "_rank"
        )
        return (
            eligible_df.join(F.broadcast(selected_df), "_row")
            .toArrow()
            .sort_by("_rank")
            .select(df.columns)
        )


def sample_texts(
    df: DataFrame, max_rows: int, max_bytes: int, stratum_col: str | None = None
) -> pa.Table:
    """Sample rows by the hash of ``text``, with an equal quota per stratum, and pass them to ``collect_texts``."""
    return collect_texts(
        _downsample_by_hash(df, "text", max_rows, stratum_col).drop("_place"),
        max_rows,
        max_bytes,
    )


def release_freed_memory() -> None:
    """Return memory freed after sampling and fitting to the OS. Allocators would otherwise retain it across jobs."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
