"""Shuffle partition sizing based on row count.

Adaptive query execution sizes tasks by compressed bytes. Narrow rows compress so well that a single task may have to
sort or hash many millions of them, so its memory use grows with the input size.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK_SETTING = "spark.tillbook.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000


def estimate_task_count(df: DataFrame, fan_out: int = 1) -> int:
    """Return a task count that uses every core and bounds the rows per task. ``df`` should be cheap to count.

    ``fan_out`` is the approximate number of output rows per input row.
    """
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(
        math.ceil(df.count() * fan_out / rows_per_task),
        spark.sparkContext.defaultParallelism,
    )
