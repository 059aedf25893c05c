"""Small dimensions and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSION_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a frame (from file sizes and statistics)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = DIMENSION_BYTE_LIMIT) -> DataFrame:
    """Broadcast `df` only when its estimated size is at most `max_bytes`.

    The estimate comes from the plan's statistics, so the check runs no job.
    Above the bound the frame is returned unhinted and Spark (with AQE)
    picks a shuffle join instead.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def values(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A literal relation (headings, bucket lists, rate tables)."""
    return spark.createDataFrame(rows, schema)
