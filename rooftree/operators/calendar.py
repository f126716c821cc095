"""Daily and weekly time series, whose length is bounded by date range rather than data volume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    counts: DataFrame, period_col: str, start: Column | None = None
) -> DataFrame:
    """Zero-fill missing dates or integers in `period_col`, from `start` or the first period."""
    previous = F.lag(period_col).over(Window.orderBy(period_col))
    gap_start = F.coalesce(previous + 1, F.col(period_col) if start is None else start)
    spans = counts.withColumn("_from", gap_start)
    filled = spans.withColumn("_step", F.explode(F.sequence("_from", period_col)))
    is_observed = F.col("_step") == F.col(period_col)
    return filled.select(
        F.col("_step").alias(period_col),
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in counts.columns
            if name != period_col
        ),
    )
