"""Time-series reports on prices and inventory by borough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.operators.ordered import compute_exact_quantiles
from rooftree.operators.ranking import RowOrdering
from rooftree.plans.staging import RECENCY_COLUMNS, enrich_with_location

_SHORTEST_MONTH_DAYS = 28


def _get_lowest_prices(staged_df: DataFrame, period: Column) -> DataFrame:
    """Return each property's minimum price per borough and period."""
    valid_df = staged_df.dropna(subset=["borough", "date_listed"])
    return valid_df.groupBy("borough", period, "id").agg(F.min("price").alias("price"))


def compute_monthly_medians(staged_df: DataFrame) -> DataFrame:
    """Compute each borough's exact monthly median price and its month-over-month ratio."""
    prices_df = _get_lowest_prices(
        staged_df, F.trunc("date_listed", "month").alias("listing_month")
    )
    month_window = Window.partitionBy("borough").orderBy("listing_month")
    is_consecutive = F.lag("listing_month").over(month_window) == F.add_months(
        "listing_month", -1
    )
    previous_median = F.when(is_consecutive, F.lag("median_price").over(month_window))
    group_cols = ["borough", "listing_month"]
    return compute_exact_quantiles(
        prices_df, group_cols, F.col("price"), {"median_price": 0.5}
    ).select(
        *group_cols,
        F.col("n_rows").alias("n_properties"),
        "median_price",
        F.try_divide("median_price", previous_median).alias("ratio_to_previous"),
    )


def compute_rolling_prices(staged_df: DataFrame, days: int = 28) -> DataFrame:
    """Compute rolling listing counts, property counts and mean price per borough and listing date.

    The window covers the last `days` days. The exact distinct property count is a running sum of
    daily deltas, which avoids collecting sets of ids: each listing emits +1 on its listing date
    and -1 when it expires or is superseded by the property's next listing.
    """
    day = F.col("day")
    next_listing_day = F.lead(day).over(
        Window.partitionBy("borough", "id").orderBy(day)
    )
    entry_event = (day, F.col("price"), F.lit(1))
    exit_event = (F.col("leaves"), F.lit(None), F.lit(-1))
    daily_df = (
        _get_lowest_prices(staged_df, F.unix_date("date_listed").alias("day"))
        .withColumn("leaves", F.least(next_listing_day, day + days))
        .select(
            "borough",
            F.stack(F.lit(2), *entry_event, *exit_event).alias(
                "day", "price", "change"
            ),
        )
        .groupBy("borough", day)
        .agg(
            F.count("price").alias("n_listings"),
            F.sum(F.col("price").cast("double")).alias("total"),
            F.sum("change").alias("change"),
        )
    )
    cumulative_window = Window.partitionBy("borough").orderBy(day)
    rolling_window = cumulative_window.rangeBetween(1 - days, 0)
    rolling_count = F.sum("n_listings").over(rolling_window)
    return daily_df.select(
        "borough",
        F.date_from_unix_date(day).alias("date_listed"),
        "n_listings",
        rolling_count.alias(f"n_listings_{days}d"),
        F.sum("change").over(cumulative_window).alias(f"n_properties_{days}d"),
        F.try_divide(F.sum("total").over(rolling_window), rolling_count).alias(
            f"avg_price_{days}d"
        ),
    ).where(F.col("n_listings") > 0)


def compute_month_end_stock(
    listings_df: DataFrame, lookup_df: DataFrame, days: int = 60
) -> DataFrame:
    """Compute each borough's active property count and mean price as of each month end.

    A property is active if it was seen in the last `days` days. Listings are deduplicated to one
    row per property and ingest month. Each row is then carried forward over the next few month
    ends until it expires or is superseded.
    """
    latest_record = RowOrdering(RECENCY_COLUMNS, ["price", "borough"]).best(
        "price", "borough"
    )
    history_window = Window.partitionBy("id").orderBy("month")
    snapshots_df = (
        enrich_with_location(listings_df, lookup_df)
        .groupBy("id", F.last_day("ingest_date").alias("month"))
        .agg(latest_record.alias("best"), F.max("ingest_date").alias("last_seen"))
        .withColumns(
            {
                "best": F.min("best").over(history_window),
                "replaced": F.lead("month").over(history_window),
            }
        )
    )
    month_offsets = range(days // _SHORTEST_MONTH_DAYS + 1)
    candidate_dates = F.array(
        *(F.last_day(F.add_months("month", offset)) for offset in month_offsets)
    )
    month_ends_df = listings_df.select(
        F.last_day("ingest_date").alias("month_end")
    ).distinct()
    return (
        snapshots_df.withColumn("month_end", F.explode(candidate_dates))
        .where(F.col("month_end") < F.least("replaced", F.date_add("last_seen", days)))
        .groupBy("month_end", "best.borough")
        .agg(F.count("*").alias("n_properties"), F.avg("best.price").alias("avg_price"))
        .join(month_ends_df, "month_end")
    )
