"""Property price history and price change reports.

Every function first deduplicates to one price per property and day. This bounds each property's
window partition by the number of days, however many records the property has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.functions.listings import date_listed
from rooftree.operators.calendar import fill_gaps
from rooftree.operators.ranking import RowOrdering, deduplicate_by_key
from rooftree.plans.staging import enrich_with_location
from rooftree.schemas import DATE, INT, LONG, build_schema
from rooftree.sources.lake import Lake
from rooftree.sources.tables import ParquetTable

_PRICE_HISTORY_SCHEMA = build_schema(
    id=LONG,
    version_no=INT,
    valid_from=DATE,
    valid_to=DATE,
    price=LONG,
    previous_price=LONG,
)


def build_price_intervals(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each property; `valid_to` is exclusive.

    If a property has several records for one listing date, the latest ingested record is used.
    """
    dated_listings = listings.withColumn("valid_from", date_listed()).dropna(
        subset="valid_from"
    )
    dedup_order = RowOrdering(latest=["ingest_date"], least=["price"])
    property_window = Window.partitionBy("id").orderBy("valid_from")
    return (
        deduplicate_by_key(dated_listings, ["id", "valid_from"], dedup_order)
        .withColumn("previous_price", F.lag("price").over(property_window))
        .where(~F.col("price").eqNullSafe(F.col("previous_price")))
        .withColumn("version_no", F.row_number().over(property_window))
        .withColumn("valid_to", F.lead("valid_from").over(property_window))
        .select(*_PRICE_HISTORY_SCHEMA.names)
    )


def store_price_history(lake: Lake, listings: DataFrame) -> ParquetTable:
    """Overwrite the price history table with `build_price_intervals` output and return it."""
    table = lake.table("marts/price_history", _PRICE_HISTORY_SCHEMA)
    table.overwrite(build_price_intervals(listings))
    return table


def cuts_by_borough(listings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count price cuts and rises by borough and month, with mean relative cut and days to cut.

    Cuts are detected by comparing prices; the site's own `Reduced` label is not trusted.
    """
    valid_listings = enrich_with_location(listings, lookup).where(
        "price > 0 AND date_listed IS NOT NULL"
    )
    property_window = Window.partitionBy("id").orderBy("date_listed")
    old_price = F.col("old_price")
    new_price = F.col("price")
    return (
        deduplicate_by_key(
            valid_listings,
            ["id", "date_listed"],
            RowOrdering(least=["price", "borough"]),
        )
        .withColumn("old_price", F.lag("price").over(property_window))
        .withColumn(
            "days",
            F.datediff("date_listed", F.lag("date_listed").over(property_window)),
        )
        .where(old_price != new_price)
        .groupBy("borough", F.trunc("date_listed", "month").alias("listing_month"))
        .agg(
            F.count_if(new_price < old_price).alias("n_cuts"),
            F.count_if(new_price > old_price).alias("n_rises"),
            F.avg(
                F.when(new_price < old_price, (old_price - new_price) / old_price)
            ).alias("avg_cut_share"),
            F.avg(F.when(new_price < old_price, F.col("days"))).alias(
                "avg_days_to_cut"
            ),
        )
    )


def find_first_cuts(listings: DataFrame) -> DataFrame:
    """Return each property's `first_seen` date and the date of its first price cut.

    `cut_on` is the first ingest date with a price below the initial price, or null if none.
    """
    initial_price = F.min_by("price", "ingest_date").over(Window.partitionBy("id"))
    return (
        listings.groupBy("id", "ingest_date")
        .agg(F.min("price").alias("price"))
        .withColumn(
            "cut_on", F.when(F.col("price") < initial_price, F.col("ingest_date"))
        )
        .groupBy("id")
        .agg(F.min("ingest_date").alias("first_seen"), F.min("cut_on").alias("cut_on"))
    )


def estimate_first_price_survival(listings: DataFrame) -> DataFrame:
    """Estimate the weekly Kaplan-Meier survival curve for time to first price cut.

    Properties without a cut are right-censored at the latest ingest date.
    """
    last_ingest_date = listings.agg(F.max("ingest_date")).scalar()
    duration_days = F.datediff(F.coalesce("cut_on", last_ingest_date), "first_seen")
    weekly_counts = (
        find_first_cuts(listings)
        .withColumn("week_no", F.floor(duration_days / 7).cast("int"))
        .groupBy("week_no")
        .agg(F.count("*").alias("n_ended"), F.count("cut_on").alias("n_cut"))
    )
    weekly_survival = 1 - F.col("n_cut") / F.col("n_at_risk")
    return (
        fill_gaps(weekly_counts, "week_no", start=F.lit(0))
        .withColumn(
            "n_at_risk", F.sum("n_ended").over(Window.orderBy(F.desc("week_no")))
        )
        .withColumn(
            "share_uncut", F.product(weekly_survival).over(Window.orderBy("week_no"))
        )
        .select("week_no", "n_at_risk", "n_cut", "share_uncut")
    )
