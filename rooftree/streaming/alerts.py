"""Alerts for properties whose price drops well below their previous lowest asking price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.operators.joins import broadcast_if_small
from rooftree.schemas import DATE, INT, LONG, build_schema
from rooftree.sources.keyed import MergeOnReadTable
from rooftree.sources.lake import Lake
from rooftree.sources.tables import ParquetTable
from rooftree.sources.updates import append_new_rows
from rooftree.streaming.files import ListingStream, follow_listings
from rooftree.workspace import materialize

DROP_PERCENT = 5

_DAILY_PRICES_SCHEMA = build_schema(id=LONG, ingest_date=DATE, price=LONG)
_ALERTS_SCHEMA = build_schema(_DAILY_PRICES_SCHEMA, previous_low=LONG, alert_no=INT)


def find_record_lows(prices: DataFrame, drop_percent: int = DROP_PERCENT) -> DataFrame:
    """Return the rows where a property's price hit a record low, including its first day.

    `previous_low` is the lowest earlier price. `alert_no` numbers the drops of at least
    `drop_percent` and is null otherwise. `prices` has one row per property and day, so the size
    of a window partition is bounded by the date range.
    """
    property_window = Window.partitionBy("id").orderBy("ingest_date")
    preceding_window = property_window.rowsBetween(Window.unboundedPreceding, -1)
    # Cast to decimal to keep the comparison exact and avoid overflow for any price.
    price, previous_low = (
        F.col(name).cast("decimal(20,0)") for name in ("price", "previous_low")
    )
    is_alert = price * 100 <= previous_low * (100 - drop_percent)
    return (
        prices.withColumn("previous_low", F.min("price").over(preceding_window))
        .where(previous_low.isNull() | (price < previous_low))
        .withColumn(
            "alert_no",
            F.when(is_alert, F.count_if(is_alert).over(property_window)).cast("int"),
        )
    )


def stream_price_drop_alerts(lake: Lake, daily_stream: ListingStream) -> DataFrame:
    """Append each alert once from a stream of complete days, oldest first, and return all alerts.

    State is a log of record lows, which is all that later alerts depend on. It is bucketed by id,
    so each batch can look up its own properties without shuffling the rest.
    """
    path = lake.path("state/record_lows")
    lows = MergeOnReadTable(
        lake.spark,
        path,
        _DAILY_PRICES_SCHEMA,
        lake=lake,
        key="id",
        combine=_get_daily_min_prices,
    )
    alerts = lake.table(
        "marts/price_drop_alerts", build_schema(_ALERTS_SCHEMA, month=DATE), "month"
    )
    follow_listings(
        lake,
        "price_drop_alerts",
        daily_stream,
        lambda step: _process_alert_batch(step.listings, lows, alerts),
    )
    return alerts.read().select(*_ALERTS_SCHEMA.names)


def _get_daily_min_prices(prices: DataFrame) -> DataFrame:
    return prices.groupBy("id", "ingest_date").agg(F.min("price").alias("price"))


def _process_alert_batch(
    batch: DataFrame, lows: ParquetTable, alerts: ParquetTable
) -> None:
    prices = batch.where(F.col("price") > 0).select(*_DAILY_PRICES_SCHEMA.names)
    prices = prices.withColumn("is_new", F.lit(True))
    if lows.exists():
        affected_ids = broadcast_if_small(prices.select("id").distinct())
        previous_lows = lows.read().join(affected_ids, "id", "left_semi")
        prices = prices.unionByName(previous_lows.withColumn("is_new", F.lit(False)))
    daily_prices = prices.groupBy("id", "ingest_date").agg(
        F.min("price").alias("price"), F.bool_or("is_new").alias("is_new")
    )
    new_lows = materialize(find_record_lows(daily_prices).where("is_new"))
    new_alerts = new_lows.dropna(subset="alert_no").withColumn(
        "month", F.trunc("ingest_date", "month")
    )
    append_new_rows(alerts, new_alerts, ["id", "ingest_date"])
    lows.append(new_lows)
