"""Quality checks on the daily files: column profiles, value validity, timeliness and key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rooftree.functions.listings import (
    LATE_DAYS,
    date_listed,
    normalize_label,
    postcode,
    text_digest,
)
from rooftree.operators.calendar import fill_gaps
from rooftree.operators.joins import clear_partitioning
from rooftree.schemas import BINARY, DOUBLE, LISTING, LONG, STATION_NAMES, TEXT
from rooftree.workspace import materialize

# The values that the feed's documentation allows, in lower case and with spaces between words.
DOCUMENTED_VALUES = {
    "listing_type": ("added", "reduced"),
    "property_type": (
        "bungalow",
        "detached",
        "flat",
        "park home",
        "semi detached",
        "terraced",
    ),
    "tenure_type": ("leasehold", "freehold", "share of freehold", "commonhold"),
}

# Maximum lag in days from listing date to ingestion for a row to count as on time.
ON_TIME_DAYS = 1

_LONG_TEXT_BYTES = 100
_SKETCH_GROUPS = 256


def profile_columns(listings: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and the numeric range per day and listing column.

    All columns share one scan and one shuffle, keyed by value to avoid skew on any day or column.
    """
    stack_args = [
        arg
        for index, field in enumerate(LISTING)
        for arg in (F.lit(index), *_typed_value_columns(field))
    ]
    unpivoted = F.stack(F.lit(len(LISTING)), *stack_args).alias(
        "column_no", "whole", "real", "text"
    )
    numeric_value = F.coalesce(F.col("whole").cast("double"), "real")
    is_null = numeric_value.isNull() & F.col("text").isNull()
    return (
        listings.select("ingest_date", unpivoted)
        .groupBy("ingest_date", "column_no", "whole", "real", "text")
        .count()
        .groupBy(
            "ingest_date", F.lit(LISTING.names)[F.col("column_no")].alias("column_name")
        )
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("n_null"),
            F.count_if(~is_null).alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def _typed_value_columns(field: StructField) -> list[Column]:
    """Return bigint, double and binary columns: one holds the field's value, the others are null."""
    value, data_type = F.col(field.name), field.dataType
    if data_type == TEXT:
        is_long_text = F.octet_length(value) > _LONG_TEXT_BYTES
        value, data_type = (
            F.when(is_long_text, text_digest(value)).otherwise(value.cast(BINARY)),
            BINARY,
        )
    return [
        value if target == data_type else F.lit(None).cast(target)
        for target in (LONG, DOUBLE, BINARY)
    ]


def find_undocumented_values(listings: DataFrame) -> DataFrame:
    """Return undocumented values, including nulls, with their counts and first-seen date."""
    normalized_value = normalize_label(F.col("bad_value"))
    is_documented = F.lit(False)
    for column, values in DOCUMENTED_VALUES.items():
        is_documented |= (F.col("column_name") == column) & normalized_value.isin(
            *values
        )
    return (
        listings.unpivot(
            ["id", "ingest_date"], list(DOCUMENTED_VALUES), "column_name", "bad_value"
        )
        .where(F.col("bad_value").isNull() | ~is_documented)
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
            F.min("ingest_date").alias("first_seen"),
        )
    )


def measure_lateness(listings: DataFrame) -> DataFrame:
    """Count each daily file's rows by ingestion lag, and the mart partitions the file affects."""
    lag = F.datediff("ingest_date", "date_listed")
    return (
        listings.withColumn("date_listed", date_listed())
        .groupBy("ingest_date")
        .agg(
            F.count_if(lag.isNull()).alias("n_undated"),
            F.count_if(lag < 0).alias("n_ahead"),
            F.count_if(lag.between(0, ON_TIME_DAYS)).alias("n_on_time"),
            F.count_if(lag.between(ON_TIME_DAYS + 1, LATE_DAYS)).alias("n_late"),
            F.count_if(lag > LATE_DAYS).alias("n_very_late"),
            F.max(lag).alias("max_lag_days"),
            F.count_distinct("date_listed").alias("n_dates"),
        )
    )


def summarise_daily_activity(listings: DataFrame) -> DataFrame:
    """Count rows, new properties, additions and reductions per day, including days with no file."""
    listing_type = F.col("listing_type")
    is_first_day = F.col("ingest_date") == F.min("ingest_date").over(
        Window.partitionBy("id")
    )
    daily_counts = (
        listings.groupBy("id", "ingest_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_or(listing_type == "Added").alias("is_added"),
            F.bool_or(listing_type == "Reduced").alias("is_reduced"),
        )
        .withColumn("is_new", is_first_day)
        .groupBy("ingest_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_if("is_new").alias("n_new_ids"),
            F.count_if("is_added").alias("n_added"),
            F.count_if("is_reduced").alias("n_reduced"),
        )
    )
    running_total = (
        F.sum("n_new_ids").over(Window.orderBy("ingest_date")).alias("n_ids_so_far")
    )
    return fill_gaps(daily_counts, "ingest_date").select(
        "ingest_date", "n_rows", "n_new_ids", running_total, "n_added", "n_reduced"
    )


def detect_volume_anomalies(
    listings: DataFrame, weeks: int = 4, max_ratio: float = 2.0
) -> DataFrame:
    """Flag days whose file is `missing`, or too `small` or `large` by a factor above `max_ratio`.

    Agents list less at weekends, so the baseline is the median row count for the same weekday over
    the preceding `weeks`. A day with less history is reported only if it is missing.
    """
    weekday_window = Window.partitionBy(F.weekday("ingest_date")).orderBy("ingest_date")
    lookback = weekday_window.rowsBetween(-weeks, -1)
    median = F.when(
        F.count("*").over(lookback) == weeks, F.percentile("n_rows", 0.5).over(lookback)
    )
    n_rows = F.col("n_rows")
    baseline = F.col("usual_rows")
    anomaly_type = (
        F.when(n_rows == 0, "missing")
        .when(n_rows * max_ratio < baseline, "small")
        .when(n_rows > baseline * max_ratio, "large")
    )
    daily_counts = listings.groupBy("ingest_date").agg(F.count("*").alias("n_rows"))
    return (
        fill_gaps(daily_counts, "ingest_date")
        .withColumn("usual_rows", median)
        .withColumn("finding", anomaly_type)
        .dropna(subset="finding")
    )


def find_station_name_variants(listings: DataFrame) -> DataFrame:
    """Find station names that differ from a more common one only in case or surrounding spaces.

    The stations mart treats each variant as a separate station, so it drops properties with a rare
    spelling. `n_properties` counts the ids with that variant in any of the three station columns.
    """
    name_counts = materialize(
        listings.select("id", F.explode(F.array(*STATION_NAMES)).alias("station"))
        .groupBy("station")
        .agg(F.count_distinct("id").alias("n_properties"))
        .withColumn("folded", F.lower(F.trim("station")))
    )
    sort_key = F.struct((-F.col("n_properties")).alias("rarity"), "station")
    canonical_names = name_counts.groupBy("folded").agg(
        F.min(sort_key)["station"].alias("usual_spelling")
    )
    return (
        name_counts.join(clear_partitioning(canonical_names), "folded")
        .where("station != usual_spelling")
        .select("station", "usual_spelling", "n_properties")
    )


def find_leaked_descriptions(listings: DataFrame) -> DataFrame:
    """Count rows per property and day that probably contain another listing's description.

    An earlier scraper reused the previous page's description when a page had none. A property is
    flagged if it shares a description with another on the same day and also has a different one.
    """
    description_key = ["ingest_date", "digest"]
    description_counts = materialize(
        listings.where(F.col("description") != "")
        .groupBy("id", "ingest_date", text_digest(F.col("description")).alias("digest"))
        .count()
    )
    shared_descriptions = (
        description_counts.groupBy(*description_key)
        .agg(
            F.min("id").alias("least_id"),
            F.min_by("count", "id").alias("least_count"),
            F.count("*").alias("n_ids"),
        )
        .where(F.col("n_ids") > 1)
    )
    # Pair the group's minimum id with every other id in both directions. This finds each id's
    # smallest match without an all-pairs self-join.
    symmetric_pairs = F.stack(
        F.lit(2), "id", "count", "least_id", "least_id", "least_count", "id"
    )
    candidates = (
        description_counts.join(
            clear_partitioning(shared_descriptions), description_key
        )
        .where(F.col("id") != F.col("least_id"))
        .select(*description_key, symmetric_pairs.alias("id", "n_rows", "other_id"))
        .groupBy("id", *description_key, "n_rows")
        .agg(F.min("other_id").alias("other_id"))
        .groupBy("id", "ingest_date")
        .agg(
            F.sum("n_rows").alias("n_suspect_rows"), F.min("other_id").alias("other_id")
        )
    )
    multi_description_ids = (
        description_counts.groupBy("id")
        .agg(F.count_distinct("digest").alias("n_descriptions"))
        .where(F.col("n_descriptions") > 1)
    )
    return candidates.join(multi_description_ids, "id")


def find_frequent_keys(listings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the most frequent postcodes, stations and agents in one scan using top-k sketches.

    Every value in at least `min_share` of the rows is returned, and none below half that share.
    The error in each count is less than `min_share / 10` of the total row count.
    """
    dimensions = ["postcode", "nearest_station", "estate_agent"]
    max_tracked = int(40 / min_share)
    top_k = int(2 / min_share)
    # Merge sketches in two stages so that no single task receives one from every other task.
    sketches = (
        listings.withColumn("postcode", postcode())
        .withColumn("merge_group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("n_total"),
            *(
                F.expr(f"approx_top_k_accumulate({name}, {max_tracked}) {name}")
                for name in dimensions
            ),
        )
        # Unlike a global `agg`, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit("feed"))
        .agg(
            F.sum("n_total").alias("n_total"),
            *(
                F.expr(f"approx_top_k_combine({name}, {max_tracked}) {name}")
                for name in dimensions
            ),
        )
    )
    top_values = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        sketches.unpivot("n_total", dimensions, "dimension", "sketch")
        .select("dimension", top_values.alias("key_value", "approx_rows"), "n_total")
        .where(F.col("key_value").isNotNull())
        .where(F.col("approx_rows") >= F.col("n_total") * (0.75 * min_share))
    )
