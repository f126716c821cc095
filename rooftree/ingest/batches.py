"""Validate scraped batches against the listing schema and land those that pass.

A batch consists of all scraped rows with the same `run_date` and `attempt`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.concurrency import run_concurrently
from rooftree.operators.conform import apply_types, flag_faults
from rooftree.operators.joins import broadcast_if_small
from rooftree.schemas import LISTING
from rooftree.sources.lake import BATCH_KEY, Lake
from rooftree.sources.tables import get_distinct_dates
from rooftree.workspace import materialize


class BatchSchemaError(ValueError):
    """A scraped batch contains rows that do not conform to the listing schema."""

    def __init__(
        self, run_date: date, attempt: int, n_bad: int, quarantine_path: str
    ) -> None:
        super().__init__(
            f"attempt {attempt} of {run_date} has {n_bad} rows that do not fit the listing "
            f"schema; the whole batch is set aside in {quarantine_path}"
        )
        self.run_date = run_date
        self.attempt = attempt
        self.n_bad = n_bad


@dataclass(frozen=True)
class BatchValidationResult:
    """Validation outcome: one status row per batch and one error per failed batch."""

    verdicts: DataFrame
    errors: tuple[BatchSchemaError, ...]

    def raise_for_failures(self) -> None:
        """Raise an `ExceptionGroup` of all errors if any batch failed."""
        if self.errors:
            raise ExceptionGroup("batches failed the schema check", self.errors)


@dataclass(frozen=True)
class ReplayResult:
    """Replay outcome: typed recovered rows with `n_nulled` and rejected rows with `bad_columns`."""

    recovered: DataFrame
    left_behind: DataFrame


def validate_batches(scraped: DataFrame) -> DataFrame:
    """Return one status row per batch. A single invalid row fails the whole batch."""
    is_valid = F.col("n_bad") == 0
    return (
        flag_faults(scraped, LISTING)
        .groupBy(*BATCH_KEY)
        .agg(F.count("*").alias("n_rows"), F.count("bad_columns").alias("n_bad"))
        .withColumn("status", F.when(is_valid, "succeeded").otherwise("failed"))
        .withColumn("n_landed", F.when(is_valid, F.col("n_rows")).otherwise(0))
    )


def validate_and_store_batches(lake: Lake, scraped: DataFrame) -> BatchValidationResult:
    """Cast and store valid batches, and quarantine failed batches whole and unchanged."""
    result = _quarantine_failed_batches(lake, scraped)
    passed = result.verdicts.where(F.col("n_bad") == 0)
    lake.succeeded_batches.replace_partitions(
        apply_types(_filter_to_batches(scraped, passed), LISTING)
    )
    return result


def land_batches(lake: Lake, scraped: DataFrame) -> BatchValidationResult:
    """Overwrite the listings for each valid batch's date; failed batches leave them unchanged.

    If a date has several valid attempts, only the latest is written, as it would replace the rest.
    """
    result = _quarantine_failed_batches(lake, scraped)
    passed = result.verdicts.where(F.col("n_bad") == 0)
    latest = passed.groupBy("run_date").agg(F.max("attempt").alias("attempt"))
    typed = apply_types(_filter_to_batches(scraped, latest), LISTING)
    lake.listings.replace_days(
        _rename_to_landing_columns(typed), get_distinct_dates(latest, "run_date")
    )
    return result


def replay_failed_batches(lake: Lake) -> ReplayResult:
    """Recover each date on which every batch failed, using its latest attempt's CSV files.

    Rows with an invalid id or price are quarantined with a list of their invalid columns. The other
    rows have invalid values set to null and overwrite their date as a valid batch would. The replay
    is idempotent and does not modify the CSV files.
    """
    failed = lake.failed_batches.read()
    attempts = materialize(failed.select(*BATCH_KEY).distinct())
    run_dates = get_distinct_dates(attempts, "run_date")
    landed = (
        lake.listings.read_days(run_dates)
        .select("ingest_date", "source_attempt")
        .dropna()
    )
    passed = (
        lake.succeeded_batches.read_days(run_dates).select(*BATCH_KEY).union(landed)
    )
    replay_candidates = attempts.join(
        passed.subtract(attempts), "run_date", "left_anti"
    )
    latest = replay_candidates.groupBy("run_date").agg(
        F.max("attempt").alias("attempt")
    )

    flagged = materialize(flag_faults(_filter_to_batches(failed, latest), LISTING))
    bad_cols = F.coalesce(F.split("bad_columns", ","), F.array())
    is_rejected = F.arrays_overlap(
        bad_cols, F.lit([f.name for f in LISTING if not f.nullable])
    )
    recovered = apply_types(flagged.where(~is_rejected), LISTING)
    recovered = recovered.withColumn("n_nulled", F.size(bad_cols)).drop("bad_columns")
    result = ReplayResult(recovered, flagged.where(is_rejected))
    run_concurrently(
        lake.spark,
        lambda: lake.listings.replace_days(
            _rename_to_landing_columns(recovered),
            get_distinct_dates(recovered, "run_date"),
        ),
        lambda: lake.quarantined_rows.replace_partitions(result.left_behind),
    )
    return result


def quarantine_rows(lake: Lake, scraped: DataFrame) -> DataFrame:
    """Cast and store valid rows, and quarantine invalid rows unchanged with their `bad_columns`.

    Returns all rows cast to the listing schema, with `is_accepted` and `bad_columns`.
    """
    flagged = flag_faults(scraped, LISTING).withColumn(
        "is_accepted", F.isnull("bad_columns")
    )
    typed = apply_types(flagged, LISTING)
    run_concurrently(
        lake.spark,
        lambda: lake.accepted_rows.replace_partitions(typed.where("is_accepted")),
        lambda: lake.quarantined_rows.replace_partitions(
            flagged.where("NOT is_accepted")
        ),
    )
    return typed


def _quarantine_failed_batches(lake: Lake, scraped: DataFrame) -> BatchValidationResult:
    statuses = materialize(validate_batches(scraped))
    failed = statuses.where(F.col("n_bad") > 0)
    errors = tuple(
        BatchSchemaError(
            batch.run_date, batch.attempt, batch.n_bad, lake.failed_batches.path
        )
        for batch in sorted(failed.collect())
    )
    if errors:
        lake.failed_batches.replace_partitions(_filter_to_batches(scraped, failed))
    return BatchValidationResult(statuses, errors)


def _rename_to_landing_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"run_date": "ingest_date", "attempt": "source_attempt"}
    )


def _filter_to_batches(scraped: DataFrame, batches: DataFrame) -> DataFrame:
    batch_keys = broadcast_if_small(batches.select(*BATCH_KEY))
    return scraped.join(batch_keys, list(BATCH_KEY), "left_semi")
