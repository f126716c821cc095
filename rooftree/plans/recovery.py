"""Strict appends to the features mart, and recovery when a null listing date blocks them."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rooftree.plans.features import append_features
from rooftree.sources.lake import Lake
from rooftree.sources.tables import create_empty_df

log = logging.getLogger(__name__)

_UNDATED_PARTITION = (None,)


@dataclass(frozen=True)
class StrictAppendResult:
    """Result of a strict append. If the mart was frozen, nothing is added and `load_id` is None."""

    was_frozen: bool
    n_appended: int = 0
    load_id: str | None = None


def is_frozen(lake: Lake) -> bool:
    """Return whether the mart contains an undated row, reading only the null-date partition."""
    return not lake.features.read_days(_UNDATED_PARTITION).isEmpty()


def append_strict(lake: Lake, features: DataFrame) -> StrictAppendResult:
    """Append with SQL `NOT IN` semantics, logging a warning if a null date blocks all rows."""
    if is_frozen(lake):
        log.warning(
            "an undated row has frozen the features mart, so nothing was appended"
        )
        return StrictAppendResult(was_frozen=True)
    load_id = append_features(lake, features, strict=True)
    result = StrictAppendResult(
        False, lake.features.read_load(load_id).count(), load_id
    )
    log.info("appended %d rows to the features mart", result.n_appended)
    return result


def quarantine_undated_rows(lake: Lake) -> None:
    """Unblock strict appends by quarantining the mart's undated rows. Dated rows are unaffected.

    Rows are copied per load before they are deleted, so an interrupted run is safe to retry.
    """
    mart = lake.features
    if is_frozen(lake):
        lake.undated_features.replace_partitions(mart.with_loads(_UNDATED_PARTITION))
        mart.replace_days(create_empty_df(lake.spark, mart.schema), _UNDATED_PARTITION)
