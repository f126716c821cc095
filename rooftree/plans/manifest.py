"""Build manifests that track a mart's processed inputs and determine what its next build reads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.sources.journal import CommitLog
from rooftree.sources.lake import Lake
from rooftree.sources.tables import ParquetTable


@dataclass(frozen=True)
class Backlog:
    """The `days` ingested since a mart's last build, to be processed by build `build_no`.

    `needs_history` is true if this is the first build, the lookup has changed, or source rows the
    mart was built from have been replaced.
    """

    mart: ParquetTable
    build_no: int
    days: frozenset[date]
    needs_history: bool
    manifest: dict

    def mark_built(self) -> None:
        """Record that the mart now reflects this backlog."""
        _get_build_journal(self.mart).add(self.manifest)

    def mark_unsettled(self) -> None:
        """Force the next build to read the full history unless this one calls `mark_built`."""
        if self.build_no > 1:
            _get_build_journal(self.mart).add({**self.manifest, "lookup": None})


def compute_lookup_version(lookup: DataFrame) -> str:
    """Return a hash of the lookup columns the marts use, independent of row order."""
    hashes = F.xxhash64(F.to_json(F.struct("postcode", "borough"))).cast(
        "decimal(20, 0)"
    )
    return str(lookup.agg(F.sum(hashes)).first()[0])


def get_backlog(lake: Lake, mart: ParquetTable, lookup_version: str) -> Backlog:
    """Compare the mart's manifest with the listings commit log and `lookup_version`.

    This does not list or read any daily files.
    """
    build_log = _get_build_journal(mart)
    ingest_log = lake.listings.journal
    last_build = build_log.last_number()
    last_commit = ingest_log.last_number()
    manifest = (
        build_log.entry(last_build)
        if last_build
        else {"landing": 0, "lookup": None, "days": []}
    )
    new_commits = [
        ingest_log.entry(number)
        for number in range(manifest["landing"] + 1, last_commit + 1)
    ]
    days = {day for commit in new_commits for day in commit["days"]}
    replaced_days = {day for commit in new_commits for day in commit["replaced"]}
    all_days = sorted({*manifest["days"], *days})
    return Backlog(
        mart,
        last_build + 1,
        frozenset(map(date.fromisoformat, days)),
        needs_history=lookup_version != manifest["lookup"]
        or not replaced_days.isdisjoint(manifest["days"]),
        manifest={"landing": last_commit, "lookup": lookup_version, "days": all_days},
    )


def _get_build_journal(mart: ParquetTable) -> CommitLog:
    """Return the build log, stored in the mart's directory so that replacing the mart clears it."""
    return CommitLog(mart.spark, f"{mart.path}/_builds")
