"""Command-line interface, with one subcommand per step that a scheduler runs against a lake."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from rooftree.ingest.archive import import_archive, summarize_landed_listings
from rooftree.ingest.batches import land_batches, replay_failed_batches
from rooftree.ingest.daily import Crawl, run_ingest
from rooftree.ingest.lookup import parse_release, read_release
from rooftree.models import cuts, prices
from rooftree.models.store import load_model
from rooftree.plans.build import (
    MODELS,
    build_lake,
    build_models,
    summarise_models,
    run_daily_cycle,
)
from rooftree.plans.recovery import is_frozen, quarantine_undated_rows
from rooftree.plans.serving import serve_features, create_staging_views, serve_stations
from rooftree.plans.staging import filter_by_ingest_date
from rooftree.registry import all_jobs
from rooftree.reports import dashboard
from rooftree.session import build_session
from rooftree.sources.catalog import register_sources
from rooftree.sources.inputs import read_input, read_pages
from rooftree.sources.lake import Lake
from rooftree.streaming import alerts, crawl, marts
from rooftree.streaming.files import stream_daily_files, stream_input

log = logging.getLogger(__name__)

# Dashboard page name -> (page function, source mart).
_DASHBOARD_PAGES = {
    "summary": (dashboard.summary_page, "features"),
    "stations": (dashboard.stations_page, "stations"),
    "leasehold": (dashboard.leasehold_page, "features"),
    "daily": (dashboard.daily_prices, "features"),
}

# Streaming jobs that read the lake's daily files and postcode lookup.
_MART_STREAMS = {
    "features": marts.follow_features,
    "stations": marts.follow_stations,
    "station-history": marts.follow_station_history,
    "weekly-prices": marts.follow_weekly_prices,
    "price-drops": lambda lake, stream, _lookup: alerts.stream_price_drop_alerts(
        lake, stream
    ),
}

# Crawl stream name -> (streaming job, input tables).
_CRAWL_STREAMS = {
    "pages": (crawl.follow_pages, ["listing_pages"]),
    "link-fetches": (crawl.follow_link_fetches, ["search_pages", "listing_pages"]),
    "fetch-health": (crawl.follow_fetch_health, ["listing_pages"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rooftree").setLevel(logging.INFO)
    return args.command(args) or 0


def _ingest(args: argparse.Namespace) -> None:
    """Land the listings linked from a crawl's search pages, publish the lookup, register both."""
    lake = _lake(args)
    if args.lookup_csv:
        release = read_release(lake.spark, args.lookup_csv)
    else:
        release = parse_release(read_input(lake.spark, args.tables, "postcode_csv"))
    run_ingest(
        lake, Crawl.read(lake.spark, args.tables), release, test_mode=args.test_mode
    )


def _land(args: argparse.Namespace) -> int:
    """Land scraped batches that pass schema validation. Exit with 1 if any were quarantined."""
    lake = _lake(args)
    errors = land_batches(
        lake, read_input(lake.spark, args.tables, "scraped_rows")
    ).errors
    register_sources(lake)
    for error in errors:
        log.error("%s", error)
    return 1 if errors else 0


def _replay(args: argparse.Namespace) -> None:
    """Reprocess the dates on which every scraped batch failed, setting invalid values to null."""
    lake = _lake(args)
    result = replay_failed_batches(lake)
    register_sources(lake)
    log.info(
        "recovered %d rows, left %d",
        result.recovered.count(),
        result.left_behind.count(),
    )


def _import(args: argparse.Namespace) -> None:
    """Import an archive of YYYY-MM-DD.parquet files and its postcode lookup."""
    lake = _lake(args)
    import_archive(lake, args.archive, args.lookup_csv)
    _write_or_show(summarize_landed_listings(lake), args.out)


def _build(args: argparse.Namespace) -> None:
    """Update the marts from the lake's daily files, and register the marts and views."""
    lake = _lake(args)
    lookup = _read_published_lookup(lake)
    options = {"full_refresh": args.full_refresh}
    if args.strict:
        create_staging_views(lake)
        history = lake.listings.read()
        result = build_models(
            lake, history, lookup, args.select, strict=True, **options
        )
        if is_frozen(lake):
            log.warning(
                "an undated row blocks strict appends to the features mart; run `thaw`"
            )
    else:
        result = build_lake(lake, lookup, args.select, **options)
    if args.summary:
        summarise_models(lake, result.built).show(truncate=False)


def _compact(args: argparse.Namespace) -> None:
    """Compact the small files in both marts without changing their rows."""
    lake = _lake(args)
    for mart, serve in (
        (lake.features, serve_features),
        (lake.stations, serve_stations),
    ):
        log.info("compacted %d days of %s", len(mart.compact()), mart.home)
        serve(lake)


def _quarantine_undated(args: argparse.Namespace) -> None:
    """Quarantine the features mart's undated rows, which block strict appends."""
    lake = _lake(args)
    quarantine_undated_rows(lake)
    serve_features(lake)


def _run_incremental(args: argparse.Namespace) -> None:
    """Land new listing pages, then append the new rows to both marts."""
    lake = _lake(args)
    pages = read_pages(lake.spark, args.tables, "listing_pages")
    appended = run_daily_cycle(lake, pages, _read_published_lookup(lake))
    log.info("appended %d rows to the features mart", appended.count())


def _stream_daily_files(args: argparse.Namespace) -> None:
    """Update a table from the daily files that its stream has not yet processed."""
    lake = _lake(args)
    stream = stream_daily_files(
        lake, max_landings=args.max_days, max_days=args.max_days
    )
    _MART_STREAMS[args.stream](lake, stream, _read_published_lookup(lake))


def _stream_crawl(args: argparse.Namespace) -> None:
    """Update a table from the fetched pages that its stream has not yet processed."""
    lake = _lake(args)
    job, tables = _CRAWL_STREAMS[args.stream]
    job(
        lake,
        *(
            stream_input(lake.spark, args.tables, name, args.max_files)
            for name in tables
        ),
    )


def _dashboard(args: argparse.Namespace) -> None:
    """Compute a dashboard page from the lake's marts."""
    build_page, mart = _DASHBOARD_PAGES[args.page]
    filters = dashboard.DashboardFilter(args.date_from, args.date_to, args.borough)
    _write_or_show(build_page(getattr(_lake(args), mart).read(), filters), args.out)


def _train(args: argparse.Namespace) -> None:
    """Train a model on listings before the cutoff date, evaluate it on later ones, and save it."""
    lake = _lake(args)
    listings = lake.listings.read()
    if args.model == prices.MODEL_NAME:
        prices.train(
            lake,
            prices.get_priced_properties(listings, _read_published_lookup(lake)),
            args.before,
        )
    else:
        cuts.train(lake, cuts.label_first_observations(listings), args.before)


def _score(args: argparse.Namespace) -> None:
    """Score properties ingested after the cutoff date with a saved model."""
    lake = _lake(args)
    listings = lake.listings.read()
    if args.model == prices.MODEL_NAME:
        model = prices.load(lake)
        recent = filter_by_ingest_date(listings, args.after, None)
        scored = prices.predict(
            model, prices.get_priced_properties(recent, _read_published_lookup(lake))
        )
    else:
        model = load_model(lake, cuts.MODEL_NAME)
        observations = cuts.label_first_observations(listings)
        scored = cuts.predict(
            model, observations.where(observations.first_seen > args.after)
        )
    _write_or_show(scored, args.out)


def _run(args: argparse.Namespace) -> None:
    """Run a job on a directory of input tables, or on a lake's listings and lookup."""
    dates = {name: date.fromisoformat(value) for name, value in args.day}
    _write_or_show(
        all_jobs()[args.job](build_session(args.master), args.tables, **dates), args.out
    )


def _list_jobs(_args: argparse.Namespace) -> None:
    """List the jobs available to `run`."""
    for name, job in all_jobs().items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")


def _lake(args: argparse.Namespace) -> Lake:
    return Lake(build_session(args.master), args.lake, args.database)


def _read_published_lookup(lake: Lake) -> DataFrame:
    lookup = lake.lookup.read()
    if lookup.isEmpty():
        raise SystemExit(
            f"no lookup is published in {lake.root}; run `ingest` or `import` first"
        )
    return lookup


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    lake, tables, out = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--database", default=Lake.database, help="its database in the catalog"
    )
    tables.add_argument("--tables", required=True, help="folder of the input tables")
    out.add_argument(
        "--out", help="write the result to this new folder instead of showing its top"
    )

    parser = argparse.ArgumentParser(prog="rooftree")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    date_opts = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        doc = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=doc, description=doc
        )
        subparser.set_defaults(command=handler)
        return subparser

    ingest = add_command("ingest", _ingest, lake, tables)
    ingest.add_argument(
        "--lookup-csv", help="CSV file to publish instead of table postcode_csv"
    )
    ingest.add_argument(
        "--test-mode", action="store_true", help="follow first result pages only"
    )

    add_command("land", _land, lake, tables)
    add_command("replay", _replay, lake)

    archive = add_command("import", _import, lake, out)
    archive.add_argument("archive", help="folder of the files")
    archive.add_argument(
        "--lookup-csv", required=True, help="CSV file of the postcode lookup"
    )

    build = add_command("build", _build, lake)
    build.add_argument("--select", nargs="+", choices=MODELS, default=MODELS)
    build.add_argument("--full-refresh", action="store_true", help="replace the marts")
    build.add_argument("--strict", action="store_true", help="append by SQL's NOT IN")
    build.add_argument(
        "--summary", action="store_true", help="count the rows of every model"
    )

    add_command("cycle", _run_incremental, lake, tables)
    add_command("compact", _compact, lake)
    add_command("thaw", _quarantine_undated, lake)

    stream = add_command("follow-files", _stream_daily_files, lake)
    stream.add_argument("stream", choices=_MART_STREAMS)
    stream.add_argument(
        "--max-days", type=int, default=31, help="days to take in one step"
    )

    stream = add_command("follow-crawl", _stream_crawl, lake, tables)
    stream.add_argument("stream", choices=_CRAWL_STREAMS)
    stream.add_argument(
        "--max-files", type=int, help="files per batch; by default all at once"
    )

    page = add_command("dashboard", _dashboard, lake, out)
    page.add_argument("page", choices=_DASHBOARD_PAGES)
    page.add_argument(
        "--from", dest="date_from", help="first listing date", **date_opts
    )
    page.add_argument("--to", dest="date_to", help="last listing date", **date_opts)
    page.add_argument("--borough", action="append", help="may be given several times")

    train = add_command("train", _train, lake)
    score = add_command("score", _score, lake, out)
    for model_parser in (train, score):
        model_parser.add_argument("model", choices=[prices.MODEL_NAME, cuts.MODEL_NAME])
    train.add_argument(
        "--before", required=True, help="first day not to learn from", **date_opts
    )
    score.add_argument(
        "--after", required=True, help="last day not to score", **date_opts
    )

    job = add_command("run", _run, tables, out)
    job.add_argument("job", choices=all_jobs(), metavar="job")
    job.add_argument(
        "--day",
        nargs=2,
        action="append",
        default=[],
        metavar=("PARAMETER", "YYYY-MM-DD"),
        help="set a date that the job takes, such as listed_from",
    )
    add_command("jobs", _list_jobs)
    return parser
