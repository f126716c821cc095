"""CLI for the corpus jobs: `python -m rooftree.llm JOB --tables DIR --out DIR`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from rooftree.llm import jobs
from rooftree.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a directory of tables and write the full result as Parquet."""
    args = _build_parser().parse_args(argv)
    args.job(build_session(args.master), args.tables).write.parquet(args.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m rooftree.llm")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            doc = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            subparser.add_argument(
                "--tables", required=True, help="folder of the corpus's tables"
            )
            subparser.add_argument(
                "--out", required=True, help="new folder for the result"
            )
            subparser.set_defaults(job=job)
    return parser
