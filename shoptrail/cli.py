"""Run a query or a job from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from shoptrail.catalog import discover_queries, get_query_description
from shoptrail.session import start_spark
from shoptrail.settings import STUDY, Scorecard, SplitTest, Study
from shoptrail.sources.shop import Source
from shoptrail.streaming.runner import AVAILABLE_NOW, Pace

# Options forwarded to the query as keyword arguments of the same name.
_PASSTHROUGH_OPTIONS = (
    "output",
    "revision",
    "first_month",
    "last_month",
    "redo",
    "by_year",
    "null_safe_total",
    "unit",
)


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    date_range_kwargs = {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST_DAY", "LAST_DAY"),
    }
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "query", nargs="?", help="its name; leave it out to list them all"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to print"
    )
    parser.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the whole result to this new folder, as Parquet",
    )

    source_group = parser.add_argument_group("source")
    source_group.add_argument("--source", metavar="FOLDER", help="where the tables are")
    source_group.add_argument(
        "--format",
        default="parquet",
        help="their file format, or 'stored' for the output of a job",
    )
    source_group.add_argument(
        "--catalog", action="store_true", help="the source is a catalog schema"
    )
    source_group.add_argument(
        "--fold-case", action="store_true", help="read all text in lower case"
    )

    report_group = parser.add_argument_group("reports")
    report_group.add_argument(
        "--cutoff", **date_kwargs, help="cover the sessions before this day"
    )
    report_group.add_argument("--landing-test", **date_range_kwargs)
    report_group.add_argument("--billing-test", **date_range_kwargs)
    report_group.add_argument(
        "--by-year",
        action="store_true",
        help="keep the months or weeks of each year apart",
    )
    report_group.add_argument(
        "--null-safe-total",
        action="store_true",
        help="pool billing pages that earned nothing",
    )
    report_group.add_argument(
        "--unit", choices=["view", "session"], help="what the funnel counts"
    )

    job_group = parser.add_argument_group("jobs and streams")
    job_group.add_argument(
        "--output",
        metavar="FOLDER",
        help="where the job keeps its tables; without it, a trial run",
    )
    job_group.add_argument(
        "--definition",
        type=Path,
        metavar="FILE",
        help="the scorecard's steps and segments, as JSON",
    )
    job_group.add_argument(
        "--revision", help="a new name here makes the board report again"
    )
    job_group.add_argument("--first-month", **date_kwargs, help="of the backfill")
    job_group.add_argument("--last-month", **date_kwargs, help="of the backfill")
    job_group.add_argument(
        "--redo", action="store_true", help="replace months that are already complete"
    )
    job_group.add_argument(
        "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
    )
    job_group.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep the stream running, as in --every '1 minute'",
    )
    return parser


def _build_study_config(args: argparse.Namespace) -> Study:
    def override_dates(test: SplitTest, date_range: list[date] | None) -> SplitTest:
        return (
            replace(test, first_day=date_range[0], last_day=date_range[1])
            if date_range
            else test
        )

    return replace(
        STUDY,
        cutoff=args.cutoff or STUDY.cutoff,
        landing_test=override_dates(STUDY.landing_test, args.landing_test),
        billing_test=override_dates(STUDY.billing_test, args.billing_test),
    )


def _build_query_kwargs(args: argparse.Namespace) -> dict[str, object]:
    query_kwargs = {
        name: getattr(args, name)
        for name in _PASSTHROUGH_OPTIONS
        if getattr(args, name)
    }
    if (study := _build_study_config(args)) != STUDY:
        query_kwargs["study"] = study
    if args.definition:
        query_kwargs["definition"] = Scorecard.from_json(
            args.definition.read_text(encoding="utf-8")
        )
    if (trigger_config := Pace(args.files_per_batch, args.every)) != AVAILABLE_NOW:
        query_kwargs["pace"] = trigger_config
    return query_kwargs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    queries = discover_queries()
    args = parser.parse_args(argv)
    if args.query is None:
        print(
            "\n".join(
                f"{name:32}{get_query_description(queries[name])}"
                for name in sorted(queries)
            )
        )
        return
    if args.query not in queries:
        parser.error(
            f"there is no query {args.query}; run without arguments for the list"
        )
    if not args.source:
        parser.error("--source is required")

    query = queries[args.query]
    try:
        query_kwargs = _build_query_kwargs(args)
    except ValueError as error:
        parser.error(str(error))
    if unsupported := sorted(
        query_kwargs.keys() - inspect.signature(query).parameters.keys()
    ):
        parser.error(f"{args.query} takes no {' or '.join(unsupported)} options")

    source = Source(args.source, args.format, args.catalog, args.fold_case)
    result = query(start_spark(args.local), source, **query_kwargs)
    if args.export:
        result.write.parquet(args.export)
    else:
        result.show(args.rows, truncate=60)
