"""Apply one corpus operator to a folder of tables from the command line."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from shoptrail.catalog import get_query_description
from shoptrail.llm import queries
from shoptrail.session import start_spark

COMMANDS = (
    queries.document_languages,
    queries.document_toxicity,
    queries.document_quality,
    queries.document_likelihoods,
    queries.duplicate_documents,
    queries.duplicate_vectors,
    queries.benchmark_leaks,
    queries.document_tokens,
    queries.document_shards,
    queries.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in COMMANDS}
    parser = argparse.ArgumentParser(prog="shoptrail.llm", description=__doc__)
    parser.add_argument(
        "query",
        nargs="?",
        choices=queries_by_name,
        metavar="query",
        help="leave it out to list them all",
    )
    parser.add_argument(
        "--source", metavar="FOLDER", help="where the Parquet tables are"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the shards or the archive"
    )
    parser.add_argument(
        "--export",
        metavar="FOLDER",
        help="write the whole result to this new folder, as Parquet",
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of the result to print"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args(argv)
    if args.query is None:
        print(
            "\n".join(
                f"{name:24}{get_query_description(query)}"
                for name, query in queries_by_name.items()
            )
        )
        return
    if not args.source:
        parser.error("--source is required")

    query = queries_by_name[args.query]
    query_kwargs = {"output": args.output} if args.output else {}
    if query_kwargs.keys() - inspect.signature(query).parameters.keys():
        parser.error(f"{args.query} stores nothing itself; use --export for its result")
    result = query(start_spark(args.local), args.source, **query_kwargs)
    if args.export:
        result.write.parquet(args.export, compression="zstd")
    else:
        result.show(args.rows, truncate=60)
