"""CLI entry point that runs a named corpus query and writes the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from panelrisk.llm import queries
from panelrisk.session import build_session
from panelrisk.sources.tables import write_table


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="panelrisk.llm",
        description="Apply a text operator to a table of documents.",
    )
    subcommands = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subcommand = subcommands.add_parser(
                name.replace("_", "-"), help=query.__doc__, description=query.__doc__
            )
            subcommand.set_defaults(query=query)
            subcommand.add_argument(
                "--data", required=True, help="folder that holds documents.parquet"
            )
            subcommand.add_argument(
                "--output",
                required=True,
                help="where to store the result, replacing an earlier",
            )
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    write_table(args.query(spark, args.data), args.output)


if __name__ == "__main__":
    arguments = parse()
    with build_session(f"panelrisk {arguments.query.__name__}") as session:
        run(session, arguments)
