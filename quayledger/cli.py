"""Command line: ``python -m quayledger list`` and ``python -m quayledger run QUERY DATA_DIR [NAME=VALUE]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from itertools import islice

from pyspark.sql import DataFrame

from quayledger.catalog import all_queries
from quayledger.session import build_session
from quayledger.sources.csv_files import CSV_OPTIONS


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Callable] | None = None
) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    queries = queries or all_queries()
    if args.command == "list":
        for name, query in queries.items():
            parameters = ", ".join(list(inspect.signature(query).parameters)[2:])
            print(f"{name}({parameters})\n    {inspect.getdoc(query).splitlines()[0]}")
        return

    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; 'list' shows them all")
    query = queries[args.query]
    parameters = dict(args.parameters)
    try:
        inspect.signature(query).bind(None, args.data_dir, **parameters)
    except TypeError as error:
        parser.error(f"{args.query} {error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quayledger").setLevel(logging.INFO)
    _output_result(query(build_session(args.local), args.data_dir, **parameters), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        write_options = CSV_OPTIONS if args.format == "csv" else {}
        result.write.format(args.format).options(**write_options).save(args.save)
    elif args.format == "json":
        rows = (
            result.toLocalIterator()
            if args.rows is None
            else iter(result.take(args.rows + 1))
        )
        print("[", end="")
        for index, row in enumerate(islice(rows, args.rows)):
            print(
                ", " * bool(index)
                + json.dumps(row.asDict(recursive=True), default=str),
                end="",
            )
        print("]")
        if next(rows, None) is not None:
            print(f"Only the first {args.rows} rows are shown.", file=sys.stderr)
    else:
        result.show(20 if args.rows is None else args.rows, truncate=40)


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayledger", description="Trade and tariff analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every query with its parameters")
    run_parser = subparsers.add_parser("run", help="run one query")
    run_parser.add_argument("query")
    run_parser.add_argument(
        "data_dir", help="folder of the landed tables, or a warehouse"
    )
    run_parser.add_argument(
        "parameters", nargs="*", type=_parse_parameter, metavar="NAME=VALUE"
    )
    run_parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result to this new folder"
    )
    run_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    run_parser.add_argument(
        "--rows",
        type=int,
        help="rows to print; by default all of them as JSON, or 20 as a table",
    )
    return parser
