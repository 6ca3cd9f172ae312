"""Command-line interface: ``python -m ratingflow.llm QUERY DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from ratingflow.llm import queries
from ratingflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ratingflow.llm", description="Prepare documents for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query is not queries.read_table and list(
            inspect.signature(query).parameters
        )[:2] == ["spark", "data_dir"]:
            query_parser = subparsers.add_parser(
                name, help=inspect.getdoc(query).splitlines()[0]
            )
            query_parser.add_argument("data_dir", help="folder of Parquet tables")
            query_parser.add_argument("output_dir", help="folder to create")
            query_parser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"ratingflow {args.query.__name__}")
    if "output_dir" in inspect.signature(args.query).parameters:
        args.query(spark, args.data_dir, args.output_dir)
    else:
        args.query(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
