"""Command-line interface for the corpus queries."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tiermap.llm import queries
from tiermap.session import build_session

QUERIES = {
    name: query_func
    for name, query_func in inspect.getmembers(queries, inspect.isfunction)
    if query_func.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and save or show its result."""
    parser = ArgumentParser(
        prog="tiermap.llm", description="Apply a corpus operator to a folder of tables."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the documents, pages and benchmark tables",
    )
    parser.add_argument(
        "--save",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](build_session(), args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
