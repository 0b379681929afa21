"""Run a predefined corpus query with ``python -m tallyhouse.llm QUERY --data FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from tallyhouse.llm.queries import QUERIES
from tallyhouse.session import build_session
from tallyhouse.storage.parquet import write_table


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    query_help = "\n".join(
        f"{name:24}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm",
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="QUERY")
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output",
        help="folder that the result replaces; without it a few rows are only shown",
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.query](build_session(), args.data)
    (write_table(result, args.output) if args.output else result).show(truncate=40)


if __name__ == "__main__":
    main()
