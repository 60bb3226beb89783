"""Run one operator on a directory of tables: `python -m tillhouse.llm QUERY SOURCE TARGET`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "source"]:
            subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
            subparser.set_defaults(query=query)
            subparser.add_argument("source", help="the folder of tables")
            subparser.add_argument(
                "target", help="a new folder for the result, as Parquet"
            )
    arguments = parser.parse_args(argv)
    arguments.query(build_session(), arguments.source).write.parquet(arguments.target)


if __name__ == "__main__":
    main()
