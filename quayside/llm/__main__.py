"""Command-line interface for the corpus queries: ``python -m quayside.llm NAME TABLES OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from quayside.llm import queries
from quayside.session import build_session
from quayside.sources.versioned import publish


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quayside.llm", description=queries.__doc__)
    commands = parser.add_subparsers(required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            command = commands.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument("tables", help="the folder of Parquet tables")
            command.add_argument("output", help="the folder to publish the result in")
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    publish(args.query(build_session(), args.tables), args.output).show(truncate=40)


if __name__ == "__main__":
    main()
