"""CLI for the corpus queries: ``python -m quillcast.llm <query> --data <folder> --output <folder>``."""

import argparse
import inspect

from quillcast.llm import queries
from quillcast.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="quillcast.llm", description=queries.__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if the Spark configuration names none"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(query).splitlines()[0].replace("%", "%%")
            )
            subparser.add_argument(
                "--data", required=True, help="the folder with the input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="a new Parquet folder for the rows"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args()
    args.query(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
