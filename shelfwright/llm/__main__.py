"""Run a corpus query on a folder with the Parquet tables documents, labels and benchmark."""

import argparse
import inspect
from collections.abc import Sequence

from shelfwright.llm import queries
from shelfwright.scratch import scratch_scope
from shelfwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the named query's result as Parquet, or print its first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m shelfwright.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            summary = query.__doc__.splitlines()[0]
            subparser = subparsers.add_parser(
                name, help=summary, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="the folder of input tables"
            )
            subparser.add_argument("--output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with scratch_scope():
        result = args.query(build_session(), args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show()


if __name__ == "__main__":
    main()
