"""Run one corpus query on a folder of stored tables. See `python -m earshot.llm --help`."""

import argparse
import inspect

from earshot.llm import queries
from earshot.session import build_session


def main() -> None:
    queries_by_name = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if query.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="python -m earshot.llm")
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of stored tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    queries_by_name[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
