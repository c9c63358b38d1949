"""Run a query and write its result as Parquet: `python -m orderlake.llm QUERY --data DIR --output DIR`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from orderlake.llm.queries import QUERIES
from orderlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m orderlake.llm", description="Prepare text for model training."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, embeddings and labels as Parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
