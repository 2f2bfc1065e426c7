"""Run a corpus query against a data directory: `python -m barflow.llm QUERY DATA_DIR OUTPUT`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from barflow.llm import queries
from barflow.session import build_session
from barflow.sources.tables import replace_table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="barflow.llm", description="Prepare a text corpus for training, on Spark."
    )
    parser.add_argument(
        "query", choices=list(QUERIES), metavar="query", help="one of %(choices)s"
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output", help="the folder to write the result to, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    replace_table(QUERIES[args.query](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
