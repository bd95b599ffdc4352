"""Run a predefined corpus query and write its result: `python -m tillworth.llm NAME --data DIR --output DIR`."""

import argparse
import inspect

from pyspark.sql import SparkSession

from tillworth.llm import queries
from tillworth.sources.tables import publish_tables


def main() -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="tillworth.llm", description="Corpus preparation on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(query).splitlines()[0]
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="folder that holds the tables as NAME.parquet",
            )
            subparser.add_argument(
                "--output", required=True, help="the result is stored as OUTPUT/NAME"
            )
    options = parser.parse_args()
    spark = (
        SparkSession.builder.appName(options.name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    publish_tables(
        options.output,
        **{options.name: getattr(queries, options.name)(spark, options.data)}
    )


if __name__ == "__main__":
    main()
