"""Command-line interface to run a predefined corpus query and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketbars.llm import queries
from marketbars.runtime import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="marketbars.llm", description=__doc__)
    parser.add_argument("name", choices=list(QUERIES))
    parser.add_argument("--inputs", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    options = parser.parse_args(argv)
    QUERIES[options.name](spark or build_session(), options.inputs).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
