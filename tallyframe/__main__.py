"""Run one named query and write its result as Parquet.

    python -m tallyframe --list
    python -m tallyframe purchase_ranking /data/retail /out/ranking
    spark-submit --py-files tallyframe.zip tallyframe/__main__.py purchase_ranking /data/retail /out/ranking

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings given to
``spark-submit`` apply; the output folder must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from tallyframe.catalog import named_queries


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe", description="Run a named tallyframe query.")
    parser.add_argument("query", nargs="?", help="query name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="new folder for the Parquet result")
    parser.add_argument("--list", action="store_true", help="print the query names and exit")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.list:
        print("\n".join(queries))
        return 0
    if not (args.query and args.folder and args.output):
        parser.error("query, folder and output are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tallyframe {args.query}").getOrCreate()
    queries[args.query](spark, args.folder).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
