"""Command line: run one course's cleaning job on a CSV file.

    python -m scrubline clean --course dac --input <csv path> --output <folder> [--as-of 2025-01-15]

Reads the headered CSV with every column a string, fails before writing
when a required column is missing (the old output stays), overwrites the
output folder with headered CSV and prints the column names and types
before and after cleaning.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from scrubline.plans.jobs import run_clean_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scrubline")
    sub = parser.add_subparsers(dest="command", required=True)
    clean = sub.add_parser("clean", help="clean one course's CSV file")
    clean.add_argument("--course", choices=["dac", "dbda"], required=True)
    clean.add_argument("--input", required=True)
    clean.add_argument("--output", required=True)
    clean.add_argument("--as-of", default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"scrubline-clean-{args.course}").getOrCreate()
    report = run_clean_job(spark, args.course, args.input, args.output, args.as_of)
    report.show(200, truncate=False)


if __name__ == "__main__":
    main()
