"""Run the crash report job from the command line.

    spark-submit --py-files crashlens.zip crashlens/__main__.py --input /data/extract \
        --output /results/run-1 [--format csv] [--analyses two_wheelers,speeding_makes]

or, without spark-submit, ``python -m crashlens ...`` (a local session). The input folder
holds ``primary_person``, ``units``, ``charges`` and ``damages`` as ``<name>.parquet`` or
``<name>.csv``; each analysis is written to ``<output>/Analysis<N>`` as headered CSV and
the row counts are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from crashlens.plans.builds import DEFAULT_ANALYSES, crash_report_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder holding the crash extracts")
    parser.add_argument("--output", required=True, help="folder for the Analysis<N> results")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--analyses", default=",".join(DEFAULT_ANALYSES),
                        help="comma-separated analysis names, run in this order")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("crashlens-report").getOrCreate()
    names = [n.strip() for n in args.analyses.split(",") if n.strip()]
    crash_report_job(spark, args.input, args.output, names, fmt=args.format).show(len(names), truncate=False)


if __name__ == "__main__":
    main()
