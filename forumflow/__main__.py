"""Run one job from the command line.

    python -m forumflow activation.activation_rate /data/export
    spark-submit forumflow/__main__.py tags.tag_leaderboard /data/export --out /data/reports/leaderboard

The job is ``<module>.<name>`` for ``forumflow.plans.<module>.<name>_job``
(or ``streaming.<name>`` / ``ingest.<name>``). Without ``--out`` the first
rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PACKAGES = {"streaming": "forumflow.streaming.jobs", "ingest": "forumflow.sources.ingest"}


def resolve(spec: str):
    module, _, name = spec.partition(".")
    path = PACKAGES.get(module, f"forumflow.plans.{module}")
    return getattr(importlib.import_module(path), f"{name}_job")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="forumflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<name>, e.g. activation.activation_rate")
    parser.add_argument("source_dir", help="folder holding the raw tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"forumflow {args.job}").getOrCreate()
    result = resolve(args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
