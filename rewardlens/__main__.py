"""Run one job and write its result: ``python -m rewardlens <job> <tables_dir> <output>``.

On a cluster: ``spark-submit --py-files rewardlens.zip rewardlens/__main__.py <job> ...``.

``<job>`` is ``<module>.<function>`` under ``rewardlens.plans`` (for example
``sessions.session_attribution`` or ``transactions.peak_engagement``), a
function of ``(spark, tables_dir)``.  The result is written to ``<output>``
in the chosen format; an existing output folder makes the run fail unless
``--mode overwrite`` is given.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ["transactions", "sessions", "requests", "logs", "storage", "models"]


def resolve(job: str):
    """The plan function named ``module.function``."""
    module_name, _, function_name = job.partition(".")
    if module_name not in PLAN_MODULES or not function_name:
        raise SystemExit(f"unknown job {job!r}; expected one of {PLAN_MODULES} followed by .<function>")
    module = importlib.import_module(f"rewardlens.plans.{module_name}")
    function = getattr(module, function_name, None)
    if function is None or function_name.startswith("_") or not callable(function):
        raise SystemExit(f"unknown job {job!r}")
    return function


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rewardlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under rewardlens.plans")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"rewardlens {args.job}").getOrCreate()
    writer = job(spark, args.tables_dir).write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)


if __name__ == "__main__":
    main()
