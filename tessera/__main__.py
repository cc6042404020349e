"""Run one ready-made job over a folder of tables.

    python -m tessera access_logs.log_top_hosts /data/tables --show 20
    python -m tessera sales.sales_seller_ranks /data/tables --out /data/out/seller_ranks

The job name is ``<module>.<function>`` under ``tessera.plans`` (or ``streaming.word_count``
for the stream jobs).  With ``--out`` the result is written as Parquet (replacing that
folder); otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession


def resolve(name: str):
    """The job function for ``module.function``; it must take ``(spark, source_dir)``."""
    module_name, _, function = name.rpartition(".")
    package = "tessera" if module_name.startswith("streaming.") else "tessera.plans"
    module = importlib.import_module(f"{package}.{module_name}")
    job = getattr(module, function, None)
    if job is None or list(inspect.signature(job).parameters)[:2] != ["spark", "source_dir"]:
        raise SystemExit(f"{name!r} is not a job taking (spark, source_dir)")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="module.function, e.g. access_logs.log_top_hosts")
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = SparkSession.builder.appName(f"tessera {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
