"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files spokewise.zip spokewise/cli.py reports.top_products_report /data/sales /out/top_products
    python -m spokewise reports.daily_quantity_report /data/sales /out/daily --master "local[*]"

The job is named by its module under ``spokewise.plans`` and its function,
which takes ``(spark, data_dir)``. The result is written to a new folder;
an existing folder is never overwritten.
"""

from __future__ import annotations

import argparse
import importlib

from spokewise.session import build_session


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit(f"name the job as <module>.<function>, not {job!r}")
    module = importlib.import_module(f"spokewise.plans.{module_name}")
    try:
        return getattr(module, function_name)
    except AttributeError:
        raise SystemExit(f"no job {function_name!r} in spokewise.plans.{module_name}") from None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> under spokewise.plans")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", help="new folder for the result (Parquet)")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"spokewise {args.job}", master=args.master)
    job(spark, args.data_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
