"""Command line: run one job over a folder of tables and write its result as Parquet.

    python -m posturelab JOB TABLES_DIR OUT_PATH [--mode overwrite|errorifexists]
    python -m posturelab --list

Use ``spark-submit -m posturelab`` style launchers or plain ``python -m`` with a
Spark configuration from the environment (``SPARK_CONF_DIR``, ``PYSPARK_SUBMIT_ARGS``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from posturelab import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="posturelab", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_path", nargs="?")
    parser.add_argument("--mode", default="errorifexists", choices=["overwrite", "errorifexists"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.out_path) or args.job not in job_names():
        parser.error("give a job from --list, the tables folder and the output path")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"posturelab-{args.job}").getOrCreate()
    getattr(jobs, args.job)(spark, args.tables_dir).write.mode(args.mode).parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
