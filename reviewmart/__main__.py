"""Run one job and write its result as Parquet.

    spark-submit --py-files reviewmart.zip reviewmart/__main__.py \
        reviews.business_review_stats s3a://bucket/raw s3a://bucket/reports/stats

The job is named ``<module>.<function>`` from ``reviewmart.plans`` (for
example ``warehouse.typed_business_dimension``) or ``streaming.<function>``
from ``reviewmart.streaming.loads``. The output folder must not exist yet.

With ``load`` in place of a job, the warehouse tables are replaced in a database:

    python -m reviewmart load s3a://bucket/raw jdbc:postgresql://host/warehouse \
        --user etl --password-file /run/secrets/etl --driver org.postgresql.Driver
"""

from __future__ import annotations

import argparse
import importlib
from pathlib import Path

from pyspark.sql import SparkSession

from reviewmart.plans.load import load_warehouse_tables


def resolve(job: str):
    module_name, _, function = job.rpartition(".")
    if not module_name or not function or function.startswith("_"):
        raise SystemExit(f"name a job as <module>.<function>, got {job!r}")
    package = "reviewmart.streaming.loads" if module_name == "streaming" else f"reviewmart.plans.{module_name}"
    try:
        module = importlib.import_module(package)
    except ModuleNotFoundError:
        raise SystemExit(f"no job module {module_name!r}") from None
    target = getattr(module, function, None)
    if not callable(target):
        raise SystemExit(f"no job {function!r} in {package}")
    return target


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reviewmart", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. warehouse.fact_reviews, or load")
    parser.add_argument("source_dir", help="folder holding the source tables")
    parser.add_argument("output", help="Parquet folder to create; for load, the address of the target database")
    parser.add_argument("--user", help="user of the target database")
    parser.add_argument("--password-file", type=Path, help="file that holds the user's password")
    parser.add_argument("--driver", help="driver class of the target database")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)
    job = None if args.job == "load" else resolve(args.job)
    builder = SparkSession.builder.appName(f"reviewmart {args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if job is None:
        password = args.password_file and args.password_file.read_text().strip()
        given = {"user": args.user, "password": password, "driver": args.driver}
        load_warehouse_tables(spark, args.source_dir, args.output, properties={k: v for k, v in given.items() if v}).show()
        return
    job(spark, args.source_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
