"""Command line: run the curation, a report, or ad hoc SQL against a lake.

    python -m motionlake curate  --landing DIR --mode strict [--format json] [--lake ROOT] [--database DB]
    python -m motionlake report  NAME --landing DIR [--out PATH]
    python -m motionlake sql     "SELECT ..." [--lake ROOT] [--database DB]

``--landing`` is a folder holding the landing tables as Parquet, or with
``--format json`` one folder of JSON Lines files for each of them. Without
``--lake`` the lake is under the session's warehouse directory. Reports are
written to ``--out`` as Parquet, or shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from motionlake.lake import DATABASE_SETTING, ROOT_SETTING, Lake

REPORT_MODULES = (
    "motionlake.plans.curation_jobs",
    "motionlake.plans.customer_reports",
    "motionlake.plans.sensor_reports",
    "motionlake.plans.quality_reports",
    "motionlake.plans.line_jobs",
    "motionlake.plans.people",
    "motionlake.plans.refresh",
    "motionlake.plans.motion",
    "motionlake.plans.repair",
    "motionlake.plans.attribution",
    "motionlake.plans.training",
    "motionlake.plans.registration",
    "motionlake.plans.models",
)


def _report(name: str):
    import importlib

    for module_name in REPORT_MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="motionlake")
    parser.add_argument("--lake", help="lake root URI")
    parser.add_argument("--database", help="catalog database")
    sub = parser.add_subparsers(dest="command", required=True)
    curate = sub.add_parser("curate", help="run the five stages and publish them")
    curate.add_argument("--landing", required=True)
    curate.add_argument("--mode", choices=["literal", "strict"], default="strict")
    curate.add_argument("--format", choices=["parquet", "json"], default="parquet")
    curate.add_argument("--ignore-purges", action="store_true", help="also take people whose withdrawn consent was purged")
    report = sub.add_parser("report", help="run one job over the landing tables")
    report.add_argument("name")
    report.add_argument("--landing", required=True)
    report.add_argument("--out")
    sql = sub.add_parser("sql", help="ad hoc SQL over the published and landing tables")
    sql.add_argument("query")
    sql.add_argument("--landing", help="also register the landing tables of this folder")
    args = parser.parse_args(argv)

    # An object that repeats a key is valid JSON; its last value counts.
    builder = SparkSession.builder.appName(f"motionlake-{args.command}").config("spark.sql.variant.allowDuplicateKeys", "true")
    if args.lake:
        builder = builder.config(ROOT_SETTING, args.lake)
    if args.database:
        builder = builder.config(DATABASE_SETTING, args.database)
    spark = builder.getOrCreate()

    if args.command == "curate":
        from motionlake.plans.curation import curate as run, register_landing_files, type_landing_files

        lake = Lake.from_session(spark)
        read = type_landing_files if args.format == "json" else register_landing_files
        run(lake, mode=args.mode, honour_purges=not args.ignore_purges, landing=read(lake, args.landing)).show(truncate=False)
    elif args.command == "report":
        df = _report(args.name)(spark, args.landing)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    else:
        from motionlake.plans.curation import PUBLISHED, register_landing_files

        lake = Lake.from_session(spark)
        lake.attach(PUBLISHED)
        if args.landing:
            register_landing_files(lake, args.landing)
        lake.sql(args.query).show(50, truncate=False)


if __name__ == "__main__":
    main()
