"""Running the five stages against a lake: landing tables in, published tables out.

``publish_stages`` runs the stages in order. Each stage reads the files that the
stages before it wrote in the same run, so runs at the same time, of either
mode, don't mix, and a rerun on the same input publishes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionlake.lake import Lake
from motionlake.plans import stages
from motionlake.schemas import FEEDS
from motionlake.sources.tables import plan_small_tasks, read_json

LANDING_TABLES = ("customer_landing", "accelerometer_landing", "step_trainer_landing")

# Zone and storage format of every published stage output.
PUBLISHED = {
    "customer_trusted": ("trusted", "json"),
    "accelerometer_trusted": ("trusted", "parquet"),
    "customers_curated": ("curated", "parquet"),
    "step_trainer_trusted": ("trusted", "parquet"),
    "machine_learning_curated": ("curated", "parquet"),
}

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("zone", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def publish_stage(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    zone, fmt = PUBLISHED[name]
    return lake.publish(df, zone, name, fmt=fmt)


def register_landing_files(lake: Lake, root: str) -> dict[str, DataFrame]:
    """Point the three landing table names at ``<root>/<name>.parquet``; returns reads of these files."""
    paths = {name: f"{root.rstrip('/')}/{name}.parquet" for name in LANDING_TABLES}
    for name, path in paths.items():
        lake.register_files(name, path, "parquet")
    return {name: lake.spark.read.parquet(path) for name, path in paths.items()}


def type_landing_files(lake: Lake, root: str) -> dict[str, DataFrame]:
    """Type the JSON Lines folders ``<root>/<name>`` and publish them as the three landing tables.

    Lines that are not JSON objects are skipped. The text is parsed once; the
    stages read the typed copy.
    """
    return {
        name: lake.publish(read_json(lake.spark, f"{root.rstrip('/')}/{name}", schema, skip_malformed=True), "landing", name)
        for name, schema in FEEDS.values()
    }


# Column of each stage output naming the person or device, and the purge-log column it matches.
PURGE_KEYS = {
    "customer_trusted": ("email", "email"),
    "accelerometer_trusted": ("user", "email"),
    "customers_curated": ("email", "email"),
    "step_trainer_trusted": ("serialNumber", "serialNumber"),
    "machine_learning_curated": ("serialNumber", "serialNumber"),
}

PURGE_LOG = "consent_purges"


def without_purged(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """``df`` without the rows of people (or their devices) recorded in the purge log."""
    if not lake.exists(PURGE_LOG):
        return df
    from motionlake.operators.joins import join_splitting_hot_keys

    column, log_column = PURGE_KEYS[name]
    keys = lake.table(PURGE_LOG).select(F.col(log_column).alias(column)).where(F.col(column).isNotNull()).distinct()
    return join_splitting_hot_keys(df, keys, [column], "left_anti")


def publish_stages(
    lake: Lake, landing: dict[str, DataFrame], *, mode: str, honour_purges: bool = False
) -> dict[str, DataFrame]:
    """Run the five stages over the landing tables and publish each; returns reads of the files written.

    With ``honour_purges`` every stage also drops the people and devices
    recorded in the purge log, so re-curating from landing data does not
    restore anyone whose consent was withdrawn.
    """
    plan_small_tasks(lake.spark, *landing.values())
    out: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame) -> None:
        out[name] = publish_stage(lake, name, without_purged(lake, name, df) if honour_purges else df)

    customers, readings, steps = (landing[name] for name in LANDING_TABLES)
    publish("customer_trusted", stages.customer_trusted(customers, mode=mode))
    publish("accelerometer_trusted", stages.accelerometer_trusted(readings, out["customer_trusted"], mode=mode))
    publish("customers_curated", stages.customers_curated(customers, out["accelerometer_trusted"], mode=mode))
    publish("step_trainer_trusted", stages.step_trainer_trusted(steps, out["customers_curated"], mode=mode))
    owners = out["customer_trusted" if mode == "literal" else "customers_curated"]
    publish(
        "machine_learning_curated",
        stages.machine_learning_curated(out["step_trainer_trusted"], out["accelerometer_trusted"], owners, mode=mode),
    )
    return out


def curate(
    lake: Lake, *, mode: str, honour_purges: bool = True, landing: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Publish the five stages and report ``(zone, table_name, row_count)`` for them and the landing tables.

    ``landing`` defaults to the registered landing tables. People whose withdrawn
    consent was purged stay out unless ``honour_purges`` is false.
    """
    landing = landing or {name: lake.table(name) for name in LANDING_TABLES}
    return zone_counts(lake, landing | publish_stages(lake, landing, mode=mode, honour_purges=honour_purges))


def zone_counts(lake: Lake, tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts of the eight zone tables, as a small local DataFrame."""
    entries = [("landing", name) for name in LANDING_TABLES] + [
        (zone, name) for name, (zone, _) in PUBLISHED.items()
    ]
    counted = None
    for _, name in entries:
        one = tables[name].selectExpr(f"'{name}' AS table_name")
        counted = one if counted is None else counted.unionByName(one)
    found = {r["table_name"]: r["count"] for r in counted.groupBy("table_name").count().collect()}
    return lake.spark.createDataFrame([(zone, name, found.get(name, 0)) for zone, name in entries], COUNTS_SCHEMA)
