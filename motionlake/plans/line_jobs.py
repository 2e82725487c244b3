"""Jobs over delivered landing files, given as one row per line.

The lines table has ``file_path``, ``line_number``, ``feed``, ``landed_at``
and ``line``. Lines are typed strictly (:mod:`motionlake.sources.json_lines`):
a line counts as a record only if it is one JSON object, and a field only if
its JSON value has the declared type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionlake.functions.predicates import not_positive, not_zero, positive
from motionlake.functions.time import DAY_MS, HOUR_MS, epoch_ms
from motionlake.lake import Lake
from motionlake.operators.joins import join_splitting_hot_keys
from motionlake.operators.merge import PURGED, LatestMerge
from motionlake.plans.curation import PURGE_LOG
from motionlake.plans.customer_reports import VERSION_ORDER, latest_customers
from motionlake.schemas import ACCELEROMETER, CONSENT, CUSTOMER, CUSTOMER_COLUMNS, EVENT_TIME, FEEDS, STEP_TRAINER
from motionlake.scratch import written
from motionlake.sources.json_lines import (
    any_type_mismatch,
    is_blank,
    json_integer,
    parse_object,
    read_lines_declared,
    read_lines_skip_malformed,
    take_last_of_repeated_keys,
    trimmed_sql,
    typed_columns,
    with_objects,
)
from motionlake.sources.tables import landing_feeds, landing_lines

LATENESS_BUCKETS = [("early", 0), ("under_1h", HOUR_MS), ("under_1d", DAY_MS), ("under_7d", 7 * DAY_MS)]


def feed_lines(lines: DataFrame, feed: str) -> DataFrame:
    return lines.where(F.col("feed") == feed)


def records(lines: DataFrame, feed: str, *keep: str) -> DataFrame:
    """Typed records of one feed's lines that are JSON objects, with ``keep`` columns first."""
    _, schema = FEEDS[feed]
    return with_objects(feed_lines(lines, feed), *keep).select(*keep, *typed_columns(schema))


def classify(lines: DataFrame) -> DataFrame:
    """Each line's status: ``blank``, ``malformed``, ``type_mismatch`` or ``ok``.

    The parse is computed once per line in its own projection; the status is
    derived from it in the next one.
    """
    take_last_of_repeated_keys(lines.sparkSession)
    parsed = lines.select("*", parse_object("line").alias("_obj"))
    mismatch = F.lit(False)
    for feed, (_, schema) in FEEDS.items():
        mismatch = F.when(F.col("feed") == feed, any_type_mismatch(schema)).otherwise(mismatch)
    status = (
        F.when(is_blank("line"), "blank")
        .when(F.col("_obj").isNull(), "malformed")
        .when(mismatch, "type_mismatch")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status)


def quarantine(lines: DataFrame) -> DataFrame:
    return classify(lines).select("file_path", "line_number", "feed", "status")


def publish_quarantine(lake: Lake, lines: DataFrame) -> DataFrame:
    """Accepted lines go to a table for each feed, ``<feed>_accepted``, typed; the rest to ``landing_quarantine``.

    The landing tables keep what they hold.     The lines are classified once and checkpointed; the four tables and the
    returned ``(file_path, line_number, feed, status)`` rows all read that.
    """
    classified = written(classify(lines))
    for feed, (_, schema) in FEEDS.items():
        ok = classified.where((F.col("feed") == feed) & (F.col("status") == "ok"))
        lake.publish(ok.select(*typed_columns(schema)), "landing", f"{feed}_accepted")
    rejected = classified.where(F.col("status") != "ok").select(
        "file_path", "line_number", "feed", "landed_at", "line", "status"
    )
    lake.publish(rejected, "landing", "landing_quarantine")
    return classified.select("file_path", "line_number", "feed", "status")


def schema_drift(lines: DataFrame) -> DataFrame:
    """Undeclared or misspelled top-level keys per feed, with line and file counts."""
    objects = with_objects(lines, "file_path", "feed", "line")
    keys = objects.select(
        "file_path", "feed", F.explode(F.json_object_keys(F.expr(trimmed_sql("line")))).alias("json_key")
    )
    declared = F.create_map(
        *[
            part
            for feed, (_, schema) in FEEDS.items()
            for part in (F.lit(feed), F.array(*[F.lit(f.name) for f in schema.fields]))
        ]
    )
    known = F.coalesce(F.array_contains(declared[F.col("feed")], F.col("json_key")), F.lit(False))
    return (
        keys.where(~known)
        .groupBy("feed", "json_key")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("file_path").alias("files"))
    )


def lateness(lines: DataFrame) -> DataFrame:
    """Lines per feed and lateness bucket (arrival minus the record's own event time)."""
    objects = with_objects(lines, "feed", "landed_at")
    event = F.lit(None).cast("long")
    for feed, key in EVENT_TIME.items():
        event = F.when(F.col("feed") == feed, json_integer(key)).otherwise(event)
    late = epoch_ms("landed_at") - F.col("_event")
    bucket = F.lit("later")
    for name, bound in reversed(LATENESS_BUCKETS):
        bucket = F.when(late < bound, name).otherwise(bucket)
    return (
        objects.select("feed", "landed_at", event.alias("_event"))
        .where(F.col("_event").isNotNull())
        .groupBy("feed", bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def redeliveries(lines: DataFrame) -> DataFrame:
    """Files repeating an earlier file of the same feed line for line.

    Files are grouped by line count and an order-aware 128-bit fingerprint,
    the XOR of two independent 64-bit hashes of (line_number, line) over the
    file's lines, so no file's content is ever gathered in one place. Within
    a group the original is the earliest-landed file; every other file is
    then checked line by line against it, so a fingerprint collision cannot
    produce a wrong row.
    """
    files = lines.groupBy("file_path", "feed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("landed_at").alias("landed_at"),
        F.bit_xor(F.xxhash64("line_number", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "line", "line_number")).alias("_h2"),
    )
    group = ["feed", "lines", "_h1", "_h2"]
    originals = files.groupBy(*group).agg(
        F.min(F.struct("landed_at", "file_path")).alias("_first"), F.count(F.lit(1)).alias("_files")
    )
    candidates = (
        files.join(originals.where(F.col("_files") >= 2), group)
        .where(F.col("file_path") != F.col("_first.file_path"))
        .select("file_path", F.col("_first.file_path").alias("original_file_path"), "feed", "lines")
    )
    mine = lines.select("file_path", "line_number", "line")
    theirs = join_splitting_hot_keys(
        lines.select(F.col("file_path").alias("original_file_path"), "line_number", F.col("line").alias("_original_line")),
        candidates.select("original_file_path"),
        ["original_file_path"],
        "left_semi",
    )
    matching = (
        join_splitting_hot_keys(mine, candidates, ["file_path"])
        .join(theirs, ["original_file_path", "line_number"])
        .where(F.col("line") == F.col("_original_line"))
        .groupBy("file_path", "original_file_path", "feed", "lines")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    return matching.where(F.col("_same") == F.col("lines")).select(
        "file_path", "original_file_path", "feed", "lines"
    )


def customer_records(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Landing customer rows plus the customer records delivered as lines."""
    return customers.select(*CUSTOMER_COLUMNS).unionByName(records(lines, "customer"))


def customer_merge(lake: Lake) -> LatestMerge:
    """Upsert of customer records by e-mail into ``customer_trusted_current``.

    The state table ``customer_versions`` holds each e-mail's latest record;
    the published table keeps those with consent above 0.
    """
    return LatestMerge(
        lake,
        key="email",
        order=VERSION_ORDER,
        keep=lambda: positive(CONSENT),
        state="customer_versions",
        target="customer_trusted_current",
        target_format="json",
    )


def withdrawals(records_df: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """People who once consented but whose latest record withdraws it, with their row counts."""
    latest = latest_customers(records_df)
    ever = (
        records_df.where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.max(F.coalesce(positive(CONSENT), F.lit(False)).cast("int")).alias("_ever"))
    )
    withdrawn = (
        latest.where(not_positive(CONSENT))
        .join(ever.where(F.col("_ever") == 1), "email")
        .select("email", F.col("lastUpdateDate").alias("withdrawn_at"))
    )
    phone = readings.groupBy(F.col("user").alias("email")).agg(F.count(F.lit(1)).alias("accelerometer_rows"))
    devices = (
        records_df.where(F.col("serialNumber").isNotNull())
        .select("email", "serialNumber")
        .distinct()
        .join(withdrawn.select("email"), "email", "left_semi")
    )
    step_counts = steps.groupBy("serialNumber").agg(F.count(F.lit(1)).alias("_n"))
    device_rows = devices.join(step_counts, "serialNumber").groupBy("email").agg(F.sum("_n").alias("step_rows"))
    return (
        withdrawn.join(phone, "email", "left")
        .join(device_rows, "email", "left")
        .select(
            "email",
            "withdrawn_at",
            F.coalesce("accelerometer_rows", F.lit(0)).alias("accelerometer_rows"),
            F.coalesce("step_rows", F.lit(0)).cast("long").alias("step_rows"),
        )
    )


# Tables a purge rewrites: (zone, format, partition columns, column naming the
# person or device, matching column of the purge log).
PURGE_TARGETS = {
    "customer_trusted": ("trusted", "json", [], "email", "email"),
    "customer_trusted_current": ("trusted", "json", [], "email", "email"),
    "customers_curated": ("curated", "parquet", [], "email", "email"),
    "accelerometer_trusted": ("trusted", "parquet", [], "user", "email"),
    "accelerometer_trusted_after_consent": ("trusted", "parquet", [], "user", "email"),
    "accelerometer_distinct_readings": ("trusted", "parquet", [], "user", "email"),
    "customer_trusted_inferred": ("trusted", "json", [], "email", "email"),
    "accelerometer_trusted_by_day": ("trusted", "parquet", ["reading_date"], "user", "email"),
    "step_trainer_trusted": ("trusted", "parquet", [], "serialNumber", "serialNumber"),
    "machine_learning_curated": ("curated", "parquet", [], "serialNumber", "serialNumber"),
    "accelerometer_recovered": ("trusted", "parquet", [], "user", "email"),
    "mistyped_app_users": ("trusted", "parquet", [], "email", "email"),
    "step_trainer_of_consenting_users": ("trusted", "parquet", [], "serialNumber", "serialNumber"),
    "training_sequences": ("curated", "parquet", [], "serialNumber", "serialNumber"),
    "training_set_split": ("curated", "parquet", ["part"], "serialNumber", "serialNumber"),
    "training_set_after_consent": ("curated", "parquet", [], "serialNumber", "serialNumber"),
}

# What the merge state keeps of a purged person, so that older records cannot bring them back.
TOMBSTONE = ("email", "lastUpdateDate", CONSENT)


def apply_purge(lake: Lake, purged: DataFrame, devices: DataFrame, renewed: DataFrame | None = None) -> None:
    """Record a purge and delete the purged people's rows from every published table.

    ``purged`` has ``email`` and ``withdrawn_at``; ``devices`` has ``email``
    and ``serialNumber``. The log is appended to and re-applied in full, so
    rerunning a purge never restores anyone, except people who consented
    again: ``renewed`` (``email``, ``renewed_at``) ends older entries.
    """
    entries = purged.select("email", "withdrawn_at").join(devices, "email", "left").select(
        "email", "withdrawn_at", "serialNumber"
    )
    if lake.exists(PURGE_LOG):
        entries = lake.table(PURGE_LOG).unionByName(entries)
    if renewed is not None:
        later = F.coalesce(F.col("renewed_at") > F.coalesce("withdrawn_at", F.lit(0)), F.lit(False))
        entries = entries.join(renewed, "email", "left").where(~later).drop("renewed_at")
    log = lake.publish(entries.distinct(), "curated", PURGE_LOG)
    for table, (zone, fmt, partitions, column, log_column) in PURGE_TARGETS.items():
        if not lake.exists(table):
            continue
        current = lake.table(table)
        if column not in current.columns:
            continue
        keys = log.select(F.col(log_column).alias(column)).where(F.col(column).isNotNull()).distinct()
        kept = join_splitting_hot_keys(current, keys, [column], "left_anti")
        lake.publish(kept, zone, table, fmt=fmt, partition_by=partitions)
    if lake.exists("customer_versions"):
        current = lake.table("customer_versions").drop(PURGED)
        marked = current.join(log.select("email", F.lit(True).alias("_purged")).distinct(), "email", "left")
        rest = [c if c in TOMBSTONE else F.when(F.col("_purged").isNull(), F.col(c)).alias(c) for c in current.columns]
        lake.publish(marked.select(*rest, F.col("_purged").isNotNull().alias(PURGED)), "trusted", "customer_versions")


def inferred_customers(lines: DataFrame) -> DataFrame:
    """Customer lines typed by a schema inferred from the lines themselves.

    The schema is the merged Variant schema of all customer objects
    (``schema_of_variant_agg``, a distributed aggregate returning one
    string). Fields of one JSON type keep it, decimals become doubles, and
    fields seen with several types become strings, as in Spark's JSON
    inference. Undeclared fields such as app versions are carried along.
    """
    objects = with_objects(feed_lines(lines, "customer"))
    inferred = objects.agg(F.schema_of_variant_agg("_obj")).first()[0]
    columns = []
    for name, kind in _object_fields(inferred):
        value = F.variant_get("_obj", f'$["{name}"]', "variant")
        if kind in ("BIGINT", "DOUBLE", "BOOLEAN", "STRING"):
            typed = F.try_variant_get(value, "$", kind.lower())
        elif kind.startswith("DECIMAL"):
            typed = F.try_variant_get(value, "$", "double")
        else:
            typed = F.when(~F.is_variant_null(value), F.to_json(value))
        columns.append(typed.alias(name))
    consent = json_integer(CONSENT)
    return objects.where(not_zero(consent)).select(*columns)


def _object_fields(schema: str) -> list[tuple[str, str]]:
    """Top-level ``(name, type)`` pairs of a Variant ``OBJECT<...>`` schema string."""
    if not schema or not schema.startswith("OBJECT<"):
        return []
    body = schema[len("OBJECT<") : -1]
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(body):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            fields.append(body[start:i])
            start = i + 1
    fields.append(body[start:])
    out = []
    for field in fields:
        name, kind = field.strip().split(": ", 1)
        out.append((name.strip("`"), kind.strip()))
    return out


# -- jobs over a folder holding the lines table -----------------------------


def accelerometer_lines_declared_read(spark: SparkSession, root: str) -> DataFrame:
    """Delivered accelerometer lines with the declared schema; bad lines become all-NULL rows."""
    return read_lines_declared(feed_lines(landing_lines(spark, root), "accelerometer"), ACCELEROMETER)


def accelerometer_lines_skip_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Delivered accelerometer lines with the declared schema, skipping non-object lines."""
    return read_lines_skip_malformed(feed_lines(landing_lines(spark, root), "accelerometer"), ACCELEROMETER)


def step_trainer_lines_skip_malformed(spark: SparkSession, root: str) -> DataFrame:
    """Delivered step-trainer lines typed by the declared schema; registered as the step-trainer landing table."""
    out = read_lines_skip_malformed(feed_lines(landing_lines(spark, root), "step_trainer"), STEP_TRAINER)
    Lake.from_session(spark).publish(out, "landing", "step_trainer_landing")
    return out


def landing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered line as accepted or quarantined with a reason."""
    return publish_quarantine(Lake.from_session(spark), landing_lines(spark, root))


def landing_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Undeclared or misspelled top-level keys in delivered files, per feed."""
    return schema_drift(landing_lines(spark, root))


def late_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines per feed by how long after their event time they arrived."""
    return lateness(landing_lines(spark, root))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that repeat an earlier delivery line for line."""
    return redeliveries(landing_lines(spark, root))


def customer_trusted_merge(spark: SparkSession, root: str) -> DataFrame:
    """Latest record per e-mail over landing and delivered customer records, consenting ones only.

    Merges into the table as it is, so records delivered before still count. Only
    landing data of another place start it afresh.
    """
    feeds = landing_feeds(spark, root)
    lake = Lake.from_session(spark)
    merge = customer_merge(lake)
    source = "customer_merge_source"
    start = feeds.customers.select(*CUSTOMER_COLUMNS)
    if not lake.exists(source) or lake.table(source).where(F.col("root") == root).isEmpty():
        merge.initialize(start)
        lake.publish(spark.createDataFrame([(root,)], "root string"), "trusted", source)
    return merge.apply(start.unionByName(records(landing_lines(spark, root), "customer")))


def consent_withdrawal_purge(spark: SparkSession, root: str) -> DataFrame:
    """People whose latest record withdraws an earlier consent; their rows are purged from the lake."""
    feeds = landing_feeds(spark, root)
    all_records = customer_records(feeds.customers, landing_lines(spark, root))
    out = withdrawals(all_records, feeds.readings, feeds.steps)
    devices = all_records.where(F.col("serialNumber").isNotNull()).select("email", "serialNumber").distinct()
    again = latest_customers(all_records).where(positive(CONSENT)).select("email", F.col("lastUpdateDate").alias("renewed_at"))
    apply_purge(Lake.from_session(spark), out, devices, again)
    return out


def customer_trusted_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Delivered customer records read without a declared schema, consent not 0, undeclared fields kept."""
    out = inferred_customers(landing_lines(spark, root))
    Lake.from_session(spark).publish(out, "trusted", "customer_trusted_inferred", fmt="json")
    return out


# Reference SQL (DuckDB dialect) over a view ``landing_lines`` (and the landing
# tables), built from the declared schemas. DuckDB reports a JSON integer as
# BIGINT or UBIGINT and any fraction or exponent as DOUBLE.

_LONG_MAX = 2**63 - 1


def _duck_path(key: str) -> str:
    return "'$.\"" + key + "\"'"


def _duck_type_ok(key: str, data_type: T.DataType) -> str:
    p = _duck_path(key)
    kind = f"json_type(t, {p})"
    if isinstance(data_type, T.StringType):
        return f"({kind} = 'VARCHAR')"
    if isinstance(data_type, T.LongType):
        return (
            f"({kind} = 'BIGINT' OR ({kind} = 'UBIGINT' AND "
            f"TRY_CAST(json_extract_string(t, {p}) AS UBIGINT) <= {_LONG_MAX}))"
        )
    if isinstance(data_type, T.IntegerType):
        return (
            f"({kind} IN ('BIGINT', 'UBIGINT') AND "
            f"TRY_CAST(json_extract_string(t, {p}) AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"
        )
    if isinstance(data_type, T.DoubleType):
        return f"({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"
    raise TypeError(data_type)


_DUCK_CAST = {"string": "VARCHAR", "bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}


def _duck_typed(schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        cast = _DUCK_CAST[f.dataType.simpleString()]
        parts.append(
            f"CASE WHEN ok AND {_duck_type_ok(f.name, f.dataType)} "
            f"THEN TRY_CAST(json_extract_string(t, {_duck_path(f.name)}) AS {cast}) END AS \"{f.name}\""
        )
    return ", ".join(parts)


def _duck_mismatch(schema: T.StructType) -> str:
    tests = [
        f"(json_type(t, {_duck_path(f.name)}) IS NOT NULL AND json_type(t, {_duck_path(f.name)}) <> 'NULL' "
        f"AND NOT {_duck_type_ok(f.name, f.dataType)})"
        for f in schema.fields
    ]
    return "(" + " OR ".join(tests) + ")"


def duckdb_lines_cte(*tables: str) -> str:
    """DuckDB views ``l`` and ``v`` of all lines in ``tables``: trimmed text, and whether it is one JSON object."""
    lines = " UNION ALL ".join(f"SELECT * FROM {table}" for table in tables)
    return rf"""
WITH l AS (SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t,
                  regexp_matches(line, '^\s*$') AS blank FROM ({lines}) AS delivered),
v AS (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS ok FROM l)
"""


DUCKDB_LINES_CTE = duckdb_lines_cte("landing_lines")


def duckdb_records_sql(feed: str) -> str:
    """DuckDB SELECT of one feed's typed records, over ``DUCKDB_LINES_CTE``."""
    _, schema = FEEDS[feed]
    return f"SELECT {_duck_typed(schema)} FROM v WHERE feed = '{feed}' AND ok"


ACCELEROMETER_LINES_DECLARED_READ_SQL = (
    DUCKDB_LINES_CTE + f"SELECT {_duck_typed(ACCELEROMETER)} FROM v WHERE feed = 'accelerometer' AND NOT blank"
)

ACCELEROMETER_LINES_SKIP_MALFORMED_SQL = DUCKDB_LINES_CTE + duckdb_records_sql("accelerometer")

STEP_TRAINER_LINES_SKIP_MALFORMED_SQL = DUCKDB_LINES_CTE + duckdb_records_sql("step_trainer")

LANDING_QUARANTINE_SQL = (
    DUCKDB_LINES_CTE
    + "SELECT file_path, line_number, feed, CASE WHEN blank THEN 'blank' WHEN NOT ok THEN 'malformed' "
    + "WHEN "
    + " OR ".join(f"(feed = '{feed}' AND {_duck_mismatch(schema)})" for feed, (_, schema) in FEEDS.items())
    + " THEN 'type_mismatch' ELSE 'ok' END AS status FROM v"
)

LANDING_SCHEMA_DRIFT_SQL = (
    DUCKDB_LINES_CTE
    + "SELECT feed, k AS json_key, count(*) AS lines, count(DISTINCT file_path) AS files FROM ("
    + "SELECT feed, file_path, unnest(json_keys(t)) AS k FROM v WHERE ok) q WHERE NOT list_contains(CASE feed "
    + " ".join(
        f"WHEN '{feed}' THEN [{', '.join(repr(f.name) for f in schema.fields)}]"
        for feed, (_, schema) in FEEDS.items()
    )
    + " ELSE [] END, k) GROUP BY 1, 2"
)

LATE_DELIVERY_REPORT_SQL = (
    DUCKDB_LINES_CTE
    + ", e AS (SELECT feed, landed_at, CASE "
    + " ".join(
        f"WHEN feed = '{feed}' AND ok AND {_duck_type_ok(key, T.LongType())} "
        f"THEN TRY_CAST(json_extract_string(t, {_duck_path(key)}) AS BIGINT)"
        for feed, key in EVENT_TIME.items()
    )
    + " END AS ev FROM v WHERE ok) "
    + "SELECT feed, CASE WHEN epoch_ms(landed_at) - ev < 0 THEN 'early' "
    + f"WHEN epoch_ms(landed_at) - ev < {HOUR_MS} THEN 'under_1h' "
    + f"WHEN epoch_ms(landed_at) - ev < {DAY_MS} THEN 'under_1d' "
    + f"WHEN epoch_ms(landed_at) - ev < {7 * DAY_MS} THEN 'under_7d' ELSE 'later' END AS bucket, "
    + "count(*) AS lines FROM e WHERE ev IS NOT NULL GROUP BY 1, 2"
)

REDELIVERED_FILES_SQL = """
WITH f AS (SELECT file_path, feed, min(landed_at) AS landed_at, count(*) AS lines,
                  list(line ORDER BY line_number) AS content FROM landing_lines GROUP BY file_path, feed),
g AS (SELECT *, count(*) OVER (PARTITION BY feed, content) AS n,
             first_value(file_path) OVER (PARTITION BY feed, content ORDER BY landed_at, file_path) AS original
      FROM f)
SELECT file_path, original AS original_file_path, feed, lines FROM g WHERE n >= 2 AND file_path <> original
"""

LATEST_CUSTOMERS_CTE = (
    ", r AS (SELECT * FROM customer_landing UNION ALL "
    + duckdb_records_sql("customer")
    + "), lt AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY lastUpdateDate DESC NULLS LAST, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in VERSION_ORDER[1:])
    + ") AS rn FROM r WHERE email IS NOT NULL)"
)

_DUCK_CUSTOMER_RECORDS = DUCKDB_LINES_CTE + LATEST_CUSTOMERS_CTE

CUSTOMER_TRUSTED_MERGE_SQL = (
    _DUCK_CUSTOMER_RECORDS
    + f" SELECT {', '.join(CUSTOMER_COLUMNS)} FROM lt WHERE rn = 1 AND shareWithResearchAsOfDate > 0"
)

CONSENT_WITHDRAWAL_PURGE_SQL = (
    _DUCK_CUSTOMER_RECORDS
    + """,
ever AS (SELECT email FROM r WHERE email IS NOT NULL GROUP BY email
         HAVING max(CASE WHEN shareWithResearchAsOfDate > 0 THEN 1 ELSE 0 END) = 1),
w AS (SELECT email, lastUpdateDate AS withdrawn_at FROM lt
      WHERE rn = 1 AND NOT coalesce(shareWithResearchAsOfDate > 0, false) AND email IN (SELECT email FROM ever))
SELECT w.email, w.withdrawn_at,
  (SELECT count(*) FROM accelerometer_landing a WHERE a.user = w.email) AS accelerometer_rows,
  (SELECT count(*) FROM step_trainer_landing s WHERE s.serialNumber IN
     (SELECT serialNumber FROM r WHERE r.email = w.email AND serialNumber IS NOT NULL)) AS step_rows
FROM w
"""
)
