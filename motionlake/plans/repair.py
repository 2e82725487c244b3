"""Recover delivered values that strict typing loses although their meaning is plain.

A declared field is lost if its exact key is missing, null or wrongly typed. It
is repaired if exactly one of the keys that differ from its name at most in the
case of A to Z holds a fitting value. A number may also be written as a string.
Two such keys with fitting values contradict each other, so nothing is taken.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionlake.lake import Lake
from motionlake.plans.line_jobs import feed_lines
from motionlake.schemas import EVENT_TIME, FEEDS
from motionlake.sources.json_lines import trimmed_sql, type_ok_sql, typed_field_sql, with_objects
from motionlake.sources.tables import landing_lines

#: JSON's spelling of a whole number, and of any number.
INTEGER = r"^-?(0|[1-9][0-9]*)$"
NUMBER = r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"


def _fitting_sql(value: str, data_type: T.DataType) -> str:
    """A Variant value of the field's type, or a string that spells a number of that type; else NULL."""
    kind = data_type.simpleString()
    typed = f"CASE WHEN {type_ok_sql(value, data_type)} THEN try_variant_get({value}, '$', '{kind}') END"
    if isinstance(data_type, T.StringType):
        return typed
    text = trimmed_sql(f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN try_variant_get({value}, '$', 'string') END")
    spelling = NUMBER if isinstance(data_type, T.DoubleType) else INTEGER
    return f"coalesce({typed}, CASE WHEN {text} RLIKE '{spelling}' THEN try_cast({text} AS {kind}) END)"


def _repaired(field: T.StructField) -> Column:
    """The one fitting value among the keys alike, in an array; an empty array if there is none or more."""
    alike = f"filter(_entries, e -> translate(e.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = '{field.name.lower()}')"
    found = f"filter(transform({alike}, e -> {_fitting_sql('e.value', field.dataType)}), x -> x IS NOT NULL)"
    return F.expr(f"transform(array({found}), f -> IF(size(f) = 1, f[0], NULL))[0]")


def repaired_lines(lines: DataFrame, feed: str) -> DataFrame:
    """Lines of a feed with at least one repaired field, as typed rows after repair.

    ``file_path``, ``line_number``, ``feed``, ``repaired_fields`` and ``event_time`` come before the declared fields.
    """
    _, schema = FEEDS[feed]
    objects = with_objects(feed_lines(lines, feed), "file_path", "line_number", "feed")
    strict = [F.expr(typed_field_sql("_obj", f.name, f.dataType)).alias(f"_strict_{f.name}") for f in schema]
    entries = F.expr("map_entries(cast(_obj AS map<string, variant>))").alias("_entries")
    found = objects.select("file_path", "line_number", "feed", entries, *strict)
    found = found.select("*", *[F.when(F.col(f"_strict_{f.name}").isNull(), _repaired(f)).alias(f"_found_{f.name}") for f in schema])
    names = F.array_compact(F.array(*[F.when(F.col(f"_found_{n}").isNotNull(), F.lit(n)) for n in sorted(schema.names)]))
    values = [F.coalesce(f"_strict_{n}", f"_found_{n}").alias(n) for n in schema.names]
    rows = found.select("file_path", "line_number", "feed", names.alias("repaired_fields"), *values).where(F.size("repaired_fields") > 0)
    head = ["file_path", "line_number", "feed", "repaired_fields", F.col(EVENT_TIME[feed]).alias("event_time")]
    return rows.select(*head, *schema.names)


def publish_repairs(lake: Lake, lines: DataFrame) -> DataFrame:
    """Publish each feed's repaired lines as table ``<feed>_repaired`` and return what was repaired where."""
    tables = [lake.publish(repaired_lines(lines, feed), "landing", f"{feed}_repaired") for feed in FEEDS]
    report = ["file_path", "line_number", "feed", "repaired_fields", "event_time"]
    return reduce(DataFrame.unionByName, [table.select(*report) for table in tables])


def landing_repair(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines with values in keys of another case, or numbers written as strings."""
    return publish_repairs(Lake.from_session(spark), landing_lines(spark, root, "landing_lines", "sensor_lines"))
