"""Strict, JVM-side typing of raw JSON Lines text.

A delivered line is accepted only if, without surrounding white space, it
is exactly one syntactically valid JSON object. Declared fields are taken by
exact (case-sensitive) key and only when the JSON value has the right type:

* string fields need a JSON string;
* 64-bit integer fields need a JSON number without fraction or exponent
  that fits in a long; 32-bit fields must also fit in an int;
* double fields take any JSON number.

Anything else (missing key, JSON null, quoted number, fraction in an integer
field, nested value) gives NULL in that column only.

The parse uses Spark's Variant type (``try_parse_json``) so that the JSON
type of every value stays visible; ``from_json`` hides it, for instance by
rendering numbers as text for string fields. ``try_parse_json`` ignores
text after the first complete value, so a line is parsed twice, wrapped once
as ``[line]`` and once as ``{"k":line}``. Trailing text would have to start
with both ``]`` and ``}`` to be ignored by both parses, which is impossible,
so both succeed only for a line that is one complete JSON value.

Every rule is built once as SQL text, so that DataFrame code (through
``F.expr``) and permanent catalog views share one definition. Conversions
use ``try_variant_get``: Spark may evaluate a shared subexpression before
the type test that guards it, so a guarded cast must not be able to fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trimmed_sql(line: str) -> str:
    """The line without leading and trailing white space (Java ``\\s``)."""
    return f"regexp_replace({line}, {_sql_str(r'^\s+|\s+$')}, '')"


def blank_sql(line: str) -> str:
    """True for an empty line or one made only of white space."""
    return f"({line} RLIKE {_sql_str(r'^\s*$')})"


def object_sql(line: str) -> str:
    """The line as a Variant JSON object, or NULL if it is not exactly one object."""
    text = trimmed_sql(line)
    first = f"variant_get(try_parse_json(concat('[', {text}, ']')), '$[0]', 'variant')"
    member = f"try_parse_json(concat({_sql_str('{\"k\":')}, {text}, '}}'))"
    return (
        f"(CASE WHEN {member} IS NOT NULL AND startswith(schema_of_variant({first}), 'OBJECT<') "
        f"THEN {first} END)"
    )


def field_sql(obj: str, key: str) -> str:
    return f"variant_get({obj}, {_sql_str('$[' + chr(34) + key + chr(34) + ']')}, 'variant')"


def type_ok_sql(value: str, data_type: T.DataType) -> str:
    """True when a Variant value has the JSON type that ``data_type`` accepts."""
    kind = f"schema_of_variant({value})"
    if isinstance(data_type, T.StringType):
        return f"({kind} = 'STRING')"
    if isinstance(data_type, T.LongType):
        return f"({kind} = 'BIGINT')"
    if isinstance(data_type, T.IntegerType):
        return (
            f"({kind} = 'BIGINT' AND try_variant_get({value}, '$', 'bigint') "
            f"BETWEEN {_INT_MIN} AND {_INT_MAX})"
        )
    if isinstance(data_type, T.DoubleType):
        return f"({kind} IN ('BIGINT', 'DOUBLE') OR startswith({kind}, 'DECIMAL'))"
    raise TypeError(f"no JSON typing rule for {data_type!r}")


def typed_field_sql(obj: str, key: str, data_type: T.DataType) -> str:
    """Value of ``key`` in a parsed object, NULL unless its JSON type fits ``data_type``."""
    value = field_sql(obj, key)
    return (
        f"(CASE WHEN {type_ok_sql(value, data_type)} "
        f"THEN try_variant_get({value}, '$', '{data_type.simpleString()}') END)"
    )


def mismatch_sql(obj: str, key: str, data_type: T.DataType) -> str:
    """True when ``key`` holds a non-null JSON value of the wrong type."""
    value = field_sql(obj, key)
    return (
        f"({value} IS NOT NULL AND NOT is_variant_null({value}) "
        f"AND NOT {type_ok_sql(value, data_type)})"
    )


def typed_select_sql(obj: str, schema: T.StructType) -> str:
    return ", ".join(f"{typed_field_sql(obj, f.name, f.dataType)} AS `{f.name}`" for f in schema.fields)


def take_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let an object that repeats a key be read with the key's last value, in this session.

    Spark otherwise refuses to parse such an object. Views keep the setting they were created with.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


# -- Column forms ----------------------------------------------------------


def is_blank(line: str = "line") -> Column:
    return F.expr(blank_sql(f"`{line}`"))


def parse_object(line: str = "line") -> Column:
    return F.expr(object_sql(f"`{line}`"))


def typed_columns(schema: T.StructType, obj: str = "_obj") -> list[Column]:
    """One strictly typed column per declared field, named as the field."""
    return [F.expr(typed_field_sql(f"`{obj}`", f.name, f.dataType)).alias(f.name) for f in schema.fields]


def any_type_mismatch(schema: T.StructType, obj: str = "_obj") -> Column:
    """True when any declared field holds a value of the wrong JSON type."""
    tests = " OR ".join(mismatch_sql(f"`{obj}`", f.name, f.dataType) for f in schema.fields)
    return F.expr(f"({tests})")


def json_integer(key: str, obj: str = "_obj") -> Column:
    """A field as a 64-bit integer if it is a JSON integer, else NULL."""
    return F.expr(typed_field_sql(f"`{obj}`", key, T.LongType()))


def with_objects(lines: DataFrame, *keep: str, line_col: str = "line") -> DataFrame:
    """Lines that are JSON objects, with the parsed object in column ``_obj``.

    Rows come from exploding a one-element array rather than from a filter:
    a filter on the parsed value would be pushed below the projection and
    parse every line twice.
    """
    take_last_of_repeated_keys(lines.sparkSession)
    kept = F.expr(f"filter(array({object_sql(f'`{line_col}`')}), o -> o IS NOT NULL)")
    return lines.select(*keep, F.explode(kept).alias("_obj"))


def objects_sql(table: str, line_col: str = "line") -> str:
    """SQL of ``with_objects`` over a catalog table, for use in views."""
    return (
        f"SELECT explode(filter(array({object_sql(f'`{line_col}`')}), o -> o IS NOT NULL)) AS _obj "
        f"FROM {table}"
    )


def read_lines_skip_malformed(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Rows of the lines that are JSON objects; other lines yield nothing.

    The test is on the raw text's syntax, so which rows come back never
    depends on the columns a caller selects (unlike ``DROPMALFORMED``).
    """
    return with_objects(lines, line_col=line_col).select(*typed_columns(schema))


def read_lines_declared(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """One row per non-blank line; a line that is not a JSON object gives an all-NULL row."""
    take_last_of_repeated_keys(lines.sparkSession)
    kept = lines.where(~is_blank(line_col))
    return kept.select(parse_object(line_col).alias("_obj")).select(*typed_columns(schema))
