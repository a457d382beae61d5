"""Strict JSON payloads held as text, read through Spark's VARIANT type.

Rules the jobs share:

* a text is a document only if it holds exactly one JSON value; trailing text,
  NaN or single quotes make it unreadable; of repeated object keys the last counts;
* an object payload is one reading, an array payload one reading per element
  (of any kind), anything else none;
* a number field must be a JSON number (integers allowed); a text field any
  non-null JSON scalar, kept as its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


# Payload dates are ISO local times with an offset, e.g. 2026-03-14T09:47:03.519+01:00.
PAYLOAD_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
PAYLOAD_DATE = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d\d:\d\d$"


def payload_time(text: Column) -> Column:
    """The instant of a payload date; NULL for text of any other form."""
    return F.when(text.rlike(PAYLOAD_DATE), F.try_to_timestamp(text, F.lit(PAYLOAD_DATE_FORMAT)))


def with_repeated_keys(df: DataFrame) -> DataFrame:
    """``df``, its session told to read JSON objects in which a key repeats."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_document(text: Column) -> Column:
    """VARIANT of a text holding exactly one JSON document, else NULL.

    The text is parsed inside a one-element array: text after the first value
    then breaks the array, so it is rejected instead of silently ignored.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n]")))
    return F.when(F.try_variant_get(wrapped, "$[1]", "variant").isNull(),
                  F.try_variant_get(wrapped, "$[0]", "variant"))


def is_object(doc: Column) -> Column:
    return F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()


def payload_items(doc: Column) -> Column:
    """Readings of a document: [obj] for an object, the elements of an array.

    NULL for a scalar or an unreadable document, so callers can tell 'no
    readings' ([]) from 'unreadable' (NULL).
    """
    arr = F.try_variant_get(doc, "$", "array<variant>")
    return F.when(arr.isNotNull(), arr).when(is_object(doc), F.array(doc))


def _kind(reading: str, path: str) -> str:
    return f"schema_of_variant(try_variant_get({reading}, '{path}', 'variant'))"


def number_sql(reading: str, path: str) -> str:
    """SQL: a JSON number at path as double; NULL for text, booleans, null, objects.

    ``reading`` is a column name or SQL expression holding a VARIANT.
    """
    k = _kind(reading, path)
    kinds = ", ".join(f"'{x}'" for x in _NUMBER_KINDS)
    return (f"CASE WHEN {k} IN ({kinds}) OR startswith({k}, 'DECIMAL') "
            f"THEN try_variant_get({reading}, '{path}', 'double') END")


def text_sql(reading: str, path: str) -> str:
    """SQL: a non-null JSON scalar at path as its text; NULL for null and containers."""
    k = _kind(reading, path)
    return (f"CASE WHEN {k} <> 'VOID' AND NOT startswith({k}, 'OBJECT') "
            f"AND NOT startswith({k}, 'ARRAY') THEN try_variant_get({reading}, '{path}', 'string') END")


def string_sql(reading: str, path: str) -> str:
    """SQL: a JSON string at path; NULL for any other kind."""
    return (f"CASE WHEN {_kind(reading, path)} = 'STRING' "
            f"THEN try_variant_get({reading}, '{path}', 'string') END")


# The accessors are built as SQL text and handed to Spark in one call each:
# the same expressions, without thousands of client round trips per query.
def number_at(reading: str, path: str) -> Column:
    return F.expr(number_sql(reading, path))


def text_at(reading: str, path: str) -> Column:
    return F.expr(text_sql(reading, path))


def string_at(reading: str, path: str) -> Column:
    return F.expr(string_sql(reading, path))


def json_string(text: Column) -> Column:
    """Text as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.array(text)), r"^\[(.*)\]$", 1)


def compact_json(doc: Column) -> Column:
    """Minified JSON text of a VARIANT; a JSON null gives 'null', SQL NULL stays NULL."""
    return F.coalesce(F.to_json(doc), F.when(doc.isNotNull(), F.lit("null")))
