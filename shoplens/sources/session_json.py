"""Session documents from raw JSON text, with a fixed schema and strict checks.

Each line is parsed on the JVM: ``from_json`` with the fixed
session schema gives typed values (and flags syntax, integer and time
errors), and once more with every known value as a VARIANT, whose recorded type
reveals what the first parse would silently coerce, such as a number where text
is expected or a quoted price. Unknown fields are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from shoplens.schemas import SESSION_DOCUMENT

_CORRUPT = "_corrupt_record"
_PARSE_SCHEMA = StructType(SESSION_DOCUMENT.fields + [StructField(_CORRUPT, StringType(), True)])
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
#: A local date-time; seconds and their fraction may be left out.
ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?$"


def _as_variants(kind: DataType) -> DataType:
    """``kind`` with every single value as a VARIANT, which remembers how the JSON wrote it."""
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _as_variants(f.dataType), True) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return ArrayType(_as_variants(kind.elementType), True)
    if isinstance(kind, MapType):
        return MapType(StringType(), _as_variants(kind.valueType), True)
    return VariantType()


def _written_as(value: Column, kind: DataType, cents: bool) -> Column:
    """Whether ``value``, parsed by :func:`_as_variants`, was written as ``kind`` wherever it is known."""
    if isinstance(kind, StructType):
        parts = [_written_as(value[f.name], f.dataType, cents) for f in kind.fields]
        return reduce(lambda a, b: a & b, parts)
    if isinstance(kind, ArrayType):
        return F.coalesce(F.forall(value, lambda v: _written_as(v, kind.elementType, cents)), F.lit(True))
    if isinstance(kind, MapType):
        return F.coalesce(F.forall(F.map_values(value), lambda v: _written_as(v, kind.valueType, cents)), F.lit(True))
    written = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    if isinstance(kind, DecimalType):
        exact = F.try_variant_get(value, "$", "decimal(38,18)")
        number = written.rlike("^(BIGINT|DOUBLE|DECIMAL)")
        whole_cents = F.coalesce(exact == F.round(exact, 2), F.lit(False)) if cents else F.lit(True)
        return (written == "VOID") | (number & whole_cents)
    if isinstance(kind, TimestampNTZType):
        return (written == "VOID") | ((written == "STRING") & F.coalesce(F.try_variant_get(value, "$", "string").rlike(ISO_TIME), F.lit(False)))
    if isinstance(kind, StringType):
        return written.isin("STRING", "VOID")
    return F.lit(True)


def parse_session_lines(lines: DataFrame, body: str = "body", cents: bool = False) -> DataFrame:
    """Add ``valid``, ``reason`` and ``doc`` (the typed session, null when invalid).

    A line is valid when it is one JSON object with non-null ``session_id``,
    ``user_id`` and ``start_time`` and every known field of its type:
    integers as JSON integers, times as ISO local date-times with an optional
    fraction, money as numbers (exact to cents when ``cents``). Unknown fields are
    ignored, even where a name occurs twice.
    """
    parsed = F.from_json(F.col(body), _PARSE_SCHEMA, JSON_OPTIONS)
    written = F.from_json(F.col(body), _as_variants(SESSION_DOCUMENT))
    staged = lines.withColumns({"_doc": parsed, "_written": written})
    # With string literals emptied, valid JSON never has a value right after a
    # closing bracket, and a single object ends with its closing brace.
    emptied = F.regexp_replace(F.col(body), r'"(?:[^"\\]|\\.)*+"', '""')
    skeleton = F.regexp_replace(emptied, r"^\s+|\s+$", "")
    trailing = skeleton.rlike(r'[}\]]\s*[\[{"\w-]') | ~skeleton.endswith("}")
    reason = (
        F.when(F.regexp_replace(F.col(body), r"\s", "") == "", "blank")
        .when(~skeleton.startswith("{"), F.when(F.try_parse_json(F.col(body)).isNull(), "not_json").otherwise("not_an_object"))
        .when(trailing, F.when(F.try_parse_json(F.col(body)).isNull(), "not_json").otherwise("not_one_object"))
        .when(F.col("_doc").isNull() | F.col(f"_doc.{_CORRUPT}").isNotNull(),
              F.when(F.try_parse_json(F.col(body)).isNull(), "not_json").otherwise("bad_field_type"))
        .when(~_written_as(F.col("_written"), SESSION_DOCUMENT, cents), "bad_field_type")
        .when(F.col("_doc.session_id").isNull(), "missing_session_id")
        .when(F.col("_doc.user_id").isNull(), "missing_user_id")
        .when(F.col("_doc.start_time").isNull(), "missing_start_time")
    )
    doc_fields = [F.col(f"_doc.{f.name}").alias(f.name) for f in SESSION_DOCUMENT.fields]
    return (
        staged.withColumn("reason", reason)
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("doc", F.when(F.col("valid"), F.struct(*doc_fields)))
        .drop("_doc", "_written")
    )


def json_ingest(session_exports: DataFrame) -> DataFrame:
    """Parse raw session lines with the fixed schema; one row per line, flagged."""
    p = parse_session_lines(session_exports)
    return p.select(
        "file_name",
        "line_no",
        "valid",
        F.col("doc.session_id").alias("session_id"),
        F.col("doc.user_id").alias("user_id"),
        F.col("doc.start_time").alias("start_time"),
        F.col("doc.end_time").alias("end_time"),
        F.col("doc.duration_seconds").alias("duration_seconds"),
        F.col("doc.device_profile.type").alias("device_type"),
        F.col("doc.referrer").alias("referrer"),
        F.col("doc.conversion_status").alias("conversion_status"),
        F.size("doc.page_views").cast("int").alias("page_views_count"),
        F.size("doc.cart_contents").cast("int").alias("cart_entries"),
    )
