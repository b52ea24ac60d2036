"""Operators over the JSON-lines dump of event documents (``file_name, line_number, line``)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F, types as T

from shoplytics.functions.dates import iso_utc
from shoplytics.functions.eventdoc import TEXT_COLUMNS, event_fields
from shoplytics.functions.jsondoc import cleaned_document, json_fields, json_keys, json_object_text
from shoplytics.operators.cleaning import HOST_EVENT_TYPES

LINE_KEY = ["file_name", "line_number"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``good`` and ``document`` (canonical JSON text of the object, null when bad)."""
    return lines.select(*LINE_KEY, "line", json_object_text("line").alias("document")).withColumn(
        "good", F.col("document").isNotNull()
    )


def read_jsonl_tolerant(lines: DataFrame) -> DataFrame:
    """``file_name, line_number, good``: every line is judged, none stops the read."""
    return parse_lines(lines).select(*LINE_KEY, "good")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Bad lines with their file and line number, for reporting."""
    return parsed.where(~F.col("good")).select(*LINE_KEY, "line")


def good_documents(lines: DataFrame) -> DataFrame:
    """``file_name, line_number, document`` of the good lines."""
    return parse_lines(lines).where(F.col("good")).select(*LINE_KEY, "document")


def clean_documents(lines: DataFrame) -> DataFrame:
    """Good lines with their document cleaned: ``""`` under ``option``/``cart_products`` becomes ``[]``
    at any depth, ``_id`` is text, everything else (key order included) is kept."""
    return (
        lines.select(*LINE_KEY, cleaned_document()("line").alias("document"))
        .where(F.col("document").isNotNull())
    )


def typed_events(lines: DataFrame) -> DataFrame:
    """Every line with ``good`` and the columns of the event table (see ``event_fields``), which are null for a bad
    line. ``time_stamp`` is a timestamp."""
    event = lines.select(*LINE_KEY, "line", event_fields("line").alias("e"))
    return event.select(
        *LINE_KEY, "line", "e.good", F.timestamp_seconds("e.seconds").alias("time_stamp"),
        *[f"e.{name}" for name in (*TEXT_COLUMNS, "cart_products", "option")],
    )


def field_census(documents: DataFrame) -> DataFrame:
    """``field, documents``: each top-level key of the good documents and how many documents hold it."""
    return (
        documents.select(F.explode(json_keys("document")).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("documents"))
    )


def scan_documents(
    documents: DataFrame,
    fields: Iterable[str],
    where: Iterable[str] | None = None,
    type_field: str = "collection",
) -> DataFrame:
    """Project fields of the documents as text (absent or null fields are null; non-string values give
    their JSON text), keeping documents whose ``type_field`` is one of ``where``."""
    fields = list(fields)
    found = documents.select(json_fields(F.col("document"), *dict.fromkeys([*fields, type_field])).alias("_f"))
    if where is not None:
        kind = F.col("_f")[type_field]
        found = found.where((kind["kind"] == "string") & kind["text"].isin(list(where)))
    return found.select(*[F.col("_f")[f]["text"].alias(f) for f in fields])


def scan_event_documents(lines: DataFrame, types: Iterable[str] = HOST_EVENT_TYPES) -> DataFrame:
    """``event_id, collection, current_url, product_id`` of good documents of the given types."""
    docs = good_documents(lines)
    scanned = scan_documents(docs, ["_id", "collection", "current_url", "product_id"], where=types)
    return scanned.select(F.col("_id").alias("event_id"), "collection", "current_url", "product_id")


def document_id_counts(lines: DataFrame) -> DataFrame:
    """``rows, distinct_ids, bad_rows`` of a dump: all lines, distinct string ``_id`` of good lines, bad lines."""
    parsed = parse_lines(lines).select("good", json_fields(F.col("document"), "_id")["_id"].alias("key"))
    ids = F.when(F.col("key.kind") == "string", F.col("key.text"))
    return parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(ids).alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("good"), 0).otherwise(1)), F.lit(0)).cast("long").alias("bad_rows"),
    )


def _json_safe(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return iso_utc(col)
    if isinstance(dtype, T.StructType):
        fields = [_json_safe(col[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(col.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(col, lambda x: _json_safe(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(col, lambda _k, v: _json_safe(v, dtype.valueType))
    return col


def json_safe_columns(df: DataFrame, id_columns: Iterable[str] = ("_id",)) -> DataFrame:
    """``df`` with the given id columns as text and every timestamp, at any depth of structs, arrays
    and map values, as ISO-8601 text in UTC (see ``iso_utc``). Names, order and nulls are kept;
    everything runs as column expressions."""
    ids = set(id_columns)
    return df.select(
        *[
            (F.col(f.name).cast("string") if f.name in ids else _json_safe(F.col(f.name), f.dataType)).alias(f.name)
            for f in df.schema.fields
        ]
    )
