"""Writers for JSON-lines exports, small-file compaction and the product catalogue.

All writers take a target folder (any Hadoop-compatible URI) that must not exist yet and write
through Spark's own data sources, so each export is a distributed write with no driver-side
buffering, and no existing file is ever replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from shoplytics.functions.jsondoc import json_field_texts, json_keys, json_without_field
from shoplytics.sources.lists import CSV_OPTIONS

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_json_lines(df: DataFrame, path: str, text_column: str | None = None, records_per_file: int | None = None,
                     partition_by: str | None = None) -> int:
    """Write rows as UTF-8 JSON lines (or ``text_column`` when it already holds JSON text), in parts of
    at most ``records_per_file`` records; returns the number of records written."""
    obs = Observation("written")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = out.select(text_column, partition_by) if (text_column and partition_by) else (
        out.select(text_column) if text_column else out
    )
    w = writer.write.mode("errorifexists")
    if records_per_file:
        w = w.option("maxRecordsPerFile", records_per_file)
    if partition_by:
        w = w.partitionBy(partition_by)
    if text_column:
        w.option("lineSep", "\n").text(path)
    else:
        w.options(**JSON_WRITE_OPTIONS).json(path)
    return int(obs.get.get("rows", 0))


def read_text_lines(spark: SparkSession, paths) -> DataFrame:
    """Lines of text files, split on ``\\n`` only, as column ``line``."""
    return spark.read.option("lineSep", "\n").text(paths).withColumnRenamed("value", "line")


def compact_text(spark: SparkSession, source_glob: str, out: str, files: int = 1) -> DataFrame:
    """Merge the text files matching ``source_glob`` into ``files`` output files, lines unchanged
    (their order is not kept). Many tasks read; only the writing is left to one task for each output file, which gets
    its lines compressed. Returns the merged lines as read back."""
    read_text_lines(spark, source_glob).repartition(files).write.mode("errorifexists").option("lineSep", "\n").text(out)
    return read_text_lines(spark, out)


@dataclass
class ExportOutcome:
    dataset: str
    rows_written: int | None
    error: str | None


def export_datasets(datasets: Mapping[str, Callable[[], DataFrame]], root: str) -> list[ExportOutcome]:
    """Export each dataset, opened by its function, to ``<root>/<name>`` as JSON lines with every column,
    values unchanged; one that can't be opened or written is reported and the others still complete."""
    outcomes = []
    for name, open_dataset in datasets.items():
        try:
            n = write_json_lines(open_dataset(), f"{root.rstrip('/')}/{name}")
            outcomes.append(ExportOutcome(name, n, None))
        except Exception as exc:  # reported per dataset; the remaining exports go on
            outcomes.append(ExportOutcome(name, None, f"{type(exc).__name__}: {exc}"))
    return outcomes


def export_catalog(products: DataFrame, jsonl_path: str, csv_path: str, id_field: str = "_id") -> tuple[int, int]:
    """Write product documents (``product_id``, ``document``: JSON text of an object) as JSON lines, without
    the document store's id field, and as a headed CSV with one column per top-level field. Returns the
    records written in each format.

    CSV values are text: strings as stored, other values as their JSON text, so ids keep their written form.
    Fields whose names differ only in case are different columns. The field names, which become the header,
    are collected. Without any document the header is ``product_id`` alone.
    """
    jsonl_rows = write_json_lines(
        products.select(json_without_field(id_field)("document").alias("document")), jsonl_path, text_column="document"
    )
    names = products.select(F.explode(json_keys("document")).alias("name")).distinct().collect()
    obs = Observation("csv")
    flat = (
        products.select(json_field_texts("document").alias("_fields"))
        .select(*[F.try_element_at("_fields", F.lit(n)).alias(n) for n in sorted({r["name"] for r in names} | {"product_id"})])
        .observe(obs, F.count(F.lit(1)).alias("rows"))
    )
    flat.write.options(**CSV_OPTIONS).option("header", "true").csv(csv_path)
    return jsonl_rows, int(obs.get.get("rows", 0))
