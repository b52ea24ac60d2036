"""Reading the shop's raw tables and publishing models.

Raw tables are Parquet folders or files named after the table inside one root folder. Published
models are either temporary views (staging) or external Parquet tables that each run points at a new
snapshot (core tables and marts), so a rerun replaces them without overwriting files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

RAW_TABLES = (
    "shop_events",
    "event_lines",
    "ip_places",
    "product_catalog",
    "currency_rates",
    "page_fetches",
    "crawl_ledger",
    "result_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of a root folder (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


class RawTables:
    """Lazy access to the raw tables of one root folder, each read at most once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def read_file_bodies(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """``path, body`` of every file under ``folder`` (sub-folders included) whose name matches
    ``glob``: one row per file with its whole UTF-8 text, in the shape of the ``result_files`` table,
    so a crawler's folder of result files feeds the same ingest as the stored table. Files are read
    in parallel, one split per file."""
    return (
        spark.read.text(folder, wholetext=True, pathGlobFilter=glob, recursiveFileLookup=True)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view (the staging layer) and return it."""
    df.createOrReplaceTempView(name)
    return df


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def publish_table(
    df: DataFrame,
    root: str,
    name: str,
    namespace: str = "shop",
    order_by: list | None = None,
    files: int | None = None,
) -> DataFrame:
    """Publish a model as the external Parquet table ``<namespace>.<name>`` and return it as read back.

    Each run writes a new snapshot folder ``<root>/<namespace>/<name>/<run id>`` and points the table
    at it, so the table is replaced completely while no file is overwritten or removed (earlier
    snapshots stay until a retention policy removes them). Only the catalog entry of an earlier
    external table of the same name is dropped; a managed table of that name is left alone and
    reported.

    ``order_by`` writes the rows in that order (the read-back frame is ordered the same way);
    ``files`` bounds the number of files of small tables.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{namespace}/{name}/{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)}")
    out = df
    if files is not None:
        out = out.coalesce(files)
    if order_by:
        out = out.orderBy(*order_by)
    out.write.mode("errorifexists").parquet(path)
    qualified = f"{namespace}.{name}"
    if spark.catalog.tableExists(qualified):
        kind = spark.catalog.getTable(qualified).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{qualified} exists as a {kind} table; not replacing it")
        spark.sql(f"DROP TABLE {_quote(qualified)}")
    # The schema is known, so the catalog need not read the new files' footers to infer it.
    written = T.StructType([T.StructField(f.name, f.dataType, True) for f in out.schema.fields])
    spark.catalog.createTable(qualified, path=path, source="parquet", schema=written)
    table = spark.table(qualified)
    if order_by:
        table = table.orderBy(*order_by)
    return table
