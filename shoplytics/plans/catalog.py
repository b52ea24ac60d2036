"""Page-extraction and catalogue jobs over stored fetches, the crawl ledger and result files.

Written outputs (result records, merged result sets, catalogue exports) go to fresh run folders
under the session's warehouse folder; nothing is written over a path that was read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplytics.operators import catalog as cat
from shoplytics.operators import crawl
from shoplytics.operators import extract as X
from shoplytics.operators.discovery import harvested_ids
from shoplytics.plans.crawl import storefront_host_frame
from shoplytics.session import run_folder
from shoplytics.sources.export import export_catalog
from shoplytics.sources.tables import RawTables


def _folder(spark: SparkSession, purpose: str, out: str | None) -> str:
    return f"{out}/{purpose}" if out else run_folder(spark, purpose)


def extract_scripts_job(spark: SparkSession, root: str) -> DataFrame:
    """Typed JavaScript bodies of every stored page, in document order."""
    return X.extract_scripts(X.page_bodies(RawTables(spark, root).page_fetches), unique=True)


def extract_embedded_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Product JSON embedded in the scripts of status-200 pages, by the ordered patterns."""
    return X.extract_embedded_product(RawTables(spark, root).page_fetches)


def extract_fallback_product_job(spark: SparkSession, root: str) -> DataFrame:
    """Fallback product objects of status-200 pages without an embedded one."""
    return X.extract_fallback_product(RawTables(spark, root).page_fetches)


def project_product_fields_job(spark: SparkSession, root: str) -> DataFrame:
    """Wanted fields kept from each extracted product, with their counts."""
    return X.project_product_fields(X.extract_products(RawTables(spark, root).page_fetches))


def page_titles_job(spark: SparkSession, root: str) -> DataFrame:
    """Decoded title text of every stored page, or 'No title'."""
    return X.page_titles(RawTables(spark, root).page_fetches)


def crawl_result_records_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One result record per saved task, written as a result table keyed by ``<host>_<id>.json``."""
    records = cat.crawl_result_records(RawTables(spark, root).page_fetches)
    path = _folder(spark, "result_records", out)
    records.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*cat.RECORD_COLUMNS)


def save_crawl_results_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stored result files merged with this run's records, one per task, as a new snapshot."""
    raw = RawTables(spark, root)
    merged = cat.save_crawl_results(raw.result_files, cat.crawl_result_records(raw.page_fetches))
    path = _folder(spark, "results", out)
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("domain", "product_id", "source")


def loaded_documents(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return cat.load_result_files(RawTables(spark, root).result_files)


def load_result_files_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Documents of the crawler's result files; rejected files are reported by path."""
    docs, rejected = loaded_documents(spark, root)
    folder = _folder(spark, "loaded_results", out)
    rejected.write.mode("errorifexists").json(f"{folder}/rejected")
    docs.write.mode("append").parquet(f"{folder}/documents")
    return spark.read.parquet(f"{folder}/documents").select("path", "element_index", "product_id", "id_kind", "status")


def dedupe_products_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One product document per product id, real products before stubs, written as a table."""
    docs, _ = loaded_documents(spark, root)
    path = _folder(spark, "products", out)
    cat.dedupe_products(docs).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("product_id", "path", "element_index", "status")


def export_catalog_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Deduplicated product documents exported as JSON lines and as CSV."""
    folder = _folder(spark, "catalog", out)
    docs, _ = loaded_documents(spark, root)
    cat.dedupe_products(docs).select("product_id", "document").write.parquet(f"{folder}/documents")
    # Documents may hold fields that differ only in case, which a session of its own keeps apart.
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    jsonl_rows, csv_rows = export_catalog(exact.read.parquet(f"{folder}/documents"), f"{folder}/jsonl", f"{folder}/csv")
    return spark.createDataFrame([("jsonl", jsonl_rows), ("csv", csv_rows)], "format string, rows long")


def refresh_product_catalog_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The product catalogue brought up to date with the crawled products, written as a new snapshot."""
    docs, _ = loaded_documents(spark, root)
    path = _folder(spark, "product_catalog", out)
    cat.refresh_product_catalog(RawTables(spark, root).product_catalog, cat.dedupe_products(docs)).write.parquet(path)
    return spark.read.parquet(path)


def storefront_prices_job(spark: SparkSession, root: str) -> DataFrame:
    """What each crawled product costs per storefront in US dollars, to find storefronts priced out of line."""
    return cat.storefront_prices(loaded_documents(spark, root)[0], RawTables(spark, root).currency_rates)


def append_documents_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Crawled documents appended to the collection of catalogue documents; rejected files reported by path."""
    docs, rejected = loaded_documents(spark, root)
    folder = _folder(spark, "document_collection", out)
    rejected.write.json(f"{folder}/rejected")
    cat.append_documents(RawTables(spark, root).product_catalog, docs).write.parquet(f"{folder}/documents")
    return spark.read.parquet(f"{folder}/documents")


def crawl_catalog_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole catalogue crawl over stored responses.

    The run's tasks are the pending frontier tasks: listed host, harvested id, no success in the
    current ledger. The storefront host list is written once and read back, like a crawler's host list. Membership is decided by semi-joins, so the host by id frontier is never built,
    and page bodies are filtered only by the broadcast host list, inside the scan. Fetch outcomes
    are classified per task, narrowed to pending tasks and written once; the ledger update (a new
    snapshot) and the result records both read them. Saved records are merged into the result set
    (a new snapshot), and the merged results are read as documents and reduced to one per product
    id. Returns one row per product id of the catalogue.
    """
    raw = RawTables(spark, root)
    folder = _folder(spark, "crawl_catalog", out)
    storefront_host_frame(spark, root).write.mode("errorifexists").parquet(f"{folder}/hosts")
    hosts = spark.read.parquet(f"{folder}/hosts")
    fetches = crawl.on_listed_hosts(raw.page_fetches, hosts)
    current = crawl.upsert_ledger(raw.crawl_ledger)
    outcomes = crawl.in_frontier(crawl.classify_fetch_outcomes(fetches), hosts, harvested_ids(raw.shop_events))
    pending = outcomes.join(crawl.successful_tasks(current), crawl.TASK, "left_anti")
    pending.write.mode("errorifexists").parquet(f"{folder}/outcomes")
    pending = spark.read.parquet(f"{folder}/outcomes")
    crawl.update_ledger_from_outcomes(raw.crawl_ledger, pending).write.mode("errorifexists").parquet(
        f"{folder}/ledger"
    )
    records = cat.crawl_result_records(fetches, outcomes=pending)
    merged = cat.save_crawl_results(raw.result_files, records)
    merged.write.mode("errorifexists").parquet(f"{folder}/results")
    stored = spark.read.parquet(f"{folder}/results").select(
        F.concat(F.lit("results/"), F.col("domain"), F.lit("_"), F.col("product_id"), F.lit(".json")).alias("path"),
        F.col("record").alias("body"),
    )
    docs, _ = cat.load_result_files(stored)
    cat.dedupe_products(docs).write.mode("errorifexists").parquet(f"{folder}/products")
    return spark.read.parquet(f"{folder}/products").select("product_id", "path", "element_index", "status")
