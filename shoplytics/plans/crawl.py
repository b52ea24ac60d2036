"""Discovery and crawl-bookkeeping jobs over the raw tables of a root folder.

Lists are written as CSV and ledgers as new Parquet snapshots under the session's warehouse folder
(``<warehouse>/lists``, ``<warehouse>/ledger``); a snapshot is never written over the path it was
read from.
"""

from __future__ import annotations

from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from shoplytics.operators import crawl, discovery
from shoplytics.operators.cleaning import PRODUCT_EVENT_TYPES, filter_event_types, resolve_product_id
from shoplytics.session import checkpoint_root, run_folder
from shoplytics.sources.lists import CSV_OPTIONS, read_key_list, write_key_list
from shoplytics.sources.tables import RawTables

# Brand of the storefront hosts in the shop's data; override with ``spark.shoplytics.brand``.
DEFAULT_BRAND = "aurelune"


def brand_of(spark: SparkSession, brand: str | None = None) -> str:
    return brand or spark.conf.get("spark.shoplytics.brand", None) or DEFAULT_BRAND


def _list_folder(spark: SparkSession, out: str | None, name: str) -> str:
    """Where a job writes one key list: ``<out>/lists/<name>`` when the caller names an output
    folder, else a fresh run folder; writers never replace an existing list."""
    return f"{out}/lists/{name}" if out else run_folder(spark, f"lists/{name}")


# ----------------------------------------------------------------------------- event scans

def url_authorities_job(spark: SparkSession, root: str) -> DataFrame:
    """Authority (host with port and user info) of every event URL."""
    return discovery.url_authorities(RawTables(spark, root).shop_events)


def filter_event_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Events of the seven product-id types: ``event_id, collection, time_stamp``."""
    events = filter_event_types(RawTables(spark, root).shop_events, PRODUCT_EVENT_TYPES)
    return events.select(F.col("_id").alias("event_id"), "collection", "time_stamp")


def resolve_product_id_job(spark: SparkSession, root: str) -> DataFrame:
    """The product id each product event refers to."""
    return resolve_product_id(RawTables(spark, root).shop_events)


# ----------------------------------------------------------------------------- host and id lists

def discover_hosts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct hosts of product-related events, written as a headed CSV list and read back."""
    path = _list_folder(spark, out, "discovered_hosts")
    write_key_list(discovery.discover_hosts(RawTables(spark, root).shop_events), path, "domain")
    return read_key_list(spark, path, "domain")


def storefront_host_frame(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    events = RawTables(spark, root).shop_events
    return discovery.storefront_hosts(discovery.discover_hosts(events), brand_of(spark, brand))


def storefront_hosts_job(spark: SparkSession, root: str, out: str | None = None, brand: str | None = None) -> DataFrame:
    """Allow-listed storefront hosts, sorted, written as a headed CSV list."""
    path = _list_folder(spark, out, "storefront_hosts")
    write_key_list(storefront_host_frame(spark, root, brand), path, "domain")
    return read_key_list(spark, path, "domain").orderBy("domain")


def product_id_frame(spark: SparkSession, root: str) -> DataFrame:
    return discovery.harvest_product_ids(RawTables(spark, root).shop_events)


def harvest_product_ids_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct product ids with their shard, written as one headed CSV per shard."""
    ids = product_id_frame(spark, root)
    path = _list_folder(spark, out, "product_ids")
    write_key_list(ids, path, "product_id", shard_column="shard")
    return (
        spark.read.options(**CSV_OPTIONS).option("header", "true").option("multiLine", "true")
        .schema("product_id string, shard long")
        .csv(path)
    )


def new_hosts_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hosts by the UTC day they were first seen; each day's new hosts are appended to the run's host
    list as one day-partition."""
    hosts = discovery.new_hosts(RawTables(spark, root).shop_events)
    path = f"{out}/new_hosts" if out else run_folder(spark, "new_hosts")
    hosts.write.mode("append").partitionBy("first_day").parquet(path)
    return spark.read.schema("domain string, first_day date").parquet(path)


def append_new_hosts(spark: SparkSession, root: str, host_list: str, day: date) -> DataFrame:
    """Daily run of host discovery: the hosts of ``day`` that the stored list lacks are appended to it as the
    partition ``first_day=<day>`` and returned.

    ``host_list`` is a list as ``new_hosts_job`` writes it, or a folder that doesn't exist yet. Only the day's
    events are read. A rerun appends only what an interrupted run left out.
    """
    partition = f"{host_list.rstrip('/')}/first_day={day.isoformat()}"
    found = discovery.hosts_of_day(RawTables(spark, root).shop_events, day)
    checkpoint_root(spark)
    new = discovery.unseen(found, stored_host_list(spark, host_list), "domain").checkpoint()
    new.write.mode("append").parquet(partition)
    return new.select("domain", F.lit(day).alias("first_day"))


def stored_host_list(spark: SparkSession, host_list: str) -> DataFrame:
    """``domain, first_day`` of the stored host list; no rows where none is stored yet."""
    schema = "domain string, first_day date"
    try:
        return spark.read.schema(schema).parquet(host_list)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_key_list_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Round trip of the host list (with header) and the per-shard id lists (without) through CSV."""
    folder = run_folder(spark, "key_lists") if out is None else f"{out}/key_lists"
    hosts_path, ids_path = f"{folder}/hosts", f"{folder}/product_ids"
    write_key_list(storefront_host_frame(spark, root), hosts_path, "domain", header=True)
    write_key_list(product_id_frame(spark, root), ids_path, "product_id", header=False, shard_column="shard")
    hosts = read_key_list(spark, hosts_path, "domain", header=True).select(
        F.lit("hosts").alias("list"), F.col("domain").alias("value")
    )
    ids = read_key_list(spark, ids_path, "product_id", header=False).select(
        F.lit("product_ids").alias("list"), F.col("product_id").alias("value")
    )
    return hosts.unionByName(ids)


# ----------------------------------------------------------------------------- frontier and ledger

def stored_hosts(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """The storefront hosts, computed once and stored: the frontier's jobs check their number and read them
    several times, which would otherwise scan the events each time."""
    checkpoint_root(spark)
    return storefront_host_frame(spark, root, brand).checkpoint()


def frontier_frame(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    return crawl.crawl_frontier(stored_hosts(spark, root, brand), product_id_frame(spark, root))


def crawl_frontier_job(spark: SparkSession, root: str) -> DataFrame:
    """Every storefront host paired with every harvested product id."""
    return frontier_frame(spark, root)


def current_ledger_frame(spark: SparkSession, root: str) -> DataFrame:
    return crawl.upsert_ledger(RawTables(spark, root).crawl_ledger)


def upsert_ledger_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Latest write per task, written as a new ledger snapshot."""
    path = f"{out}/ledger" if out else run_folder(spark, "ledger")
    current_ledger_frame(spark, root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def pending_tasks_job(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """Frontier tasks not yet crawled successfully."""
    return crawl.pending_tasks_from_lists(
        stored_hosts(spark, root, brand), product_id_frame(spark, root), current_ledger_frame(spark, root)
    ).select(*crawl.FRONTIER_COLUMNS)


def ledger_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return crawl.ledger_status_counts(current_ledger_frame(spark, root))


def crawl_progress_job(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """Run summary of the storefront frontier, counted from the host and id lists and the ledger."""
    return crawl.crawl_progress(
        stored_hosts(spark, root, brand), product_id_frame(spark, root), current_ledger_frame(spark, root)
    )


def pending_by_shard_job(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """Tasks, completed and pending tasks per product-id shard, for dispatching one shard per run."""
    return crawl.pending_by_shard(
        stored_hosts(spark, root, brand), product_id_frame(spark, root), current_ledger_frame(spark, root)
    )


def classify_fetch_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and ledger status of each fetched task from its stored attempts."""
    return crawl.classify_fetch_outcomes(RawTables(spark, root).page_fetches)


def fetch_outcomes_by_host_job(spark: SparkSession, root: str) -> DataFrame:
    """Task outcomes and attempts per host, to spot hosts that block or fail."""
    return crawl.outcomes_by_host(crawl.classify_fetch_outcomes(RawTables(spark, root).page_fetches))


def updated_ledger_frame(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return crawl.update_ledger_from_fetches(raw.crawl_ledger, raw.page_fetches)


def update_ledger_from_fetches_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ledger after recording this run's stored outcomes, written as a new snapshot."""
    path = f"{out}/ledger_after_run" if out else run_folder(spark, "ledger")
    updated_ledger_frame(spark, root).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("domain", "product_id", "status", "from_run")


def resume_pending_tasks_job(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """Frontier tasks still pending once this run's stored outcomes are in the ledger."""
    return crawl.pending_tasks_from_lists(
        stored_hosts(spark, root, brand), product_id_frame(spark, root), updated_ledger_frame(spark, root)
    ).select(*crawl.FRONTIER_COLUMNS)


def shard_progress_after_run_job(spark: SparkSession, root: str, brand: str | None = None) -> DataFrame:
    """Tasks, completed and pending tasks per shard once this run's stored outcomes are in the ledger,
    to pick the next shard to dispatch."""
    return crawl.pending_by_shard(
        stored_hosts(spark, root, brand), product_id_frame(spark, root), updated_ledger_frame(spark, root)
    )
