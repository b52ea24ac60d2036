"""Session helpers: building a local session and finding the shared output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.shoplytics.warehouse.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shoplytics") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, adaptive execution, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip_file_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def warehouse_root(spark: SparkSession) -> str:
    """Folder where published tables live.

    Taken from ``spark.shoplytics.warehouse.dir`` when set, else a ``shoplytics`` folder inside the
    session's ``spark.sql.warehouse.dir``; on a cluster both name shared storage.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_file_scheme(base).rstrip("/") + "/shoplytics"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Only when the session names none (a local test) is a folder under the warehouse chosen and
    registered, so that ``DataFrame.checkpoint()`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for the files of one run of a job, inside the warehouse root."""
    return f"{warehouse_root(spark)}/runs/{purpose}/{uuid.uuid4().hex}"
