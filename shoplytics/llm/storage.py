"""Cutting lineage and reading tables, shared by the operators of this subpackage."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoplytics.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the cluster's shared checkpoint folder, so that a lost
    executor costs at most the step that it was working on."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table. Python workers are also told where this package lies, so that those beside the driver
    find it when it is not installed; on a cluster it must be."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{root}/{name}.parquet")
