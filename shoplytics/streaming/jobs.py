"""Structured Streaming versions of host discovery and the dump export.

Both read a folder of Parquet files as a stream (new files are new data) and keep their progress in
a checkpoint folder on shared storage, so a stopped job resumes where it left off without losing
or repeating rows.

* Host discovery keeps the set of hosts already seen in the streaming state store
  (``dropDuplicates`` without a watermark): each micro-batch appends only hosts never seen before to
  a Parquet host list through the exactly-once file sink.
* The dump export cleans each good line and appends it to JSON-lines files per micro-batch. Each
  attempt at a batch writes to its own fresh folder (``batch=<id>/attempt=<run>``) and then records a
  commit marker for the batch; a batch replayed after a failure is skipped when its marker exists,
  and readers keep only committed attempts, so no line is lost or repeated and no file is ever
  overwritten. Bad lines go to a ``rejected`` folder the same way.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.jsondoc import cleaned_document
from shoplytics.operators.cleaning import HOST_EVENT_TYPES
from shoplytics.operators.discovery import event_hosts


def read_parquet_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream; ``files_per_batch`` bounds each micro-batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def new_host_stream(events: DataFrame, types=HOST_EVENT_TYPES) -> DataFrame:
    """Hosts of the events, each emitted once: the first time it appears in the stream."""
    return event_hosts(events, types).dropDuplicates(["domain"])


def start_host_discovery(
    spark: SparkSession,
    source: str,
    schema,
    host_list: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the host-discovery stream from ``source`` into the Parquet host list ``host_list``."""
    stream = new_host_stream(read_parquet_stream(spark, source, schema, files_per_batch))
    writer = (
        stream.writeStream.format("parquet")
        .option("path", host_list)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


COMMIT_SCHEMA = "attempt string"


def _committed(spark: SparkSession, folder: str, batch_id: int | None = None) -> DataFrame | None:
    """Commit markers (``batch, attempt``) of the export in ``folder``, or of one batch; ``None``
    when there are none yet."""
    path = f"{folder}/commits" + ("" if batch_id is None else f"/batch={batch_id}")
    try:
        markers = spark.read.schema(COMMIT_SCHEMA).json(path)
        if batch_id is not None:
            markers = markers.withColumn("batch", F.lit(batch_id))
        return markers.select(F.col("batch").cast("long").alias("batch"), "attempt")
    except AnalysisException:
        return None


def _export_batch(folder: str):
    clean = cleaned_document()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _committed(spark, folder, batch_id)
        if done is not None and done.limit(1).count() > 0:
            return
        attempt = f"a{uuid.uuid4().hex}"
        part = f"batch={batch_id}/attempt={attempt}"
        parsed = batch.select("file_name", "line_number", "line", clean("line").alias("document")).persist()
        good = parsed.where(F.col("document").isNotNull())
        good.select("document").write.mode("errorifexists").option("lineSep", "\n").text(f"{folder}/jsonl/{part}")
        good.select("file_name", "line_number", "document").write.mode("errorifexists").parquet(
            f"{folder}/documents/{part}"
        )
        parsed.where(F.col("document").isNull()).select("file_name", "line_number", "line").write.mode(
            "errorifexists"
        ).json(f"{folder}/rejected/{part}")
        parsed.unpersist()
        spark.createDataFrame([(attempt,)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
            f"{folder}/commits/batch={batch_id}"
        )

    return write


def start_dump_export(
    spark: SparkSession,
    source: str,
    schema,
    folder: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the dump-export stream from ``source``; outputs go under ``folder``."""
    stream = read_parquet_stream(spark, source, schema, files_per_batch)
    writer = stream.writeStream.foreachBatch(_export_batch(folder)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def exported_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_number, document`` of the committed batches exported so far."""
    schema = "file_name string, line_number long, document string, batch long, attempt string"
    docs = spark.read.schema(schema).parquet(f"{folder}/documents")
    commits = _committed(spark, folder)
    if commits is None:
        return docs.where(F.lit(False)).select("file_name", "line_number", "document")
    return docs.join(commits, ["batch", "attempt"], "left_semi").select("file_name", "line_number", "document")
