"""The stream export's batch writer: a replayed batch is neither lost nor repeated, and an attempt that
died before its commit marker is ignored."""

from __future__ import annotations

from collections import Counter

from shoplytics.streaming import jobs


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_number long, line string")


def test_replayed_and_abandoned_batches(spark, tmp_path):
    folder = str(tmp_path / "export")
    write = jobs._export_batch(folder)
    # Made-up dump lines for the test: two good documents and a truncated one.
    first = _lines(spark, [("summary_part_1", 1, '{"a": 1, "option": ""}'), ("summary_part_1", 2, '{"b": ')])
    second = _lines(spark, [("summary_part_1", 3, '{"c": [""]}')])

    write(first, 0)
    write(first, 0)  # the same batch replayed after a restart
    # An attempt at batch 1 that died after writing documents but before its commit marker.
    second.select("file_name", "line_number", second["line"].alias("document")).write.parquet(
        f"{folder}/documents/batch=1/attempt=adead"
    )
    write(second, 1)

    got = Counter(tuple(r) for r in jobs.exported_documents(spark, folder).collect())
    assert got == Counter(
        [("summary_part_1", 1, '{"a": 1, "option": []}'), ("summary_part_1", 3, '{"c": [""]}')]
    )
    rejected = spark.read.json(f"{folder}/rejected").select("line_number").collect()
    assert [r.line_number for r in rejected] == [2]
