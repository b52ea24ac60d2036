"""Document-dump jobs checked against a brute-force Python reading of the same lines."""

from __future__ import annotations

import json
import os
import uuid

import pyarrow.parquet as pq
import pytest
from shoplytics.sources.export import compact_text

HOST_TYPES = {
    "view_product_detail", "select_product_option", "select_product_option_quality",
    "add_to_cart_action", "product_detail_recommendation_visible",
}


def _lines(folder):
    return pq.read_table(os.path.join(folder, "event_lines.parquet")).to_pylist()


def _obj(text):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _clean(v, under=False):
    if isinstance(v, dict):
        return {k: _clean(x, k in ("option", "cart_products")) for k, x in v.items()}
    if isinstance(v, list):
        return [_clean(x, under) for x in v]
    return [] if (under and v == "") else v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, request.param)


def _canonical_text(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return text
    return text if isinstance(v, str) else json.dumps(v, sort_keys=True)


def test_json_safe_columns_at_any_depth(spark):
    import datetime as dt

    from shoplytics.operators.documents import json_safe_columns

    utc = dt.timezone.utc
    a = dt.datetime(2024, 4, 16, 9, 30, 0, tzinfo=utc)
    b = dt.datetime(2024, 4, 16, 9, 30, 0, 120, tzinfo=utc)
    c = dt.datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=utc)
    rows = [
        (1, a, (b, "x", [a, None]), [(c,), None], {"k": b, "n": None}),
        (2, None, None, None, None),
        (3, c, (None, None, []), [], {}),
    ]
    schema = (
        "_id long, ts timestamp, s struct<t: timestamp, label: string, ts_list: array<timestamp>>, "
        "events array<struct<at: timestamp>>, seen map<string, timestamp>"
    )
    df = spark.createDataFrame(rows, schema)
    out = json_safe_columns(df)
    assert out.columns == df.columns
    assert dict(out.dtypes)["_id"] == "string"

    def iso(v):
        return None if v is None else v.astimezone(utc).isoformat()

    want = [
        ("1", iso(a), (iso(b), "x", [iso(a), None]), [(iso(c),), None], {"k": iso(b), "n": None}),
        ("2", None, None, None, None),
        ("3", iso(c), (None, None, []), [], {}),
    ]

    def plain(v):
        if hasattr(v, "asDict"):
            return tuple(plain(x) for x in v)
        if isinstance(v, list):
            return [plain(x) for x in v]
        if isinstance(v, dict):
            return {k: plain(x) for k, x in v.items()}
        return v

    got = sorted((plain(r) for r in out.collect()), key=lambda r: r[0])
    assert got == want


def largest_stage(spark, action) -> int:
    """The number of tasks of the largest stage that an action runs."""
    group = f"group-{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(group, "counted")
    action()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    return max(s.numTasks for s in stages if s)


def test_many_tasks_read_what_is_merged(spark, tmp_path):
    spark.range(0, 400, 1, 4).selectExpr("repeat(cast(id as string), 100)").write.text(str(tmp_path / "parts"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert largest_stage(spark, lambda: compact_text(spark, f"{tmp_path}/parts", f"{tmp_path}/merged")) > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(list((tmp_path / "merged").glob("*.txt"))) == 1
    assert spark.read.text(f"{tmp_path}/merged").distinct().count() == 400
