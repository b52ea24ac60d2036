"""Result ingest, product dedupe and result records checked against brute-force Python."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from shoplytics.plans import catalog as K
from shoplytics.plans import crawl as C


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _docs(folder):
    out = []
    for r in pq.read_table(os.path.join(folder, "result_files.parquet")).to_pylist():
        if not r["path"].endswith(".json"):
            continue
        try:
            v = json.loads(r["body"])
        except ValueError:
            continue
        items = [(0, v)] if isinstance(v, dict) else (
            [(i + 1, x) for i, x in enumerate(v) if isinstance(x, dict)] if isinstance(v, list) else []
        )
        for idx, d in items:
            pid = d.get("product_id")
            if isinstance(pid, bool) or not isinstance(pid, (int, float, str)):
                pid_text, kind = None, None
            elif isinstance(pid, str):
                pid_text, kind = pid, "string"
            else:
                pid_text, kind = json.dumps(pid), "number"
            status = d.get("status") if isinstance(d.get("status"), str) else None
            out.append((r["path"], idx, pid_text, kind, status))
    return out


def test_load_result_files(spark, folder):
    got = sorted(tuple(r) for r in K.load_result_files_job(spark, folder).collect())
    assert got == sorted(_docs(folder))


def test_dedupe_products(spark, folder):
    best = {}
    for path, idx, pid, _kind, status in _docs(folder):
        key = (status is not None, path, idx)
        if pid not in best or key < best[pid][0]:
            best[pid] = (key, (pid, path, idx, status))
    want = sorted((v[1] for v in best.values()), key=repr)
    got = sorted((tuple(r) for r in K.dedupe_products_job(spark, folder).collect()), key=repr)
    assert got == want


def test_result_records_follow_outcomes(spark, folder):
    outcomes = {(r.domain, r.product_id): r for r in C.classify_fetch_outcomes_job(spark, folder).collect()}
    records = K.crawl_result_records_job(spark, folder).collect()
    saved = {k for k, o in outcomes.items() if o.outcome in ("fetched", "not_found")}
    assert {(r.domain, r.product_id) for r in records} == saved
    products = {r.fetch_id for r in K.project_product_fields_job(spark, folder).collect()}
    titles = {r.fetch_id: r.page_title for r in K.page_titles_job(spark, folder).collect()}
    for r in records:
        o = outcomes[(r.domain, r.product_id)]
        assert r.fetch_id == o.decided_fetch_id
        if o.outcome == "not_found":
            assert r.status == "not_found" and r.page_title is None
        elif r.fetch_id in products:
            assert r.status == "product" and r.fields_extracted is not None
        else:
            assert r.status == "no_react_data" and r.page_title == titles[r.fetch_id] and r.page_size is not None


def test_save_crawl_results(spark, folder):
    files = pq.read_table(os.path.join(folder, "result_files.parquet")).to_pylist()
    existing = set()
    for r in files:
        if r["path"].endswith(".json"):
            name = r["path"].rsplit("/", 1)[-1][: -len(".json")]
            d, _, p = name.rpartition("_")
            existing.add((d, p))
    new = {(r.domain, r.product_id) for r in K.crawl_result_records_job(spark, folder).collect()}
    want = {(d, p, "new") for d, p in new} | {(d, p, "existing") for d, p in existing - new}
    got = {tuple(r) for r in K.save_crawl_results_job(spark, folder).collect()}
    assert got == want


def test_export_catalog_counts(spark, folder):
    n = K.dedupe_products_job(spark, folder).count()
    assert {tuple(r) for r in K.export_catalog_job(spark, folder).collect()} == {("jsonl", n), ("csv", n)}


def _result_files(spark, folder, *bodies):
    """A folder with a result-file table of made-up documents."""
    rows = [(f"results/h_{i}.json", body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, "path string, body string").write.parquet(f"{folder}/result_files.parquet")


def test_exported_catalog_reads_back(spark, tmp_path):
    _result_files(
        spark, tmp_path, '{"_id": "x", "product_id": " 1 ", "Sku": "a", "sku": {"k": [1, null]}}',
        '{"product_id": 2.5, "name": "say \\"hi\\"\\nthere, \\\\"}', '{"product_id": 1, "name": null}',
    )
    K.export_catalog_job(spark, str(tmp_path), str(tmp_path / "out"))
    lines = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "out/catalog/jsonl")).collect()]
    assert sorted(lines, key=repr) == sorted([
        {"product_id": " 1 ", "Sku": "a", "sku": {"k": [1, None]}},
        {"product_id": 2.5, "name": 'say "hi"\nthere, \\'}, {"product_id": 1, "name": None},
    ], key=repr)
    import csv

    table = [r for p in (tmp_path / "out/catalog/csv").glob("*.csv") for r in csv.DictReader(p.open(newline="", encoding="utf-8"))]
    assert {r["product_id"] for r in table} == {" 1 ", "2.5", "1"}
    by_id = {r["product_id"]: r for r in table}
    assert (by_id[" 1 "]["Sku"], json.loads(by_id[" 1 "]["sku"])) == ("a", {"k": [1, None]})
    assert by_id["2.5"]["name"] == 'say "hi"\nthere, \\'


def _catalog(spark, folder):
    spark.createDataFrame(
        [(1, "old", "c", "k", "t", None), (1, "old", "c", "k", "t", None), (2, "two", None, None, None, None), (None, "n", "", "", "", "")],
        "product_id long, name string, category_name string, collection string, product_type string, gender string",
    ).write.parquet(f"{folder}/product_catalog.parquet")


def test_crawled_products_replace_catalog_rows(spark, tmp_path):
    _catalog(spark, tmp_path)
    _result_files(
        spark, tmp_path, '{"product_id": 1, "name": "new", "gender": 5}', '{"product_id": "02", "name": "zero"}',
        '{"product_id": 2, "status": "not_found"}', '{"product_id": "-3", "Name": "x"}',
    )
    got = sorted((tuple(r) for r in K.refresh_product_catalog_job(spark, str(tmp_path), str(tmp_path / "out")).collect()), key=repr)
    assert got == sorted([
        (1, "new", None, None, None, "5", "crawl"), (-3, None, None, None, None, None, "crawl"),
        (2, "two", None, None, None, None, "catalog"), (None, "n", "", "", "", "", "catalog"),
    ], key=repr)


def test_appended_documents_keep_their_fields(spark, tmp_path):
    _catalog(spark, tmp_path)
    _result_files(spark, tmp_path, '[{"product_id": "1", "Name": null}, 4, {"product_id": "1", "Name": null}]', "broken")
    got = [(r.origin, json.loads(r.document)) for r in K.append_documents_job(spark, str(tmp_path), str(tmp_path / "out")).collect()]
    labels = ("name", "category_name", "collection", "product_type", "gender")
    old = lambda key, *values: ("stored", {"product_id": key} | dict(zip(labels, values, strict=True)))
    want = [old(1, "old", "c", "k", "t", None)] * 2 + [old(2, "two", None, None, None, None), old(None, "n", "", "", "", "")]
    assert sorted(got, key=repr) == sorted(want + [("appended", {"product_id": "1", "Name": None})] * 2, key=repr)
