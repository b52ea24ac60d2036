"""Discovery and crawl-bookkeeping jobs compared with independent SQL over the same tables."""

from __future__ import annotations

import pytest

from shoplytics.plans import crawl as C
from shoplytics.plans import crawl_sql as S
from tests.compare import assert_same_rows

CASES = [
    ("url_authorities", C.url_authorities_job, S.URL_AUTHORITIES_SQL, False),
    ("filter_event_types", C.filter_event_types_job, S.FILTER_EVENT_TYPES_SQL, False),
    ("resolve_product_id", C.resolve_product_id_job, S.RESOLVE_PRODUCT_ID_SQL, False),
    ("discover_hosts", C.discover_hosts_job, S.DISCOVER_HOSTS_SQL, False),
    ("storefront_hosts", C.storefront_hosts_job, S.STOREFRONT_HOSTS_SQL, True),
    ("harvest_product_ids", C.harvest_product_ids_job, S.HARVEST_PRODUCT_IDS_SQL, False),
    ("new_hosts", C.new_hosts_job, S.NEW_HOSTS_SQL, False),
    ("crawl_frontier", C.crawl_frontier_job, S.CRAWL_FRONTIER_SQL, False),
    ("upsert_ledger", C.upsert_ledger_job, S.UPSERT_LEDGER_SQL, False),
    ("pending_tasks", C.pending_tasks_job, S.PENDING_TASKS_SQL, False),
    ("ledger_status_counts", C.ledger_status_counts_job, S.LEDGER_STATUS_COUNTS_SQL, False),
    ("crawl_progress", C.crawl_progress_job, S.CRAWL_PROGRESS_SQL, False),
    ("pending_by_shard", C.pending_by_shard_job, S.PENDING_BY_SHARD_SQL, False),
    ("classify_fetch_outcomes", C.classify_fetch_outcomes_job, S.CLASSIFY_FETCH_OUTCOMES_SQL, False),
    ("update_ledger_from_fetches", C.update_ledger_from_fetches_job, S.UPDATE_LEDGER_FROM_FETCHES_SQL, False),
    ("resume_pending_tasks", C.resume_pending_tasks_job, S.RESUME_PENDING_TASKS_SQL, False),
    ("shard_progress_after_run", C.shard_progress_after_run_job, S.SHARD_PROGRESS_AFTER_RUN_SQL, False),
    ("fetch_outcomes_by_host", C.fetch_outcomes_by_host_job, S.FETCH_OUTCOMES_BY_HOST_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, root, duck, name, job, sql, ordered):
    assert_same_rows(job(spark, root), duck.execute(sql).fetchall(), ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_root, duck_odd, name, job, sql, ordered):
    assert_same_rows(job(spark, odd_root), duck_odd.execute(sql).fetchall(), ordered=ordered)


def test_read_key_list_round_trip(spark, root, duck):
    got = C.read_key_list_job(spark, root)
    want = [("hosts", d) for (d,) in duck.execute(S.STOREFRONT_HOSTS_SQL).fetchall()]
    want += [("product_ids", p) for (p, _s) in duck.execute(S.HARVEST_PRODUCT_IDS_SQL).fetchall()]
    assert_same_rows(got, want)


def test_shards_partition_ids_whatever_the_partitioning(spark, root):
    from shoplytics.operators.relational import shard_keys

    ids = spark.range(0, 10_007).selectExpr("cast(id * 7919 % 100003 as string) as k")
    for parts in (1, 3, 16):
        rows = shard_keys(ids, "k", 1000, partitions=parts).collect()
        ordered = sorted(r.k for r in rows)
        by_key = {r.k: r.shard for r in rows}
        assert [by_key[k] for k in ordered] == [i // 1000 + 1 for i in range(len(ordered))]
