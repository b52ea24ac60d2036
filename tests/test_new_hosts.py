"""Host discovery run day by day against discovery over all days at once."""

import datetime as dt

from shoplytics.plans import crawl

DAYS = [dt.date(2024, 5, day) for day in (1, 2, 3)]


def test_daily_runs_give_the_hosts_of_one_run_over_all_days(spark, tmp_path):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour, 59, 59, tzinfo=dt.timezone.utc)
    url = "https://{}.example/x".format
    view = "view_product_detail"
    rows = [
        (view, url("a"), at(1, 0)), (view, url("a"), at(1, 23)), (view, url("b"), at(2, 0)), (view, url("a"), at(2, 5)), (view, None, at(2, 5)),
        (view, url("c"), at(3, 23)), (view, url("b"), at(3, 1)), ("listing", url("d"), at(3, 1)), (view, url("e"), None),
    ]
    root, stored = f"{tmp_path}/tables", f"{tmp_path}/hosts"
    spark.createDataFrame(rows, "collection string, current_url string, time_stamp timestamp").write.parquet(f"{root}/shop_events.parquet")
    added = [sorted(r.domain for r in crawl.append_new_hosts(spark, root, stored, day).collect()) for day in DAYS]
    assert added == [["a.example"], ["b.example"], ["c.example"]]
    assert crawl.append_new_hosts(spark, root, stored, DAYS[1]).count() == 0
    at_once = {tuple(r) for r in crawl.new_hosts_job(spark, root, f"{tmp_path}/all").collect()}
    in_steps = [tuple(r) for r in crawl.stored_host_list(spark, stored).collect()]
    assert set(in_steps) == at_once and len(in_steps) == 3
