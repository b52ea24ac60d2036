"""Archives written and read back, with payloads made up to look like records."""

from __future__ import annotations

import base64
import hashlib

from shoplytics.llm import warc

FAKE = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:666>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [
    (1, "http://a.example/", "<p>one</p>"), (2, None, None), (3, "http://b.example/\r\nX: y", ""), (4, "u", FAKE),
    (5, "u", "x" + FAKE * 40), (6, "é", "snow ☃\r\n\r\n"), (7, "u", FAKE), (8, "u", "WARC/1.1\r\n"), (9, "u", "<p>one</p>"),
    (10, "u", "end WARC/1.1\r\nContent-Length: 99999999\r\n\r\n"), (11, "u", "last"),
]


def records(spark, folder):
    number = lambda text: int(text.split(":")[-1].rstrip(">")) if text else None
    found = {}
    for r in warc.read_archives(spark, folder).collect():
        fields = dict(line.split(": ", 1) for line in r.header.split("\r\n"))
        found[number(fields["WARC-Record-ID"])] = (fields["WARC-Type"], number(fields.get("WARC-Refers-To")), bytes(r.payload), fields)
    return found


def test_records_survive_marks_in_payloads_and_any_split(spark, tmp_path):
    df = spark.createDataFrame(PAGES * 1, "id long, url string, html string").coalesce(1)
    warc.write_archives(df, "id", "url", "html", str(tmp_path / "w"))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        for size in ("128m", "700b", "97b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            spark.conf.set("spark.sql.files.openCostInBytes", "1b")
            got = records(spark, str(tmp_path / "w"))
            assert set(got) == {p[0] for p in PAGES}
            firsts = {}
            for key, _, html in PAGES:
                data = (html or "").encode()
                first = firsts.setdefault(data, key)
                kind, refers, payload, fields = got[key]
                assert (kind, refers) == (("response", None) if first == key else ("revisit", first))
                assert payload == (data if first == key else b"")
                assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
        spark.conf.set("spark.sql.files.openCostInBytes", open_cost)


def test_the_number_of_cores_may_change_between_the_scans(spark, tmp_path):
    pages = [(i, "u", f"{i} " * 50 + FAKE * (i % 3)) for i in range(200)]
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, html string").coalesce(2), "id", "url", "html", str(tmp_path / "w"))
    cores, cost = "spark.sql.leafNodeDefaultParallelism", "spark.sql.files.openCostInBytes"
    usual = spark.conf.get(cost)
    try:
        spark.conf.set(cost, "1b")
        read = warc.read_archives(spark, str(tmp_path / "w"))
        for session in (spark, read.sparkSession):
            session.conf.set(cores, "37")
        assert sorted(bytes(r.payload).decode() for r in read.collect()) == sorted(p[2] for p in pages)
    finally:
        spark.conf.unset(cores)
        spark.conf.set(cost, usual)


def test_repeated_keys_keep_their_payloads(spark, tmp_path):
    pages = [(1, "u", "a"), (2, "u", "a"), (2, "u", "b"), (2, "u", "b"), (None, "u", "c")]
    warc.write_archives(spark.createDataFrame(pages, "id long, url string, html string"), "id", "url", "html", str(tmp_path / "w"))
    assert sorted(bytes(r.payload) for r in warc.read_archives(spark, str(tmp_path / "w")).collect()) == [b"", b"a", b"b", b"b", b"c"]


def test_small_payloads_are_never_revisits_and_no_pages(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "id long, url string, html string")
    warc.write_archives(df, "id", "url", "html", str(tmp_path / "w"), least_bytes=3)
    assert {k: v[0] for k, v in records(spark, str(tmp_path / "w")).items()} == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    warc.write_archives(df.limit(0), "id", "url", "html", str(tmp_path / "none"))
    assert records(spark, str(tmp_path / "none")) == {}
