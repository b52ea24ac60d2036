"""Quality checks: one-pass table checks against brute-force counts, and the whole report."""

from __future__ import annotations

from collections import Counter

import pytest

from shoplytics.operators import quality
from shoplytics.plans import warehouse as jobs


def brute_failures(rows, columns, not_null, unique):
    idx = {c: i for i, c in enumerate(columns)}
    out = {}
    for c in not_null:
        out[(c, "not_null")] = sum(1 for r in rows if r[idx[c]] is None)
    for c in unique:
        counts = Counter(r[idx[c]] for r in rows if r[idx[c]] is not None)
        out[(c, "unique")] = sum(1 for n in counts.values() if n > 1)
    return out


ROWS = [
    (1, "a", None),
    (1, "b", 2.0),
    (2, None, None),
    (None, "c", 1.0),
    (None, None, 3.0),
    (3, "d", 4.0),
    (3, "d", 4.0),
    (3, None, 5.0),
    (4, "e", 6.0),
]
COLUMNS = ["k", "s", "x"]


@pytest.mark.parametrize(
    "not_null, unique",
    [
        (["k", "s", "x"], "k"),
        (["s", "x"], "k"),
        (["k"], "k"),
        ([], "s"),
        (["k", "s"], None),
        (["x"], "s"),
    ],
)
def test_check_table_matches_brute_force(spark, not_null, unique):
    df = spark.createDataFrame(ROWS, "k long, s string, x double")
    got = {(r["column"], r["check"]): r["failures"] for r in quality.check_table(df, not_null, unique).collect()}
    want = brute_failures(ROWS, COLUMNS, not_null, [unique] if unique else [])
    assert got == want


def test_check_table_on_empty_input(spark):
    df = spark.createDataFrame([], "k long, s string")
    got = {(r["column"], r["check"]): r["failures"] or 0 for r in quality.check_table(df, ["k", "s"], "k").collect()}
    assert got == {("k", "unique"): 0, ("k", "not_null"): 0, ("s", "not_null"): 0}


def test_report_with_two_unique_rules_on_one_table(spark):
    df = spark.createDataFrame(ROWS, "k long, s string, x double")
    rules = [
        quality.Rule("t", "k", "unique"),
        quality.Rule("t", "s", "unique", "warn"),
        quality.Rule("t", "x", "not_null"),
        quality.Rule("t", "k", "not_null"),
    ]
    got = {(r["column"], r["check"]): (r["severity"], r["failures"], r["passed"]) for r in quality.quality_report({"t": df}, rules).collect()}
    want = brute_failures(ROWS, COLUMNS, ["x", "k"], ["k", "s"])
    assert got == {
        ("k", "unique"): ("error", want[("k", "unique")], False),
        ("s", "unique"): ("warn", want[("s", "unique")], False),
        ("x", "not_null"): ("error", want[("x", "not_null")], False),
        ("k", "not_null"): ("error", want[("k", "not_null")], False),
    }


def test_default_rules_count_and_severities():
    rules = quality.default_rules()
    assert len(rules) == 68
    assert len({(r.table, r.column, r.check) for r in rules}) == 68
    assert not any(r.table == "dim_products" for r in rules)
    assert sum(r.check == "unique" for r in rules) == 9
    warned = {(r.table, r.column) for r in rules if r.severity == "warn"}
    assert warned == quality.WARN_COLUMNS


def test_quality_report_over_built_models_matches_collected_models(spark, odd_root, tmp_path):
    report = jobs.run_quality_checks_job(spark, odd_root, str(tmp_path / "wh")).collect()
    assert len(report) == 68
    built = jobs.build_models(spark, odd_root, str(tmp_path / "wh2"))
    by_table: dict[str, list[quality.Rule]] = {}
    for r in quality.default_rules():
        by_table.setdefault(r.table, []).append(r)
    want = {}
    for table, rules in by_table.items():
        df = built[table]
        rows = [tuple(r) for r in df.collect()]
        counts = brute_failures(
            rows,
            df.columns,
            [r.column for r in rules if r.check == "not_null"],
            [r.column for r in rules if r.check == "unique"],
        )
        for (column, check), n in counts.items():
            want[(table, column, check)] = n
    got = {(r["table"], r["column"], r["check"]): r["failures"] for r in report}
    assert got == want
    assert all(r["passed"] == (r["failures"] == 0) for r in report)
