"""Difference report, churn backtest, export batches and company lookup, against reference SQL
and on made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from usagelens.plans import delivery, reviews
from usagelens.plans.history import build_company_activity_history
from usagelens.schemas import ACTIVITY_TABLE

from frames import assert_same, duck

PAIRS = [
    (reviews.explain_usage_deltas, reviews.USAGE_DELTAS_SQL),
    (reviews.churn_flag_backtest, reviews.FLAG_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def day(n: int) -> dt.date:
    return dt.date(2025, 1, 1) + dt.timedelta(days=n)


def test_differences_have_their_parts(spark):
    """Made-up loads: on time, late, under a mistyped id, and a file loaded twice."""
    noon = dt.datetime(2025, 1, 2, 12)
    rows = [("c1", 100, noon, "f"), ("c1", 20, noon + dt.timedelta(days=1), "f"), ("C1 ", 7, noon, "f"),
            ("c2", 100, noon, "f"), ("c2", 10, noon + dt.timedelta(days=1), "f"),  # a tenth exactly is no difference
            ("c3", 30, noon, "g"), ("c3", 30, noon + dt.timedelta(hours=1), "g"), ("c4", None, noon, "f"), ("zz ", 5, noon, "f")]
    usage = spark.createDataFrame(
        [(c, day(0), 1, e, at, f, "{}") for c, e, at, f in rows],
        "company_id string, date date, active_users long, events long, src_ingested_at timestamp, src_file_name string, raw_json string",
    )
    dim = spark.createDataFrame([("c1",), ("c2",), ("c3",), ("c4",)], "company_id string")
    got = {tuple(r) for r in reviews.usage_deltas(usage, dim).drop("date").collect()}
    assert got == {("c1", 100, 20, 7, 0), ("c3", 60, 0, 0, 30)}


def test_flags_meet_their_outcomes(spark):
    """Made-up activity: silence after a flag, a return on the horizon's last day, and an open end."""
    rows = [("a", 0, 5, True), ("a", 1, 0, False), ("b", 0, 5, True), ("b", 10, 1, False), ("c", 0, 5, False), ("c", 11, 1, True),
            ("d", 35, 1, True), ("e", 36, 1, True)]
    table = spark.createDataFrame([(c, day(n), u, f) for c, n, u, f in rows], "company_id string, activity_date date, active_users long, is_churn_risk boolean")
    got = {r.month.month: tuple(r)[1:] for r in reviews.flag_outcomes(table, day(45), 10).collect()}
    # January: a and c11 flagged and quiet, b flagged and active; a1, b10 and c0 unflagged and quiet
    assert got == {1: (2, 1, 3, 0, 2 / 3, 2 / 5), 2: (1, 0, 0, 0, 1.0, 1.0)}


def test_batches_fill_up_within_each_date(spark, small_dir):
    rows = defaultdict(list)
    for r in delivery.export_activity_jdbc_rows(spark, small_dir, batch_size=7).collect():
        rows[r.activity_date].append((r.company_id, r.batch_no))
    for sent in rows.values():
        assert [n for _, n in sorted(sent)] == [k // 7 + 1 for k in range(len(sent))]
    assert sum(map(len, rows.values())) == build_company_activity_history(spark, small_dir).count()


def test_dates_cut_into_ranges_are_numbered_through(spark):
    """Made-up keys: a date too large for one range, a small one, and a row without a date."""
    rows = [(day(0), f"c{n:03}") for n in range(100)] + [(day(1), "c1"), (day(1), "C1"), (None, "c1")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows make one range
    try:
        got = delivery.numbered_batches(spark.createDataFrame(rows, "activity_date date, company_id string"), 7)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    # only the counts of each date and range are shuffled, to be summed and to be added up by date
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    want = {(day(0), f"c{n:03}", n // 7 + 1) for n in range(100)} | {(day(1), "c1", 1), (day(1), "C1", 1)}
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)


def test_rows_the_target_refuses_are_held_back(spark):
    good = ("c1", day(0), "n" * 255, None, "t", None, 1, 2**31 - 1, 1, 1, None, None, None, False, "merged", None, None)
    rows = [good, ("c2", day(0), "n" * 256, "x" * 101, *good[4:]), ("c3", *good[1:7], 2**31, *good[8:])]
    nullable = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in ACTIVITY_TABLE.fields) + ">"
    sendable, held = delivery.split_sendable(spark.createDataFrame(rows, nullable))
    assert [tuple(r) for r in sendable.collect()] == [good]
    assert {r.company_id: r.reasons for r in held.collect()} == {
        "c2": ["too_long:company_name", "too_long:country"], "c3": ["out_of_range:events"]
    }


def test_an_export_computes_the_history_once(spark, monkeypatch, tmp_path):
    """Made-up rows that count how often they are computed; one has too long a name."""
    computed = spark.sparkContext.accumulator(0)
    rows = [(f"c{n}", day(0), "n" * (300 if n == 5 else 9), None, None, None, 1, 1, 1, 1, None, None, None, False, "merged", None, None) for n in range(9)]
    schema = "struct<" + ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in ACTIVITY_TABLE.fields) + ">"
    history = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(lambda r: (computed.add(1), r)[1]), schema)
    monkeypatch.setattr(delivery, "build_company_activity_history", lambda *_: history)
    sent = delivery.export_activity_jdbc_rows(spark, "", 4, str(tmp_path / "held")).select("company_id", "batch_no").collect()
    assert {tuple(r) for r in sent} == {(f"c{n}", k // 4 + 1) for k, n in enumerate([0, 1, 2, 3, 4, 6, 7, 8])}
    assert [r.company_id for r in spark.read.parquet(str(tmp_path / "held")).collect()] == ["c5"]
    assert computed.value == len(rows)


def test_lookup_reads_one_file(spark, small_dir, tmp_path):
    history = build_company_activity_history(spark, small_dir)
    delivery.write_by_company(history, "looked_up", str(tmp_path / "by_company"), buckets=8)
    for company in ("c_000000001", "C_000000001", "nobody", history.agg(F.max("company_id")).first()[0]):
        assert_same(delivery.lookup_company(spark, "looked_up", company), history.where(F.col("company_id") == company).toPandas())
    found = delivery.lookup_company(spark, "looked_up", "c_000000001")
    (holds_it,) = [r[0].rsplit("/", 1)[1] for r in found.select("_metadata.file_path").distinct().collect()]
    others = [f for f in (tmp_path / "by_company").glob("*.parquet") if f.name != holds_it]
    assert len(others) == 7
    for file in others:
        file.write_text("spoilt by this test, so that reading it would fail")
    rows = found.count()
    assert delivery.lookup_company(spark, "looked_up", "c_000000001").count() == rows > 0
