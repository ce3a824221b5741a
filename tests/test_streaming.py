"""How the streams spread their work: over made-up files and events."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from usagelens.operators import activity as act
from usagelens.sources.store import TableStore
from usagelens.streaming import activity, events, staging

from frames import assert_same


def _with_conf(spark, key, value, run):
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        return run()
    finally:
        spark.conf.set(key, before)


def test_refused_lines_are_numbered_and_records_stay_where_they_were_read(spark, tmp_path):
    # made up for the test: every 50th line is cut off
    record = '{"company_id": "c%d", "date": "2025-01-01", "active_users": 1, "events": 2, "raw_ts": null}'
    lines = [(record % i)[: 20 if i % 50 == 0 else None] for i in range(1, 401)]
    for name in ("a", "b"):
        (tmp_path / f"{name}.ndjson").write_text("\n".join(lines) + "\n")

    def staged():
        batch = spark.read.text(str(tmp_path)).select(
            F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line")
        )
        assert batch.select("_path", "_block").distinct().count() > 4
        return staging.batch_records(batch)

    good, bad = _with_conf(spark, "spark.sql.files.maxPartitionBytes", "8000", staged)
    found = sorted((r.file_name[-8:], r.line_no, r.reason, r.line) for r in bad.collect())
    assert found == [(f"{n}.ndjson", i, "unparseable", lines[i - 1]) for n in ("a", "b") for i in range(50, 401, 50)]
    assert sorted(r.company_id for r in good.collect()) == sorted(f"c{i}" for i in range(1, 401) if i % 50 for _ in "ab")
    assert "Exchange" not in good._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in good._jdf.queryExecution().sparkPlan().toString()


def test_state_of_the_redelivery_removal_has_few_partitions(spark, tmp_path):
    t = dt.datetime(2025, 1, 1, 12)
    rows = [(i, "c", t.date(), 1, t, t + dt.timedelta(minutes=m)) for m in (1, 2) for i in range(20)]
    schema = "event_id bigint, company_id string, date date, events bigint, ts timestamp, arrived_at timestamp"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/feed")

    def run():
        events.start_dedupe(spark, f"{tmp_path}/feed", f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
        assert spark.conf.get(events.STATE_PARTITIONS) == "40"

    _with_conf(spark, "spark.sql.shuffle.partitions", "40", run)
    kept = spark.read.parquet(f"{tmp_path}/out")
    assert (kept.count(), kept.select("event_id").distinct().count()) == (20, 20)
    partitions = [p for p in Path(tmp_path, "progress", "state", "0").iterdir() if p.name.isdigit()]
    assert len(partitions) <= 2 * spark.sparkContext.defaultParallelism


DAY = dt.date(2025, 1, 1)


def test_rebuilt_rows_replace_stored_ones_in_place(spark):
    """Made-up sums: one replaced, one new, one left alone, and a company without stored rows."""
    days, made = [DAY + dt.timedelta(n) for n in range(3)], dt.datetime(2025, 2, 1)
    columns = "company_id string, date date, active_users long, events long"
    stored = spark.createDataFrame([("a", days[0], 1, 1, made), ("a", days[2], 3, 3, made)], f"{columns}, created_at timestamp")
    rebuilt = spark.createDataFrame([("a", days[0], 5, 5), ("a", days[1], 2, 2), ("b", days[0], 7, 7)], columns)
    rows = activity.with_rebuilt(stored, rebuilt)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
    got = {(r.company_id, r.date): (r.active_users, r.touched, r.created_at) for r in rows.collect()}
    assert got == {
        ("a", days[0]): (5, True, made), ("a", days[1]): (2, True, None), ("a", days[2]): (3, False, made), ("b", days[0]): (7, True, None)
    }


def test_a_late_and_repeated_batch_mends_the_table(spark):
    """Made-up usage: 40 days, then a late row for the second of them, taken in twice."""
    columns = "company_id string, date date, active_users long, events long"
    first = spark.createDataFrame([(c, DAY + dt.timedelta(n), n, 2 * n) for c in "ab" for n in range(40)] + [("x", DAY, None, 1)], columns)
    late = spark.createDataFrame([("a", DAY + dt.timedelta(1), 100, None)], columns)
    dim = spark.createDataFrame(
        [("a", "A", "x", None, None)], "company_id string, name string, country string, industry_tag string, last_contact_at timestamp"
    )
    store = TableStore.fresh(spark, "activity-batches")
    for n, batch in enumerate([first, late, late]):
        activity.apply_batch(store, dim, batch, min(n, 1), dt.datetime(2025, 3, 1 + n))
    table = store.read("company_activity_daily")
    assert_same(table.select(*act.ACTIVITY_COLUMNS), act.build_activity(first.unionByName(late), dim).toPandas())
    assert {r[0] for r in table.select("created_at").distinct().collect()} == {dt.datetime(2025, 3, 1)}
    changed = table.where("updated_at > created_at").select("company_id", "activity_date").collect()
    assert {tuple(r) for r in changed} == {("a", DAY + dt.timedelta(n)) for n in range(1, 31)}
