"""Bookmark job, restart, backfill, upserts, rollback and reconciliation of event totals."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from usagelens.plans import incremental as I
from usagelens.sources.tables import read_table

from frames import assert_same, duck

PAIRS = [
    (I.incremental_event_totals, I.INCREMENTAL_TOTALS_SQL),
    (I.upsert_event_totals, I.UPSERT_TOTALS_SQL),
    (I.backfill_event_totals, I.BACKFILL_SQL),
    (I.advance_watermark, I.ADVANCE_WATERMARK_SQL),
    (I.rollback_totals_range, I.ROLLBACK_TOTALS_SQL),
    (I.reconcile_event_totals, I.RECONCILE_SQL),
    (I.reconciliation_alerts, I.ALERTS_SQL),
    (I.materialize_narrow_usage, I.NARROW_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_resume_equals_clean_run(spark, small_dir):
    clean = I.incremental_event_totals(spark, small_dir).drop("updated_at")
    resumed = I.resume_incremental_after_stop(spark, small_dir).drop("updated_at")
    assert_same(resumed, clean.toPandas())


def test_rerun_and_empty_window_write_nothing(spark, tiny_dir):
    usage = read_table(spark, tiny_dir, "usage_staged")
    store = I.seeded_store(spark, tiny_dir)
    first = I.run_incremental(store, usage, I.EVENTS_JOB, I.TODAY, I.RUN_TIME)
    assert first is not None
    agg = sorted(store.read(I.AGG).collect())
    log = sorted(store.read(I.LOG).collect())
    assert I.run_incremental(store, usage, I.EVENTS_JOB, I.TODAY, I.RUN_TIME + dt.timedelta(hours=1)) is None
    assert sorted(store.read(I.AGG).collect()) == agg
    assert sorted(store.read(I.LOG).collect()) == log
    mine = [r for r in log if r["job_name"] == I.EVENTS_JOB and r["processed_date"] == I.TODAY - dt.timedelta(days=1)]
    assert len(mine) == 1


def test_backfill_lists_only_changed_dates(spark, small_dir):
    usage = read_table(spark, small_dir, "usage_staged")
    store = I.seeded_store(spark, small_dir, with_log=False)
    changed = I.backfill(store, usage, I.BACKFILL_START, I.BACKFILL_END, I.RUN_TIME)
    assert I.backfill(store, usage, I.BACKFILL_START, I.BACKFILL_END, I.RUN_TIME) == []
    late = usage.where(
        F.col("date").between(F.lit(I.BACKFILL_START), F.lit(I.BACKFILL_END))
        & (F.to_date("src_ingested_at") > F.date_add("date", 1))
    )
    assert set(changed) >= {r[0] for r in late.where(F.coalesce("events", F.lit(0)) != 0).select("date").distinct().collect()}


def test_rollback_leaves_totals_outside_range(spark, small_dir):
    store = I.seeded_store(spark, small_dir)
    before = store.read(I.AGG)
    outside = sorted(before.where(~F.col("date").between(F.lit(I.ROLLBACK_START), F.lit(I.ROLLBACK_END))).collect())
    I.rollback_range(store, I.EVENTS_JOB, I.ROLLBACK_START, I.ROLLBACK_END)
    assert sorted(store.read(I.AGG).collect()) == outside
