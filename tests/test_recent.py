"""Extracts of recent activity rows, and the streamed table built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from usagelens.operators import activity as act
from usagelens.plans import daily as D
from usagelens.schemas import ACTIVITY_COLUMNS
from usagelens.sources import recent
from usagelens.sources.store import TableStore
from usagelens.sources.tables import read_table
from usagelens.streaming.activity import apply_batch

from frames import assert_same

DAY = dt.date(2025, 5, 20)


def test_a_run_reads_at_most_the_latest_rows_and_those_since(spark, tiny_dir):
    store = D.seeded_store(spark, tiny_dir, D.EARLIER_RUN)
    companies = store.read(D.ACTIVITY).select("company_id").distinct().count()
    first = recent.earlier_rows(store, DAY)
    assert store.partition_dates(recent.RECENT) == [DAY - dt.timedelta(days=1)]
    assert 0 < first.count() <= act.ROWS_30 * companies
    later = recent.earlier_rows(store, DAY + dt.timedelta(days=5))
    assert store.partition_dates(recent.RECENT) == [DAY - dt.timedelta(days=1)]
    assert later.count() <= (act.ROWS_30 + 5) * companies
    assert later.groupBy("company_id", "activity_date").count().where("count > 1").count() == 0


def test_extracts_covering_a_changed_day_are_dropped(spark, tiny_dir):
    store = D.seeded_store(spark, tiny_dir, D.EARLIER_RUN)
    recent.earlier_rows(store, DAY)
    D.rollback_day(store, DAY - dt.timedelta(days=3))
    assert store.partition_dates(recent.RECENT) == []
    left = recent.earlier_rows(store, DAY)
    assert left.where(F.col("activity_date") == F.lit(DAY - dt.timedelta(days=3))).count() == 0


def test_unchanged_replay_returns_its_day_only(spark, tiny_dir):
    rows = D.replay_corrected_day(spark, tiny_dir, DAY)
    assert [r[0] for r in rows.select("activity_date").distinct().collect()] == [DAY]


def test_batches_out_of_order_and_repeated_equal_the_full_build(spark, tiny_dir):
    usage, dim = read_table(spark, tiny_dir, "usage_staged"), read_table(spark, tiny_dir, "company_dim")
    store = TableStore.fresh(spark, "batches")
    # rows of every day are spread over the first three batches, those of May come last
    may = F.col("date").between(F.lit(dt.date(2025, 5, 1)), F.lit(dt.date(2025, 5, 31)))
    part = F.when(may, 3).otherwise(F.pmod(F.xxhash64("company_id", "date", "src_file_name"), F.lit(3)))
    for batch_id in (0, 1, 1, 2, 3, 3):
        apply_batch(store, dim, usage.where(part == batch_id), batch_id, D.RUN_TIME)
    assert_same(store.read(D.ACTIVITY).select(*ACTIVITY_COLUMNS), act.build_activity(usage, dim).toPandas())
    assert store.partition_dates(recent.RECENT)
