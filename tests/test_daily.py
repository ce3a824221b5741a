"""The daily job and its maintenance jobs against reference SQL and the full build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from usagelens.operators import activity as act
from usagelens.operators.merge import DuplicateSourceKeyError
from usagelens.plans import daily as D
from usagelens.plans import history as H
from usagelens.schemas import ACTIVITY_COLUMNS
from usagelens.sources.tables import read_table

from frames import assert_same, duck

PAIRS = [
    (D.upsert_company_dim, D.UPSERT_COMPANY_DIM_SQL),
    (D.daily_company_activity_run, D.DAILY_RUN_SQL),
    (D.upsert_activity_day, D.UPSERT_ACTIVITY_DAY_SQL),
    (D.refresh_day_metrics, D.REFRESH_DAY_SQL),
    (D.rollback_activity_day, D.ROLLBACK_DAY_SQL),
    (D.purge_staging_day, D.PURGE_STAGING_SQL),
    (D.refresh_later_metrics_after_correction, D.REFRESH_LATER_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_day_by_day_runs_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(D.daily_runs_over_range(spark, data_dir), duck(data_dir, D.DAILY_RUNS_SQL))


def test_day_by_day_runs_span_all_staged_usage(spark, tiny_dir, tmp_path):
    for name in ("crm_files", "company_dim", "usage_staged"):
        rows = read_table(spark, tiny_dir, name)
        if name == "usage_staged":
            rows = rows.where("date between DATE'2025-06-10' and DATE'2025-06-12'")
        rows.toPandas().to_parquet(tmp_path / f"{name}.parquet", coerce_timestamps="us")
    got = D.daily_runs_over_range(spark, str(tmp_path))
    assert got.select("activity_date").distinct().count() == 3
    assert_same(got, duck(str(tmp_path), D.DAILY_RUNS_SQL))


def _crm_with_repeated_key(spark, data_dir, day):
    crm = read_table(spark, data_dir, "crm_files")
    # A made-up second copy of one company's row in the file of ``day``, with another name.
    extra = crm.where(F.col("file_date") == F.lit(day)).limit(1).withColumn("name", F.lit("Other Name"))
    return crm.unionByName(extra)


def test_repeated_crm_key_fails_without_writes(spark, tiny_dir):
    files = read_table(spark, tiny_dir, "crm_files").where("file_date >= DATE'2025-03-01'")
    day = files.agg(F.min("file_date")).collect()[0][0] - dt.timedelta(days=1)
    crm = _crm_with_repeated_key(spark, tiny_dir, day + dt.timedelta(days=1))
    usage = read_table(spark, tiny_dir, "usage_staged")
    store = D.seeded_store(spark, tiny_dir, D.EARLIER_RUN, history_before=day)
    dim_before = D.current_dimension(store).collect()
    table_before = store.read(D.ACTIVITY).count()
    with pytest.raises(DuplicateSourceKeyError):
        D.run_daily(store, crm, usage, day, D.RUN_TIME)
    assert sorted(D.current_dimension(store).collect()) == sorted(dim_before)
    assert store.read(D.ACTIVITY).count() == table_before


def test_rerun_keeps_created_at_and_rows(spark, tiny_dir):
    day = dt.date(2025, 3, 15)
    crm = read_table(spark, tiny_dir, "crm_files")
    usage = read_table(spark, tiny_dir, "usage_staged")
    store = D.seeded_store(spark, tiny_dir, D.EARLIER_RUN, history_before=day)
    first = {r["company_id"]: r.asDict() for r in D.run_daily(store, crm, usage, day, D.RUN_TIME).collect()}
    later = D.RUN_TIME + dt.timedelta(days=1)
    second = {r["company_id"]: r.asDict() for r in D.run_daily(store, crm, usage, day, later).collect()}
    assert first.keys() == second.keys() and first
    for k, a in first.items():
        b = second[k]
        assert b["created_at"] == a["created_at"]
        assert b["updated_at"] > a["updated_at"]
        assert {c: a[c] for c in ACTIVITY_COLUMNS} == {c: b[c] for c in ACTIVITY_COLUMNS}
    others = store.read(D.ACTIVITY).where(F.col("activity_date") != F.lit(day))
    assert others.where(F.col("updated_at") != F.lit(D.EARLIER_RUN)).count() == 0


def test_replay_with_correction_equals_rebuild(spark, tiny_dir):
    day = dt.date(2025, 3, 15)
    usage = read_table(spark, tiny_dir, "usage_staged")
    dim = read_table(spark, tiny_dir, "company_dim")
    # A made-up correction: the day's counts doubled and one company's rows dropped.
    on_day = usage.where(F.col("date") == F.lit(day))
    dropped = on_day.select("company_id").orderBy("company_id").limit(1).collect()[0][0]
    fixed = on_day.where(F.col("company_id") != dropped).withColumns(
        {"active_users": F.col("active_users") * 2, "events": F.col("events") * 2}
    )
    crm = read_table(spark, tiny_dir, "crm_files")
    store = D.seeded_store(spark, tiny_dir, D.EARLIER_RUN)
    store.overwrite_partitions(D.STAGED_USAGE, usage, reads_target=False)
    D.replay_day(store, crm, fixed, day, D.RUN_TIME)
    want = act.build_activity(usage.where(F.col("date") != F.lit(day)).unionByName(fixed), dim)
    assert_same(store.read(D.ACTIVITY).select(*ACTIVITY_COLUMNS), want.toPandas())


def test_rollback_deletes_files(spark, tiny_dir):
    import os

    day = dt.date(2025, 3, 15)
    store = D.seeded_store(spark, tiny_dir, D.EARLIER_RUN)
    folder = f"{store.path(D.ACTIVITY)}/activity_date={day}".replace("file:", "")
    assert os.path.isdir(folder)
    D.rollback_day(store, day)
    assert not os.path.exists(folder)
    assert store.read(D.ACTIVITY).where(F.col("activity_date") == F.lit(day)).count() == 0
    assert spark.table(f"{store.database}.{D.ACTIVITY}").where(F.col("activity_date") == F.lit(day)).count() == 0


def test_history_build_is_unchanged_by_the_store(spark, tiny_dir):
    store = D.seeded_store(spark, tiny_dir, D.EARLIER_RUN)
    assert_same(store.read(D.ACTIVITY).select(*ACTIVITY_COLUMNS), H.build_company_activity_history(spark, tiny_dir).toPandas())


def _tasks_of(spark, name, job) -> int:
    """How many Spark tasks ``job`` starts."""
    spark.sparkContext.setJobGroup(name, name)
    job()
    tracker = spark.sparkContext.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup(name) for s in tracker.getJobInfo(j).stageIds}
    spark.sparkContext.setJobGroup("rest", "rest")
    return sum(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def test_a_run_costs_the_same_after_a_longer_history(spark, tiny_dir):
    crm = read_table(spark, tiny_dir, "crm_files")
    usage = read_table(spark, tiny_dir, "usage_staged")
    tasks = []
    for day in (dt.date(2025, 2, 10), dt.date(2025, 6, 20)):
        store = D.seeded_store(spark, tiny_dir, D.EARLIER_RUN, history_before=day)
        D.run_daily(store, crm, usage, day, D.RUN_TIME)  # makes the extract of recent rows
        day += dt.timedelta(days=1)
        tasks.append(_tasks_of(spark, f"run of {day}", lambda: D.run_daily(store, crm, usage, day, D.RUN_TIME, merge_crm=False)))
    assert 0 < tasks[1] <= tasks[0]


def test_a_new_session_finds_the_partitions(spark, tiny_dir):
    store = D.seeded_store(spark, tiny_dir, D.EARLIER_RUN)
    again = D.TableStore(spark, store.root, f"{store.database}_again")
    again.create_tables()
    assert again.partition_dates(D.ACTIVITY) == store.partition_dates(D.ACTIVITY) != []
    assert again.read(D.ACTIVITY).count() == store.read(D.ACTIVITY).count()


def test_a_run_reads_the_files_of_its_day_only(spark, tiny_dir):
    usage = read_table(spark, tiny_dir, "usage_staged")
    parts = D.by_day(D.TableStore.fresh(spark, "days"), usage, "date")
    day = dt.date(2025, 3, 15)
    on_day = parts.where(F.col("date") == F.lit(day))
    assert sorted(on_day.select(usage.columns).collect()) == sorted(usage.where(F.col("date") == F.lit(day)).collect())
    files = {r[0] for r in on_day.select(F.input_file_name()).distinct().collect()}
    assert files and all(f"date={day}" in f for f in files)


@pytest.mark.parametrize("job,sql,crm_date", [
    (D.upsert_company_dim, D.UPSERT_COMPANY_DIM_SQL, D.CRM_DATE),
    (D.daily_company_activity_run, D.DAILY_RUN_SQL, D.REPORT_DATE + dt.timedelta(days=1)),
], ids=["merge", "run"])
def test_a_job_whose_crm_file_repeats_a_company_changes_nothing(spark, tiny_dir, tmp_path, job, sql, crm_date):
    for name in ("company_dim", "usage_staged"):
        read_table(spark, tiny_dir, name).toPandas().to_parquet(tmp_path / f"{name}.parquet", coerce_timestamps="us")
    # A made-up CRM file that holds one company twice.
    crm = read_table(spark, tiny_dir, "crm_files").limit(1).withColumn("file_date", F.lit(crm_date))
    crm.union(crm).toPandas().to_parquet(tmp_path / "crm_files.parquet", coerce_timestamps="us")
    got = job(spark, str(tmp_path))
    assert_same(got, duck(str(tmp_path), sql))
    if job is D.upsert_company_dim:
        assert sorted(got.collect()) == sorted(read_table(spark, tiny_dir, "company_dim").select(got.columns).collect())
    else:
        assert got.isEmpty()


def test_day_digests_tell_changed_days_from_unchanged_ones(spark, tiny_dir):
    day = dt.date(2025, 6, 20)
    store = D.seeded_store(spark, tiny_dir, D.EARLIER_RUN)
    before = D.date_digests(store, day)
    assert min(before) == day and len(before) == 11
    rows = D._day(store, day + dt.timedelta(days=2)).checkpoint()
    store.overwrite_partitions(D.ACTIVITY, rows)  # the same rows, written again
    assert D.date_digests(store, day) == before
    # A made-up correction: a value that was missing is now an empty text.
    store.overwrite_partitions(D.ACTIVITY, rows.withColumns({"country": F.lit(None), "events": F.lit(0)}))
    missing = D.date_digests(store, day)
    store.overwrite_partitions(D.ACTIVITY, rows.withColumns({"country": F.lit(""), "events": F.lit(0)}))
    empty = D.date_digests(store, day)
    changed = [{d for d in before if a[d] != b[d]} for a, b in ((before, missing), (missing, empty))]
    assert changed == [{day + dt.timedelta(days=2)}] * 2
