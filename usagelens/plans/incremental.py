"""The bookmark-driven event totals job and its maintenance: upserts, bookmarks,
restart after a stop, backfill of late rows, range rollback and reconciliation.

The aggregate table (``daily_company_events``) is partitioned by date and the bookmark
log (``etl_watermark``) by job, so a run reads and rewrites only the dates of its
window: the window bounds are collected to literals first, so the staged scan is
pruned to the window's partitions and the upsert touches only those dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.expressions import as_date, utc_date
from usagelens.operators import totals
from usagelens.operators.activity import in_window
from usagelens.operators.merge import upsert_totals
from usagelens.plans.defaults import EVENTS_JOB, FLOOR_DATE, REPORT_DATE, RUN_TIME
from usagelens.session import ensure_utc
from usagelens.sources.store import TableStore
from usagelens.sources.tables import read_table

AGG = "daily_company_events"
LOG = "etl_watermark"
KEY = ["company_id", "date"]
AGG_COLUMNS = ["company_id", "date", "events", "created_at", "updated_at"]
LOG_COLUMNS = ["job_name", "processed_date", "created_at"]
# "Today" of the default run: the day after the usage span ends.
TODAY = dt.date(2025, 7, 1)
# Default backfill range: the last week of the span.
BACKFILL_START, BACKFILL_END = dt.date(2025, 6, 24), dt.date(2025, 6, 30)
# Default rollback range of the aggregate table.
ROLLBACK_START, ROLLBACK_END = dt.date(2025, 6, 1), dt.date(2025, 6, 7)
# Audit time of the rows a seeded store starts with.
EARLIER_RUN = dt.datetime(2025, 6, 30, 6, 0, 0, tzinfo=dt.timezone.utc)


# -- operations on a store --------------------------------------------------------------


def last_bookmark(store: TableStore, job: str):
    """The job's latest processed date, or None (one pruned partition of the log)."""
    return store.read(LOG).where(F.col("job_name") == F.lit(job)).agg(F.max("processed_date")).collect()[0][0]


def window_after_bookmark(store: TableStore, job: str, today, floor=FLOOR_DATE):
    """``(start, end)`` from the day after the bookmark (or ``floor``) to yesterday, or
    None when that window is empty."""
    last = last_bookmark(store, job)
    start = (last or as_date(floor)) + dt.timedelta(days=1)
    end = as_date(today) - dt.timedelta(days=1)
    return (start, end) if start <= end else None


def upsert_window_totals(store: TableStore, fresh: DataFrame, now) -> list[dt.date]:
    """Merge fresh totals into the aggregate table, rewriting only the dates they hold.

    Matched keys get the fresh value (replaced, not added) and a new ``updated_at``;
    new keys are inserted; stored keys of those dates without a fresh total are kept.
    The touched dates are collected (one row per date of a bounded window) and only
    their partitions are read and rewritten. Returns the touched dates.
    """
    fresh = fresh.checkpoint(eager=True)
    dates = sorted(r[0] for r in fresh.select("date").distinct().collect())
    if not dates:
        return []
    stored = store.read(AGG).where(F.col("date").isin(dates))
    store.overwrite_partitions(AGG, upsert_totals(stored, fresh, now))
    return dates


def advance_bookmark(store: TableStore, job: str, end, now) -> bool:
    """Append ``(job, end, now)`` to the log unless that bookmark exists; True if added."""
    log = store.read(LOG).where((F.col("job_name") == F.lit(job)) & (F.col("processed_date") == F.lit(as_date(end))))
    if log.limit(1).collect():
        return False
    row = store.spark.createDataFrame([(job, as_date(end), now)], "job_name string, processed_date date, created_at timestamp")
    store.append(LOG, row)
    return True


def run_incremental(store: TableStore, usage: DataFrame, job: str, today, now, floor=FLOOR_DATE):
    """One bookmark run: totals of the pending window (NULL counted as 0) upserted into
    the aggregate table, then the bookmark advanced. An empty window writes nothing;
    a rerun with the same ``today`` finds its bookmark and does nothing either.
    Returns the window processed, or None."""
    window = window_after_bookmark(store, job, today, floor)
    if window is None:
        return None
    start, end = window
    upsert_window_totals(store, totals.event_totals_null_safe(usage, start, end), now)
    advance_bookmark(store, job, end, now)
    return window


def backfill(store: TableStore, usage: DataFrame, start, end, now) -> list[dt.date]:
    """Recompute totals of ``[start, end]`` from every staged row of those dates and
    rewrite only the dates whose (company, total) set changed, NULL-safe.

    A rewritten date is replaced whole: stored keys without staged rows vanish, kept
    keys keep ``created_at``. The bookmark log is not touched. Returns the rewritten dates.
    """
    s, e = as_date(start), as_date(end)
    fresh = totals.event_totals_null_safe(usage, s, e).withColumn("_new", F.lit(True))
    stored = in_window(store.read(AGG), "date", s, e).withColumn("_old", F.lit(True))
    both = fresh.alias("n").join(stored.alias("o"), KEY, "full_outer")
    same = F.col("_new").isNotNull() & F.col("_old").isNotNull() & F.col("n.events").eqNullSafe(F.col("o.events"))
    changed = sorted(r[0] for r in both.where(~same).select("date").distinct().collect())
    if not changed:
        return []
    ts = F.lit(now).cast("timestamp")
    rows = (
        both.where(F.col("date").isin(changed) & F.col("_new").isNotNull())
        .select(
            "company_id",
            "date",
            F.col("n.events").alias("events"),
            F.coalesce(F.col("o.created_at"), ts).alias("created_at"),
            ts.alias("updated_at"),
        )
        .checkpoint(eager=True)
    )
    kept_dates = {r[0] for r in rows.select("date").distinct().collect()}
    if kept_dates:
        store.overwrite_partitions(AGG, rows, reads_target=False)
    emptied = [d for d in changed if d not in kept_dates]
    if emptied:
        store.drop_partitions(AGG, emptied)
    return changed


def rollback_range(store: TableStore, job: str, start, end, drop_bookmarks: bool = True) -> None:
    """Delete aggregate totals of ``[start, end]`` and, optionally, the job's bookmarks in
    that range (its log partition is rewritten; other jobs' partitions are untouched)."""
    s, e = as_date(start), as_date(end)
    dates = [r[0] for r in in_window(store.read(AGG), "date", s, e).select("date").distinct().collect()]
    if dates:
        store.drop_partitions(AGG, dates)
    if drop_bookmarks:
        mine = store.read(LOG).where(F.col("job_name") == F.lit(job))
        left = mine.where(~F.col("processed_date").between(F.lit(s), F.lit(e)))
        if left.limit(1).collect():
            store.overwrite_partitions(LOG, left)
        else:
            store.drop_partitions(LOG, [job])


def reconcile(usage: DataFrame, stored: DataFrame, d) -> DataFrame:
    """Raw staged sums of day ``d`` beside the stored totals (NULL when none)."""
    day = as_date(d)
    raw = totals.event_totals(usage, day, day).withColumnRenamed("events", "raw_events")
    agg = stored.where(F.col("date") == F.lit(day)).select(*KEY, F.col("events").alias("stored_events"))
    return raw.join(agg, KEY, "left").select("company_id", "date", "raw_events", "stored_events")


def alerts(recon: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Reconciled rows whose stored total is missing or drifts more than ``threshold``."""
    raw, stored = F.col("raw_events"), F.col("stored_events")
    reason = (
        F.when(stored.isNull(), "missing_total")
        .when(raw.isNull(), "missing_raw")
        .when(F.abs(stored - raw) > F.lit(threshold) * F.abs(raw), "drift")
    )
    return recon.withColumn("reason", reason).where(F.col("reason").isNotNull())


# -- jobs over a data folder -------------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str):
    ensure_utc(spark)
    return read_table(spark, data_dir, "usage_staged"), read_table(spark, data_dir, "job_watermarks")


def on_time_totals(usage: DataFrame, through=None) -> DataFrame:
    """Totals as on-time daily runs stored them: only rows loaded by the day after
    their date count (late rows are what a backfill takes in)."""
    on_time = usage.where(utc_date(F.col("src_ingested_at")) <= F.date_add(F.col("date"), 1))
    return totals.event_totals_null_safe(on_time, end=through)


def seeded_store(spark: SparkSession, data_dir: str, job: str = EVENTS_JOB, with_log: bool = True) -> TableStore:
    """A fresh store holding the bookmark log and the aggregate totals that on-time runs
    stored up to the job's last bookmark."""
    usage, log = _inputs(spark, data_dir)
    store = TableStore.fresh(spark, "totals")
    if with_log:
        store.overwrite_partitions(LOG, log, reads_target=False)
    through = last_bookmark(store, job) if with_log else None
    if with_log and through is None:  # the job never ran, so it stored nothing
        return store
    ts = F.lit(EARLIER_RUN).cast("timestamp")
    seed = on_time_totals(usage, through).withColumns({"created_at": ts, "updated_at": ts})
    store.overwrite_partitions(AGG, seed, reads_target=False)
    return store


def full_event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of every staged row (NULL as 0): the full recomputation the incremental
    job replaces."""
    usage, _ = _inputs(spark, data_dir)
    return totals.event_totals_null_safe(usage)


def incremental_event_totals(
    spark: SparkSession, data_dir: str, job: str = EVENTS_JOB, today=TODAY, now=RUN_TIME, floor=FLOOR_DATE
) -> DataFrame:
    """The aggregate table after one bookmark run."""
    usage, _ = _inputs(spark, data_dir)
    store = seeded_store(spark, data_dir, job)
    run_incremental(store, usage, job, today, now, floor)
    return store.read(AGG).select(*AGG_COLUMNS)


def resume_incremental_after_stop(
    spark: SparkSession, data_dir: str, job: str = EVENTS_JOB, today=TODAY, now=RUN_TIME, floor=FLOOR_DATE
) -> DataFrame:
    """The aggregate table after a run that stopped between its totals and its bookmark
    (it wrote the first half of its window) is started again with the same ``today``
    and the same run clock ``now``."""
    usage, _ = _inputs(spark, data_dir)
    store = seeded_store(spark, data_dir, job)
    window = window_after_bookmark(store, job, today, floor)
    if window is not None:
        start, end = window
        half = start + (end - start) // 2
        upsert_window_totals(store, totals.event_totals_null_safe(usage, start, half), now)
    run_incremental(store, usage, job, today, now, floor)
    return store.read(AGG).select(*AGG_COLUMNS)


def upsert_event_totals(
    spark: SparkSession, data_dir: str, start=BACKFILL_START, end=BACKFILL_END, now=RUN_TIME
) -> DataFrame:
    """The whole aggregate table after merging fresh totals of ``[start, end]`` into the
    on-time totals."""
    usage, _ = _inputs(spark, data_dir)
    store = seeded_store(spark, data_dir, with_log=False)
    upsert_window_totals(store, totals.event_totals_null_safe(usage, start, end), now)
    return store.read(AGG).select(*AGG_COLUMNS)


def backfill_event_totals(
    spark: SparkSession, data_dir: str, start=BACKFILL_START, end=BACKFILL_END, now=RUN_TIME
) -> DataFrame:
    """The range's totals after a backfill over the on-time totals takes in late rows."""
    usage, _ = _inputs(spark, data_dir)
    store = seeded_store(spark, data_dir, with_log=False)
    rewritten = backfill(store, usage, start, end, now)
    _audit_dates(store, "rewritten_dates", rewritten)
    return in_window(store.read(AGG), "date", start, end).select(*AGG_COLUMNS)


def _audit_dates(store: TableStore, name: str, dates: list[dt.date]) -> None:
    """List dates that a run handled specially in the store's ``_audit`` folder."""
    rows = store.spark.createDataFrame([(d,) for d in dates], "date date")
    rows.write.mode("append").parquet(f"{store.root}/_audit/{name}")


def advance_watermark(spark: SparkSession, data_dir: str, job: str = EVENTS_JOB, end=None, now=RUN_TIME) -> DataFrame:
    """The whole bookmark log after appending ``(job, end, now)`` (default end: yesterday)."""
    _, log = _inputs(spark, data_dir)
    store = TableStore.fresh(spark, "bookmarks")
    store.overwrite_partitions(LOG, log, reads_target=False)
    advance_bookmark(store, job, end or TODAY - dt.timedelta(days=1), now)
    return store.read(LOG).select(*LOG_COLUMNS)


def rollback_totals_range(
    spark: SparkSession,
    data_dir: str,
    job: str = EVENTS_JOB,
    start=ROLLBACK_START,
    end=ROLLBACK_END,
    drop_bookmarks: bool = True,
) -> DataFrame:
    """The bookmark log left after deleting a range of totals and the job's bookmarks in it."""
    store = seeded_store(spark, data_dir, job)
    rollback_range(store, job, start, end, drop_bookmarks)
    return store.read(LOG).select(*LOG_COLUMNS)


def reconcile_event_totals(spark: SparkSession, data_dir: str, d=REPORT_DATE) -> DataFrame:
    """Raw staged sums of day ``d`` beside the totals that the bookmark job has stored."""
    usage, _ = _inputs(spark, data_dir)
    store = seeded_store(spark, data_dir)
    run_incremental(store, usage, EVENTS_JOB, TODAY, RUN_TIME)
    return reconcile(usage, store.read(AGG), d)


def reconciliation_alerts(spark: SparkSession, data_dir: str, d=REPORT_DATE, threshold: float = 0.10) -> DataFrame:
    """Company-days of ``d`` whose stored total is missing or drifts beyond ``threshold``."""
    return alerts(reconcile_event_totals(spark, data_dir, d), threshold)


def materialize_narrow_usage(spark: SparkSession, data_dir: str, start=None, end=None, target: str | None = None) -> DataFrame:
    """A narrow copy (company, date, events with NULL as 0) of the staged rows in the
    window, replacing any previous copy at ``target``; returns the copy read back."""
    from usagelens.session import scratch_dir

    usage, _ = _inputs(spark, data_dir)
    target = target or scratch_dir(spark, "narrow_usage")
    narrow = in_window(usage, "date", start, end).select(
        "company_id", "date", F.coalesce(F.col("events").cast("bigint"), F.lit(0).cast("bigint")).alias("events")
    )
    narrow.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(target)
    return spark.read.schema(narrow.schema).parquet(target).select("company_id", "date", "events")


def refresh_totals_from_narrow_copy(
    spark: SparkSession, data_dir: str, start=None, end=None, now=RUN_TIME
) -> DataFrame:
    """The window's stored totals after merging those of a freshly built narrow copy.

    The copy is much smaller than staging, so totals can be recomputed often. The bookmark
    log is left as it is.
    """
    store = seeded_store(spark, data_dir)
    copy = materialize_narrow_usage(spark, data_dir, start, end, f"{store.root}/narrow_usage")
    upsert_window_totals(store, totals.event_totals_null_safe(copy), now)
    return in_window(store.read(AGG), "date", start, end).select(*AGG_COLUMNS)


# Reference SQL (DuckDB dialect) for the jobs above with their default parameters.

_ON_TIME = """
SELECT company_id, date, CAST(COALESCE(SUM(events), 0) AS BIGINT) AS events
FROM usage_staged WHERE CAST(timezone('UTC', src_ingested_at) AS DATE) <= date + 1
GROUP BY company_id, date
"""
_LAST = f"(SELECT MAX(processed_date) FROM job_watermarks WHERE job_name = '{EVENTS_JOB}')"
_FULL = "SELECT company_id, date, CAST(COALESCE(SUM(events), 0) AS BIGINT) AS events FROM usage_staged GROUP BY ALL"
_T0, _T1 = f"TIMESTAMPTZ '{EARLIER_RUN.isoformat()}'", f"TIMESTAMPTZ '{RUN_TIME.isoformat()}'"


def _upserted_sql(seed_where: str, start: str, end: str) -> str:
    return f"""
WITH seed AS (SELECT * FROM ({_ON_TIME}) WHERE {seed_where}),
fresh AS (SELECT * FROM ({_FULL}) WHERE date BETWEEN {start} AND {end})
SELECT COALESCE(f.company_id, s.company_id) AS company_id, COALESCE(f.date, s.date) AS date,
       CASE WHEN f.company_id IS NULL THEN s.events ELSE f.events END AS events,
       CASE WHEN s.company_id IS NULL THEN {_T1} ELSE {_T0} END AS created_at,
       CASE WHEN f.company_id IS NULL THEN {_T0} ELSE {_T1} END AS updated_at
FROM seed s FULL OUTER JOIN fresh f ON f.company_id = s.company_id AND f.date = s.date
"""


INCREMENTAL_TOTALS_SQL = _upserted_sql(
    f"date <= {_LAST}", f"{_LAST} + 1", f"DATE '{TODAY - dt.timedelta(days=1)}'"
)

UPSERT_TOTALS_SQL = _upserted_sql("true", f"DATE '{BACKFILL_START}'", f"DATE '{BACKFILL_END}'")

BACKFILL_SQL = f"""
WITH seed AS (SELECT * FROM ({_ON_TIME}) WHERE date BETWEEN DATE '{BACKFILL_START}' AND DATE '{BACKFILL_END}'),
fresh AS (SELECT * FROM ({_FULL}) WHERE date BETWEEN DATE '{BACKFILL_START}' AND DATE '{BACKFILL_END}'),
j AS (SELECT COALESCE(f.company_id, s.company_id) AS company_id, COALESCE(f.date, s.date) AS date,
             f.events AS new_events, s.events AS old_events, f.company_id IS NOT NULL AS in_new,
             s.company_id IS NOT NULL AS in_old
      FROM fresh f FULL OUTER JOIN seed s ON f.company_id = s.company_id AND f.date = s.date),
changed AS (SELECT DISTINCT date FROM j WHERE NOT (in_new AND in_old AND new_events IS NOT DISTINCT FROM old_events))
SELECT company_id, date, old_events AS events, {_T0} AS created_at, {_T0} AS updated_at
FROM j WHERE in_old AND date NOT IN (SELECT date FROM changed)
UNION ALL
SELECT company_id, date, new_events, CASE WHEN in_old THEN {_T0} ELSE {_T1} END, {_T1}
FROM j WHERE in_new AND date IN (SELECT date FROM changed)
"""

ADVANCE_WATERMARK_SQL = f"""
SELECT job_name, processed_date, created_at FROM job_watermarks
UNION ALL
SELECT '{EVENTS_JOB}', DATE '{TODAY - dt.timedelta(days=1)}', {_T1}
WHERE NOT EXISTS (SELECT 1 FROM job_watermarks WHERE job_name = '{EVENTS_JOB}'
                  AND processed_date = DATE '{TODAY - dt.timedelta(days=1)}')
"""

ROLLBACK_TOTALS_SQL = f"""
SELECT job_name, processed_date, created_at FROM job_watermarks
WHERE NOT (job_name = '{EVENTS_JOB}' AND processed_date BETWEEN DATE '{ROLLBACK_START}' AND DATE '{ROLLBACK_END}')
"""

RECONCILE_SQL = f"""
WITH raw AS (SELECT company_id, date, CAST(SUM(events) AS BIGINT) AS raw_events FROM usage_staged
             WHERE date = DATE '{REPORT_DATE}' GROUP BY ALL)
SELECT r.company_id, r.date, r.raw_events, o.events AS stored_events
FROM raw r LEFT JOIN ({_ON_TIME}) o ON o.company_id = r.company_id AND o.date = r.date
"""

ALERTS_SQL = f"""
SELECT *, CASE WHEN stored_events IS NULL THEN 'missing_total' WHEN raw_events IS NULL THEN 'missing_raw'
               ELSE 'drift' END AS reason
FROM ({RECONCILE_SQL})
WHERE stored_events IS NULL OR raw_events IS NULL OR abs(stored_events - raw_events) > 0.10 * abs(raw_events)
"""

NARROW_USAGE_SQL = "SELECT company_id, date, CAST(COALESCE(events, 0) AS BIGINT) AS events FROM usage_staged"
