"""The daily job and its maintenance jobs on a :class:`TableStore`.

``run_daily`` merges one CRM file into the dimension, upserts one usage day into the
activity table and computes that day's metrics. Only the day's partition of the
activity table is rewritten; the metric windows read an extract of each company's latest
30 rows and the partitions since, so a run reads as much after years as after months.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.expressions import as_date
from usagelens.plans import history as history_sql
from usagelens.plans.defaults import CRM_DATE, REPORT_DATE, RUN_TIME
from usagelens.session import ensure_utc, scratch_dir
from usagelens.sources.tables import read_table
from usagelens.operators import activity as act
from usagelens.operators.merge import CRM_ATTRS, DuplicateSourceKeyError, upsert_activity, upsert_companies
from usagelens.schemas import ACTIVITY_COLUMNS, ACTIVITY_STORED, COMPANY_DIM
from usagelens.sources.recent import ACTIVITY, earlier_rows, forget_recent
from usagelens.sources.store import TableStore

log = logging.getLogger(__name__)

DIM = "dim_companies"
STAGED_USAGE = "stg_product_usage"
STAGED_CRM = "stg_crm_companies"
KEY = ["company_id", "activity_date"]
# Columns of the activity table an upsert writes (metrics are kept, not returned).
UPSERTED_COLUMNS = KEY + ["company_name", "country", "industry_tag", "last_contact_at", "active_users", "events",
                          "source", "created_at", "updated_at"]
# Audit time of the rows a seeded store starts with, before the run under test.
EARLIER_RUN = dt.datetime(2025, 6, 30, 6, 0, 0, tzinfo=dt.timezone.utc)


# -- dimension ------------------------------------------------------------------------


def _latest_snapshot(store: TableStore) -> int | None:
    return max(map(int, store.partition_values(DIM)), default=None)


def _snapshot(store: TableStore, snapshot: int | None) -> DataFrame:
    rows = store.read(DIM).where(F.col("snapshot") == F.lit(snapshot).cast("bigint"))
    return rows.select(*[f.name for f in COMPANY_DIM.fields])


def current_dimension(store: TableStore) -> DataFrame:
    """The current dimension: its latest snapshot (one partition is read)."""
    return _snapshot(store, _latest_snapshot(store))


def write_dimension(store: TableStore, dim: DataFrame) -> DataFrame:
    """Write a dimension as the new current snapshot (a partition no reader of the
    current one touches, so no checkpoint is needed) and return it as stored."""
    snap = _latest_snapshot(store) or 0
    store.replace_partition(DIM, snap + 1, dim)
    if snap > 1:  # the one before stays, for readers that still use it
        store.drop_partitions(DIM, [snap - 1])
    return _snapshot(store, snap + 1)


def crm_repeats(crm: DataFrame, start, end) -> dict[dt.date, int]:
    """For each date of the range with a CRM file, how often its most repeated company occurs."""
    per_company = act.in_window(crm, "file_date", start, end).groupBy("file_date", "company_id").count()
    return {d: n for d, n in per_company.groupBy("file_date").agg(F.max("count")).collect()}


def merge_crm_file(store: TableStore, crm: DataFrame, crm_date, now, repeats: dict[dt.date, int] | None = None) -> DataFrame:
    """Merge the CRM file of ``crm_date`` into the dimension (SCD type 1).

    A file that repeats a company id fails the merge before anything is written; a
    date without a file leaves the dimension as it is. ``repeats`` is what
    :func:`crm_repeats` found, where a caller has it. Returns the dimension after.
    """
    day = as_date(crm_date)
    most = (crm_repeats(crm, day, day) if repeats is None else repeats).get(day, 0)
    if most > 1:
        raise DuplicateSourceKeyError(f"CRM file of {day} repeats a company id")
    if not most:
        return current_dimension(store)
    source = crm.where(F.col("file_date") == F.lit(day))
    return write_dimension(store, upsert_companies(current_dimension(store), source, now))


# -- activity day ---------------------------------------------------------------------


def _day(store: TableStore, d) -> DataFrame:
    return store.read(ACTIVITY).where(F.col("activity_date") == F.lit(as_date(d)))


def day_metrics(store: TableStore, day_rows: DataFrame, d, as_of: Column | None, now) -> DataFrame:
    """The day's rows with the six metrics computed over the table's earlier rows.

    Of earlier rows, only the latest ones are read, with the key and the two measures, and
    only those of companies that have a row on the day go through the windows.
    """
    companies = day_rows.select(F.col("company_id").alias("_id")).distinct()
    earlier = earlier_rows(store, as_date(d)).join(companies, F.col("company_id").eqNullSafe(F.col("_id")), "left_semi")
    # The day's rows are marked, not compared with a date: then Spark compiles the same code for every day, once.
    earlier = earlier.withColumn("_on_day", F.lit(False))
    on_day = day_rows.drop(*act.METRIC_COLUMNS).withColumn("_on_day", F.lit(True))
    fresh = act.with_metrics(earlier.unionByName(on_day, allowMissingColumns=True), as_of).where("_on_day")
    return fresh.withColumn("updated_at", F.lit(now).cast("timestamp")).select(*ACTIVITY_STORED)


def upsert_day(store: TableStore, usage: DataFrame, dim: DataFrame, load_date, now) -> DataFrame:
    """Upsert the shaped rows of ``load_date`` into its partition (metrics left as they were)."""
    d = as_date(load_date)
    rows = act.activity_rows_for(usage, dim, d, d)
    merged = upsert_activity(_day(store, d), rows, now)
    forget_recent(store, d)
    store.overwrite_partitions(ACTIVITY, merged)
    return _day(store, d)


def refresh_day(store: TableStore, d, now, as_of=None) -> DataFrame:
    """Recompute the six metrics of day ``d`` over the table's history and write them
    for that day only; later rows keep their (possibly stale) metrics."""
    ref = F.lit(as_date(as_of)) if as_of is not None else None
    store.overwrite_partitions(ACTIVITY, day_metrics(store, _day(store, d), d, ref, now))
    return _day(store, d)


def run_daily(store: TableStore, crm: DataFrame, usage: DataFrame, load_date, now, crm_date=None, as_of=None,
              merge_crm: bool = True, repeats: dict[dt.date, int] | None = None) -> DataFrame:
    """The daily job for ``load_date``.

    1. merge the CRM file of ``crm_date`` (default the next day) into the dimension,
       failing without writes when it repeats a key;
    2. build the day's rows from the staged usage of ``load_date`` and the merged
       dimension, upsert them and compute their metrics, in one rewrite of the day's
       partition. Other days are untouched.
    Returns the day's stored rows.
    """
    d = as_date(load_date)
    crm_day = crm_date or d + dt.timedelta(days=1)
    dim = merge_crm_file(store, crm, crm_day, now, repeats) if merge_crm else current_dimension(store)
    rows = act.activity_rows_for(usage, dim, d, d)
    if d in store.partition_dates(ACTIVITY):  # checkpointed, so the write below never reads what it replaces
        rows = upsert_activity(_day(store, d), rows, now).checkpoint(eager=True)
    else:
        rows = rows.withColumn("created_at", F.lit(now).cast("timestamp"))
    ref = F.lit(as_date(as_of)) if as_of is not None else None
    forget_recent(store, d)
    store.replace_partition(ACTIVITY, d, day_metrics(store, rows, d, ref, now))
    return _day(store, d)


def by_day(store: TableStore, rows: DataFrame, day: str) -> DataFrame:
    """A copy of ``rows`` with a partition for each value of the date column ``day``, so that
    a run of one day reads that day's files only."""
    folder = scratch_dir(store.spark, f"by-{day}")
    rows.hint("rebalance", day).write.partitionBy(day).parquet(folder)
    return store.spark.read.schema(rows.schema).parquet(folder)


def run_days(store: TableStore, crm: DataFrame, usage: DataFrame, start, end, now) -> list[dt.date]:
    """Run the daily job for each day from ``start`` to ``end`` in date order, each run
    reading the state the previous one left. A day whose CRM file repeats a key fails
    and is skipped whole; later days go on. Returns the failed days."""
    failed = []
    d, last = as_date(start), as_date(end)
    next_day = last + dt.timedelta(days=1)
    repeats = crm_repeats(crm, d, next_day)
    crm = by_day(store, act.in_window(crm, "file_date", d, next_day).select("file_date", "company_id", *CRM_ATTRS), "file_date")
    usage = by_day(store, act.in_window(usage, "date", d, last).select("date", "company_id", "active_users", "events"), "date")
    while d <= last:
        try:
            run_daily(store, crm, usage, d, now, repeats=repeats)
        except DuplicateSourceKeyError:
            failed.append(d)
        d += dt.timedelta(days=1)
    return failed


# -- corrections ----------------------------------------------------------------------


def rewrite_rows(store: TableStore, table_rows: DataFrame, new_rows: DataFrame) -> None:
    """Replace rows by key inside the partitions they fall in, keeping the partitions'
    other rows."""
    dates = [r[0] for r in new_rows.select("activity_date").distinct().collect()]
    existing = table_rows.where(F.col("activity_date").isin(dates))
    kept = existing.join(new_rows.select(*KEY), KEY, "left_anti")
    store.overwrite_partitions(ACTIVITY, kept.unionByName(new_rows.select(*ACTIVITY_STORED)))


def later_rows_refreshed(before: DataFrame, after: DataFrame, companies: DataFrame, now) -> DataFrame:
    """Metrics of up to the next 29 rows ``after`` a day of the given companies, recomputed.

    ``before`` holds each company's latest rows up to the day, 30 at least.
    """
    next_rows = after.join(companies, "company_id", "left_semi").withColumn(
        "_rn", F.row_number().over(Window.partitionBy("company_id").orderBy("activity_date"))
    ).where(F.col("_rn") < act.ROWS_30)
    earlier = before.join(companies, "company_id", "left_semi").withColumn("_rn", F.lit(None).cast("int"))
    frame = next_rows.drop(*act.METRIC_COLUMNS).unionByName(earlier, allowMissingColumns=True)
    return (
        act.with_metrics(frame)
        .where(F.col("_rn").isNotNull())
        .withColumn("updated_at", F.lit(now).cast("timestamp"))
        .select(*ACTIVITY_STORED)
    )


def refresh_later_metrics(store: TableStore, d, now, companies: DataFrame | None = None) -> DataFrame:
    """Refresh the later rows whose frames include day ``d`` (for the companies with a
    row on ``d`` unless given) and return the rewritten rows."""
    table = store.read(ACTIVITY)
    if companies is None:
        companies = table.where(F.col("activity_date") == F.lit(as_date(d))).select("company_id").distinct()
    day = as_date(d)
    before = earlier_rows(store, day + dt.timedelta(days=1))
    after = table.where(F.col("activity_date") > F.lit(day))
    fresh = later_rows_refreshed(before, after, companies, now).checkpoint(eager=True)
    rewrite_rows(store, store.read(ACTIVITY), fresh)
    return store.read(ACTIVITY).join(fresh.select(*KEY), KEY, "left_semi")


def rollback_day(store: TableStore, d) -> DataFrame:
    """Delete one day from the activity table (its files included); returns the table."""
    forget_recent(store, d)
    store.drop_partitions(ACTIVITY, [as_date(d)])
    return store.read(ACTIVITY)


def purge_staging(store: TableStore, d, which: str = "both") -> DataFrame:
    """Delete one day from staged usage, staged CRM or both; raw files are kept.

    Returns, per purged table, the rows removed and the rows left.
    """
    if which not in ("usage", "crm", "both"):
        raise ValueError(f"which must be 'usage', 'crm' or 'both', not {which!r}")
    day = as_date(d)
    targets = {"usage": (STAGED_USAGE, "date"), "crm": (STAGED_CRM, "file_date")}
    picked = ["usage", "crm"] if which == "both" else [which]
    out = []
    for k in picked:
        table, col = targets[k]
        before = store.read(table).groupBy((F.col(col) == F.lit(day)).alias("on_day")).count().collect()
        removed = sum(r["count"] for r in before if r["on_day"])
        store.drop_partitions(table, [day])
        left = store.read(table).count()
        out.append((table, int(removed), int(left)))
    return store.spark.createDataFrame(out, "table_name string, rows_removed bigint, rows_left bigint")


def date_digests(store: TableStore, start: dt.date) -> dict[dt.date, tuple]:
    """Row count and sum of row hashes of each activity date from ``start`` on: where they stay, the rows did."""
    rows = store.read(ACTIVITY).where(F.col("activity_date") >= F.lit(start))
    row_hash = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in ACTIVITY_COLUMNS]).cast("decimal(20,0)")
    return {r[0]: (r[1], r[2]) for r in rows.groupBy("activity_date").agg(F.count("*"), F.sum(row_hash)).collect()}


def replay_day(store: TableStore, crm: DataFrame, corrected: DataFrame, d, now) -> DataFrame:
    """Roll back day ``d``, restage its corrected usage, rerun the day and refresh the
    later rows whose frames include it.

    The dimension is left as it is, so the result equals a full rebuild over the same
    history with the replaced day. Returns the rows from ``d`` to the last date on which a
    value changed.
    """
    day = as_date(d)
    before = store.read(ACTIVITY).where(F.col("activity_date") == F.lit(day)).select("company_id")
    affected = before.unionByName(corrected.where(F.col("date") == F.lit(day)).select("company_id")).distinct()
    affected = affected.checkpoint(eager=True)

    old = date_digests(store, day)
    rollback_day(store, day)
    store.drop_partitions(STAGED_USAGE, [day])
    store.append(STAGED_USAGE, corrected.where(F.col("date") == F.lit(day)))
    run_daily(store, crm, store.read(STAGED_USAGE), day, now, merge_crm=False)
    refresh_later_metrics(store, day, now, affected)
    new = date_digests(store, day)
    last = max((d for d in old.keys() | new.keys() if old.get(d) != new.get(d)), default=day)
    return store.read(ACTIVITY).where(F.col("activity_date").between(F.lit(day), F.lit(last))).select(*ACTIVITY_COLUMNS)


# -- jobs over a data folder ----------------------------------------------------------
#
# Each job below stands up a fresh table store below the shared checkpoint folder,
# seeds it from the folder's tables and runs one operation, so it can be rerun freely.


def _inputs(spark, data_dir: str):
    ensure_utc(spark)
    return (
        read_table(spark, data_dir, "crm_files"),
        read_table(spark, data_dir, "company_dim"),
        read_table(spark, data_dir, "usage_staged"),
    )


def seeded_store(spark, data_dir: str, now, history_before=None, history: bool = True) -> TableStore:
    """A fresh store holding the dimension and, with ``history``, the activity table as
    the full build over staged usage leaves it (only dates before ``history_before``
    when given), its audit times set to ``now``."""
    _, dim, usage = _inputs(spark, data_dir)
    store = TableStore.fresh(spark, "daily")
    write_dimension(store, dim)
    if history:
        end = as_date(history_before) - dt.timedelta(days=1) if history_before is not None else None
        built = act.build_activity(usage, dim, end=end)
        ts = F.lit(now).cast("timestamp")
        store.overwrite_partitions(ACTIVITY, built.withColumns({"created_at": ts, "updated_at": ts}), reads_target=False)
    return store


def create_analytics_tables(spark, data_dir: str, reset: bool = False) -> DataFrame:
    """Create the staging, dimension, activity, aggregate and bookmark tables of a new
    store (emptying the core four with ``reset``); one row per table."""
    ensure_utc(spark)
    store = TableStore.fresh(spark, "tables")
    return store.create_tables(reset=reset)


def upsert_company_dim(spark, data_dir: str, crm_date=CRM_DATE, now=RUN_TIME) -> DataFrame:
    """The whole dimension after merging the CRM file of ``crm_date`` into it: unchanged when
    the merge fails because the file repeats a company id."""
    crm, _, _ = _inputs(spark, data_dir)
    store = seeded_store(spark, data_dir, now, history=False)
    try:
        return merge_crm_file(store, crm, crm_date, now)
    except DuplicateSourceKeyError as failure:
        log.warning("%s; the dimension stays as it was", failure)
        return current_dimension(store)


def daily_company_activity_run(
    spark, data_dir: str, load_date=REPORT_DATE, crm_date=None, as_of=None, now=RUN_TIME
) -> DataFrame:
    """One daily run on top of the history of the days before ``load_date``: no rows when the
    run fails because its CRM file repeats a company id."""
    crm, _, usage = _inputs(spark, data_dir)
    store = seeded_store(spark, data_dir, EARLIER_RUN, history_before=load_date)
    try:
        day = run_daily(store, crm, usage, load_date, now, crm_date=crm_date, as_of=as_of)
    except DuplicateSourceKeyError as failure:
        log.warning("%s; the run of %s wrote nothing", failure, load_date)
        day = _day(store, load_date)
    return day.select(*ACTIVITY_STORED)


def daily_runs_over_range(spark, data_dir: str, start=None, end=None, now=RUN_TIME) -> DataFrame:
    """The activity table after running the daily job for each day of ``[start, end]``
    in order, from the folder's dimension and an empty activity table. The range starts
    and ends with the staged usage unless given."""
    crm, _, usage = _inputs(spark, data_dir)
    store = seeded_store(spark, data_dir, now, history=False)
    first, last = usage.agg(F.min("date"), F.max("date")).first()
    start, end = start or first, end or last
    failed = run_days(store, crm, usage, start, end, now) if start and end else []
    spark.createDataFrame([(d,) for d in failed], "date date").write.parquet(f"{store.root}/_audit/failed_days")
    return store.read(ACTIVITY).select(*ACTIVITY_COLUMNS)


def upsert_activity_day(spark, data_dir: str, load_date=REPORT_DATE, now=RUN_TIME) -> DataFrame:
    """The stored rows of ``load_date`` after upserting its shaped rows into the built
    activity table."""
    _, dim, usage = _inputs(spark, data_dir)
    store = seeded_store(spark, data_dir, EARLIER_RUN)
    return upsert_day(store, usage, dim, load_date, now).select(*UPSERTED_COLUMNS)


def refresh_day_metrics(spark, data_dir: str, d=REPORT_DATE, as_of=None, now=RUN_TIME) -> DataFrame:
    """Rows of ``d`` with their six metrics recomputed over the stored history."""
    store = seeded_store(spark, data_dir, EARLIER_RUN)
    return refresh_day(store, d, now, as_of).select(*ACTIVITY_COLUMNS)


def rollback_activity_day(spark, data_dir: str, d=REPORT_DATE) -> DataFrame:
    """The built activity table, read back from storage after deleting day ``d``."""
    store = seeded_store(spark, data_dir, EARLIER_RUN)
    return rollback_day(store, d).select(*ACTIVITY_COLUMNS)


def purge_staging_day(spark, data_dir: str, d=REPORT_DATE, which: str = "both") -> DataFrame:
    """Staged copies of usage and CRM rows with one day purged; rows removed and left."""
    crm, _, usage = _inputs(spark, data_dir)
    store = TableStore.fresh(spark, "staging")
    store.overwrite_partitions(STAGED_USAGE, usage, reads_target=False)
    store.overwrite_partitions(
        STAGED_CRM,
        crm.withColumns({"ingested_at": F.lit(EARLIER_RUN).cast("timestamp"), "landed_file": F.col("src_file_name")}),
        reads_target=False,
    )
    return purge_staging(store, d, which)


def refresh_later_metrics_after_correction(spark, data_dir: str, d=REPORT_DATE, now=RUN_TIME) -> DataFrame:
    """The later rows whose frames include day ``d``, with metrics recomputed and written."""
    store = seeded_store(spark, data_dir, EARLIER_RUN)
    return refresh_later_metrics(store, d, now).select(*ACTIVITY_COLUMNS)


def replay_corrected_day(spark, data_dir: str, d=REPORT_DATE, corrected: DataFrame | None = None, now=RUN_TIME) -> DataFrame:
    """Replay day ``d`` with corrected staged rows (by default its current staged rows)."""
    crm, _, usage = _inputs(spark, data_dir)
    store = seeded_store(spark, data_dir, EARLIER_RUN)
    store.overwrite_partitions(STAGED_USAGE, usage, reads_target=False)
    fixed = corrected if corrected is not None else usage.where(F.col("date") == F.lit(as_date(d)))
    return replay_day(store, crm, fixed, d, now)


# Reference SQL (DuckDB dialect) for the jobs above with their default parameters.

def _repeats_sql(crm_date) -> str:
    """Company ids that the CRM file of a date repeats; any of them fails its merge."""
    return f"SELECT 1 FROM crm_files WHERE file_date = DATE '{crm_date}' GROUP BY company_id HAVING COUNT(*) > 1"


def _merged_dim_sql(crm_date) -> str:
    return f"""
SELECT COALESCE(s.company_id, d.company_id) AS company_id,
       CASE WHEN s.company_id IS NULL THEN d.name ELSE s.name END AS name,
       CASE WHEN s.company_id IS NULL THEN d.country ELSE s.country END AS country,
       CASE WHEN s.company_id IS NULL THEN d.industry_tag ELSE s.industry_tag END AS industry_tag,
       CASE WHEN s.company_id IS NULL THEN d.last_contact_at ELSE s.last_contact_at END AS last_contact_at,
       COALESCE(d.created_at, TIMESTAMPTZ '{RUN_TIME.isoformat()}') AS created_at,
       CASE WHEN s.company_id IS NULL THEN d.updated_at ELSE TIMESTAMPTZ '{RUN_TIME.isoformat()}' END AS updated_at
FROM company_dim d FULL OUTER JOIN (SELECT * FROM crm_files WHERE file_date = DATE '{crm_date}' AND NOT EXISTS ({_repeats_sql(crm_date)})) s
  ON s.company_id = d.company_id
"""


def _rows_with_dim(dim_sql: str) -> str:
    body = history_sql.ROWS_SQL.strip()
    assert body.startswith("WITH ")
    return f"WITH merged_dim AS ({dim_sql}), " + body[len("WITH "):].replace(
        "LEFT JOIN company_dim c", "LEFT JOIN merged_dim c"
    )


UPSERT_COMPANY_DIM_SQL = _merged_dim_sql(CRM_DATE)

DAILY_RUN_SQL = f"""{_rows_with_dim(_merged_dim_sql(REPORT_DATE + dt.timedelta(days=1)))}
SELECT {history_sql.HISTORY_COLS}, TIMESTAMPTZ '{RUN_TIME.isoformat()}' AS created_at,
       TIMESTAMPTZ '{RUN_TIME.isoformat()}' AS updated_at
FROM hist WHERE activity_date = DATE '{REPORT_DATE}' AND NOT EXISTS ({_repeats_sql(REPORT_DATE + dt.timedelta(days=1))})
"""

UPSERT_ACTIVITY_DAY_SQL = f"""{history_sql.ROWS_SQL}
SELECT company_id, activity_date, company_name, country, industry_tag, last_contact_at, active_users, events,
       source, TIMESTAMPTZ '{EARLIER_RUN.isoformat()}' AS created_at, TIMESTAMPTZ '{RUN_TIME.isoformat()}' AS updated_at
FROM hist WHERE activity_date = DATE '{REPORT_DATE}'
"""

REFRESH_DAY_SQL = f"{history_sql.ROWS_SQL} SELECT {history_sql.HISTORY_COLS} FROM hist WHERE activity_date = DATE '{REPORT_DATE}'"

ROLLBACK_DAY_SQL = f"{history_sql.ROWS_SQL} SELECT {history_sql.HISTORY_COLS} FROM hist WHERE activity_date <> DATE '{REPORT_DATE}'"

PURGE_STAGING_SQL = f"""
SELECT 'stg_product_usage' AS table_name,
       CAST(COUNT(*) FILTER (WHERE date = DATE '{REPORT_DATE}') AS BIGINT) AS rows_removed,
       CAST(COUNT(*) FILTER (WHERE date <> DATE '{REPORT_DATE}') AS BIGINT) AS rows_left
FROM usage_staged
UNION ALL
SELECT 'stg_crm_companies',
       CAST(COUNT(*) FILTER (WHERE file_date = DATE '{REPORT_DATE}') AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE file_date <> DATE '{REPORT_DATE}') AS BIGINT)
FROM crm_files
"""

REFRESH_LATER_SQL = f"""{history_sql.ROWS_SQL},
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY company_id ORDER BY activity_date) AS k
  FROM hist WHERE activity_date > DATE '{REPORT_DATE}'
    AND company_id IN (SELECT company_id FROM hist WHERE activity_date = DATE '{REPORT_DATE}'))
SELECT {history_sql.HISTORY_COLS} FROM ranked WHERE k < 30
"""


def _range_runs_sql() -> str:
    """Day-by-day runs over all staged usage, stated without a loop: the dimension a run on day L sees holds,
    per company, the row of the latest CRM file merged by then (files of days whose
    merge failed are never merged), else the starting dimension."""
    dims = """
span AS (SELECT MIN(date) AS s, MAX(date) AS e FROM usage_staged),
days AS (SELECT CAST(UNNEST(generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d FROM span),
bad_files AS (SELECT DISTINCT file_date FROM (SELECT file_date, company_id FROM crm_files GROUP BY ALL HAVING COUNT(*) > 1)),
ok_days AS (SELECT d FROM days WHERE d + 1 NOT IN (SELECT file_date FROM bad_files)),
merged AS (
  SELECT o.d, c.*, ROW_NUMBER() OVER (PARTITION BY o.d, c.company_id ORDER BY c.file_date DESC) AS rn
  FROM ok_days o JOIN crm_files c ON c.file_date BETWEEN (SELECT s FROM span) + 1 AND o.d + 1
  WHERE c.file_date NOT IN (SELECT file_date FROM bad_files)),
day_dim AS (
  SELECT COALESCE(b.d, m.d) AS d, COALESCE(m.company_id, b.company_id) AS company_id,
         CASE WHEN m.company_id IS NULL THEN b.name ELSE m.name END AS name,
         CASE WHEN m.company_id IS NULL THEN b.country ELSE m.country END AS country,
         CASE WHEN m.company_id IS NULL THEN b.industry_tag ELSE m.industry_tag END AS industry_tag,
         CASE WHEN m.company_id IS NULL THEN b.last_contact_at ELSE m.last_contact_at END AS last_contact_at
  FROM (SELECT o.d, k.* FROM ok_days o CROSS JOIN company_dim k) b
  FULL OUTER JOIN (SELECT * FROM merged WHERE rn = 1) m ON m.d = b.d AND m.company_id = b.company_id),
"""
    body = history_sql.ROWS_SQL.strip()[len("WITH "):]
    body = body.replace(
        "FROM daily d LEFT JOIN company_dim c ON c.company_id = d.company_id",
        "FROM daily d JOIN ok_days o ON o.d = d.date LEFT JOIN day_dim c ON c.d = d.date AND c.company_id = d.company_id",
    )
    return f"WITH {dims}{body} SELECT {history_sql.HISTORY_COLS} FROM hist"


DAILY_RUNS_SQL = _range_runs_sql()
