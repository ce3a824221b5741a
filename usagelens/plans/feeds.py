"""Jobs over the staged feeds, the event feed and the bookmark log: totals, lookups,
windows of rows and data-quality findings. Nothing here writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.expressions import as_date
from usagelens.operators import quality, totals
from usagelens.operators.activity import in_window
from usagelens.plans.defaults import CRM_DATE, EVENTS_JOB, FLOOR_DATE, REPORT_DATE
from usagelens.session import ensure_utc
from usagelens.sources.tables import read_table

# Span of the usage tables, the default range of the gap check.
SPAN_START, SPAN_END = dt.date(2025, 1, 1), dt.date(2025, 6, 30)
# Default "today" of the bookmark jobs: the day after the span ends.
TODAY = dt.date(2025, 7, 1)
# Default arrival mark of the incremental pull: what was loaded before April.
ARRIVAL_MARK = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


def event_totals(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Plain event sums per company and date; an all-NULL group stays NULL."""
    return totals.event_totals(_t(spark, data_dir, "usage_staged"), start, end)


def event_totals_null_safe(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Event sums per company and date with NULL counted as 0."""
    return totals.event_totals_null_safe(_t(spark, data_dir, "usage_staged"), start, end)


def event_totals_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event totals from the event feed after removing exact redeliveries."""
    return totals.event_totals_deduped(_t(spark, data_dir, "usage_event_feed"))


def event_totals_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event totals per company and UTC day of the event time, NULL as 0."""
    return totals.event_totals_normalized(_t(spark, data_dir, "usage_event_feed"))


def last_watermark(spark: SparkSession, data_dir: str, job: str | None = None) -> DataFrame:
    """The latest processed date of each job (or one job) in the bookmark log."""
    return totals.last_watermark(_t(spark, data_dir, "job_watermarks"), job)


def pending_window(spark: SparkSession, data_dir: str, job: str = EVENTS_JOB, today=TODAY, floor=FLOOR_DATE) -> DataFrame:
    """The window an incremental run must process: bookmark + 1 to yesterday."""
    return totals.pending_window(_t(spark, data_dir, "job_watermarks"), job, today, floor)


def rows_since_last_load(spark: SparkSession, data_dir: str, mark=ARRIVAL_MARK) -> DataFrame:
    """Event-feed rows that arrived after ``mark``, each carrying the new mark."""
    return totals.rows_since(_t(spark, data_dir, "usage_event_feed"), mark)


def redelivered_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, redelivered rows, clashing ids and the excess events they add."""
    return totals.redelivery_report(_t(spark, data_dir, "usage_event_feed"))


def feed_vs_staging_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated feed totals beside staged totals per company and date."""
    return totals.compare_totals(
        totals.event_totals_deduped(_t(spark, data_dir, "usage_event_feed")),
        totals.event_totals_null_safe(_t(spark, data_dir, "usage_staged")),
    )


def crm_snapshot_for_date(spark: SparkSession, data_dir: str, crm_date=CRM_DATE) -> DataFrame:
    """The CRM key and four attributes from the CRM file of one date, unchanged."""
    crm = _t(spark, data_dir, "crm_files")
    return crm.where(F.col("file_date") == F.lit(as_date(crm_date))).select(
        "company_id", "name", "country", "industry_tag", "last_contact_at"
    )


def usage_for_date(spark: SparkSession, data_dir: str, d=REPORT_DATE) -> DataFrame:
    """All staged usage rows of one date."""
    return _t(spark, data_dir, "usage_staged").where(F.col("date") == F.lit(as_date(d)))


def usage_between_dates(spark: SparkSession, data_dir: str, start=None, end=None, today=REPORT_DATE) -> DataFrame:
    """Staged rows in an inclusive window; by default the seven days before ``today``."""
    if start is None and end is None:
        t = as_date(today)
        start, end = t - dt.timedelta(days=7), t - dt.timedelta(days=1)
    return in_window(_t(spark, data_dir, "usage_staged"), "date", start, end)


def classify_merge_keys(spark: SparkSession, data_dir: str, crm_date=CRM_DATE) -> DataFrame:
    """Each key of the CRM-file merge of ``crm_date`` as update, insert or untouched."""
    crm = _t(spark, data_dir, "crm_files").where(F.col("file_date") == F.lit(as_date(crm_date)))
    return quality.classify_merge(_t(spark, data_dir, "company_dim"), crm)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the declared constraints of CRM, dimension and staged usage would refuse."""
    return quality.check_constraints(
        _t(spark, data_dir, "crm_files"), _t(spark, data_dir, "company_dim"), _t(spark, data_dir, "usage_staged")
    )


def crm_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM files repeating a company key, which makes their merge fail."""
    return quality.crm_duplicate_keys(_t(spark, data_dir, "crm_files"))


def duplicate_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged files whose rows were loaded more than once."""
    return quality.duplicate_file_loads(_t(spark, data_dir, "usage_staged"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded per source file and date in staged usage."""
    return quality.load_audit(_t(spark, data_dir, "usage_staged"))


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged usage loaded after each day's on-time run, per usage date."""
    return quality.late_arrivals(_t(spark, data_dir, "usage_staged"))


def unknown_company_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage of company ids the dimension lacks, with near-match hints."""
    return quality.unknown_company_usage(_t(spark, data_dir, "usage_staged"), _t(spark, data_dir, "company_dim"))


def missing_feed_dates(spark: SparkSession, data_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Dates of a range with no CRM file or no staged usage."""
    return quality.missing_feed_dates(
        spark, _t(spark, data_dir, "crm_files"), _t(spark, data_dir, "usage_staged"), start, end
    )


# Reference SQL (DuckDB dialect) stating what the jobs above return.

EVENT_TOTALS_SQL = """
SELECT company_id, date, CAST(SUM(events) AS BIGINT) AS events FROM usage_staged GROUP BY company_id, date
"""

EVENT_TOTALS_NULL_AS_ZERO_SQL = """
SELECT company_id, date, CAST(COALESCE(SUM(events), 0) AS BIGINT) AS events
FROM usage_staged GROUP BY company_id, date
"""

DEDUPED_FEED_TOTALS_SQL = """
SELECT company_id, date, CAST(SUM(events) AS BIGINT) AS events
FROM (SELECT DISTINCT event_id, company_id, date, events FROM usage_event_feed)
GROUP BY company_id, date
"""

FEED_TOTALS_BY_UTC_DAY_SQL = """
SELECT company_id, CAST(timezone('UTC', ts) AS DATE) AS day, CAST(SUM(COALESCE(events, 0)) AS BIGINT) AS events
FROM usage_event_feed GROUP BY 1, 2
"""

LAST_BOOKMARK_SQL = """
SELECT job_name, MAX(processed_date) AS last_processed_date FROM job_watermarks GROUP BY job_name
"""

PENDING_WINDOW_SQL = f"""
SELECT * FROM (
  SELECT '{EVENTS_JOB}' AS job_name,
         CAST(COALESCE(MAX(processed_date), DATE '{FLOOR_DATE}') + 1 AS DATE) AS start_date,
         CAST(DATE '{TODAY}' - 1 AS DATE) AS end_date
  FROM job_watermarks WHERE job_name = '{EVENTS_JOB}')
WHERE start_date <= end_date
"""

ROWS_SINCE_MARK_SQL = f"""
WITH new AS (SELECT * FROM usage_event_feed WHERE arrived_at > TIMESTAMPTZ '{ARRIVAL_MARK.isoformat()}')
SELECT *, (SELECT MAX(arrived_at) FROM new) AS new_mark FROM new
"""

REDELIVERY_REPORT_SQL = """
WITH t AS (
  SELECT date, event_id, company_id, events, COUNT(*) AS c FROM usage_event_feed GROUP BY ALL),
d AS (
  SELECT date, SUM(c) AS rows, SUM(c) - COUNT(*) AS redelivered,
         SUM(COALESCE(events, 0) * c) - SUM(COALESCE(events, 0)) AS excess_events
  FROM t GROUP BY date),
k AS (
  SELECT date, COUNT(*) AS clashing_ids FROM (
    SELECT date, event_id FROM (SELECT DISTINCT date, event_id, events FROM t)
    GROUP BY date, event_id HAVING COUNT(*) > 1) GROUP BY date)
SELECT d.date, CAST(rows AS BIGINT) AS rows, CAST(redelivered AS BIGINT) AS redelivered,
       CAST(COALESCE(clashing_ids, 0) AS BIGINT) AS clashing_ids, CAST(excess_events AS BIGINT) AS excess_events
FROM d LEFT JOIN k ON d.date = k.date
"""

FEED_VS_STAGING_SQL = f"""
SELECT COALESCE(f.company_id, s.company_id) AS company_id, COALESCE(f.date, s.date) AS date,
       f.events AS feed_events, s.events AS staged_events, s.events - f.events AS diff
FROM ({DEDUPED_FEED_TOTALS_SQL}) f FULL OUTER JOIN ({EVENT_TOTALS_NULL_AS_ZERO_SQL}) s
  ON f.company_id = s.company_id AND f.date = s.date
"""

CRM_SNAPSHOT_SQL = f"""
SELECT company_id, name, country, industry_tag, last_contact_at FROM crm_files
WHERE file_date = DATE '{CRM_DATE}'
"""

USAGE_ON_REPORT_DATE_SQL = f"SELECT * FROM usage_staged WHERE date = DATE '{REPORT_DATE}'"

USAGE_WEEK_BEFORE_REPORT_DATE_SQL = f"""
SELECT * FROM usage_staged WHERE date BETWEEN DATE '{REPORT_DATE}' - 7 AND DATE '{REPORT_DATE}' - 1
"""

MERGE_KEY_CLASSES_SQL = f"""
WITH s AS (SELECT company_id, COUNT(*) AS n FROM crm_files WHERE file_date = DATE '{CRM_DATE}' GROUP BY company_id),
t AS (SELECT DISTINCT company_id FROM company_dim)
SELECT COALESCE(s.company_id, t.company_id) AS company_id,
       CASE WHEN s.company_id IS NOT NULL AND t.company_id IS NOT NULL THEN 'update'
            WHEN s.company_id IS NOT NULL THEN 'insert' ELSE 'untouched' END AS action,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS source_rows
FROM s FULL OUTER JOIN t ON s.company_id = t.company_id
"""

CONSTRAINT_BREACHES_SQL = """
SELECT 'crm_files' AS table_name, 'null_key' AS rule, 'company_id' AS column_name, CAST(NULL AS VARCHAR) AS key_value,
       file_date, COUNT(*) AS n FROM crm_files WHERE company_id IS NULL GROUP BY file_date
UNION ALL SELECT 'crm_files', 'duplicate_key', 'company_id', company_id, file_date, COUNT(*)
  FROM crm_files WHERE company_id IS NOT NULL GROUP BY company_id, file_date HAVING COUNT(*) > 1
UNION ALL SELECT 'crm_files', 'too_long', 'name', company_id, file_date, COUNT(*)
  FROM crm_files WHERE length(name) > 255 GROUP BY company_id, file_date
UNION ALL SELECT 'crm_files', 'too_long', 'country', company_id, file_date, COUNT(*)
  FROM crm_files WHERE length(country) > 100 GROUP BY company_id, file_date
UNION ALL SELECT 'crm_files', 'too_long', 'industry_tag', company_id, file_date, COUNT(*)
  FROM crm_files WHERE length(industry_tag) > 100 GROUP BY company_id, file_date
UNION ALL SELECT 'company_dim', 'null_key', 'company_id', NULL, NULL, COUNT(*)
  FROM company_dim WHERE company_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'company_dim', 'duplicate_key', 'company_id', company_id, NULL, COUNT(*)
  FROM company_dim WHERE company_id IS NOT NULL GROUP BY company_id HAVING COUNT(*) > 1
UNION ALL SELECT 'usage_staged', 'null_key', 'company_id', NULL, NULL, COUNT(*)
  FROM usage_staged WHERE company_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'usage_staged', 'null_key', 'date', NULL, NULL, COUNT(*)
  FROM usage_staged WHERE date IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'usage_staged', 'too_long', 'company_id', company_id, NULL, COUNT(*)
  FROM usage_staged WHERE length(company_id) > 100 GROUP BY company_id
"""

CRM_DUPLICATE_KEYS_SQL = """
SELECT file_date, company_id, CAST(SUM(c) AS BIGINT) AS copies, COUNT(*) > 1 AS differing FROM (
  SELECT file_date, company_id, name, country, industry_tag, last_contact_at, COUNT(*) AS c
  FROM crm_files GROUP BY ALL)
GROUP BY file_date, company_id HAVING SUM(c) > 1
"""

DUPLICATE_FILE_LOADS_SQL = """
SELECT src_file_name, date, CAST(SUM(c - 1) AS BIGINT) AS repeated_rows, CAST(MAX(c) AS BIGINT) AS loads FROM (
  SELECT src_file_name, date, company_id, active_users, events, raw_json, COUNT(*) AS c
  FROM usage_staged GROUP BY ALL HAVING COUNT(*) > 1)
GROUP BY src_file_name, date
"""

LOAD_AUDIT_SQL = """
SELECT src_file_name, date, COUNT(*) AS rows, MIN(src_ingested_at) AS first_loaded_at,
       MAX(src_ingested_at) AS last_loaded_at
FROM usage_staged GROUP BY src_file_name, date
"""

LATE_ARRIVALS_SQL = """
SELECT date, COUNT(*) AS rows,
  COUNT(*) FILTER (WHERE CAST(timezone('UTC', src_ingested_at) AS DATE) > date + 1) AS late_rows,
  CAST(COALESCE(SUM(COALESCE(events, 0)) FILTER (WHERE CAST(timezone('UTC', src_ingested_at) AS DATE) > date + 1), 0)
       AS BIGINT) AS late_events,
  CAST(MAX(CAST(timezone('UTC', src_ingested_at) AS DATE) - date) AS INTEGER) AS max_delay_days
FROM usage_staged GROUP BY date
"""

UNKNOWN_COMPANY_USAGE_SQL = """
WITH u AS (
  SELECT company_id, COUNT(*) AS rows, CAST(COALESCE(SUM(events), 0) AS BIGINT) AS events,
         MIN(date) AS first_date, MAX(date) AS last_date
  FROM usage_staged WHERE company_id NOT IN (SELECT company_id FROM company_dim WHERE company_id IS NOT NULL)
  GROUP BY company_id),
n AS (SELECT lower(trim(company_id)) AS k, MIN(company_id) AS near_match FROM company_dim GROUP BY 1)
SELECT u.company_id, u.rows, u.events, u.first_date, u.last_date, n.near_match
FROM u LEFT JOIN n ON lower(trim(u.company_id)) = n.k
"""

MISSING_FEED_DATES_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '{SPAN_START}', DATE '{SPAN_END}' + 1, INTERVAL 1 DAY) t(d))
SELECT 'crm' AS feed, date FROM days WHERE date NOT IN (SELECT file_date FROM crm_files WHERE file_date IS NOT NULL)
UNION ALL
SELECT 'usage', date FROM days WHERE date NOT IN (SELECT date FROM usage_staged WHERE date IS NOT NULL)
"""
