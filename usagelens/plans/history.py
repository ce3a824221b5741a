"""Activity history jobs: the flagship build and the reports read from it.

Each job reads staged usage (and the company dimension where it needs attributes)
from a data folder and returns a DataFrame; only the two delivery jobs at the end write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.expressions import as_date
from usagelens.operators import activity as act
from usagelens.operators import reports
from usagelens.plans.defaults import REPORT_DATE, RUN_TIME
from usagelens.schemas import AUDIT, OPTIONAL_METRICS
from usagelens.session import ensure_utc, scratch_dir
from usagelens.sources.sinks import export_jdbc, write_clustered
from usagelens.sources.tables import read_table


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "usage_staged")


def _dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_dim")


def daily_company_usage(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Active users and events summed per company and day over a date range."""
    return act.daily_usage(_usage(spark, data_dir), start, end)


def build_company_activity_history(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One activity row with rolling metrics and churn flag per company and usage day."""
    return act.build_activity(_usage(spark, data_dir), _dim(spark, data_dir), start, end)


def activity_history_through(spark: SparkSession, data_dir: str, d=REPORT_DATE) -> DataFrame:
    """Every activity row up to and including ``d``: the history window metrics read."""
    return build_company_activity_history(spark, data_dir, end=d)


def activity_for_date(spark: SparkSession, data_dir: str, d=REPORT_DATE) -> DataFrame:
    """Every column of the activity rows of one day."""
    history = act.activity_rows_for(_usage(spark, data_dir), _dim(spark, data_dir), end=d)
    return act.metrics_for_day(history, d).select(*act.ACTIVITY_COLUMNS)


def shape_activity_rows(spark: SparkSession, data_dir: str, load_date=REPORT_DATE) -> DataFrame:
    """One day's summed usage joined to the dimension, shaped into activity rows."""
    d = as_date(load_date)
    return act.activity_rows_for(_usage(spark, data_dir), _dim(spark, data_dir), d, d)


def enrich_usage_with_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily usage sums with the dimension's attributes; unknown companies kept."""
    return act.enrich_usage(act.daily_usage(_usage(spark, data_dir)), _dim(spark, data_dir))


def attach_day_metrics(spark: SparkSession, data_dir: str, d=REPORT_DATE) -> DataFrame:
    """One day's shaped rows joined to window results computed over history through ``d``."""
    usage, dim = _usage(spark, data_dir), _dim(spark, data_dir)
    day = act.activity_rows_for(usage, dim, d, d)
    history = act.activity_rows_for(usage, dim, end=d)
    metrics = act.metrics_for_day(history, d).select("company_id", "activity_date", *act.METRIC_COLUMNS)
    return day.join(metrics, ["company_id", "activity_date"], "inner").select(*act.ACTIVITY_COLUMNS)


def row_count_for_date(spark: SparkSession, data_dir: str, d=REPORT_DATE) -> DataFrame:
    """The activity row count of one day, 0 if absent.

    An activity day holds one row per distinct staged company id, so the count needs
    only the day's partition of staging.
    """
    day = as_date(d)
    n = _usage(spark, data_dir).where(F.col("date") == F.lit(day)).agg(F.count_distinct("company_id").alias("n"))
    return n.select(F.lit(day).alias("activity_date"), F.col("n").cast("bigint").alias("row_count"))


def segment_activity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily companies, usage sums and churn-flag count per country."""
    return reports.segment_activity(build_company_activity_history(spark, data_dir), "country")


def segment_activity_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily companies, usage sums and churn-flag count per industry tag."""
    return reports.segment_activity(build_company_activity_history(spark, data_dir), "industry_tag")


def churn_risk_by_day(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The flagged activity rows with the rule that fired (idle, dropped or both)."""
    rows = act.activity_rows_for(_usage(spark, data_dir), _dim(spark, data_dir), start, end)
    rows = act.with_metrics(rows).withColumn("_prev", act.prev_active_users())
    age = act.contact_age_days(F.col("activity_date"), F.col("last_contact_at"))
    idle, dropped = act.churn_rules(F.col("rolling_7d_active_users"), age, F.col("active_users"), F.col("_prev"))
    return rows.where("is_churn_risk").select(
        "company_id",
        "activity_date",
        "company_name",
        "country",
        "industry_tag",
        "active_users",
        "rolling_7d_active_users",
        "active_users_mom_pct",
        age.cast("int").alias("contact_age_days"),
        idle.alias("idle"),
        dropped.alias("dropped"),
    )


def churn_risk_flags(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The rule-based churn flag per company-day, contact age measured to ``as_of``."""
    ref = F.lit(as_date(as_of)) if as_of is not None else None
    rows = act.activity_rows_for(_usage(spark, data_dir), _dim(spark, data_dir))
    return act.with_metrics(rows, ref).select(
        "company_id", "activity_date", "rolling_7d_active_users", "last_contact_at", "active_users", "is_churn_risk"
    )


def _daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return act.daily_usage(_usage(spark, data_dir)).withColumnRenamed("date", "activity_date")


_BASE = ["company_id", "activity_date", "active_users", "events"]


def rolling_7d_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users summed over each company's last seven usage rows."""
    return _daily_rows(spark, data_dir).select(*_BASE, act.rolling_7d_active_users().alias("rolling_7d_active_users"))


def rolling_30d_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events summed over each company's last thirty usage rows."""
    return _daily_rows(spark, data_dir).select(*_BASE, act.rolling_30d_events().alias("rolling_30d_events"))


def avg_30d_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean active users over each company's last thirty usage rows."""
    return _daily_rows(spark, data_dir).select(*_BASE, act.avg_30d_active_users().alias("avg_30d_active_users"))


def stddev_30d_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample standard deviation of active users over the last thirty usage rows."""
    return _daily_rows(spark, data_dir).select(
        *_BASE, act.stddev_30d_active_users().alias("stddev_30d_active_users")
    )


def prev_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users of each company's previous usage row, however old."""
    return _daily_rows(spark, data_dir).select(*_BASE, act.prev_active_users().alias("prev_active_users"))


def activity_consistency_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient of variation of active users over the last thirty usage rows."""
    value = act.activity_consistency(act.stddev_30d_active_users(), act.avg_30d_active_users())
    return _daily_rows(spark, data_dir).select(*_BASE, value.alias("activity_consistency_30d"))


def active_users_change_vs_prev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional change of active users against the previous usage row."""
    value = act.change_vs_prev(F.col("active_users"), act.prev_active_users())
    return _daily_rows(spark, data_dir).select(*_BASE, value.alias("active_users_mom_pct"))


def usage_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per active user for each company-day."""
    value = act.usage_density(F.col("events"), F.col("active_users"))
    return _daily_rows(spark, data_dir).select(*_BASE, value.alias("usage_density"))


def rolling_calendar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 7- and 30-day sums measured in calendar days rather than rows."""
    return reports.rolling_calendar_windows(act.daily_usage(_usage(spark, data_dir)))


def est_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-bound monthly active users: the 30-calendar-day maximum of daily users."""
    return reports.est_monthly_active_users(act.daily_usage(_usage(spark, data_dir)))


def engagement_score(spark: SparkSession, data_dir: str, w_users: float = 0.7, w_events: float = 0.3) -> DataFrame:
    """Weighted engagement score per company-day."""
    return reports.engagement_score(build_company_activity_history(spark, data_dir), w_users, w_events)


def data_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """A health label per company-day, before defaults are applied."""
    return reports.data_quality_flags(act.activity_rows_for(_usage(spark, data_dir), _dim(spark, data_dir), gaps=True))


def declared_activity_rows(usage: DataFrame, dim: DataFrame, now, w_users: float = 0.7, w_events: float = 0.3) -> DataFrame:
    """The activity history with the engagement score, the lower bound on monthly users and the
    data quality label, dealt out by date.

    Each step carries the rows along instead of being joined to them, so usage is read and
    summed once. Columns that follow from others are added after the rows have moved.
    """
    key, rest = act.ACTIVITY_COLUMNS[:2], act.ACTIVITY_COLUMNS[2:]
    rows = reports.data_quality_flags(act.build_activity(usage, dim, gaps=True), keep=rest)
    rows = rows.dropna(subset=key)  # a row without a date has no partition
    rows = reports.est_monthly_active_users(rows, "activity_date", keep=[*rest, "data_quality_flag"])
    stamp = F.lit(now).cast("timestamp")
    return (
        rows.hint("rebalance", "activity_date")
        .withColumns({"engagement_score": reports.engagement(w_users, w_events), **{c: stamp for c in AUDIT}})
        .select(*act.ACTIVITY_COLUMNS, *OPTIONAL_METRICS, *AUDIT)
    )


def publish_activity_table(
    spark: SparkSession, data_dir: str, now=RUN_TIME, w_users: float = 0.7, w_events: float = 0.3, target: str | None = None
) -> DataFrame:
    """The activity table with every column its design declares, written by date.

    Adds the engagement score, the lower bound on monthly users and the data quality label
    to the activity history; returns the table read back from ``target``.
    """
    usage, dim = _usage(spark, data_dir), _dim(spark, data_dir)
    rows = declared_activity_rows(usage, dim, now, w_users, w_events)
    target = target or scratch_dir(spark, "activity-table")
    rows.write.mode("overwrite").partitionBy("activity_date").parquet(target)
    return spark.read.parquet(target).select(*rows.columns)


def top_companies_by_day(spark: SparkSession, data_dir: str, n: int = 10, by: str = "active_users") -> DataFrame:
    """The top ``n`` companies of each day by a measure, ties broken by company id."""
    return reports.top_companies(build_company_activity_history(spark, data_dir), n, by)


def preview_day_rows(spark: SparkSession, data_dir: str, d=REPORT_DATE, n: int = 20) -> DataFrame:
    """The first ``n`` activity rows of a day by company id."""
    return reports.preview_rows(activity_for_date(spark, data_dir, d), d, n)


def churn_trend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of active companies flagged at churn risk per country and industry."""
    return reports.churn_trend(build_company_activity_history(spark, data_dir))


def smoke_profile(spark: SparkSession, data_dir: str, d=REPORT_DATE) -> DataFrame:
    """Post-run checks of one activity day."""
    return reports.smoke_profile(activity_for_date(spark, data_dir, d), d)


# Reference SQL (DuckDB dialect, tables registered as views by name) stating what the
# jobs above return; the tests compare each job with its statement.

DAILY_USAGE_SQL = """
SELECT company_id, date,
       CAST(COALESCE(SUM(active_users), 0) AS BIGINT) AS active_users,
       CAST(COALESCE(SUM(events), 0) AS BIGINT) AS events
FROM usage_staged GROUP BY company_id, date
"""

ROWS_SQL = f"""
WITH daily AS ({DAILY_USAGE_SQL}),
shaped AS (
  SELECT d.company_id, d.date AS activity_date, COALESCE(c.name, 'UNKNOWN') AS company_name,
         c.country, c.industry_tag, c.last_contact_at, d.active_users, d.events
  FROM daily d LEFT JOIN company_dim c ON c.company_id = d.company_id),
win AS (
  SELECT *,
    CAST(SUM(active_users) OVER (PARTITION BY company_id ORDER BY activity_date
         ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS r7,
    CAST(SUM(events) OVER (PARTITION BY company_id ORDER BY activity_date
         ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS BIGINT) AS r30,
    AVG(active_users) OVER (PARTITION BY company_id ORDER BY activity_date
         ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS a30,
    STDDEV_SAMP(active_users) OVER (PARTITION BY company_id ORDER BY activity_date
         ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
    LAG(active_users) OVER (PARTITION BY company_id ORDER BY activity_date) AS prev,
    (activity_date + 1) - CAST(timezone('UTC', last_contact_at) AS DATE) AS contact_age
  FROM shaped),
hist AS (
  SELECT company_id, activity_date, company_name, country, industry_tag, last_contact_at,
    active_users, events, r7 AS rolling_7d_active_users, r30 AS rolling_30d_events,
    CASE WHEN a30 = 0 THEN NULL ELSE s30 / a30 END AS activity_consistency_30d,
    CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (active_users - prev) / CAST(prev AS DOUBLE) END
      AS active_users_mom_pct,
    CASE WHEN active_users = 0 THEN NULL ELSE events / CAST(active_users AS DOUBLE) END AS usage_density,
    COALESCE((r7 <= 3 AND contact_age > 30), FALSE) OR COALESCE(active_users * 10 < prev * 3, FALSE)
      AS is_churn_risk,
    'merged' AS source,
    prev, contact_age
  FROM win)
"""

HISTORY_COLS = """company_id, activity_date, company_name, country, industry_tag, last_contact_at,
  active_users, events, rolling_7d_active_users, rolling_30d_events, activity_consistency_30d,
  active_users_mom_pct, usage_density, is_churn_risk, source"""

ACTIVITY_HISTORY_SQL = f"{ROWS_SQL} SELECT {HISTORY_COLS} FROM hist"

ACTIVITY_THROUGH_REPORT_DATE_SQL = f"{ACTIVITY_HISTORY_SQL} WHERE activity_date <= DATE '{REPORT_DATE}'"

ACTIVITY_ON_REPORT_DATE_SQL = f"{ACTIVITY_HISTORY_SQL} WHERE activity_date = DATE '{REPORT_DATE}'"

SHAPED_ROWS_ON_REPORT_DATE_SQL = f"""
SELECT d.company_id, d.date AS activity_date, COALESCE(c.name, 'UNKNOWN') AS company_name,
       c.country, c.industry_tag, c.last_contact_at, d.active_users, d.events, 'merged' AS source
FROM ({DAILY_USAGE_SQL}) d LEFT JOIN company_dim c ON c.company_id = d.company_id
WHERE d.date = DATE '{REPORT_DATE}'
"""

ENRICHED_USAGE_SQL = f"""
SELECT d.company_id, d.date, d.active_users, d.events, c.name, c.country, c.industry_tag,
       c.last_contact_at, c.company_id IS NOT NULL AS known
FROM ({DAILY_USAGE_SQL}) d LEFT JOIN company_dim c ON c.company_id = d.company_id
"""

ROW_COUNT_ON_REPORT_DATE_SQL = f"""
SELECT DATE '{REPORT_DATE}' AS activity_date,
       CAST(COUNT(DISTINCT company_id) AS BIGINT) AS row_count
FROM usage_staged WHERE date = DATE '{REPORT_DATE}'
"""


def _segment_sql(by: str) -> str:
    return f"""{ROWS_SQL}
SELECT activity_date, {by}, CAST(COUNT(*) AS BIGINT) AS companies,
       CAST(SUM(active_users) AS BIGINT) AS active_users, CAST(SUM(events) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (WHERE is_churn_risk) AS BIGINT) AS churn_risk_companies
FROM hist GROUP BY activity_date, {by}
"""


SEGMENT_BY_COUNTRY_SQL = _segment_sql("country")
SEGMENT_BY_INDUSTRY_SQL = _segment_sql("industry_tag")

CHURN_REASONS_SQL = f"""{ROWS_SQL}
SELECT company_id, activity_date, company_name, country, industry_tag, active_users,
  rolling_7d_active_users, active_users_mom_pct, CAST(contact_age AS INTEGER) AS contact_age_days,
  COALESCE(rolling_7d_active_users <= 3 AND contact_age > 30, FALSE) AS idle,
  COALESCE(active_users * 10 < prev * 3, FALSE) AS dropped
FROM hist WHERE is_churn_risk
"""

CHURN_FLAGS_SQL = f"""{ROWS_SQL}
SELECT company_id, activity_date, rolling_7d_active_users, last_contact_at, active_users, is_churn_risk
FROM hist
"""

_W = "PARTITION BY company_id ORDER BY date"


def _metric_sql(expr: str, name: str) -> str:
    return f"""
SELECT company_id, date AS activity_date, active_users, events, {expr} AS {name}
FROM ({DAILY_USAGE_SQL}) d
"""


ROLLING_7_ROW_USERS_SQL = _metric_sql(
    f"CAST(SUM(active_users) OVER ({_W} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT)",
    "rolling_7d_active_users",
)
ROLLING_30_ROW_EVENTS_SQL = _metric_sql(
    f"CAST(SUM(events) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS BIGINT)", "rolling_30d_events"
)
AVG_30_ROW_USERS_SQL = _metric_sql(
    f"AVG(active_users) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)", "avg_30d_active_users"
)
STDDEV_30_ROW_USERS_SQL = _metric_sql(
    f"STDDEV_SAMP(active_users) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)", "stddev_30d_active_users"
)
PREV_ROW_USERS_SQL = _metric_sql(f"LAG(active_users) OVER ({_W})", "prev_active_users")
CONSISTENCY_30_ROW_SQL = _metric_sql(
    f"""CASE WHEN AVG(active_users) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 0 THEN NULL
    ELSE STDDEV_SAMP(active_users) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
       / AVG(active_users) OVER ({_W} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END""",
    "activity_consistency_30d",
)
CHANGE_VS_PREV_SQL = _metric_sql(
    f"""CASE WHEN LAG(active_users) OVER ({_W}) = 0 THEN NULL
    ELSE (active_users - LAG(active_users) OVER ({_W})) / CAST(LAG(active_users) OVER ({_W}) AS DOUBLE) END""",
    "active_users_mom_pct",
)
USAGE_DENSITY_SQL = _metric_sql(
    "CASE WHEN active_users = 0 THEN NULL ELSE events / CAST(active_users AS DOUBLE) END", "usage_density"
)

_CAL = "PARTITION BY company_id ORDER BY date RANGE BETWEEN INTERVAL {n} DAY PRECEDING AND CURRENT ROW"

CALENDAR_WINDOWS_SQL = f"""
SELECT company_id, date AS activity_date,
  CAST(SUM(active_users) OVER ({_CAL.format(n=6)}) AS BIGINT) AS users_7_days,
  CAST(SUM(events) OVER ({_CAL.format(n=29)}) AS BIGINT) AS events_30_days,
  CAST(COUNT(*) OVER ({_CAL.format(n=29)}) AS INTEGER) AS active_days_30
FROM ({DAILY_USAGE_SQL}) d
"""

MONTHLY_USERS_LOWER_BOUND_SQL = f"""
SELECT company_id, date AS activity_date,
  CAST(MAX(active_users) OVER ({_CAL.format(n=29)}) AS BIGINT) AS est_monthly_active_users
FROM ({DAILY_USAGE_SQL}) d
"""

ENGAGEMENT_SCORE_SQL = f"""{ROWS_SQL}
SELECT company_id, activity_date, 0.7 * active_users + 0.3 * events AS engagement_score FROM hist
"""

DATA_QUALITY_SQL = """
WITH g AS (
  SELECT company_id, date, SUM(active_users) AS au, SUM(events) AS ev,
         COUNT(active_users) AS n_au, COUNT(events) AS n_ev
  FROM usage_staged GROUP BY company_id, date),
r AS (
  SELECT g.*, c.company_id IS NOT NULL AS known,
         ROW_NUMBER() OVER (PARTITION BY g.company_id ORDER BY g.date) AS n_rows
  FROM g LEFT JOIN company_dim c ON c.company_id = g.company_id)
SELECT company_id, date AS activity_date,
  CASE WHEN n_au = 0 OR n_ev = 0 THEN 'null_measure'
       WHEN au < 0 OR ev < 0 THEN 'negative_measure'
       WHEN NOT known THEN 'unknown_company'
       WHEN ev > 0 AND au = 0 THEN 'inconsistent'
       WHEN n_rows < 7 THEN 'partial_history'
       ELSE 'ok' END AS data_quality_flag
FROM r
"""

TOP_COMPANIES_SQL = f"""{ROWS_SQL}
SELECT activity_date, CAST(rk AS INTEGER) AS rank, company_id, company_name, active_users, events FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY activity_date ORDER BY active_users DESC, company_id) AS rk
  FROM hist) WHERE rk <= 10
"""

PREVIEW_ON_REPORT_DATE_SQL = f"""{ROWS_SQL}
SELECT {HISTORY_COLS} FROM hist WHERE activity_date = DATE '{REPORT_DATE}'
ORDER BY company_id LIMIT 20
"""

CHURN_TREND_SQL = f"""{ROWS_SQL}
SELECT week, country, industry_tag, CAST(COUNT(*) AS BIGINT) AS companies,
       CAST(SUM(flag) AS BIGINT) AS flagged, SUM(flag) / CAST(COUNT(*) AS DOUBLE) AS flagged_share
FROM (
  SELECT CAST(date_trunc('week', activity_date) AS DATE) AS week, country, industry_tag, company_id,
         MAX(CAST(is_churn_risk AS INTEGER)) AS flag
  FROM hist GROUP BY 1, 2, 3, 4)
GROUP BY week, country, industry_tag
"""


def _smoke_sql() -> str:
    cols = [c.strip() for c in HISTORY_COLS.replace("\n", " ").split(",")]
    parts = [f"SELECT 'nulls:{c}' AS \"check\", COUNT(*) FILTER (WHERE {c} IS NULL) AS value FROM day" for c in cols]
    parts.append("SELECT 'row_count', COUNT(*) FROM day")
    parts.append("SELECT 'unknown_company', COUNT(*) FILTER (WHERE company_name = 'UNKNOWN') FROM day")
    parts.append(
        "SELECT 'rolling_below_day', COUNT(*) FILTER (WHERE rolling_7d_active_users < active_users "
        "OR rolling_30d_events < events) FROM day"
    )
    union = "\nUNION ALL ".join(parts)
    return f"""{ROWS_SQL}, day AS (SELECT * FROM hist WHERE activity_date = DATE '{REPORT_DATE}')
SELECT DATE '{REPORT_DATE}' AS activity_date, "check", CAST(value AS BIGINT) AS value FROM ({union})
"""


SMOKE_PROFILE_SQL = _smoke_sql()


def write_clustered_activity(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The full activity build written with one folder per date and rows sorted by
    company inside each file, read back from ``target``."""
    target = target or scratch_dir(spark, "activity_clustered")
    write_clustered(build_company_activity_history(spark, data_dir), target, "activity_date", "company_id")
    return spark.read.parquet(target).select(*act.ACTIVITY_COLUMNS)


def export_activity_jdbc(spark: SparkSession, data_dir: str, url: str, table: str = "company_activity_daily",
                         properties: dict | None = None) -> DataFrame:
    """Deliver the full activity build to a database table over JDBC and return what
    the table holds afterwards, read back over the same connection."""
    export_jdbc(build_company_activity_history(spark, data_dir), url, table, properties=properties)
    return spark.read.jdbc(url, table, properties=properties or {})
