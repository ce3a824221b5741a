"""From staged usage and the company dimension to activity rows with metrics.

The daily activity row of a company is built in three steps, each a plain DataFrame
transformation so Catalyst plans the whole chain as one job:

1. ``daily_usage`` sums the staged rows of each company-day (partial aggregation runs
   before the shuffle, so a tenant holding a large share of rows is combined map-side);
2. ``enrich_usage`` / ``shape_activity_rows`` attach the dimension's attributes with a
   left join and apply the name and measure defaults;
3. ``with_metrics`` adds the rolling metrics and the churn flag with window functions
   partitioned by company. After step 1 a company has at most one row per day, so a
   window partition holds at most one row per day of history, whatever the skew of the
   raw feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.expressions import as_date, utc_date
from usagelens.schemas import ACTIVITY_COLUMNS

# Frames count rows, not calendar days: the "7 day" sum covers this row and 6 earlier rows.
ROWS_7 = 7
ROWS_30 = 30
# Churn rules: idle when the 7-row user sum is at most this and the last contact is
# older than CONTACT_DAYS; dropped when users fall below DROP_RATIO of the previous row.
IDLE_MAX_USERS_7 = 3
CONTACT_DAYS = 30
DROP_NUMERATOR, DROP_DENOMINATOR = 3, 10  # 0.3, kept as integers so 30% exactly is not a drop
# What the defaults hide: is the company in the dimension, and has a measure no staged value at all.
GAPS = ["known", "null_measure"]


def in_window(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows whose date column lies in ``[start, end]``; an open end is unbounded."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(as_date(end)))
    return df


def daily_usage(usage: DataFrame, start=None, end=None, gaps: bool = False) -> DataFrame:
    """Sum ``active_users`` and ``events`` per exact company id and date.

    Repeated rows add up, NULLs are skipped and an all-NULL group gives 0; negative
    values are summed as they are. ``gaps`` adds ``null_measure``, true where such a 0
    stands for a measure without any value.
    """
    users, events = F.sum("active_users"), F.sum("events")
    null_measure = [(users.isNull() | events.isNull()).alias("null_measure")] if gaps else []
    return (
        in_window(usage, "date", start, end)
        .groupBy("company_id", "date")
        .agg(
            F.coalesce(users, F.lit(0)).cast("bigint").alias("active_users"),
            F.coalesce(events, F.lit(0)).cast("bigint").alias("events"),
            *null_measure,
        )
    )


def enrich_usage(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join daily sums to the dimension on the exact company id.

    Usage of companies the dimension lacks is kept with NULL attributes and
    ``known = false``; dimension companies without usage give no row. Other columns of
    ``daily`` are carried along.
    """
    d = dim.select(
        "company_id",
        "name",
        "country",
        "industry_tag",
        "last_contact_at",
        F.lit(True).alias("known"),
    )
    return daily.join(d, "company_id", "left").select(
        *daily.columns,
        "name",
        "country",
        "industry_tag",
        "last_contact_at",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def shape_activity_rows(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Activity rows from enriched daily usage.

    A missing or NULL name becomes ``'UNKNOWN'`` and NULL measures 0; the other CRM
    fields stay NULL. ``source`` is always ``'merged'``. ``keep`` names columns to carry along.
    """
    return enriched.select(
        "company_id",
        F.col("date").alias("activity_date"),
        F.coalesce(F.col("name"), F.lit("UNKNOWN")).alias("company_name"),
        "country",
        "industry_tag",
        "last_contact_at",
        F.coalesce(F.col("active_users"), F.lit(0)).cast("bigint").alias("active_users"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        F.lit("merged").alias("source"),
        *keep,
    )


def company_order(date_col: str = "activity_date") -> Window:
    """Each company's rows in date order; the (company, date) key makes the order total."""
    return Window.partitionBy("company_id").orderBy(date_col)


def _rows(n: int, date_col: str) -> Window:
    return company_order(date_col).rowsBetween(-(n - 1), Window.currentRow)


def rolling_7d_active_users(date_col: str = "activity_date") -> Column:
    """Sum of active users over this row and up to 6 earlier rows (user-days)."""
    return F.sum("active_users").over(_rows(ROWS_7, date_col)).cast("bigint")


def rolling_30d_events(date_col: str = "activity_date") -> Column:
    """Sum of events over this row and up to 29 earlier rows."""
    return F.sum("events").over(_rows(ROWS_30, date_col)).cast("bigint")


def avg_30d_active_users(date_col: str = "activity_date") -> Column:
    """Mean active users over this row and up to 29 earlier rows."""
    return F.avg("active_users").over(_rows(ROWS_30, date_col))


def stddev_30d_active_users(date_col: str = "activity_date") -> Column:
    """Sample standard deviation of active users over 30 rows; NULL for a single row."""
    return F.stddev_samp("active_users").over(_rows(ROWS_30, date_col))


def prev_active_users(date_col: str = "activity_date") -> Column:
    """Active users of the previous row, however old; NULL on a company's first row."""
    return F.lag("active_users").over(company_order(date_col))


def activity_consistency(stddev: Column, mean: Column) -> Column:
    """Coefficient of variation; NULL for one row or a zero mean. Higher is less steady."""
    return F.try_divide(stddev, mean)


def change_vs_prev(active: Column, prev: Column) -> Column:
    """Fractional change against the previous row; NULL without a previous value or at 0."""
    return F.try_divide(active - prev, prev)


def usage_density(events: Column, active: Column) -> Column:
    """Events per active user; NULL with no active users."""
    return F.try_divide(events.cast("double"), active)


def contact_age_days(activity_date: Column, last_contact_at: Column, as_of: Column | None = None) -> Column:
    """Days from the UTC date of the last contact to ``as_of`` (default the day after)."""
    ref = as_of if as_of is not None else F.date_add(activity_date, 1)
    return F.datediff(ref, utc_date(last_contact_at))


def churn_rules(r7: Column, contact_age: Column, active: Column, prev: Column) -> tuple[Column, Column]:
    """The two churn rules as never-NULL booleans: (idle, dropped)."""
    idle = F.coalesce((r7 <= IDLE_MAX_USERS_7) & (contact_age > CONTACT_DAYS), F.lit(False))
    dropped = F.coalesce(active * DROP_DENOMINATOR < prev * DROP_NUMERATOR, F.lit(False))
    return idle, dropped


def with_metrics(rows: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Add the six stored metrics to activity rows.

    Windows run per company in ``activity_date`` order over exactly the rows given, so
    callers choose the history (all of it, or everything up to a day). ``as_of`` is the
    reference date of the contact-age rule; by default each row's ``activity_date + 1``,
    which is what an on-time daily run sees.
    """
    tmp = rows.withColumns(
        {
            "rolling_7d_active_users": rolling_7d_active_users(),
            "rolling_30d_events": rolling_30d_events(),
            "_avg30": avg_30d_active_users(),
            "_sd30": stddev_30d_active_users(),
            "_prev": prev_active_users(),
        }
    )
    idle, dropped = churn_rules(
        F.col("rolling_7d_active_users"),
        contact_age_days(F.col("activity_date"), F.col("last_contact_at"), as_of),
        F.col("active_users"),
        F.col("_prev"),
    )
    return tmp.withColumns(
        {
            "activity_consistency_30d": activity_consistency(F.col("_sd30"), F.col("_avg30")),
            "active_users_mom_pct": change_vs_prev(F.col("active_users"), F.col("_prev")),
            "usage_density": usage_density(F.col("events"), F.col("active_users")),
            "is_churn_risk": idle | dropped,
        }
    ).drop("_avg30", "_sd30", "_prev")


def activity_rows_for(usage: DataFrame, dim: DataFrame, start=None, end=None, gaps: bool = False) -> DataFrame:
    """Shaped (metric-free) activity rows for every company-day with usage in range."""
    return shape_activity_rows(enrich_usage(daily_usage(usage, start, end, gaps), dim), GAPS if gaps else ())


def build_activity(
    usage: DataFrame, dim: DataFrame, start=None, end=None, as_of: Column | None = None, gaps: bool = False
) -> DataFrame:
    """One activity row with rolling metrics and the churn flag per company and usage day.

    The whole range in one aggregation, join and window pass, with no loop over days;
    it equals running the daily job on time for every day with a fixed dimension.
    ``gaps`` keeps the columns ``GAPS``.
    """
    rows = with_metrics(activity_rows_for(usage, dim, start, end, gaps), as_of)
    return rows.select(*ACTIVITY_COLUMNS, *(GAPS if gaps else []))


METRIC_COLUMNS = [
    "rolling_7d_active_users",
    "rolling_30d_events",
    "activity_consistency_30d",
    "active_users_mom_pct",
    "usage_density",
    "is_churn_risk",
]


def metrics_for_day(history: DataFrame, d, as_of: Column | None = None) -> DataFrame:
    """The metrics of day ``d`` without windowing over all of history.

    Row frames reach back 29 rows, whatever their age, so a date filter cannot bound
    the input. Instead only companies with a row on ``d`` are kept (semi join) and of
    each only its latest 30 rows up to ``d``; Spark turns the ``row_number`` filter into
    a group limit applied before the shuffle.
    """
    day = as_date(d)
    upto = history.where(F.col("activity_date") <= F.lit(day))
    companies = upto.where(F.col("activity_date") == F.lit(day)).select("company_id")
    latest = (
        upto.join(companies, "company_id", "left_semi")
        .withColumn("_rn", F.row_number().over(Window.partitionBy("company_id").orderBy(F.col("activity_date").desc())))
        .where(F.col("_rn") <= ROWS_30)
        .drop("_rn")
    )
    return with_metrics(latest, as_of).where(F.col("activity_date") == F.lit(day))
