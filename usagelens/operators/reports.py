"""Reports over activity rows: segments, rankings, trends, profiles and derived scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.expressions import as_date
from usagelens.operators.activity import company_order


def segment_activity(activity: DataFrame, by: str) -> DataFrame:
    """Companies, summed usage and churn-flag count per day and segment value.

    The segment is taken as stored: NULL is its own group, with no trimming or re-casing.
    """
    return activity.groupBy("activity_date", by).agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("active_users").cast("bigint").alias("active_users"),
        F.sum("events").cast("bigint").alias("events"),
        F.count_if(F.col("is_churn_risk")).alias("churn_risk_companies"),
    )


def top_companies(activity: DataFrame, n: int = 10, by: str = "active_users") -> DataFrame:
    """The top ``n`` companies of each day by ``by``, ties broken by company id.

    The ``rank <= n`` filter over ``row_number`` lets Spark insert a per-partition
    group limit before the shuffle, so each day ships at most ``n`` rows per task.
    """
    if by not in ("active_users", "events", "engagement_score"):
        raise ValueError(f"cannot rank by {by!r}")
    if by == "engagement_score":
        activity = activity.withColumn(by, engagement())
    w = Window.partitionBy("activity_date").orderBy(F.col(by).desc_nulls_last(), F.col("company_id"))
    return (
        activity.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("activity_date", "rank", "company_id", "company_name", "active_users", "events")
    )


def preview_rows(activity: DataFrame, d, n: int = 20) -> DataFrame:
    """The ``n`` rows of day ``d`` with the smallest company ids."""
    return activity.where(F.col("activity_date") == F.lit(as_date(d))).orderBy("company_id").limit(n)


def monday_of(d):
    """The Monday on or before a date (``dayofweek`` is 1 for Sunday)."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def churn_trend(activity: DataFrame) -> DataFrame:
    """Share of active companies flagged at churn risk per week, country and industry.

    Two partial aggregations: first one row per company and week within the segment,
    then counts per segment, so no distinct-count state holds a whole group.
    """
    per_company = activity.groupBy(
        monday_of(F.col("activity_date")).alias("week"), "country", "industry_tag", "company_id"
    ).agg(F.max(F.col("is_churn_risk").cast("int")).alias("flag"))
    return (
        per_company.groupBy("week", "country", "industry_tag")
        .agg(F.count(F.lit(1)).alias("companies"), F.sum("flag").cast("bigint").alias("flagged"))
        .withColumn("flagged_share", F.col("flagged") / F.col("companies"))
    )


def smoke_profile(activity: DataFrame, d) -> DataFrame:
    """Post-run checks for one day: NULLs per column, row count, unknown companies and
    rows whose rolling sums are below the day's own value. One ``agg`` pass."""
    day = activity.where(F.col("activity_date") == F.lit(as_date(d)))
    checks = {f"nulls:{c}": F.count_if(F.col(c).isNull()) for c in activity.columns}
    checks["row_count"] = F.count(F.lit(1))
    checks["unknown_company"] = F.count_if(F.col("company_name") == F.lit("UNKNOWN"))
    checks["rolling_below_day"] = F.count_if(
        (F.col("rolling_7d_active_users") < F.col("active_users")) | (F.col("rolling_30d_events") < F.col("events"))
    )
    names = list(checks)
    wide = day.agg(*[v.cast("bigint").alias(f"c{i}") for i, v in enumerate(checks.values())])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("value")) for i, name in enumerate(names)])
    ).alias("kv")
    return wide.select(stacked).select(F.lit(as_date(d)).alias("activity_date"), "kv.check", "kv.value")


def engagement(w_users: float = 0.7, w_events: float = 0.3) -> Column:
    """The weighted sum of a company-day's users and events."""
    return F.lit(float(w_users)) * F.col("active_users") + F.lit(float(w_events)) * F.col("events")


def engagement_score(activity: DataFrame, w_users: float = 0.7, w_events: float = 0.3) -> DataFrame:
    """A weighted engagement score per company-day.

    The weights are this library's choice: the activity table declares the column but
    names no formula.
    """
    return activity.select(
        "company_id",
        "activity_date",
        engagement(w_users, w_events).alias("engagement_score"),
    )


def _over_days(aggregate: str, days: int, date_col: str) -> Column:
    """An aggregate over a company's rows of the last ``days`` calendar days.

    It is SQL because only there a frame over dates takes a number of days. Rows are ordered as
    for the row frames, so that one sort serves both.
    """
    return F.expr(
        f"{aggregate} OVER (PARTITION BY company_id ORDER BY {date_col} RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"
    )


def est_monthly_active_users(daily: DataFrame, date_col: str = "date", keep: Sequence[str] = ()) -> DataFrame:
    """Highest daily active users over the last 30 calendar days: a lower bound on MAU,
    since the feed carries no user ids. ``keep`` names columns to carry along."""
    return daily.select(
        "company_id",
        F.col(date_col).alias("activity_date"),
        *keep,
        _over_days("max(active_users)", 30, date_col).cast("bigint").alias("est_monthly_active_users"),
    )


def rolling_calendar_windows(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """Rolling sums over calendar days (not rows): 7-day users, 30-day events and the
    number of active days in the 30-day span. Days without rows add nothing."""
    return daily.select(
        "company_id",
        F.col(date_col).alias("activity_date"),
        _over_days("sum(active_users)", 7, date_col).cast("bigint").alias("users_7_days"),
        _over_days("sum(events)", 30, date_col).cast("bigint").alias("events_30_days"),
        _over_days("count(*)", 30, date_col).cast("int").alias("active_days_30"),
    )


def data_quality_flags(activity: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """A health label per company-day, judged on what the measure defaults hide.

    Takes activity rows with their ``GAPS``. First that holds: ``null_measure`` (every staged
    value of a measure is NULL), ``negative_measure`` (a summed measure is negative),
    ``unknown_company`` (no exact dimension match), ``inconsistent`` (events but no active
    users), ``partial_history`` (under 7 rows so far), else ``ok``. The labels are this
    library's choice. ``keep`` names columns to carry along.
    """
    users, events = F.col("active_users"), F.col("events")
    flag = (
        F.when(F.col("null_measure"), "null_measure")
        .when((users < 0) | (events < 0), "negative_measure")
        .when(~F.col("known"), "unknown_company")
        .when((events > 0) & (users == 0), "inconsistent")
        .when(F.row_number().over(company_order()) < 7, "partial_history")
        .otherwise("ok")
    )
    return activity.select("company_id", "activity_date", *keep, flag.alias("data_quality_flag"))
