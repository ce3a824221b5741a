"""Looking back at published figures: why event totals are off, and whether the churn flag was right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.functions.expressions import utc_date
from usagelens.operators import activity as act
from usagelens.plans import history as history_sql
from usagelens.session import ensure_utc
from usagelens.sources.tables import read_table

# Parts of a total above one in so many of the published events are worth a look.
DELTA_ONE_IN = 10
# Days after a flag in which a company that was at risk falls silent.
HORIZON = 30


def usage_deltas(usage: DataFrame, dim: DataFrame) -> DataFrame:
    """Company-days whose published events may be off by more than a tenth, and by what.

    ``published_events`` are those an on-time run sums under the right id. ``late_events`` came
    after the day that follows the usage date, ``mistyped_events`` under an id that equals a
    dimension id only after trimming and lower-casing; the three add up to all staged events.
    ``repeated_events`` sums all but one of rows that differ in load time at most: a hint at files
    loaded twice, taken off nowhere. NULL events count as 0.
    """
    late = utc_date(F.col("src_ingested_at")) > F.date_add("date", 1)
    # Equal rows meet in one group; the JSON text travels as a hash.
    same = ["company_id", "date", "active_users", "events", "src_file_name", F.sha2("raw_json", 256)]
    rows = usage.groupBy(*same).agg(F.count("*").alias("n"), F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"))
    events = F.coalesce("events", F.lit(0)).cast("bigint")
    sums = rows.groupBy("company_id", "date").agg(
        F.sum(events * F.col("n")).alias("all"),
        F.sum(events * F.col("n_late")).alias("late"),
        F.sum(events * (F.col("n") - 1)).alias("repeated"),
    )

    spelt = F.lower(F.trim("company_id")).alias("spelt")
    known = dim.select("company_id", F.lit(True).alias("known")).distinct()
    nearest = dim.groupBy(spelt).agg(F.min("company_id").alias("nearest"))
    named = sums.join(known, "company_id", "left").withColumn("spelt", spelt).join(nearest, "spelt", "left")
    company = F.when(F.col("known"), F.col("company_id")).otherwise(F.coalesce("nearest", "company_id"))
    mistyped = company != F.col("company_id")
    parts = named.select(
        company.alias("company_id"),
        "date",
        F.when(mistyped, 0).otherwise(F.col("all") - F.col("late")).alias("published_events"),
        F.when(mistyped, 0).otherwise(F.col("late")).alias("late_events"),
        F.when(mistyped, F.col("all")).otherwise(0).alias("mistyped_events"),
        F.col("repeated").alias("repeated_events"),
    )
    names = ["published_events", "late_events", "mistyped_events", "repeated_events"]
    totals = parts.groupBy("company_id", "date").agg(*[F.sum(c).cast("bigint").alias(c) for c in names])
    largest = F.greatest(*[F.abs(F.col(c)) for c in names[1:]])
    return totals.where(largest * DELTA_ONE_IN > F.abs("published_events"))


def explain_usage_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-days whose published event total may be more than 10 percent off, with the reasons."""
    ensure_utc(spark)
    return usage_deltas(read_table(spark, data_dir, "usage_staged"), read_table(spark, data_dir, "company_dim"))


def flag_outcomes(rows: DataFrame, last_day, horizon: int = HORIZON) -> DataFrame:
    """Per month, how many flagged and unflagged company-days were followed by silence.

    A row is quiet if its company has no active user in the ``horizon`` days after it. Rows whose
    horizon ends after ``last_day`` have no known outcome and are left out.
    """
    day = F.unix_date("activity_date")
    after = Window.partitionBy("company_id").orderBy(day).rangeBetween(1, horizon)
    active = F.coalesce(F.max(F.col("active_users") > 0).over(after), F.lit(False))
    known = rows.select("activity_date", "is_churn_risk", active.alias("active")).where(
        F.date_add("activity_date", horizon) <= F.lit(last_day)
    )
    flagged, active = F.col("is_churn_risk"), F.col("active")
    counts = known.groupBy(F.trunc("activity_date", "month").alias("month")).agg(
        F.count_if(flagged & ~active).alias("flagged_quiet"),
        F.count_if(flagged & active).alias("flagged_active"),
        F.count_if(~flagged & ~active).alias("unflagged_quiet"),
        F.count_if(~flagged & active).alias("unflagged_active"),
    )
    hits = F.col("flagged_quiet")
    return counts.withColumns({
        "precision": F.try_divide(hits, hits + F.col("flagged_active")),
        "recall": F.try_divide(hits, hits + F.col("unflagged_quiet")),
    })


def churn_flag_backtest(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """The churn flag against what happened in the days after it, per month."""
    ensure_utc(spark)
    usage = read_table(spark, data_dir, "usage_staged")
    last_day = usage.agg(F.max("date")).first()[0]
    return flag_outcomes(act.build_activity(usage, read_table(spark, data_dir, "company_dim")), last_day, horizon)


# Reference SQL (DuckDB dialect).

USAGE_DELTAS_SQL = """
WITH r AS (
  SELECT *, COALESCE(events, 0) AS e, CAST(src_ingested_at AS DATE) > date + 1 AS late,
         ROW_NUMBER() OVER (PARTITION BY company_id, date, active_users, events, src_file_name, raw_json) > 1 AS repeated
  FROM usage_staged),
near AS (SELECT lower(trim(company_id)) AS k, MIN(company_id) AS id FROM company_dim GROUP BY 1),
named AS (
  SELECT r.*, CASE WHEN d.company_id IS NOT NULL THEN r.company_id ELSE COALESCE(n.id, r.company_id) END AS company
  FROM r LEFT JOIN company_dim d ON d.company_id = r.company_id LEFT JOIN near n ON n.k = lower(trim(r.company_id))),
t AS (
  SELECT company AS company_id, date,
         SUM(CASE WHEN company = company_id AND NOT COALESCE(late, false) THEN e ELSE 0 END)::BIGINT AS published_events,
         SUM(CASE WHEN company = company_id AND late THEN e ELSE 0 END)::BIGINT AS late_events,
         SUM(CASE WHEN company <> company_id THEN e ELSE 0 END)::BIGINT AS mistyped_events,
         SUM(CASE WHEN repeated THEN e ELSE 0 END)::BIGINT AS repeated_events
  FROM named GROUP BY ALL)
SELECT * FROM t
WHERE greatest(abs(late_events), abs(mistyped_events), abs(repeated_events)) * 10 > abs(published_events)
"""

FLAG_BACKTEST_SQL = f"""{history_sql.ROWS_SQL},
o AS (
  SELECT h.*, EXISTS (SELECT 1 FROM hist l WHERE l.company_id = h.company_id AND l.active_users > 0
                      AND l.activity_date BETWEEN h.activity_date + 1 AND h.activity_date + {HORIZON}) AS active
  FROM hist h WHERE h.activity_date + {HORIZON} <= (SELECT MAX(date) FROM usage_staged)),
c AS (
  SELECT CAST(date_trunc('month', activity_date) AS DATE) AS month,
         COUNT(*) FILTER (WHERE is_churn_risk AND NOT active) AS flagged_quiet,
         COUNT(*) FILTER (WHERE is_churn_risk AND active) AS flagged_active,
         COUNT(*) FILTER (WHERE NOT is_churn_risk AND NOT active) AS unflagged_quiet,
         COUNT(*) FILTER (WHERE NOT is_churn_risk AND active) AS unflagged_active
  FROM o GROUP BY 1)
SELECT *, flagged_quiet / NULLIF(flagged_quiet + flagged_active, 0) AS precision,
       flagged_quiet / NULLIF(flagged_quiet + unflagged_quiet, 0) AS recall
FROM c
"""
