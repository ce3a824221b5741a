"""A short history for the row-framed metrics: each company's latest rows as of some day.

A frame of 30 rows can reach back any number of days for a company that is seldom active, so
no date filter bounds it. Extracts of every company's latest 30 rows do: a run reads the newest
extract before its day and the activity partitions since, however long the history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.functions.expressions import as_date
from usagelens.operators.activity import ROWS_30
from usagelens.sources.store import TableStore

ACTIVITY = "company_activity_daily"
RECENT = "recent_activity_rows"
COLUMNS = ["company_id", "activity_date", "active_users", "events"]
# A new extract is made once the newest one is older than this.
EXTRACT_EVERY_DAYS = 30
# Older extracts that stay, for runs of earlier days.
EXTRACTS_KEPT = 2


def earlier_rows(store: TableStore, d) -> DataFrame:
    """Key and measures of activity rows before day ``d``: of each company the latest 30 at least.

    Makes a new extract when the newest one before ``d`` is missing or old.
    """
    day = as_date(d)
    made = [t for t in store.partition_dates(RECENT) if t < day]
    rows = store.read(ACTIVITY).where(F.col("activity_date") < F.lit(day)).select(*COLUMNS)
    if made:
        extract = store.read(RECENT).where(F.col("through") == F.lit(made[-1])).select(*COLUMNS)
        rows = rows.where(F.col("activity_date") > F.lit(made[-1])).unionByName(extract)
        if (day - made[-1]).days <= EXTRACT_EVERY_DAYS:
            return rows
    through = day - dt.timedelta(days=1)
    newest_first = Window.partitionBy("company_id").orderBy(F.col("activity_date").desc())
    latest = rows.withColumn("_rn", F.row_number().over(newest_first)).where(F.col("_rn") <= ROWS_30)
    store.overwrite_partitions(RECENT, latest.withColumn("through", F.lit(through)), reads_target=False)
    store.drop_partitions(RECENT, made[:-EXTRACTS_KEPT])
    return store.read(RECENT).where(F.col("through") == F.lit(through)).select(*COLUMNS)


def forget_recent(store: TableStore, d) -> None:
    """Drop the extracts that cover day ``d``. Call it before rows of that day change."""
    store.drop_partitions(RECENT, [t for t in store.partition_dates(RECENT) if t >= as_date(d)])
