"""Schemas and column orders of the staged, dimension, activity, aggregate and bookmark tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CRM_STAGED = StructType(
    [
        StructField("company_id", StringType(), False),
        StructField("name", StringType()),
        StructField("country", StringType()),
        StructField("industry_tag", StringType()),
        StructField("last_contact_at", TimestampType()),
        StructField("file_date", DateType()),
        StructField("src_file_name", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)

# The CRM CSV as delivered: staging without the load time.
CRM_CSV = StructType(CRM_STAGED.fields[:-1])

# Staged CRM rows as stored: ``landed_file`` says which file's load wrote them.
CRM_STORED = StructType(CRM_STAGED.fields + [StructField("landed_file", StringType())])

# Lines of CRM files that were not staged, by the date in their file's name.
CRM_REFUSED = StructType(
    [
        StructField("landed_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reasons", ArrayType(StringType())),
        StructField("delivered", StringType(), False),
    ]
)

USAGE_STAGED = StructType(
    [
        StructField("company_id", StringType(), False),
        StructField("date", DateType(), False),
        StructField("active_users", LongType()),
        StructField("events", LongType()),
        StructField("src_ingested_at", TimestampType()),
        StructField("src_file_name", StringType()),
        StructField("raw_json", StringType()),
    ]
)

# Staged usage as an incremental consumer keeps it: the rows of each micro-batch.
USAGE_SEEN = StructType(USAGE_STAGED.fields + [StructField("batch_id", LongType(), False)])

# State of the event-totals stream, by day.
EVENTS_ACCEPTED = StructType(
    [
        StructField("event_id", LongType()),
        StructField("company_id", StringType()),
        StructField("date", DateType()),
        StructField("events", LongType()),
        StructField("day", DateType()),
        StructField("batch_id", LongType(), False),
    ]
)
DAY_CLOSINGS = StructType(
    [StructField("day", DateType()), StructField("closed_at", TimestampType())]
)
LATE_DROPS = StructType(EVENTS_ACCEPTED.fields[:-1] + [StructField("arrived_at", TimestampType()), EVENTS_ACCEPTED.fields[-1]])
STAGED_BATCHES = StructType([StructField("stream", StringType()), StructField("batch_id", LongType(), False)])

COMPANY_DIM = StructType(
    [
        StructField("company_id", StringType(), False),
        StructField("name", StringType()),
        StructField("country", StringType()),
        StructField("industry_tag", StringType()),
        StructField("last_contact_at", TimestampType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

# The dimension as stored: one full snapshot per merge, the latest being current.
COMPANY_DIM_SNAPSHOTS = StructType(COMPANY_DIM.fields + [StructField("snapshot", LongType(), False)])

ACTIVITY_KEY = ["company_id", "activity_date"]
CRM_COPY = ["company_name", "country", "industry_tag", "last_contact_at"]
MEASURES = ["active_users", "events"]
METRICS = [
    "rolling_7d_active_users",
    "rolling_30d_events",
    "activity_consistency_30d",
    "active_users_mom_pct",
    "usage_density",
    "is_churn_risk",
]
# Activity row as the analytics queries return it.
ACTIVITY_COLUMNS = ACTIVITY_KEY + CRM_COPY + MEASURES + METRICS + ["source"]
# Declared columns that the daily job never computes; filled only on request.
OPTIONAL_METRICS = ["engagement_score", "est_monthly_active_users", "data_quality_flag"]
AUDIT = ["created_at", "updated_at"]
# Activity table as stored.
ACTIVITY_STORED = ACTIVITY_COLUMNS + AUDIT

ACTIVITY_TABLE = StructType(
    [
        StructField("company_id", StringType(), False),
        StructField("activity_date", DateType(), False),
        StructField("company_name", StringType()),
        StructField("country", StringType()),
        StructField("industry_tag", StringType()),
        StructField("last_contact_at", TimestampType()),
        StructField("active_users", LongType()),
        StructField("events", LongType()),
        StructField("rolling_7d_active_users", LongType()),
        StructField("rolling_30d_events", LongType()),
        StructField("activity_consistency_30d", DoubleType()),
        StructField("active_users_mom_pct", DoubleType()),
        StructField("usage_density", DoubleType()),
        StructField("is_churn_risk", BooleanType()),
        StructField("source", StringType()),
        StructField("created_at", TimestampType()),
        StructField("updated_at", TimestampType()),
    ]
)

# Each company's latest rows up to the day ``through``.
RECENT_ROWS = StructType(
    [f for f in ACTIVITY_TABLE.fields if f.name in ACTIVITY_KEY + MEASURES] + [StructField("through", DateType(), False)]
)

# What each micro-batch of staged usage added to a company's day.
BATCH_SUMS = StructType(
    [
        StructField("company_id", StringType(), False),
        StructField("date", DateType(), False),
        StructField("active_users", LongType()),
        StructField("events", LongType()),
        StructField("batch_id", LongType(), False),
    ]
)

EVENT_TOTALS = StructType(
    [
        StructField("company_id", StringType(), False),
        StructField("date", DateType(), False),
        StructField("events", LongType(), False),
        StructField("created_at", TimestampType(), False),
        StructField("updated_at", TimestampType(), False),
    ]
)

WATERMARK_LOG = StructType(
    [
        StructField("job_name", StringType(), False),
        StructField("processed_date", DateType(), False),
        StructField("created_at", TimestampType(), False),
    ]
)

# Length limits the staging and dimension tables declare (characters).
CRM_LENGTH_LIMITS = {"name": 255, "country": 100, "industry_tag": 100}
USAGE_LENGTH_LIMITS = {"company_id": 100}
