"""Merges without history (SCD type 1) for the dimension, activity and totals tables.

Each merge is a full outer join of the target rows that can be touched with the
source, with presence markers choosing per column between the source and the target:
matched keys take the source values (NULLs included), new keys are inserted, target
keys absent from the source are kept. No merge deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.schemas import ACTIVITY_STORED, COMPANY_DIM

CRM_ATTRS = ["name", "country", "industry_tag", "last_contact_at"]
ACTIVITY_CRM = ["company_name", "country", "industry_tag", "last_contact_at"]
ACTIVITY_OVERWRITTEN = ACTIVITY_CRM + ["active_users", "events", "source"]


class DuplicateSourceKeyError(ValueError):
    """A merge source repeats a key, so the merge would be ambiguous."""


def _pick(in_src: Column, src: str, tgt: str) -> Column:
    return F.when(in_src, F.col(src)).otherwise(F.col(tgt))


def upsert_companies(dim: DataFrame, source: DataFrame, now) -> DataFrame:
    """The dimension after merging one CRM file: matched keys overwrite all four
    attributes and set ``updated_at``; new keys get both timestamps; others stay."""
    t = dim.select("company_id", *[F.col(c).alias(f"t_{c}") for c in CRM_ATTRS + ["created_at", "updated_at"]]).withColumn(
        "_t", F.lit(True)
    )
    s = source.select("company_id", *[F.col(c).alias(f"s_{c}") for c in CRM_ATTRS]).withColumn("_s", F.lit(True))
    j = t.join(s, "company_id", "full_outer")
    in_s = F.col("_s").isNotNull()
    in_t = F.col("_t").isNotNull()
    ts = F.lit(now).cast("timestamp")
    return j.select(
        "company_id",
        *[_pick(in_s, f"s_{c}", f"t_{c}").alias(c) for c in CRM_ATTRS],
        F.when(in_t, F.col("t_created_at")).otherwise(ts).alias("created_at"),
        F.when(in_s, ts).otherwise(F.col("t_updated_at")).alias("updated_at"),
    ).select(*[f.name for f in COMPANY_DIM.fields])


METRICS = [
    "rolling_7d_active_users",
    "rolling_30d_events",
    "activity_consistency_30d",
    "active_users_mom_pct",
    "usage_density",
    "is_churn_risk",
]


def upsert_activity(existing: DataFrame, rows: DataFrame, now) -> DataFrame:
    """Activity rows after upserting shaped rows.

    Matched keys overwrite the CRM copy, measures, ``source`` and ``updated_at`` and keep
    ``created_at`` and their old metrics; new keys get NULL metrics and both
    timestamps; existing rows without a source row stay as they are.
    """
    keys = ["company_id", "activity_date"]
    t = existing.select(
        *keys, *[F.col(c).alias(f"t_{c}") for c in ACTIVITY_OVERWRITTEN + METRICS + ["created_at", "updated_at"]]
    ).withColumn("_t", F.lit(True))
    s = rows.select(*keys, *[F.col(c).alias(f"s_{c}") for c in ACTIVITY_OVERWRITTEN]).withColumn("_s", F.lit(True))
    j = t.join(s, keys, "full_outer")
    in_s, in_t = F.col("_s").isNotNull(), F.col("_t").isNotNull()
    ts = F.lit(now).cast("timestamp")
    return j.select(
        *keys,
        *[_pick(in_s, f"s_{c}", f"t_{c}").alias(c) for c in ACTIVITY_OVERWRITTEN],
        *[F.col(f"t_{c}").alias(c) for c in METRICS],
        F.when(in_t, F.col("t_created_at")).otherwise(ts).alias("created_at"),
        F.when(in_s, ts).otherwise(F.col("t_updated_at")).alias("updated_at"),
    ).select(*ACTIVITY_STORED)


def upsert_totals(existing: DataFrame, totals: DataFrame, now) -> DataFrame:
    """Aggregate rows after merging fresh totals: matched totals are replaced (not added
    to) with a new ``updated_at``, new keys inserted, other target keys unchanged."""
    keys = ["company_id", "date"]
    t = existing.select(*keys, F.col("events").alias("t_events"), "created_at", F.col("updated_at").alias("t_upd")).withColumn(
        "_t", F.lit(True)
    )
    s = totals.select(*keys, F.col("events").alias("s_events")).withColumn("_s", F.lit(True))
    j = t.join(s, keys, "full_outer")
    in_s, in_t = F.col("_s").isNotNull(), F.col("_t").isNotNull()
    ts = F.lit(now).cast("timestamp")
    return j.select(
        *keys,
        _pick(in_s, "s_events", "t_events").cast("bigint").alias("events"),
        F.when(in_t, F.col("created_at")).otherwise(ts).alias("created_at"),
        F.when(in_s, ts).otherwise(F.col("t_upd")).alias("updated_at"),
    )
