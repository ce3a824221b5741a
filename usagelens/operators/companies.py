"""Company attributes over time: their history, and the attributes in force on a usage day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.operators.merge import CRM_ATTRS

TRACKED = ["name", "country", "industry_tag"]


def split_ambiguous(crm: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The attributes of each company and file date, and the company-dates that have several.

    Attributes are compared exactly, NULL equal to NULL; rows that agree count once.
    """
    attributes = F.struct(*TRACKED)
    seen = crm.groupBy("company_id", "file_date").agg(F.min(attributes).alias("a"), F.max(attributes).alias("b"))
    same = F.col("a").eqNullSafe(F.col("b"))
    return (
        seen.where(same).select("company_id", "file_date", "a.*"),
        seen.where(~same).select("company_id", "file_date"),
    )


def attribute_history(states: DataFrame) -> DataFrame:
    """Validity intervals from one state per company and file date.

    A run of equal states is one row, valid from its first file to the day before the next run;
    the last run has no end. A company missing from a file keeps its attributes.
    """
    by_date = Window.partitionBy("company_id").orderBy("file_date")
    state = F.struct(*TRACKED)
    starts = states.withColumn("_before", F.lag(state).over(by_date)).where(~F.col("_before").eqNullSafe(state))
    return starts.select(
        "company_id",
        F.col("file_date").alias("valid_from"),
        F.date_sub(F.lead("file_date").over(by_date), 1).alias("valid_to"),
        *TRACKED,
    )


def attributes_in_force(daily: DataFrame, crm: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily usage sums with each company's attributes as of the day.

    They come from the company's latest CRM row with a file date up to the day after, NULLs
    included, else from the dimension. ``crm`` holds one row per company and file date. Usage and
    CRM rows of a company are merged in date order by one window, so no row meets more than one
    CRM row, however many files there are.
    """
    changes = crm.select(
        "company_id", F.date_sub("file_date", 1).alias("date"), F.lit(0).alias("_usage"), F.struct(*CRM_ATTRS).alias("_crm")
    )
    rows = daily.withColumn("_usage", F.lit(1)).unionByName(changes, allowMissingColumns=True)
    so_far = Window.partitionBy("company_id").orderBy("date", "_usage").rowsBetween(Window.unboundedPreceding, 0)
    latest = rows.withColumn("_crm", F.last("_crm", ignorenulls=True).over(so_far)).where(F.col("_usage") == 1)
    old = dim.select("company_id", F.struct(*CRM_ATTRS).alias("_dim"))
    attributes = F.coalesce("_crm", "_dim")
    return latest.join(old, "company_id", "left").select(
        "company_id", "date", "active_users", "events", *[attributes[c].alias(c) for c in CRM_ATTRS]
    )
