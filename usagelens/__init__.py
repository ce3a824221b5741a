"""Account-level product usage analytics on Spark.

The package turns a CRM feed and a paged product-usage feed into one activity row per
company and day, with rolling usage metrics and a churn-risk flag, and keeps those
tables current with repeatable upserts, incremental aggregation, backfill, rollback,
reconciliation, data-quality checks and Structured Streaming jobs.

Every function takes and returns DataFrames (or writes tables by path) and is built
from the DataFrame API, so Catalyst plans the scans, joins, aggregations and windows.
"""

from usagelens.session import ensure_utc, scratch_dir

__all__ = ["ensure_utc", "scratch_dir"]
