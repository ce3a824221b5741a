"""Column expressions shared by the jobs (all built-in Spark functions, no UDFs)."""

from usagelens.functions.expressions import (
    date_range,
    is_truthy,
    json_record,
    loose_count,
    null_safe_sum,
    utc_date,
)

__all__ = ["date_range", "is_truthy", "json_record", "loose_count", "null_safe_sum", "utc_date"]
