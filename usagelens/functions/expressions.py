"""Column expressions the jobs share.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """A ``datetime.date`` from a date, a datetime or ISO ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def null_safe_sum(c: Column) -> Column:
    """Sum with NULL counted as 0, so an all-NULL group gives 0 rather than NULL."""
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def loose_count(v: Column) -> Column:
    """Coerce a loosely typed JSON count (a Variant) the way ``int(x or 0)`` does.

    Missing, JSON null, ``""``, ``false`` and ``0`` give 0; ``true`` gives 1; numbers
    truncate toward zero; integer text such as ``"12"`` or ``" 12 "`` gives that
    integer. Any other text (``"3.9"``, ``"abc"``) gives NULL, which callers treat as
    an unreadable value.
    """
    falsy = (
        v.isNull()
        | F.is_variant_null(v)
        | (F.schema_of_variant(v) == F.lit("STRING")) & (F.try_variant_get(v, "$", "string") == F.lit(""))
    )
    return F.when(falsy, F.lit(0).cast("bigint")).otherwise(F.try_variant_get(v, "$", "bigint"))


def is_truthy(v: Column) -> Column:
    """Python truthiness of a JSON value held as a Variant.

    True for a nonzero number, ``true`` or non-empty text; false for a missing value,
    JSON null, 0, ``false`` or ``""``.
    """
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    as_num = F.try_variant_get(v, "$", "double")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(kind == F.lit("STRING"), as_text != F.lit(""))
        .when(kind == F.lit("BOOLEAN"), F.try_variant_get(v, "$", "boolean"))
        .otherwise(F.coalesce(as_num != F.lit(0.0), F.lit(True)))
    )


def json_record(*cols: str | Column) -> Column:
    """A row's fields as compact JSON text with NULL fields written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def date_range(spark: SparkSession, start, end, name: str = "date") -> DataFrame:
    """Every date from ``start`` to ``end`` inclusive; empty when ``start > end``."""
    s, e = F.lit(as_date(start)), F.lit(as_date(end))
    return spark.range(1).select(
        F.explode(F.when(s <= e, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))).alias(name)
    )
