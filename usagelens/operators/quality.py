"""Data-quality findings: constraint breaches, duplicates, late and unknown data, gaps.

Each operator returns a DataFrame of findings; delivering alerts is left to callers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from usagelens.functions.expressions import as_date, date_range, utc_date
from usagelens.schemas import CRM_LENGTH_LIMITS, USAGE_LENGTH_LIMITS

# Rows that one task groups when nearly every row has a key of its own.
ROWS_PER_TASK = 250_000

_FINDING = ["table_name", "rule", "column_name", "key_value", "file_date", "n"]


def _finding(df: DataFrame, table: str, rule: str, column: str, key: Column, file_date: Column | None) -> DataFrame:
    fd = file_date if file_date is not None else F.lit(None).cast("date")
    return (
        df.groupBy(key.cast("string").alias("key_value"), fd.alias("file_date"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            F.lit(table).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            "key_value",
            "file_date",
            F.col("n").cast("bigint").alias("n"),
        )
    )


def null_keys(df: DataFrame, table: str, column: str, file_date: Column | None = None) -> DataFrame:
    """Rows whose key column is NULL."""
    return _finding(df.where(F.col(column).isNull()), table, "null_key", column, F.col(column), file_date)


def duplicate_keys(df: DataFrame, table: str, column: str, within: str | None = None) -> DataFrame:
    """Keys occurring more than once (within one value of ``within`` when given)."""
    fd = F.col(within) if within else F.lit(None).cast("date")
    return (
        _finding(df.where(F.col(column).isNotNull()), table, "duplicate_key", column, F.col(column), fd)
        .where(F.col("n") > 1)
    )


def too_long(df: DataFrame, table: str, limits: dict[str, int], key: str, file_date: Column | None = None) -> list[DataFrame]:
    """Rows whose string columns exceed their declared length in characters."""
    return [
        _finding(df.where(F.length(F.col(c)) > n), table, "too_long", c, F.col(key), file_date)
        for c, n in limits.items()
    ]


def check_constraints(crm: DataFrame, dim: DataFrame, usage: DataFrame) -> DataFrame:
    """Rows the tables' declared constraints would refuse: NULL keys, repeated keys and
    over-long strings, one finding per table, rule, column, key and CRM file date."""
    fd = F.col("file_date")
    parts = [
        null_keys(crm, "crm_files", "company_id", fd),
        duplicate_keys(crm, "crm_files", "company_id", within="file_date"),
        *too_long(crm, "crm_files", CRM_LENGTH_LIMITS, "company_id", fd),
        null_keys(dim, "company_dim", "company_id"),
        duplicate_keys(dim, "company_dim", "company_id"),
        null_keys(usage, "usage_staged", "company_id"),
        null_keys(usage, "usage_staged", "date"),
        *too_long(usage, "usage_staged", USAGE_LENGTH_LIMITS, "company_id"),
    ]
    return reduce(DataFrame.unionByName, parts).select(*_FINDING)


def crm_duplicate_keys(crm: DataFrame) -> DataFrame:
    """CRM files that repeat a company key, and whether the copies differ.

    Two aggregations rather than a collected set: first the distinct attribute tuples
    per file and key, then their count.
    """
    attrs = ["name", "country", "industry_tag", "last_contact_at"]
    tuples = crm.groupBy("file_date", "company_id", *attrs).agg(F.count(F.lit(1)).alias("c"))
    return (
        tuples.groupBy("file_date", "company_id")
        .agg(F.sum("c").cast("bigint").alias("copies"), (F.count(F.lit(1)) > 1).alias("differing"))
        .where(F.col("copies") > 1)
    )


def duplicate_file_loads(usage: DataFrame) -> DataFrame:
    """Staged files and dates holding rows loaded more than once (NULL equal to NULL).

    Nearly every row is a group of its own, so a task's memory goes by its rows and their width: the
    JSON text is compared by its SHA-256, and rows are dealt out before they are grouped, to as
    many tasks as keep each one small.
    """
    key = ["src_file_name", "date", "company_id", "active_users", "events", "digest"]
    rows = usage.withColumn("digest", F.unhex(F.sha2("raw_json", 256))).select(*key)
    tasks = usage.count() // ROWS_PER_TASK + 1
    groups = rows.repartition(tasks, *key).groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
    return (
        groups.where(F.col("c") > 1)
        .groupBy("src_file_name", "date")
        .agg(F.sum(F.col("c") - 1).cast("bigint").alias("repeated_rows"), F.max("c").cast("bigint").alias("loads"))
    )


def load_audit(usage: DataFrame) -> DataFrame:
    """Rows loaded per source file and date, with the first and last load time."""
    return usage.groupBy("src_file_name", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("src_ingested_at").alias("first_loaded_at"),
        F.max("src_ingested_at").alias("last_loaded_at"),
    )


def late_arrivals(usage: DataFrame) -> DataFrame:
    """Per usage date, the staged rows loaded after the day's on-time run (date + 1)."""
    load_day = utc_date(F.col("src_ingested_at"))
    late = load_day > F.date_add(F.col("date"), 1)
    return usage.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.coalesce(F.col("events"), F.lit(0)))), F.lit(0)).cast("bigint").alias(
            "late_events"
        ),
        F.max(F.datediff(load_day, F.col("date"))).cast("int").alias("max_delay_days"),
    )


def _loose_key(c: Column) -> Column:
    return F.lower(F.trim(c))


def unknown_company_usage(usage: DataFrame, dim: DataFrame) -> DataFrame:
    """Usage from company ids the dimension lacks, with the dimension id that equals it
    after trimming and lower-casing when there is one."""
    unknown = (
        usage.join(dim.select("company_id"), "company_id", "left_anti")
        .groupBy("company_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    near = dim.groupBy(_loose_key(F.col("company_id")).alias("_k")).agg(F.min("company_id").alias("near_match"))
    return (
        unknown.withColumn("_k", _loose_key(F.col("company_id")))
        .join(near, "_k", "left")
        .select("company_id", "rows", "events", "first_date", "last_date", "near_match")
    )


def missing_feed_dates(spark: SparkSession, crm: DataFrame, usage: DataFrame, start, end) -> DataFrame:
    """Dates in ``[start, end]`` with no CRM file or no staged usage."""
    s, e = as_date(start), as_date(end)
    days = date_range(spark, s, e)

    def gaps(df: DataFrame, col: str, feed: str) -> DataFrame:
        present = df.where(F.col(col).between(F.lit(s), F.lit(e))).select(F.col(col).alias("date")).distinct()
        return days.join(present, "date", "left_anti").select(F.lit(feed).alias("feed"), "date")

    return gaps(crm, "file_date", "crm").unionByName(gaps(usage, "date", "usage"))


def classify_merge(target_keys: DataFrame, source: DataFrame, key: str = "company_id") -> DataFrame:
    """Classify each key of a merge as update, insert or untouched.

    ``source_rows`` counts the key's source rows; more than one makes the merge invalid.
    """
    src = source.groupBy(key).agg(F.count(F.lit(1)).alias("source_rows"))
    tgt = target_keys.select(key).distinct().withColumn("_in_target", F.lit(True))
    both = src.join(tgt, key, "full_outer")
    action = (
        F.when(F.col("source_rows").isNotNull() & F.col("_in_target").isNotNull(), "update")
        .when(F.col("source_rows").isNotNull(), "insert")
        .otherwise("untouched")
    )
    return both.select(key, action.alias("action"), F.coalesce(F.col("source_rows"), F.lit(0)).cast("bigint").alias("source_rows"))


def _field(name: str) -> Column:
    """The first value that a record has under a lower-case name, or NULL."""
    return F.get(F.filter("_fields", lambda e: (e["key"] == name) & e["value"].isNotNull()), F.lit(0))["value"]


def align_to_schema(
    records: DataFrame,
    fields: Column,
    target: StructType,
    aliases: dict[str, list[str]] | None = None,
    fixed: dict[str, Column] | None = None,
    keep: list[str] | None = None,
    known: list[str] | None = None,
) -> DataFrame:
    """Map drifting records onto ``target``; ``fields`` is each record's fields as a
    ``map<string,string>``.

    Each target column takes the first present field among its name and aliases,
    matched case-insensitively, cast with ``try_cast``; ``fixed`` supplies columns that
    do not come from the record, ``keep`` columns of ``records`` are passed through and
    ``known`` names fields that are expected though no column takes them. A record
    whose map is NULL (text that is not a JSON object) counts as having no fields.
    ``mismatches`` lists per row ``missing:<col>`` (no field), ``uncastable:<col>`` (a
    value the cast refuses), ``unexpected:<field>`` (a field no column takes) and
    ``repeated:<field>`` (names that differ only in case; the first with a value counts).
    """
    aliases = aliases or {}
    fixed = fixed or {}
    keep = keep or []
    present = F.coalesce(fields, F.create_map().cast("map<string,string>"))
    # a list, not a map: a record may hold names that differ only in case
    entries = F.transform(F.map_entries(present), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    staged = records.withColumn("_fields", entries).withColumn("_names", F.col("_fields.key"))
    staged = staged.withColumn("_keys", F.array_distinct("_names"))
    taken: list[str] = [n.lower() for n in (known or [])]
    raw_cols, cols, findings = {}, [], []
    for f in target.fields:
        if f.name in fixed:
            continue
        names = [n.lower() for n in [f.name, *aliases.get(f.name, [])]]
        taken += names
        raw_cols[f"_raw_{f.name}"] = F.coalesce(*[_field(n) for n in names])
        wanted = F.array(*[F.lit(n) for n in names])
        raw_cols[f"_has_{f.name}"] = F.coalesce(F.arrays_overlap("_keys", wanted), F.lit(False))
    staged = staged.withColumns(raw_cols)
    for f in target.fields:
        if f.name in fixed:
            cols.append(fixed[f.name].cast(f.dataType).alias(f.name))
            continue
        raw = F.col(f"_raw_{f.name}")
        value = raw.try_cast(f.dataType)
        cols.append(value.alias(f.name))
        findings.append(F.when(~F.col(f"_has_{f.name}"), F.lit(f"missing:{f.name}")))
        findings.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"uncastable:{f.name}")))
    extra = F.transform(F.filter("_keys", lambda k: ~k.isin(taken)), lambda k: F.concat(F.lit("unexpected:"), k))
    repeated = F.filter("_keys", lambda k: F.size(F.filter("_names", lambda n: n == k)) > 1)
    repeated = F.transform(repeated, lambda k: F.concat(F.lit("repeated:"), k))
    mismatches = F.array_sort(F.concat(F.array_compact(F.array(*findings)), extra, repeated))
    return staged.select(*keep, *cols, mismatches.alias("mismatches"))
