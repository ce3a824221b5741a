"""Ingestion jobs: API pages to usage records, records to NDJSON landing files, landed
files and CRM files to the staging tables, with validation and reconciliation.

Jobs that write take an output folder (or a :class:`TableStore`); without one they
write below the session's shared checkpoint folder, so every call of a job is
independent and repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.functions.expressions import as_date
from usagelens.plans.defaults import RUN_TIME
from usagelens.operators import quality
from usagelens.operators.activity import in_window
from usagelens.schemas import CRM_LENGTH_LIMITS, CRM_STAGED, USAGE_STAGED
from usagelens.session import ensure_utc, scratch_dir
from usagelens.sources import api_pages, landed
from usagelens.sources.store import TableStore
from usagelens.sources.tables import read_table

STAGED_USAGE = "stg_product_usage"
STAGED_CRM = "stg_crm_companies"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, name)


class UnparseableLinesError(ValueError):
    """A strict read met lines that are not JSON usage records."""


def _fail_on_any(bad: DataFrame, what: str) -> None:
    first = bad.limit(1).collect()
    if first:
        raise UnparseableLinesError(f"{what}: {first[0].asDict()}")


# -- API pages --------------------------------------------------------------------------


def explode_usage_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of every fetched page, with the page's fetch, date and number."""
    return api_pages.explode_pages(_t(spark, data_dir, "api_pages")).select(
        "fetch_id", "feed", "page_date", "page_no", "item_index", "item", "next_page_truthy"
    )


def normalize_usage_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item as the five-field usage record, with ``valid`` false when a count is
    text that is not an integer."""
    items = api_pages.explode_pages(_t(spark, data_dir, "api_pages"))
    return api_pages.normalize_items(items).select(
        "fetch_id", "item_index", "company_id", "date", "active_users", "events", "raw_ts", "valid"
    )


def coerce_loose_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw count value per field, what it coerces to and how often it occurs."""
    return api_pages.coerce_profile(api_pages.explode_pages(_t(spark, data_dir, "api_pages")))


def ingest_usage_api_pages(
    spark: SparkSession, data_dir: str, start=None, end=None, landing: str | None = None
) -> DataFrame:
    """Normalized records of the pages a client following ``next_page`` reads, landed
    as NDJSON under ``landing`` (one folder per date, replacing those dates).

    Items with an unreadable count go to ``<landing>/_quarantine`` with the reason.
    Returns the landed records.
    """
    landing = landing or scratch_dir(spark, "landing")
    good, bad = api_pages.ingest_records(_t(spark, data_dir, "api_pages"), start, end, freeze=True)
    pages = in_window(_t(spark, data_dir, "api_pages"), "page_date", start, end)
    dates = [r[0] for r in pages.select("page_date").distinct().collect()]
    # a rerun replaces what it quarantined before
    bad.write.mode("overwrite").parquet(f"{landing.rstrip('/')}/_quarantine/from={start or 'first'}_to={end or 'last'}")
    landed.write_landing(good, landing, dates)
    return good


def write_usage_ndjson(spark: SparkSession, data_dir: str, start=None, end=None, landing: str | None = None) -> DataFrame:
    """Land the ingested records as NDJSON by date and read them back from the folders."""
    landing = landing or scratch_dir(spark, "landing")
    good, _ = api_pages.ingest_records(_t(spark, data_dir, "api_pages"), start, end)
    landed.write_landing(good, landing)
    return landed.read_landing(spark, landing)


# -- landed NDJSON files ------------------------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _t(spark, data_dir, "landed_lines")


def read_usage_ndjson(
    spark: SparkSession, data_dir: str, strict: bool = False, errors: str | None = None
) -> DataFrame:
    """Usage records of the ``.ndjson`` lines that parse as JSON objects, tagged with the
    file name and line number. Other lines are reported, with file and number, in the
    Parquet folder ``errors``; in strict mode any of them fails the read."""
    good, bad = landed.read_usage_records(_lines(spark, data_dir))
    if strict:
        _fail_on_any(bad, "unparseable line")
    bad.write.mode("overwrite").parquet(errors or scratch_dir(spark, "unparseable-lines"))
    return good


def ndjson_read_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``.ndjson`` lines that are not JSON objects, with file and line number."""
    return landed.read_usage_records(_lines(spark, data_dir))[1]


def stage_usage_rows(
    spark: SparkSession, data_dir: str, now=RUN_TIME, mode: str = "replace", store: TableStore | None = None
) -> DataFrame:
    """Shape the parsed records into staged rows and write them to staging by date.

    Records without a company id or date are refused. ``replace`` rewrites the staging
    dates present in the input; ``append`` adds to them. Returns staging for the input's
    dates after the write.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    store = store or TableStore.fresh(spark, "staging")
    records = read_usage_ndjson(spark, data_dir).where(F.col("company_id").isNotNull() & F.col("date").isNotNull())
    rows = landed.staged_rows(records, now)
    if mode == "replace":
        store.overwrite_partitions(STAGED_USAGE, rows, reads_target=False)
    else:
        store.append(STAGED_USAGE, rows)
    dates = records.select("date").distinct()
    return store.read(STAGED_USAGE).join(dates, "date", "left_semi").select(
        "company_id", "date", "active_users", "events", "src_ingested_at", "src_file_name", "raw_json"
    )


def load_usage_files_to_staging(
    spark: SparkSession, data_dir: str, now=RUN_TIME, strict: bool = False, store: TableStore | None = None
) -> DataFrame:
    """Append the loadable records of the ``.ndjson`` files to the staged usage table.

    Refused lines (unparseable, missing company id, invalid date) are written to the
    store's ``_quarantine/usage_lines`` folder with file, line and reason, and the rows
    loaded per file to ``_audit/usage_files``; a strict run fails instead of loading.
    Returns the rows this load added.
    """
    store = store or TableStore.fresh(spark, "staging")
    good, bad = landed.loadable_records(_lines(spark, data_dir), freeze=True)
    if strict:
        _fail_on_any(bad, "refused line")
    bad.write.mode("append").parquet(f"{store.root}/_quarantine/usage_lines")
    rows = landed.staged_rows(good, now)
    store.append(STAGED_USAGE, rows)
    rows.groupBy("src_file_name", "date").agg(F.count(F.lit(1)).alias("rows_loaded")).write.mode("append").parquet(
        f"{store.root}/_audit/usage_files"
    )
    return rows


def load_crm_files_to_staging(
    spark: SparkSession, data_dir: str, now=RUN_TIME, file_date=None, store: TableStore | None = None
) -> DataFrame:
    """Stage CRM file rows with a load time, replacing the loaded file dates.

    Rows the staging constraints refuse (NULL company id, over-long name, country or
    industry) go to the store's ``_quarantine/crm_rows`` folder with their rule. Repeated
    rows and keys stay. Returns the staged rows.
    """
    store = store or TableStore.fresh(spark, "staging")
    crm = _t(spark, data_dir, "crm_files")
    if file_date is not None:
        crm = crm.where(F.col("file_date") == F.lit(as_date(file_date)))
    breach = F.array_compact(
        F.array(
            F.when(F.col("company_id").isNull(), F.lit("null_key")),
            *[F.when(F.length(F.col(c)) > n, F.lit(f"too_long:{c}")) for c, n in CRM_LENGTH_LIMITS.items()],
        )
    )
    tagged = crm.withColumns({"ingested_at": F.lit(now).cast("timestamp"), "_breach": breach})
    refused = tagged.where(F.size("_breach") > 0)
    # a rerun replaces what it quarantined before
    refused.write.mode("overwrite").parquet(f"{store.root}/_quarantine/crm_rows/file_date={file_date or 'all'}")
    good = tagged.where(F.size("_breach") == 0).drop("_breach")
    store.overwrite_partitions(STAGED_CRM, good.withColumn("landed_file", F.col("src_file_name")), reads_target=False)
    return good.select(*[f.name for f in CRM_STAGED.fields])


def validate_usage_quarantine(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Check every ``.ndjson`` line; lines are written with their reasons to the folders
    ``refused`` and ``accepted`` below ``quarantine``. Returns one row per line with its status and sorted reasons."""
    checked = landed.validate_lines(_lines(spark, data_dir))
    target = quarantine or scratch_dir(spark, "quarantine")
    checked.where(F.col("status") == "quarantined").write.mode("overwrite").parquet(f"{target}/refused")
    checked.where(F.col("status") != "quarantined").write.mode("overwrite").parquet(f"{target}/accepted")
    return checked.drop("line")


def reconcile_feed_with_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file and record date, good lines read against rows staged."""
    parsed = landed.parse_lines(landed.ndjson_only(_lines(spark, data_dir)))
    read = (
        parsed.where(F.col("_is_object") & F.col("company_id").isNotNull())
        .groupBy(F.col("src_file").alias("src_file_name"), "date")
        .agg(F.count(F.lit(1)).alias("good_lines"))
    )
    staged = _t(spark, data_dir, "usage_staged").groupBy("src_file_name", "date").agg(
        F.count(F.lit(1)).alias("staged_rows")
    )
    both = read.join(staged, ["src_file_name", "date"], "full_outer")
    ok = F.coalesce(F.col("good_lines") == F.col("staged_rows"), F.lit(False))
    return both.select("src_file_name", "date", "good_lines", "staged_rows", ok.alias("ok"))


# Other names a drifting usage feed has used for the staged columns.
USAGE_ALIASES = {
    "company_id": ["companyId", "company", "account_id"],
    "date": ["usage_date", "day"],
    "active_users": ["activeUsers", "users", "dau"],
    "events": ["event_count", "eventCount"],
}


def align_schema_drift(spark: SparkSession, data_dir: str, now=RUN_TIME) -> DataFrame:
    """Each ``.ndjson`` record mapped by name (or a known alias) onto the staged usage
    columns, cast, with its findings: missing columns, uncastable values and
    unexpected fields. Lines that are not JSON objects give all columns NULL and a
    ``missing`` finding for each."""
    lines = landed.ndjson_only(_lines(spark, data_dir))
    fields = F.from_json("line", "map<string,string>")
    fixed = {
        "src_ingested_at": F.lit(now),
        "src_file_name": landed.base_name(F.col("file_name")),
        "raw_json": F.col("line"),
    }
    return quality.align_to_schema(
        lines, fields, USAGE_STAGED, USAGE_ALIASES, fixed, keep=["file_name", "line_no"], known=["raw_ts", "src_file"]
    )


# Reference SQL (DuckDB dialect).

RECONCILE_LANDED_SQL = """
WITH lines AS (
  SELECT regexp_extract(file_name, '[^/]*$') AS src_file_name,
         try_cast(json_extract_string(line, '$.date') AS DATE) AS date,
         json_extract_string(line, '$.company_id') AS company_id
  FROM landed_lines
  WHERE file_name LIKE '%.ndjson' AND json_valid(line) AND json_type(line) = 'OBJECT'
),
r AS (SELECT src_file_name, date, COUNT(*) AS good_lines FROM lines WHERE company_id IS NOT NULL GROUP BY ALL),
s AS (SELECT src_file_name, date, COUNT(*) AS staged_rows FROM usage_staged GROUP BY ALL)
SELECT COALESCE(r.src_file_name, s.src_file_name) AS src_file_name, COALESCE(r.date, s.date) AS date,
       r.good_lines, s.staged_rows, COALESCE(r.good_lines = s.staged_rows, false) AS ok
FROM r FULL OUTER JOIN s ON r.src_file_name = s.src_file_name AND r.date = s.date
"""

CRM_STAGED_ROWS_SQL = f"""
SELECT company_id, name, country, industry_tag, last_contact_at, file_date, src_file_name,
       TIMESTAMPTZ '{RUN_TIME.isoformat()}' AS ingested_at
FROM crm_files
WHERE company_id IS NOT NULL
  AND COALESCE(length(name) <= 255, true)
  AND COALESCE(length(country) <= 100, true)
  AND COALESCE(length(industry_tag) <= 100, true)
"""
