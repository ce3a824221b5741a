"""Feed, totals and data-quality jobs against their reference SQL."""

import pytest

from usagelens.plans import feeds as f

from frames import assert_same, duck

PAIRS = [
    (f.event_totals, f.EVENT_TOTALS_SQL),
    (f.event_totals_null_safe, f.EVENT_TOTALS_NULL_AS_ZERO_SQL),
    (f.event_totals_deduped, f.DEDUPED_FEED_TOTALS_SQL),
    (f.event_totals_normalized, f.FEED_TOTALS_BY_UTC_DAY_SQL),
    (f.last_watermark, f.LAST_BOOKMARK_SQL),
    (f.pending_window, f.PENDING_WINDOW_SQL),
    (f.rows_since_last_load, f.ROWS_SINCE_MARK_SQL),
    (f.redelivered_events_report, f.REDELIVERY_REPORT_SQL),
    (f.feed_vs_staging_totals, f.FEED_VS_STAGING_SQL),
    (f.crm_snapshot_for_date, f.CRM_SNAPSHOT_SQL),
    (f.usage_for_date, f.USAGE_ON_REPORT_DATE_SQL),
    (f.usage_between_dates, f.USAGE_WEEK_BEFORE_REPORT_DATE_SQL),
    (f.classify_merge_keys, f.MERGE_KEY_CLASSES_SQL),
    (f.check_constraints, f.CONSTRAINT_BREACHES_SQL),
    (f.crm_duplicate_keys, f.CRM_DUPLICATE_KEYS_SQL),
    (f.duplicate_file_loads, f.DUPLICATE_FILE_LOADS_SQL),
    (f.load_audit, f.LOAD_AUDIT_SQL),
    (f.late_arrivals_by_day, f.LATE_ARRIVALS_SQL),
    (f.unknown_company_usage, f.UNKNOWN_COMPANY_USAGE_SQL),
    (f.missing_feed_dates, f.MISSING_FEED_DATES_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


def test_dedup_counts_clashing_ids_both(spark):
    from usagelens.operators.totals import event_totals_deduped
    import datetime as dt

    d = dt.date(2025, 1, 1)
    feed = spark.createDataFrame(
        [(1, "c1", d, 5), (1, "c1", d, 5), (1, "c1", d, 7), (2, "c1", d, 5)],
        "event_id bigint, company_id string, date date, events bigint",
    )
    assert event_totals_deduped(feed).collect()[0]["events"] == 17
