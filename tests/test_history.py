"""Activity history jobs against their reference SQL, on the small tables and the odd copy."""

import datetime as dt

import pytest

from usagelens.plans import history as h

from frames import assert_same, duck

PAIRS = [
    (h.daily_company_usage, h.DAILY_USAGE_SQL),
    (h.build_company_activity_history, h.ACTIVITY_HISTORY_SQL),
    (h.activity_history_through, h.ACTIVITY_THROUGH_REPORT_DATE_SQL),
    (h.activity_for_date, h.ACTIVITY_ON_REPORT_DATE_SQL),
    (h.attach_day_metrics, h.ACTIVITY_ON_REPORT_DATE_SQL),
    (h.shape_activity_rows, h.SHAPED_ROWS_ON_REPORT_DATE_SQL),
    (h.enrich_usage_with_companies, h.ENRICHED_USAGE_SQL),
    (h.row_count_for_date, h.ROW_COUNT_ON_REPORT_DATE_SQL),
    (h.segment_activity_by_country, h.SEGMENT_BY_COUNTRY_SQL),
    (h.segment_activity_by_industry, h.SEGMENT_BY_INDUSTRY_SQL),
    (h.churn_risk_by_day, h.CHURN_REASONS_SQL),
    (h.churn_risk_flags, h.CHURN_FLAGS_SQL),
    (h.rolling_7d_active_users, h.ROLLING_7_ROW_USERS_SQL),
    (h.rolling_30d_events, h.ROLLING_30_ROW_EVENTS_SQL),
    (h.avg_30d_active_users, h.AVG_30_ROW_USERS_SQL),
    (h.stddev_30d_active_users, h.STDDEV_30_ROW_USERS_SQL),
    (h.prev_active_users, h.PREV_ROW_USERS_SQL),
    (h.activity_consistency_30d, h.CONSISTENCY_30_ROW_SQL),
    (h.active_users_change_vs_prev, h.CHANGE_VS_PREV_SQL),
    (h.usage_density, h.USAGE_DENSITY_SQL),
    (h.rolling_calendar_windows, h.CALENDAR_WINDOWS_SQL),
    (h.est_monthly_active_users, h.MONTHLY_USERS_LOWER_BOUND_SQL),
    (h.engagement_score, h.ENGAGEMENT_SCORE_SQL),
    (h.data_quality_flags, h.DATA_QUALITY_SQL),
    (h.top_companies_by_day, h.TOP_COMPANIES_SQL),
    (h.preview_day_rows, h.PREVIEW_ON_REPORT_DATE_SQL),
    (h.churn_trend_by_segment, h.CHURN_TREND_SQL),
    (h.smoke_profile, h.SMOKE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir, sql))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_published_table_joins_the_reports(spark, request, which):
    data_dir = request.getfixturevalue(which)
    sql = f"""SELECT a.*, m.est_monthly_active_users, q.data_quality_flag
        FROM ({h.ACTIVITY_HISTORY_SQL}) a JOIN ({h.MONTHLY_USERS_LOWER_BOUND_SQL}) m USING (company_id, activity_date)
        JOIN ({h.DATA_QUALITY_SQL}) q USING (company_id, activity_date)"""
    assert_same(h.publish_activity_table(spark, data_dir).drop("engagement_score", "created_at", "updated_at"), duck(data_dir, sql))


def test_published_rows_are_summed_once(spark):
    """Made-up usage: repeats, a measure without values, no users, and a row without a date."""
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 31)
    usage = spark.createDataFrame(
        [("a", d1, 5, 1), ("a", d1, 5, None), ("a", d2, None, 7), ("a", None, 9, 9), ("b", d1, 0, 3), ("b", d2, -1, 3), ("x", d1, 1, 1)],
        "company_id string, date date, active_users long, events long",
    )
    dim = spark.createDataFrame(
        [("a", "A", None, None, None), ("b", "B", None, None, None)],
        "company_id string, name string, country string, industry_tag string, last_contact_at timestamp",
    )
    rows = h.declared_activity_rows(usage, dim, dt.datetime(2025, 2, 1))
    # usage moves to be summed, its sums and the dimension to meet by company, finished rows to be written
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 4
    got = {(r.company_id, r.activity_date): (r.active_users, r.est_monthly_active_users, r.data_quality_flag) for r in rows.collect()}
    assert got == {
        ("a", d1): (10, 10, "partial_history"), ("a", d2): (0, 0, "null_measure"),
        ("b", d1): (0, 0, "inconsistent"), ("b", d2): (-1, -1, "negative_measure"), ("x", d1): (1, 1, "unknown_company"),
    }
