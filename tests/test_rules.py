"""Churn rules and metric guards at their boundaries, on made-up company series."""

from __future__ import annotations

import datetime as dt

from usagelens.operators import activity as act

COLS = "company_id string, activity_date date, last_contact_at timestamp, active_users bigint, events bigint"
D0 = dt.date(2025, 3, 1)


def _run(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    return {(r["company_id"], r["activity_date"]): r for r in act.with_metrics(df).collect()}


def test_drop_rule_is_strictly_below_thirty_percent(spark):
    # Made-up series: 10 users, then exactly 30 percent, then just below it.
    rows = [("a", D0, None, 10, 0), ("a", D0 + dt.timedelta(days=1), None, 3, 0),
            ("b", D0, None, 10, 0), ("b", D0 + dt.timedelta(days=1), None, 2, 0)]
    out = _run(spark, rows)
    assert out[("a", D0 + dt.timedelta(days=1))]["is_churn_risk"] is False
    assert out[("b", D0 + dt.timedelta(days=1))]["is_churn_risk"] is True
    assert out[("a", D0)]["is_churn_risk"] is False  # no previous row
    assert out[("a", D0 + dt.timedelta(days=1))]["active_users_mom_pct"] == -0.7


def test_idle_rule_counts_midnights_to_the_next_day(spark):
    # The run for day d sees contacts as of d + 1; 23:59 to the next midnight is one day.
    thirty = dt.datetime(2025, 1, 31, 23, 59)   # 30 days before 2025-03-02
    thirty_one = dt.datetime(2025, 1, 30, 0, 1)  # 31 days before 2025-03-02
    rows = [("a", D0, thirty, 3, 0), ("b", D0, thirty_one, 3, 0), ("c", D0, thirty_one, 4, 0), ("d", D0, None, 0, 0)]
    out = _run(spark, rows)
    assert [out[(k, D0)]["is_churn_risk"] for k in "abcd"] == [False, True, False, False]


def test_guards_give_null_not_errors(spark):
    rows = [("a", D0, None, 0, 5), ("a", D0 + dt.timedelta(days=1), None, 4, 8), ("z", D0, None, 0, 0)]
    out = _run(spark, rows)
    first, second = out[("a", D0)], out[("a", D0 + dt.timedelta(days=1))]
    assert first["usage_density"] is None and first["activity_consistency_30d"] is None
    assert second["active_users_mom_pct"] is None  # previous row had 0 users
    assert second["usage_density"] == 2.0
    assert abs(second["activity_consistency_30d"] - (2 ** 0.5 * 2) / 2) < 1e-12
    assert out[("z", D0)]["activity_consistency_30d"] is None  # one row: no sample deviation


def test_frames_count_rows_not_days(spark):
    # Made-up series with a 40-day gap: the 7-row sum still reaches the older row.
    rows = [("a", D0, None, 1, 1), ("a", D0 + dt.timedelta(days=40), None, 2, 2)]
    out = _run(spark, rows)
    later = out[("a", D0 + dt.timedelta(days=40))]
    assert later["rolling_7d_active_users"] == 3 and later["rolling_30d_events"] == 3
