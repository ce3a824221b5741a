"""Default parameters of the jobs, inside the span the usage tables cover."""

import datetime as dt

# A day in the middle of the usage span, used where a job looks at one day.
REPORT_DATE = dt.date(2025, 3, 15)
# A CRM file date used where a job reads one CRM file.
CRM_DATE = dt.date(2025, 1, 15)
# The first date any incremental job may process (its bookmark floor).
FLOOR_DATE = dt.date(2025, 1, 1)
# The clock of a run, passed in rather than read, so reruns are repeatable.
RUN_TIME = dt.datetime(2025, 7, 1, 6, 0, 0, tzinfo=dt.timezone.utc)
# The job name of the bookmark-driven event totals.
EVENTS_JOB = "daily_company_events"
