"""Message-log reports agree with their DuckDB statements."""

from __future__ import annotations

import pytest

from tests.rows import assert_matches_sql
from tillroll.plans import messages as msg

REPORTS = [
    ("decode_messages", msg.decode_messages, msg.DECODE_MESSAGES_SQL, False),
    ("window_kpis", msg.window_kpis, msg.WINDOW_KPIS_SQL, True),
    ("window_sales_by_country", msg.window_sales_by_country, msg.WINDOW_SALES_BY_COUNTRY_SQL, False),
    ("window_sales_by_category", msg.window_sales_by_category, msg.WINDOW_SALES_BY_CATEGORY_SQL, False),
    ("top_category_per_window", msg.top_category_per_window, msg.TOP_CATEGORY_PER_WINDOW_SQL, True),
    ("message_quarantine", msg.message_quarantine, msg.MESSAGE_QUARANTINE_SQL, False),
    ("late_event_audit", msg.late_event_audit, msg.LATE_EVENT_AUDIT_SQL, False),
    ("duplicate_message_audit", msg.duplicate_message_audit, msg.DUPLICATE_MESSAGE_AUDIT_SQL, False),
    ("line_total_mismatch", msg.line_total_mismatch, msg.LINE_TOTAL_MISMATCH_SQL, False),
    ("branch_minute_revenue", msg.branch_minute_revenue, msg.BRANCH_MINUTE_REVENUE_SQL, False),
    ("hourly_sales_by_channel", msg.hourly_sales_by_channel, msg.HOURLY_SALES_BY_CHANNEL_SQL, False),
    ("customer_sessions", msg.customer_sessions, msg.CUSTOMER_SESSIONS_SQL, False),
    ("window_revenue_anomalies", msg.window_revenue_anomalies, msg.WINDOW_REVENUE_ANOMALIES_SQL, True),
    ("partition_progress", msg.partition_progress, msg.PARTITION_PROGRESS_SQL, True),
    ("stream_branch_check", msg.stream_branch_check, msg.STREAM_BRANCH_CHECK_SQL, False),
]


@pytest.mark.parametrize("name,report,sql,ordered", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql(spark, sf001, duck001, name, report, sql, ordered):
    assert_matches_sql(report(spark, sf001), duck001, sql, ordered=ordered, rel=1e-7)


@pytest.mark.parametrize("name,report,sql,ordered", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd, duck_odd, name, report, sql, ordered):
    assert_matches_sql(report(spark, odd), duck_odd, sql, ordered=ordered, rel=1e-7)
