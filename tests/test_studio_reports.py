from __future__ import annotations

import pytest

from atelier.plans import studio_reports as sr
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql

# (job, reference SQL, whether the SQL fixes the full row order)
CASES = {
    "room_revenue": (sr.room_revenue_job, sr.ROOM_REVENUE_SQL, True),
    "booking_total": (sr.booking_total_job, sr.BOOKING_TOTAL_SQL, False),
    "photographer_income": (sr.photographer_income_job, sr.PHOTOGRAPHER_INCOME_SQL, True),
    "photographer_income_all_time": (sr.photographer_income_all_time_job,
                                     sr.PHOTOGRAPHER_INCOME_ALL_TIME_SQL, True),
    "room_usage_daily": (sr.room_usage_daily_job, sr.ROOM_USAGE_DAILY_SQL, True),
    "room_usage_total": (sr.room_usage_total_job, sr.ROOM_USAGE_TOTAL_SQL, True),
    "problem_client_stats": (sr.problem_client_stats_job, sr.PROBLEM_CLIENT_STATS_SQL, True),
    "popular_packages": (sr.popular_packages_job, sr.POPULAR_PACKAGES_SQL, True),
    "daily_room_revenue": (sr.daily_room_revenue_job, sr.DAILY_ROOM_REVENUE_SQL, True),
    "payment_stats": (sr.payment_stats_job, sr.PAYMENT_STATS_SQL, False),
    "upcoming_bookings": (sr.upcoming_bookings_job, sr.UPCOMING_BOOKINGS_SQL, True),
    "next_bookings": (sr.next_bookings_job, sr.NEXT_BOOKINGS_SQL, True),
    "booking_details": (sr.booking_details_job, sr.BOOKING_DETAILS_SQL, True),
    "payments_with_booking": (sr.payments_with_booking_job, sr.PAYMENTS_WITH_BOOKING_SQL, False),
    "client_booking_history": (sr.client_booking_history_job, sr.CLIENT_BOOKING_HISTORY_SQL, True),
    "client_by_email": (sr.client_by_email_job, sr.CLIENT_BY_EMAIL_SQL, False),
    "bookings_by_status_page": (sr.bookings_by_status_page_job, sr.BOOKINGS_BY_STATUS_PAGE_SQL, True),
    "available_rooms": (sr.available_rooms_job, sr.AVAILABLE_ROOMS_SQL, True),
    "active_packages": (sr.active_packages_job, sr.ACTIVE_PACKAGES_SQL, True),
    "lookup_bookings_by_ids": (sr.lookup_bookings_by_ids_job, sr.LOOKUP_BOOKINGS_BY_IDS_SQL, False),
    "paginate_clients": (sr.paginate_clients_job, sr.PAGINATE_CLIENTS_SQL, True),
    "table_counts": (sr.table_counts_job, sr.TABLE_COUNTS_SQL, False),
    "integrity_report": (sr.integrity_report_job, sr.INTEGRITY_REPORT_SQL, False),
    "payment_reconciliation": (sr.payment_reconciliation_job, sr.PAYMENT_RECONCILIATION_SQL, False),
    "monthly_room_revenue": (sr.monthly_room_revenue_job, sr.MONTHLY_ROOM_REVENUE_SQL, False),
    "photographer_utilisation": (sr.photographer_utilisation_job,
                                 sr.PHOTOGRAPHER_UTILISATION_SQL, False),
    "cluster_bookings_by_month": (sr.cluster_bookings_by_month_job,
                                  sr.CLUSTER_BOOKINGS_BY_MONTH_SQL, False),
    "client_lifetime_value": (sr.client_lifetime_value_job, sr.CLIENT_LIFETIME_VALUE_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    job, sql, ordered = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, base)), rows_of_sql(base, sql), ordered)


def test_idle_rooms_lead_room_revenue(spark, sf001):
    rows = sr.room_revenue_job(spark, sf001).collect()
    idle = [r for r in rows if r.total_revenue is None]
    assert idle, "the delivered tables have rooms that are never booked"
    assert rows[: len(idle)] == idle
    assert all(r.total_sessions == 0 for r in idle)


def test_percent_rounds_half_away_exactly(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, 32), (1, 8), (0, 5), (2, 3), (0, 0)], "c int, t int")
    got = [r[0] for r in df.select(sr._percent_2dp(F.col("c"), F.col("t"))).collect()]
    assert [str(x) if x is not None else None for x in got] == ["3.13", "12.50", "0.00", "66.67", None]


def test_next_bookings_json_keeps_nulls(spark, sf001, tmp_path):
    import json
    import os

    df = sr.next_bookings_job(spark, sf001)
    out = str(tmp_path / "front_desk")
    sr.export_json(df, out)
    lines = []
    for f in sorted(os.listdir(out)):
        if f.endswith(".json"):
            lines += [json.loads(x) for x in open(os.path.join(out, f)) if x.strip()]
    assert len(lines) == df.count() <= 50
    assert all(set(r) == set(df.columns) for r in lines)


def test_bookings_by_month_layout(spark, sf001, tmp_path):
    from atelier.sources.tables import read_table

    bookings = read_table(spark, sf001, "bookings")
    out = str(tmp_path / "by_month")
    sr.write_bookings_by_month(bookings, out)
    back = spark.read.parquet(out)
    assert back.count() == bookings.count()
    assert back.select("booking_id").distinct().count() == bookings.count()
    assert "session_month" in back.columns
