from __future__ import annotations

import datetime as dt

from atelier.plans import library_reports as lr
from atelier.plans import sql_functions as sf
from atelier.plans import studio_reports as sr
from atelier.sources.tables import Tables
from conftest import assert_same_rows, rows_of_spark


def _setup(spark, base):
    t = Tables(spark, base)
    sf.register_views(t)
    sf.register_sql_functions(spark)
    return t


def test_booking_total_function_equals_dataframe_job(spark, sf001):
    t = _setup(spark, sf001)
    got = rows_of_spark(sf.report_sql_functions_job(spark, sf001))
    want = rows_of_spark(sr.booking_total(t.bookings, t.tariff_packages, t.booking_services))
    assert len(got) == t.bookings.count()
    assert_same_rows(got, want)


def test_table_functions_equal_dataframe_reports(spark, sf001):
    t = _setup(spark, sf001)
    start, end = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    assert_same_rows(
        rows_of_spark(sf.run_report(spark, "photographer_income", start_date=start, end_date=end)),
        rows_of_spark(sr.photographer_income(t.staff_members, t.bookings, start, end)), ordered=True)
    jan = (dt.date(2025, 1, 1), dt.date(2025, 1, 31))
    assert_same_rows(
        rows_of_spark(sf.run_report(spark, "room_usage", start_date=jan[0], end_date=jan[1])),
        rows_of_spark(sr.room_usage_daily(t.studio_rooms, t.bookings, *jan)), ordered=True)
    assert_same_rows(rows_of_spark(sf.run_report(spark, "problem_clients")),
                     rows_of_spark(sr.problem_client_stats(t.studio_clients, t.bookings)), ordered=True)


def test_library_stats_function_takes_an_id_array(spark, sf001):
    t = _setup(spark, sf001)
    ids = [1, 2, 2, 999999999999]   # a repeated id and an unknown one
    got = rows_of_spark(spark.sql("SELECT * FROM user_library_stats(:ids)", args={"ids": sf.id_array(ids)}))
    want = rows_of_spark(lr.user_library_stats(t.members, t.ratings, ids))
    assert_same_rows(got, want)
    unknown = [r for r in got if r[0] == 999999999999]
    assert unknown == [(999999999999, 0, 0, 0, None)]


def test_bound_parameters_limit_and_filter_the_upcoming_view(spark, sf001):
    t = _setup(spark, sf001)
    got = rows_of_spark(sf.run_report(spark, "next_bookings", as_of=dt.date(2025, 6, 1), limit=50))
    want = rows_of_spark(sr.next_bookings(t.bookings, t.studio_clients, t.studio_rooms, t.staff_members,
                                          t.tariff_packages, "2025-06-01", 50))
    assert len(got) == 50
    assert got == want
