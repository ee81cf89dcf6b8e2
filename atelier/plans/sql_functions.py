"""The reports as SQL: named views, SQL functions and parameter binding.

Analysts who work in SQL get the same results as the DataFrame jobs:

* :func:`register_views` names every table and the standing reports
  (upcoming bookings, room revenue, popular packages, item ratings, member
  summaries, member activity) as temporary views.
* :func:`register_sql_functions` adds SQL functions: ``booking_total(id)``
  (a scalar function), and the table functions
  ``photographer_income(start_date, end_date)``, ``room_usage(start_date,
  end_date)``, ``problem_client_stats()`` and ``user_library_stats(ids)``.
  Their bodies are plain SQL, so Catalyst inlines them into the calling
  query: a call over a whole table becomes one aggregate and one join
  rather than a lookup per row.
* :func:`run_report` binds named parameters (``:start_date``, ``:as_of``,
  ...) into one of the stored report texts with ``spark.sql(text, args)``;
  values are never pasted into the text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.plans import library_reports as lr
from atelier.plans import studio_reports as sr
from atelier.sources.tables import Tables

BOOKING_TOTAL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION booking_total(id BIGINT)
RETURNS DECIMAL(21,2)
RETURN CAST(
  COALESCE((SELECT max(p.base_price) FROM bookings b
            JOIN tariff_packages p ON p.package_id = b.tariff_package_id
            WHERE b.booking_id = id), 0)
  + COALESCE((SELECT sum(s.service_price) FROM booking_services s WHERE s.booking_id = id), 0)
  AS DECIMAL(21,2))
"""

PHOTOGRAPHER_INCOME_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION photographer_income(start_date DATE, end_date DATE)
RETURNS TABLE (photographer_id BIGINT, photographer_name STRING, total_bookings INT,
               total_income DECIMAL(20,2))
RETURN
WITH earned AS (
  SELECT photographer_id AS staff_id, count(*) AS sessions, sum(total_price) AS income
  FROM bookings
  WHERE status = 'completed' AND session_date >= start_date AND session_date <= end_date
  GROUP BY photographer_id)
SELECT staff_id, coalesce(first_name, '') || ' ' || coalesce(last_name, ''),
       CAST(coalesce(sessions, 0) AS INT), CAST(coalesce(income, 0) AS DECIMAL(20,2))
FROM staff_members LEFT JOIN earned USING (staff_id)
WHERE role = 'photographer'
"""

ROOM_USAGE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION room_usage(start_date DATE, end_date DATE)
RETURNS TABLE (room_id BIGINT, room_name STRING, usage_date DATE, bookings_count INT,
               total_hours INT)
RETURN
WITH used AS (
  SELECT room_id, session_date, count(*) AS sessions, sum(session_end_time - session_start_time) AS seconds
  FROM bookings
  WHERE status IN ('confirmed', 'completed') AND session_date >= start_date AND session_date <= end_date
  GROUP BY room_id, session_date)
SELECT room_id, name, session_date, CAST(coalesce(sessions, 0) AS INT), CAST(round(seconds / 3600.0D) AS INT)
FROM studio_rooms LEFT JOIN used USING (room_id)
"""

PROBLEM_CLIENT_STATS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION problem_client_stats()
RETURNS TABLE (client_id BIGINT, client_name STRING, total_bookings INT, cancelled_bookings INT,
               total_spent DECIMAL(20,2), cancellation_rate DECIMAL(5,2))
RETURN
WITH per_client AS (
  SELECT client_id, count(*) AS n, count(CASE WHEN status = 'cancelled' THEN 1 END) AS c,
         sum(total_price) AS spent
  FROM bookings GROUP BY client_id)
SELECT c.client_id,
       concat_ws('', coalesce(c.first_name, ''), ' ', coalesce(c.last_name, '')),
       CAST(coalesce(p.n, 0) AS INT), CAST(coalesce(p.c, 0) AS INT),
       CAST(coalesce(p.spent, 0) AS DECIMAL(20,2)),
       CASE WHEN p.n > 0 THEN CAST(CAST(floor((20000 * p.c + p.n) / (2.0D * p.n)) AS DECIMAL(20,0))
                                   / 100 AS DECIMAL(5,2)) END
FROM studio_clients c
LEFT JOIN per_client p ON p.client_id = c.client_id
WHERE c.is_problem_client
"""

USER_LIBRARY_STATS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION user_library_stats(ids ARRAY<BIGINT>)
RETURNS TABLE (user_id BIGINT, collections_count BIGINT, lists_count BIGINT, ratings_count BIGINT,
               avg_user_score DOUBLE)
RETURN
WITH wanted AS (SELECT DISTINCT explode(ids) AS user_id),
     per_user AS (
       SELECT r.user_id, count(*) AS n, avg(r.score) AS a
       FROM ratings r LEFT SEMI JOIN wanted w ON r.user_id = w.user_id
       GROUP BY r.user_id)
SELECT w.user_id, coalesce(CAST(size(m.collections) AS BIGINT), 0),
       coalesce(CAST(size(m.lists) AS BIGINT), 0), coalesce(p.n, 0), p.a
FROM wanted w
LEFT JOIN members m ON m.member_id = w.user_id
LEFT JOIN per_user p ON p.user_id = w.user_id
"""

SQL_FUNCTIONS = [
    BOOKING_TOTAL_FUNCTION, PHOTOGRAPHER_INCOME_FUNCTION, ROOM_USAGE_FUNCTION,
    PROBLEM_CLIENT_STATS_FUNCTION, USER_LIBRARY_STATS_FUNCTION,
]

# Stored report texts with named parameters, as the studio's report endpoints run them.
REPORTS = {
    "photographer_income": """
        SELECT * FROM photographer_income(:start_date, :end_date)
        ORDER BY total_income DESC, photographer_id""",
    "room_usage": """
        SELECT * FROM room_usage(:start_date, :end_date)
        ORDER BY usage_date DESC NULLS FIRST, room_name, room_id""",
    "problem_clients": """
        SELECT * FROM problem_client_stats() ORDER BY cancelled_bookings DESC, client_id""",
    "next_bookings": """
        SELECT * FROM upcoming_bookings WHERE session_date >= :as_of
        ORDER BY session_date, session_start_time, id LIMIT :limit""",
    "recent_payments": """
        SELECT payment_method, status, count(*) AS payments_count, sum(amount) AS total_amount
        FROM payments WHERE payment_date >= :since GROUP BY payment_method, status""",
    "booking_totals": """
        SELECT booking_id, booking_total(booking_id) AS total FROM bookings""",
}


def register_views(t: Tables, as_of: str | dt.date = "1900-01-01") -> None:
    """Name the tables and the standing reports as temporary views.

    ``upcoming_bookings`` holds every open booking from ``as_of`` on; report
    texts narrow it further with their own parameters.
    """
    t.register_views()
    sr.room_revenue(t.studio_rooms, t.bookings).createOrReplaceTempView("room_revenue")
    sr.popular_packages(t.tariff_packages, t.bookings).createOrReplaceTempView("popular_packages")
    sr.upcoming_bookings(t.bookings, t.studio_clients, t.studio_rooms, t.staff_members,
                         t.tariff_packages, as_of).createOrReplaceTempView("upcoming_bookings")
    lr.content_avg_rating(t.content_items, t.ratings).createOrReplaceTempView("content_avg_rating")
    lr.user_collections_summary(t.members).createOrReplaceTempView("user_collections_summary")
    lr.user_activity(t.members, t.ratings).createOrReplaceTempView("user_activity")


def register_sql_functions(spark: SparkSession) -> None:
    """Create the SQL functions; the tables they read must already be views."""
    for text in SQL_FUNCTIONS:
        spark.sql(text)


def id_array(ids: list[int]) -> Column:
    """A list of ids as an ``array<bigint>`` value to bind as a parameter.

    A bound value must be made of literals alone, with no implicit casts, so
    every id is written as a typed long literal.
    """
    return F.expr("array(" + ", ".join(f"{int(i)}L" for i in ids) + ")")


def run_report(spark: SparkSession, name: str, **params) -> DataFrame:
    """Run a stored report text with its named parameters bound."""
    return spark.sql(REPORTS[name], args=params)


def report_sql_functions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every booking's total through the SQL function, over the whole bookings table."""
    register_views(Tables(spark, base_dir))
    register_sql_functions(spark)
    return run_report(spark, "booking_totals")
