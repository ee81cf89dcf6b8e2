"""Studio reports: revenue, income, utilisation and operational lookups.

Every report aggregates the booking fact table by its grouping key first and
joins the (small, fixed-size) dimension tables afterwards, so the shuffle
carries one partial aggregate per key and partition instead of raw rows, and
a hot client, room or photographer costs nothing extra.  Dimension joins are
left to Spark's size-checked broadcast selection (``autoBroadcastJoinThreshold``
on plan statistics and adaptive execution on run-time sizes), which falls
back to a sort-merge join if a dimension ever grows.

Each ``*_job(spark, base_dir)`` reads the delivered tables and runs the
report with its standard parameters; the plain functions take DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.columns import full_name, month_of
from atelier.plans.sqltext import money_avg, money_sum
from atelier.session import scratch_dir
from atelier.sources.tables import Tables, write_along_curve, write_clustered

OPEN_STATUSES = ("new", "confirmed")
HELD_STATUSES = ("confirmed", "completed")


def _d(value: str | dt.date) -> Column:
    return F.lit(dt.date.fromisoformat(value) if isinstance(value, str) else value)


def _money_avg(c: str) -> Column:
    # Spark's decimal average: decimal(14,6), rounded half up.
    return F.avg(c)


# --------------------------------------------------------------------------
# Revenue per room


def room_revenue(rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Completed sessions, revenue and average price per room; idle rooms first."""
    per_room = (
        bookings.where(F.col("status") == "completed")
        .groupBy("room_id")
        .agg(
            F.count(F.lit(1)).alias("total_sessions"),
            F.sum("total_price").alias("total_revenue"),
            _money_avg("total_price").alias("avg_session_price"),
        )
    )
    return (
        rooms.select(F.col("room_id").alias("id"), "name", "hourly_rate")
        .join(per_room, F.col("id") == per_room.room_id, "left")
        .select(
            "id", "name",
            F.coalesce("total_sessions", F.lit(0).cast("bigint")).alias("total_sessions"),
            "total_revenue", "avg_session_price", "hourly_rate",
        )
        .orderBy(F.col("total_revenue").desc_nulls_first(), "id")
    )


ROOM_REVENUE_SQL = f"""
SELECT r.room_id AS id, r.name, CAST(count(b.booking_id) AS BIGINT) AS total_sessions,
       {money_sum('b.total_price')} AS total_revenue,
       {money_avg('b.total_price')} AS avg_session_price, r.hourly_rate
FROM studio_rooms r LEFT JOIN bookings b ON b.room_id = r.room_id AND b.status = 'completed'
GROUP BY r.room_id, r.name, r.hourly_rate
ORDER BY total_revenue DESC NULLS FIRST, id
"""


def room_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return room_revenue(t.studio_rooms, t.bookings)


# --------------------------------------------------------------------------
# Booking total by the studio's own formula


def booking_total(bookings: DataFrame, packages: DataFrame, services: DataFrame) -> DataFrame:
    """Package base price plus the sum of service prices, quantity ignored."""
    service_sum = services.groupBy("booking_id").agg(F.sum("service_price").alias("services"))
    return (
        bookings.select("booking_id", "tariff_package_id")
        .join(packages.select("package_id", "base_price"),
              F.col("tariff_package_id") == F.col("package_id"), "left")
        .join(service_sum, "booking_id", "left")
        .select(
            "booking_id",
            (F.coalesce("base_price", F.lit(0).cast("decimal(10,2)"))
             + F.coalesce("services", F.lit(0).cast("decimal(20,2)"))).cast("decimal(21,2)").alias("total"),
        )
    )


BOOKING_TOTAL_SQL = """
SELECT b.booking_id,
       CAST(COALESCE(p.base_price, 0) + COALESCE(s.services, 0) AS DECIMAL(21,2)) AS total
FROM bookings b
LEFT JOIN tariff_packages p ON p.package_id = b.tariff_package_id
LEFT JOIN (SELECT booking_id, sum(service_price) AS services FROM booking_services GROUP BY booking_id) s
  ON s.booking_id = b.booking_id
"""


def booking_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return booking_total(t.bookings, t.tariff_packages, t.booking_services)


# --------------------------------------------------------------------------
# Photographer income


def _photographers(staff: DataFrame) -> DataFrame:
    return staff.where(F.col("role") == "photographer")


def photographer_income(staff: DataFrame, bookings: DataFrame,
                        start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Completed bookings and income per photographer in a period, zeros if none."""
    per_staff = (
        bookings.where((F.col("status") == "completed")
                       & F.col("session_date").between(_d(start), _d(end)))
        .groupBy("photographer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("income"))
    )
    return (
        _photographers(staff)
        .join(per_staff, F.col("staff_id") == F.col("photographer_id"), "left")
        .select(
            F.col("staff_id").alias("photographer_id"),
            full_name("first_name", "last_name").alias("photographer_name"),
            F.coalesce("n", F.lit(0)).cast("int").alias("total_bookings"),
            F.coalesce("income", F.lit(0).cast("decimal(20,2)")).alias("total_income"),
        )
        .orderBy(F.col("total_income").desc(), "photographer_id")
    )


PHOTOGRAPHER_INCOME_SQL = """
SELECT s.staff_id AS photographer_id, s.first_name || ' ' || s.last_name AS photographer_name,
       CAST(count(b.booking_id) AS INTEGER) AS total_bookings,
       CAST(COALESCE(sum(b.total_price), 0) AS DECIMAL(20,2)) AS total_income
FROM staff_members s
LEFT JOIN bookings b ON b.photographer_id = s.staff_id AND b.status = 'completed'
     AND b.session_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
WHERE s.role = 'photographer'
GROUP BY s.staff_id, s.first_name, s.last_name
ORDER BY total_income DESC, photographer_id
"""


def photographer_income_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return photographer_income(t.staff_members, t.bookings, "2024-01-01", "2024-12-31")


def photographer_income_all_time(staff: DataFrame, bookings: DataFrame) -> DataFrame:
    """Completed bookings and income per photographer; idle ones have NULL income."""
    per_staff = (
        bookings.where(F.col("status") == "completed")
        .groupBy("photographer_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("total_income"))
    )
    return (
        _photographers(staff)
        .join(per_staff, F.col("staff_id") == F.col("photographer_id"), "left")
        .select(
            F.col("staff_id").alias("id"),
            full_name("first_name", "last_name").alias("photographer"),
            F.coalesce("n", F.lit(0).cast("bigint")).alias("total_bookings"),
            "total_income",
        )
        .orderBy(F.col("total_income").desc_nulls_first(), "id")
    )


PHOTOGRAPHER_INCOME_ALL_TIME_SQL = """
SELECT s.staff_id AS id, s.first_name || ' ' || s.last_name AS photographer,
       CAST(count(b.booking_id) AS BIGINT) AS total_bookings,
       CAST(sum(b.total_price) AS DECIMAL(20,2)) AS total_income
FROM staff_members s
LEFT JOIN bookings b ON b.photographer_id = s.staff_id AND b.status = 'completed'
WHERE s.role = 'photographer'
GROUP BY s.staff_id, s.first_name, s.last_name
ORDER BY total_income DESC NULLS FIRST, id
"""


def photographer_income_all_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return photographer_income_all_time(t.staff_members, t.bookings)


# --------------------------------------------------------------------------
# Room usage


def _held_in(bookings: DataFrame, start, end) -> DataFrame:
    return bookings.where(F.col("status").isin(*HELD_STATUSES)
                          & F.col("session_date").between(_d(start), _d(end)))


def room_usage_daily(rooms: DataFrame, bookings: DataFrame, start, end) -> DataFrame:
    """Held sessions and rounded booked hours per room and day; idle rooms once."""
    per_day = (
        _held_in(bookings, start, end)
        .groupBy("room_id", "session_date")
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum(F.col("session_end_time") - F.col("session_start_time")).alias("secs"))
    )
    return (
        rooms.select("room_id", F.col("name").alias("room_name"))
        .join(per_day, "room_id", "left")
        .select(
            "room_id", "room_name", F.col("session_date").alias("usage_date"),
            F.coalesce("n", F.lit(0)).cast("int").alias("bookings_count"),
            F.round(F.col("secs") / F.lit(3600.0)).cast("int").alias("total_hours"),
        )
        .orderBy(F.col("usage_date").desc_nulls_first(), "room_name", "room_id")
    )


ROOM_USAGE_DAILY_SQL = """
SELECT r.room_id, r.name AS room_name, b.session_date AS usage_date,
       CAST(count(b.booking_id) AS INTEGER) AS bookings_count,
       CAST(round(sum(b.session_end_time - b.session_start_time) / 3600.0) AS INTEGER) AS total_hours
FROM studio_rooms r
LEFT JOIN bookings b ON b.room_id = r.room_id AND b.status IN ('confirmed', 'completed')
     AND b.session_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
GROUP BY r.room_id, r.name, b.session_date
ORDER BY usage_date DESC NULLS FIRST, room_name, room_id
"""


def room_usage_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return room_usage_daily(t.studio_rooms, t.bookings, "2025-01-01", "2025-01-31")


def room_usage_total(rooms: DataFrame, bookings: DataFrame, start, end) -> DataFrame:
    """Held sessions and unrounded signed hours per room over a period."""
    per_room = (
        _held_in(bookings, start, end)
        .groupBy("room_id")
        .agg(F.count(F.lit(1)).alias("n"),
             F.sum(F.col("session_end_time") - F.col("session_start_time")).alias("secs"))
    )
    return (
        rooms.select("room_id", "name")
        .join(per_room, "room_id", "left")
        .select(
            F.col("room_id").alias("id"), "name",
            F.coalesce("n", F.lit(0).cast("bigint")).alias("bookings_count"),
            (F.col("secs") / F.lit(3600.0)).alias("total_hours"),
        )
        .orderBy(F.col("bookings_count").desc(), "id")
    )


ROOM_USAGE_TOTAL_SQL = """
SELECT r.room_id AS id, r.name, CAST(count(b.booking_id) AS BIGINT) AS bookings_count,
       sum(b.session_end_time - b.session_start_time) / 3600.0 AS total_hours
FROM studio_rooms r
LEFT JOIN bookings b ON b.room_id = r.room_id AND b.status IN ('confirmed', 'completed')
     AND b.session_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY r.room_id, r.name
ORDER BY bookings_count DESC, id
"""


def room_usage_total_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return room_usage_total(t.studio_rooms, t.bookings, "2024-01-01", "2024-12-31")


# --------------------------------------------------------------------------
# Problem clients


def _percent_2dp(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to 2 places, exactly."""
    # Integer arithmetic: floor((20000 * part + whole) / (2 * whole)).  Both
    # operands stay far below 2^53, and the quotient is at most 10^4, so the
    # double division cannot land on the wrong side of an integer.
    basis_points = F.floor((F.lit(20000) * part + whole).cast("double")
                           / (F.lit(2) * whole).cast("double"))
    return F.when(whole > 0, (basis_points.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))


def problem_client_stats(clients: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings, cancellations, money booked and cancellation rate per flagged client."""
    per_client = bookings.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("status") == "cancelled", 1)).alias("c"),
        F.sum("total_price").alias("spent"),
    )
    total = F.coalesce("n", F.lit(0))
    cancelled = F.coalesce("c", F.lit(0))
    return (
        clients.where(F.col("is_problem_client"))
        .select("client_id", full_name("first_name", "last_name").alias("client_name"))
        .join(per_client, "client_id", "left")
        .select(
            "client_id", "client_name",
            total.cast("int").alias("total_bookings"),
            cancelled.cast("int").alias("cancelled_bookings"),
            F.coalesce("spent", F.lit(0).cast("decimal(20,2)")).alias("total_spent"),
            _percent_2dp(cancelled, total).alias("cancellation_rate"),
        )
        .orderBy(F.col("cancelled_bookings").desc(), "client_id")
    )


PROBLEM_CLIENT_STATS_SQL = """
WITH s AS (
  SELECT c.client_id, c.first_name || ' ' || c.last_name AS client_name,
         count(b.booking_id) AS tt, count(CASE WHEN b.status = 'cancelled' THEN 1 END) AS cc,
         COALESCE(sum(b.total_price), 0) AS spent
  FROM studio_clients c LEFT JOIN bookings b ON b.client_id = c.client_id
  WHERE c.is_problem_client
  GROUP BY c.client_id, c.first_name, c.last_name)
SELECT client_id, client_name, CAST(tt AS INTEGER) AS total_bookings,
       CAST(cc AS INTEGER) AS cancelled_bookings, CAST(spent AS DECIMAL(20,2)) AS total_spent,
       CAST(CASE WHEN tt > 0 THEN CAST((20000 * cc + tt) // (2 * tt) AS DECIMAL(20,0))
                 * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(5,2)) AS cancellation_rate
FROM s ORDER BY cancelled_bookings DESC, client_id
"""


def problem_client_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return problem_client_stats(t.studio_clients, t.bookings)


# --------------------------------------------------------------------------
# Packages, daily revenue, payments


def popular_packages(packages: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every package with its held bookings and their revenue, most booked first."""
    per_package = (
        bookings.where(F.col("status").isin(*HELD_STATUSES))
        .groupBy("tariff_package_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("total_price").alias("total_revenue"))
    )
    return (
        packages.select(F.col("package_id").alias("id"), "name", "session_type", "base_price")
        .join(per_package, F.col("id") == F.col("tariff_package_id"), "left")
        .select("id", "name", "session_type", "base_price",
                F.coalesce("n", F.lit(0).cast("bigint")).alias("bookings_count"), "total_revenue")
        .orderBy(F.col("bookings_count").desc(), "id")
    )


POPULAR_PACKAGES_SQL = """
SELECT p.package_id AS id, p.name, p.session_type, p.base_price,
       CAST(count(b.booking_id) AS BIGINT) AS bookings_count,
       CAST(sum(b.total_price) AS DECIMAL(20,2)) AS total_revenue
FROM tariff_packages p
LEFT JOIN bookings b ON b.tariff_package_id = p.package_id AND b.status IN ('confirmed', 'completed')
GROUP BY p.package_id, p.name, p.session_type, p.base_price
ORDER BY bookings_count DESC, id
"""


def popular_packages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return popular_packages(t.tariff_packages, t.bookings)


def daily_room_revenue(bookings: DataFrame, rooms: DataFrame, start, end,
                       min_sessions: int = 0) -> DataFrame:
    """Completed sessions and revenue per day and room name, above a minimum count."""
    return (
        bookings.where((F.col("status") == "completed")
                       & F.col("session_date").between(_d(start), _d(end)))
        .select("session_date", "room_id", "total_price")
        .join(rooms.select("room_id", "name"), "room_id")
        .groupBy("session_date", "name")
        .agg(F.count(F.lit(1)).alias("sessions_count"),
             F.sum("total_price").alias("daily_revenue"),
             _money_avg("total_price").alias("avg_price"))
        .where(F.col("sessions_count") > min_sessions)
        .orderBy(F.col("session_date").desc(), F.col("daily_revenue").desc(), "name")
    )


DAILY_ROOM_REVENUE_SQL = f"""
SELECT b.session_date, r.name, CAST(count(*) AS BIGINT) AS sessions_count,
       {money_sum('b.total_price')} AS daily_revenue, {money_avg('b.total_price')} AS avg_price
FROM bookings b JOIN studio_rooms r ON r.room_id = b.room_id
WHERE b.status = 'completed' AND b.session_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
GROUP BY b.session_date, r.name
HAVING count(*) > 0
ORDER BY b.session_date DESC, daily_revenue DESC, r.name
"""


def daily_room_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return daily_room_revenue(t.bookings, t.studio_rooms, "2025-03-01", "2025-03-31", 0)


def payment_stats(payments: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Count, total and average amount per payment method and status since a moment."""
    since_ts = dt.datetime.fromisoformat(since) if isinstance(since, str) else since
    return (
        payments.where(F.col("payment_date") >= F.lit(since_ts).cast("timestamp_ntz"))
        .groupBy("payment_method", "status")
        .agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("total"),
             _money_avg("amount").alias("average"))
    )


PAYMENT_STATS_SQL = f"""
SELECT payment_method, status, CAST(count(*) AS BIGINT) AS count,
       {money_sum('amount')} AS total, {money_avg('amount')} AS average
FROM payments WHERE payment_date >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY payment_method, status
"""


def payment_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return payment_stats(Tables(spark, base_dir).payments, "2025-01-01 00:00:00")


# --------------------------------------------------------------------------
# Star joins over bookings


def upcoming_bookings(bookings, clients, rooms, staff, packages, as_of) -> DataFrame:
    """Open bookings on or after ``as_of`` with all their details, in session order."""
    return (
        bookings.where((F.col("session_date") >= _d(as_of)) & F.col("status").isin(*OPEN_STATUSES))
        .join(clients.select("client_id",
                             full_name("first_name", "last_name").alias("client_name"),
                             F.col("phone").alias("client_phone")), "client_id")
        .join(rooms.select("room_id", F.col("name").alias("room_name")), "room_id")
        .join(staff.select(F.col("staff_id").alias("photographer_id"),
                           full_name("first_name", "last_name").alias("photographer_name")),
              "photographer_id")
        .join(packages.select(F.col("package_id").alias("tariff_package_id"),
                              F.col("name").alias("package_name")), "tariff_package_id")
        .select(F.col("booking_id").alias("id"), "session_date", "session_start_time",
                "session_end_time", "client_name", "client_phone", "room_name",
                "photographer_name", "package_name", "total_price", "status")
    )


def upcoming_bookings_ordered(*args) -> DataFrame:
    return upcoming_bookings(*args).orderBy("session_date", "session_start_time", "id")


UPCOMING_BOOKINGS_SQL = """
SELECT b.booking_id AS id, b.session_date, b.session_start_time, b.session_end_time,
       c.first_name || ' ' || c.last_name AS client_name, c.phone AS client_phone,
       r.name AS room_name, s.first_name || ' ' || s.last_name AS photographer_name,
       p.name AS package_name, b.total_price, b.status
FROM bookings b
JOIN studio_clients c ON c.client_id = b.client_id
JOIN studio_rooms r ON r.room_id = b.room_id
JOIN staff_members s ON s.staff_id = b.photographer_id
JOIN tariff_packages p ON p.package_id = b.tariff_package_id
WHERE b.session_date >= DATE '2025-06-01' AND b.status IN ('new', 'confirmed')
ORDER BY b.session_date, b.session_start_time, b.booking_id
"""


def upcoming_bookings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return upcoming_bookings_ordered(t.bookings, t.studio_clients, t.studio_rooms,
                                     t.staff_members, t.tariff_packages, "2025-06-01")


def next_bookings(bookings, clients, rooms, staff, packages, as_of, limit: int = 50) -> DataFrame:
    """The first ``limit`` upcoming open bookings (a top-k, not a global sort)."""
    return (upcoming_bookings(bookings, clients, rooms, staff, packages, as_of)
            .orderBy("session_date", "session_start_time", "id").limit(limit))


NEXT_BOOKINGS_SQL = UPCOMING_BOOKINGS_SQL.strip() + "\nLIMIT 50\n"


def next_bookings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t, path = Tables(spark, base_dir), f"{scratch_dir(spark, 'next-bookings')}/json"
    found = next_bookings(t.bookings, t.studio_clients, t.studio_rooms, t.staff_members,
                          t.tariff_packages, "2025-06-01", 50)
    export_json(found, path)
    return spark.read.schema(found.schema).option("timestampNTZFormat", JSON_TIME).json(path)


JSON_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def export_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON objects, one per line, keeping NULL fields."""
    (df.write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", JSON_TIME)
     .json(path))


def booking_details(bookings, clients, rooms, staff, from_date, status) -> DataFrame:
    """Bookings of one status from a date on, with client, photographer and room."""
    return (
        bookings.where((F.col("session_date") >= _d(from_date)) & (F.col("status") == status))
        .join(clients.select("client_id", F.col("first_name").alias("client_first_name"),
                             F.col("last_name").alias("client_last_name")), "client_id")
        .join(rooms.select("room_id", F.col("name").alias("room_name")), "room_id")
        .join(staff.select(F.col("staff_id").alias("photographer_id"),
                           F.col("first_name").alias("photographer_first_name")), "photographer_id")
        .select(F.col("booking_id").alias("id"), "session_date", "client_first_name",
                "client_last_name", "room_name", "photographer_first_name", "total_price")
        .orderBy("session_date", "id")
    )


BOOKING_DETAILS_SQL = """
SELECT b.booking_id AS id, b.session_date, c.first_name AS client_first_name,
       c.last_name AS client_last_name, r.name AS room_name,
       s.first_name AS photographer_first_name, b.total_price
FROM bookings b
JOIN studio_clients c ON c.client_id = b.client_id
JOIN studio_rooms r ON r.room_id = b.room_id
JOIN staff_members s ON s.staff_id = b.photographer_id
WHERE b.session_date >= DATE '2025-12-15' AND b.status = 'confirmed'
ORDER BY b.session_date, b.booking_id
"""


def booking_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return booking_details(t.bookings, t.studio_clients, t.studio_rooms, t.staff_members,
                           "2025-12-15", "confirmed")


def payments_with_booking(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments whose booking exists, with the booking's session date."""
    return (
        payments.select(F.col("payment_id").alias("id"), "booking_id", "amount",
                        "payment_method", "status")
        .join(bookings.select("booking_id", "session_date"), "booking_id")
        .select("id", "booking_id", "amount", "payment_method", "status", "session_date")
    )


PAYMENTS_WITH_BOOKING_SQL = """
SELECT p.payment_id AS id, p.booking_id, p.amount, p.payment_method, p.status, b.session_date
FROM payments p JOIN bookings b ON b.booking_id = p.booking_id
"""


def payments_with_booking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return payments_with_booking(t.payments, t.bookings)


# --------------------------------------------------------------------------
# Lookups and pages


def client_booking_history(bookings: DataFrame, client_id: int) -> DataFrame:
    """One client's confirmed or completed bookings, newest first."""
    return (
        bookings.where((F.col("client_id") == client_id) & F.col("status").isin(*HELD_STATUSES))
        .select("booking_id", "session_date", "status", "room_id", "total_price")
        .orderBy(F.col("session_date").desc(), "booking_id")
    )


CLIENT_BOOKING_HISTORY_SQL = """
SELECT booking_id, session_date, status, room_id, total_price FROM bookings
WHERE client_id = 1 AND status IN ('confirmed', 'completed')
ORDER BY session_date DESC, booking_id
"""


def client_booking_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return client_booking_history(Tables(spark, base_dir).bookings, 1)


def clients_by_email(clients: DataFrame, emails: DataFrame) -> DataFrame:
    """Clients whose email equals one of ``emails.email`` exactly."""
    return (clients.join(emails.select("email").distinct(), "email", "left_semi")
            .select("client_id", "first_name", "last_name", "email", "phone"))


def client_by_email_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clients = Tables(spark, base_dir).studio_clients
    wanted = clients.where(F.col("client_id") == 1).select("email")
    return clients_by_email(clients, wanted)


CLIENT_BY_EMAIL_SQL = """
SELECT client_id, first_name, last_name, email, phone FROM studio_clients
WHERE email = (SELECT email FROM studio_clients WHERE client_id = 1)
"""


def page(df: DataFrame, order: list[str], skip: int, limit: int) -> DataFrame:
    """One page in key order (a bounded top-k with an offset)."""
    return df.orderBy(*order).offset(skip).limit(limit)


def bookings_by_status_page(bookings: DataFrame, status: str, skip: int = 0,
                            limit: int = 100) -> DataFrame:
    return page(bookings.where(F.col("status") == status)
                .select("booking_id", "client_id", "session_date", "status", "total_price"),
                ["booking_id"], skip, limit)


BOOKINGS_BY_STATUS_PAGE_SQL = """
SELECT booking_id, client_id, session_date, status, total_price FROM bookings
WHERE status = 'confirmed' ORDER BY booking_id LIMIT 100 OFFSET 20
"""


def bookings_by_status_page_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bookings_by_status_page(Tables(spark, base_dir).bookings, "confirmed", 20, 100)


def available_rooms(rooms: DataFrame) -> DataFrame:
    return (rooms.where(F.col("status") == "available")
            .select("room_id", "name", "capacity", "hourly_rate").orderBy("room_id"))


AVAILABLE_ROOMS_SQL = """
SELECT room_id, name, capacity, hourly_rate FROM studio_rooms WHERE status = 'available' ORDER BY room_id
"""


def available_rooms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return available_rooms(Tables(spark, base_dir).studio_rooms)


def active_packages(packages: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    return page(packages.where(F.coalesce(F.col("is_active"), F.lit(False)))
                .select("package_id", "name", "session_type", "base_price"),
                ["package_id"], skip, limit)


ACTIVE_PACKAGES_SQL = """
SELECT package_id, name, session_type, base_price FROM tariff_packages
WHERE is_active ORDER BY package_id LIMIT 100 OFFSET 0
"""


def active_packages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_packages(Tables(spark, base_dir).tariff_packages, 0, 100)


def lookup_bookings_by_ids(bookings: DataFrame, ids: list[int]) -> DataFrame:
    """Bookings whose id is in ``ids``; each found id once, unknown ids nothing.

    A semi join scans bookings once whatever the number of ids; Spark
    broadcasts the list when its measured size allows.
    """
    spark = bookings.sparkSession
    wanted = spark.createDataFrame([(int(i),) for i in set(ids)],
                                   T.StructType([T.StructField("booking_id", T.LongType())]))
    return (bookings.join(wanted, "booking_id", "left_semi")
            .select("booking_id", "client_id", "status", "session_date"))


LOOKUP_IDS = [1, 2, 3, 1000000001, 999999999999, 2]

LOOKUP_BOOKINGS_BY_IDS_SQL = """
SELECT booking_id, client_id, status, session_date FROM bookings
WHERE booking_id IN (1, 2, 3, 1000000001, 999999999999)
"""


def lookup_bookings_by_ids_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_bookings_by_ids(Tables(spark, base_dir).bookings, LOOKUP_IDS)


def paginate_clients(clients: DataFrame, skip: int = 0, limit: int = 100) -> DataFrame:
    return page(clients.select("client_id", "first_name", "last_name", "email"),
                ["client_id"], skip, limit)


PAGINATE_CLIENTS_SQL = """
SELECT client_id, first_name, last_name, email FROM studio_clients
ORDER BY client_id LIMIT 100 OFFSET 50
"""


def paginate_clients_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return paginate_clients(Tables(spark, base_dir).studio_clients, 50, 100)


# --------------------------------------------------------------------------
# Counts and referential integrity


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each named table (scalar subqueries)."""
    first = next(iter(tables.values()))
    spark = first.sparkSession
    return spark.range(1).select(*[
        df.agg(F.count(F.lit(1))).scalar().alias(name) for name, df in tables.items()
    ])


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM studio_clients) AS clients, (SELECT count(*) FROM staff_members) AS staff,
       (SELECT count(*) FROM studio_rooms) AS rooms, (SELECT count(*) FROM tariff_packages) AS packages,
       (SELECT count(*) FROM bookings) AS bookings, (SELECT count(*) FROM booking_services) AS booking_services,
       (SELECT count(*) FROM payments) AS payments
"""


def table_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return table_counts({
        "clients": t.studio_clients, "staff": t.staff_members, "rooms": t.studio_rooms,
        "packages": t.tariff_packages, "bookings": t.bookings,
        "booking_services": t.booking_services, "payments": t.payments,
    })


def keys_with_parent(name: str, child: DataFrame, child_key: str,
                     parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL child keys that find a parent row, as (check_name, count)."""
    found = (child.select(F.col(child_key).alias("k")).where(F.col("k").isNotNull()).distinct()
             .join(parent.select(F.col(parent_key).alias("k")), "k", "left_semi"))
    return found.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("check_name"), "count")


def integrity_report(bookings, clients, staff, rooms, packages, payments) -> DataFrame:
    """For five reference edges, the distinct child keys present in the parent."""
    parts = [
        keys_with_parent("clients_with_bookings", bookings, "client_id", clients, "client_id"),
        keys_with_parent("staff_with_bookings", bookings, "photographer_id", staff, "staff_id"),
        keys_with_parent("rooms_with_bookings", bookings, "room_id", rooms, "room_id"),
        keys_with_parent("packages_with_bookings", bookings, "tariff_package_id", packages, "package_id"),
        keys_with_parent("bookings_with_payments", payments, "booking_id", bookings, "booking_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


INTEGRITY_REPORT_SQL = """
SELECT 'clients_with_bookings' AS check_name, count(DISTINCT client_id) AS count FROM bookings
  WHERE client_id IN (SELECT client_id FROM studio_clients)
UNION ALL SELECT 'staff_with_bookings', count(DISTINCT photographer_id) FROM bookings
  WHERE photographer_id IN (SELECT staff_id FROM staff_members)
UNION ALL SELECT 'rooms_with_bookings', count(DISTINCT room_id) FROM bookings
  WHERE room_id IN (SELECT room_id FROM studio_rooms)
UNION ALL SELECT 'packages_with_bookings', count(DISTINCT tariff_package_id) FROM bookings
  WHERE tariff_package_id IN (SELECT package_id FROM tariff_packages)
UNION ALL SELECT 'bookings_with_payments', count(DISTINCT booking_id) FROM payments
  WHERE booking_id IN (SELECT booking_id FROM bookings)
"""


def integrity_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return integrity_report(t.bookings, t.studio_clients, t.staff_members, t.studio_rooms,
                            t.tariff_packages, t.payments)


# --------------------------------------------------------------------------
# Further booking analytics


def payment_reconciliation(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Per booking: paid, pending and refunded sums, balance and its state."""
    zero = F.lit(0).cast("decimal(10,2)")
    per_booking = payments.groupBy("booking_id").agg(
        F.sum(F.when(F.col("status") == "completed", F.col("amount")).otherwise(zero)).alias("paid"),
        F.sum(F.when(F.col("status") == "pending", F.col("amount")).otherwise(zero)).alias("pending"),
        F.sum(F.when(F.col("status") == "refunded", F.col("amount")).otherwise(zero)).alias("refunded"),
    )
    z20 = F.lit(0).cast("decimal(20,2)")
    paid = F.coalesce("paid", z20)
    out = (
        bookings.select("booking_id", "status", "total_price")
        .join(per_booking, "booking_id", "left")
        .select(
            "booking_id", "status", "total_price",
            paid.alias("paid"),
            F.coalesce("pending", z20).alias("pending"),
            F.coalesce("refunded", z20).alias("refunded"),
        )
    )
    return out.select(
        "*",
        (F.col("total_price") - F.col("paid")).cast("decimal(21,2)").alias("balance"),
        F.when(F.col("paid") == 0, "unpaid")
        .when(F.col("paid") < F.col("total_price"), "partial")
        .when(F.col("paid") == F.col("total_price"), "paid")
        .otherwise("overpaid").alias("state"),
    )


PAYMENT_RECONCILIATION_SQL = """
WITH p AS (
  SELECT booking_id,
         sum(CASE WHEN status = 'completed' THEN amount ELSE 0 END) AS paid,
         sum(CASE WHEN status = 'pending' THEN amount ELSE 0 END) AS pending,
         sum(CASE WHEN status = 'refunded' THEN amount ELSE 0 END) AS refunded
  FROM payments GROUP BY booking_id)
SELECT b.booking_id, b.status, b.total_price,
       CAST(COALESCE(p.paid, 0) AS DECIMAL(20,2)) AS paid,
       CAST(COALESCE(p.pending, 0) AS DECIMAL(20,2)) AS pending,
       CAST(COALESCE(p.refunded, 0) AS DECIMAL(20,2)) AS refunded,
       CAST(b.total_price - COALESCE(p.paid, 0) AS DECIMAL(21,2)) AS balance,
       CASE WHEN COALESCE(p.paid, 0) = 0 THEN 'unpaid'
            WHEN COALESCE(p.paid, 0) < b.total_price THEN 'partial'
            WHEN COALESCE(p.paid, 0) = b.total_price THEN 'paid'
            ELSE 'overpaid' END AS state
FROM bookings b LEFT JOIN p ON p.booking_id = b.booking_id
"""


def payment_reconciliation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return payment_reconciliation(t.bookings, t.payments)


def monthly_room_revenue(bookings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per room and month with bookings: completed, revenue, confirmed, cancelled."""
    per_month = (
        bookings.select("room_id", month_of("session_date").alias("month"), "status", "total_price")
        .groupBy("room_id", "month")
        .agg(
            F.count(F.when(F.col("status") == "completed", 1)).alias("completed"),
            F.sum(F.when(F.col("status") == "completed", F.col("total_price"))).alias("revenue"),
            F.count(F.when(F.col("status") == "confirmed", 1)).alias("confirmed"),
            F.count(F.when(F.col("status") == "cancelled", 1)).alias("cancelled"),
        )
    )
    return (
        per_month.join(rooms.select("room_id", "name"), "room_id")
        .select("room_id", "month", "name", "completed",
                F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")).alias("revenue"),
                "confirmed", "cancelled")
    )


MONTHLY_ROOM_REVENUE_SQL = """
SELECT b.room_id, strftime(b.session_date, '%Y-%m') AS month, r.name,
       CAST(count(CASE WHEN b.status = 'completed' THEN 1 END) AS BIGINT) AS completed,
       CAST(COALESCE(sum(CASE WHEN b.status = 'completed' THEN b.total_price END), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(count(CASE WHEN b.status = 'confirmed' THEN 1 END) AS BIGINT) AS confirmed,
       CAST(count(CASE WHEN b.status = 'cancelled' THEN 1 END) AS BIGINT) AS cancelled
FROM bookings b JOIN studio_rooms r ON r.room_id = b.room_id
GROUP BY b.room_id, month, r.name
"""


def monthly_room_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return monthly_room_revenue(t.bookings, t.studio_rooms)


def photographer_utilisation(bookings: DataFrame, staff: DataFrame) -> DataFrame:
    """Per staff member and month: held sessions, signed hours, distinct clients.

    The distinct client count is computed in two aggregation levels (first per
    photographer, month and client, then per photographer and month), which
    keeps the shuffle as small as the number of distinct triples.
    """
    per_client = (
        bookings.where(F.col("status").isin(*HELD_STATUSES))
        .select("photographer_id", month_of("session_date").alias("month"), "client_id",
                (F.col("session_end_time") - F.col("session_start_time")).alias("secs"))
        .groupBy("photographer_id", "month", "client_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("secs").alias("secs"))
    )
    per_month = per_client.groupBy("photographer_id", "month").agg(
        F.sum("n").alias("sessions"),
        (F.sum("secs") / F.lit(3600.0)).alias("hours"),
        F.count("client_id").alias("clients"),
    )
    return (
        per_month.join(staff.select(F.col("staff_id").alias("photographer_id"), "role"),
                       "photographer_id", "left")
        .select("photographer_id", "month", "role", F.col("sessions").cast("bigint").alias("sessions"),
                "hours", "clients")
    )


PHOTOGRAPHER_UTILISATION_SQL = """
SELECT b.photographer_id, strftime(b.session_date, '%Y-%m') AS month, s.role,
       CAST(count(*) AS BIGINT) AS sessions,
       sum(b.session_end_time - b.session_start_time) / 3600.0 AS hours,
       CAST(count(DISTINCT b.client_id) AS BIGINT) AS clients
FROM bookings b LEFT JOIN staff_members s ON s.staff_id = b.photographer_id
WHERE b.status IN ('confirmed', 'completed')
GROUP BY b.photographer_id, month, s.role
"""


def photographer_utilisation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return photographer_utilisation(t.bookings, t.staff_members)


def cluster_bookings_by_month(bookings: DataFrame) -> DataFrame:
    """Bookings with their session month, every row and value kept."""
    return bookings.withColumn("session_month", month_of("session_date"))


def write_bookings_by_month(bookings: DataFrame, path: str) -> None:
    """Lay bookings out by session month, sorted for room, date and client lookups.

    Month folders prune by month; within them rows are range-clustered and
    sorted on (room, date, client), so min/max statistics skip row groups on
    room and date, and bloom filters answer booking and client id lookups.
    """
    write_clustered(cluster_bookings_by_month(bookings), path, partition_by=("session_month",),
                    sort_by=("room_id", "session_date", "client_id"),
                    bloom_columns=("booking_id", "client_id"))


CLUSTER_BOOKINGS_BY_MONTH_SQL = """
SELECT booking_id, strftime(session_date, '%Y-%m') AS session_month, room_id, client_id,
       session_date, status, total_price FROM bookings
"""


def cluster_bookings_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    bookings, folder = Tables(spark, base_dir).bookings, scratch_dir(spark, "bookings-by-month")
    path = f"{folder}/bookings"
    write_bookings_by_month(bookings, path)
    # A second layout for filters on any of the three columns alone.
    write_along_curve(cluster_bookings_by_month(bookings), f"{folder}/bookings-along-curve", ["room_id", "session_date", "client_id"],
                      int(spark.conf.get("spark.sql.shuffle.partitions")), ["session_month"])
    return (spark.read.schema(cluster_bookings_by_month(bookings).schema).parquet(path)
            .select("booking_id", "session_month", "room_id", "client_id", "session_date",
                    "status", "total_price"))


# --------------------------------------------------------------------------
# Client lifetime value


def client_lifetime_value(clients: DataFrame, bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Per client: bookings, completed sessions and revenue, money paid and refunded, activity span.

    Payments are summed per booking and bookings per client before any join
    to the client list, so a client holding a large share of all bookings is
    absorbed by partial aggregation instead of landing in one join task.
    Active months are counted from (client, month) pairs, which are bounded
    per client.
    """
    zero = F.lit(0).cast("decimal(10,2)")
    per_booking = payments.groupBy("booking_id").agg(
        F.sum(F.when(F.col("status") == "completed", F.col("amount")).otherwise(zero)).alias("paid"),
        F.sum(F.when(F.col("status") == "refunded", F.col("amount")).otherwise(zero)).alias("refunded"))
    completed = F.col("status") == "completed"
    b = bookings.select("booking_id", "client_id", "status", "total_price", "session_date") \
        .join(per_booking, "booking_id", "left")
    per_client = b.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("bookings_count"),
        F.count(F.when(completed, 1)).alias("completed_sessions"),
        F.sum(F.when(completed, F.col("total_price"))).alias("completed_revenue"),
        F.sum("paid").alias("paid_amount"), F.sum("refunded").alias("refunded_amount"),
        F.min("session_date").alias("first_session"), F.max("session_date").alias("last_session"))
    months = (bookings.where(F.col("status") != "cancelled")
              .select("client_id", month_of("session_date").alias("month")).distinct()
              .groupBy("client_id").agg(F.count(F.lit(1)).alias("active_months")))
    z20 = F.lit(0).cast("decimal(20,2)")
    zero_long = F.lit(0).cast("long")
    return (clients.select("client_id", full_name("first_name", "last_name").alias("client_name"))
            .join(per_client, "client_id", "left").join(months, "client_id", "left")
            .select("client_id", "client_name",
                    F.coalesce("bookings_count", zero_long).alias("bookings_count"),
                    F.coalesce("completed_sessions", zero_long).alias("completed_sessions"),
                    F.coalesce("completed_revenue", z20).cast("decimal(20,2)").alias("completed_revenue"),
                    F.coalesce("paid_amount", z20).cast("decimal(20,2)").alias("paid_amount"),
                    F.coalesce("refunded_amount", z20).cast("decimal(20,2)").alias("refunded_amount"),
                    "first_session", "last_session",
                    F.coalesce("active_months", zero_long).alias("active_months")))


CLIENT_LIFETIME_VALUE_SQL = """
WITH p AS (
  SELECT booking_id,
         sum(CASE WHEN status = 'completed' THEN amount ELSE 0 END) AS paid,
         sum(CASE WHEN status = 'refunded' THEN amount ELSE 0 END) AS refunded
  FROM payments GROUP BY booking_id),
b AS (
  SELECT b.client_id, count(*) AS n, count(CASE WHEN b.status = 'completed' THEN 1 END) AS done,
         sum(CASE WHEN b.status = 'completed' THEN b.total_price END) AS revenue,
         sum(p.paid) AS paid, sum(p.refunded) AS refunded,
         min(b.session_date) AS first_session, max(b.session_date) AS last_session
  FROM bookings b LEFT JOIN p ON p.booking_id = b.booking_id GROUP BY b.client_id),
m AS (
  SELECT client_id, count(DISTINCT strftime(session_date, '%Y-%m')) AS months
  FROM bookings WHERE status <> 'cancelled' GROUP BY client_id)
SELECT c.client_id, c.first_name || ' ' || c.last_name AS client_name,
       CAST(COALESCE(b.n, 0) AS BIGINT) AS bookings_count,
       CAST(COALESCE(b.done, 0) AS BIGINT) AS completed_sessions,
       CAST(COALESCE(b.revenue, 0) AS DECIMAL(20,2)) AS completed_revenue,
       CAST(COALESCE(b.paid, 0) AS DECIMAL(20,2)) AS paid_amount,
       CAST(COALESCE(b.refunded, 0) AS DECIMAL(20,2)) AS refunded_amount,
       b.first_session, b.last_session,
       CAST(COALESCE(m.months, 0) AS BIGINT) AS active_months
FROM studio_clients c
LEFT JOIN b ON b.client_id = c.client_id
LEFT JOIN m ON m.client_id = c.client_id
"""


def client_lifetime_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return client_lifetime_value(t.studio_clients, t.bookings, t.payments)
