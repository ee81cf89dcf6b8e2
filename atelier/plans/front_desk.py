"""Free room times and sales per additional service, for the studio's front desk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.sources.tables import Tables, read_raw

# The bookable day in seconds since midnight: 08:00 to 22:00.
OPENS, CLOSES = 28800, 79200


def free_room_slots(rooms: DataFrame, bookings: DataFrame, opens: int = OPENS, closes: int = CLOSES) -> DataFrame:
    """Unbroken free stretches of every available room on each day from the first to the last session.

    Cancelled sessions and those that do not end after they start occupy nothing.  Sessions are reduced
    to one row per room, day and start first, so a busy day never has more rows than seconds.
    """
    first, last = bookings.agg(F.min("session_date"), F.max("session_date")).first()
    every_day = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    days = rooms.where(F.col("status") == "available").select("room_id", F.explode(every_day).alias("slot_date"))
    busy = bookings.where((F.col("status") != "cancelled") & (F.col("session_end_time") > F.col("session_start_time"))).select(
        "room_id", F.col("session_date").alias("slot_date"),
        F.greatest("session_start_time", F.lit(opens)).alias("start"), F.least("session_end_time", F.lit(closes)).alias("end"),
    ).where("end > start").groupBy("room_id", "slot_date", "start").agg(F.max("end").alias("end"))
    # Closing time stands at the end of every day as a session without length.
    closing = days.select("*", F.lit(closes).alias("start"), F.lit(closes).alias("end"))
    before = Window.partitionBy("room_id", "slot_date").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (busy.join(days, ["room_id", "slot_date"], "left_semi").unionByName(closing)
            .select("room_id", "slot_date", F.coalesce(F.max("end").over(before), F.lit(opens)).alias("slot_start"),
                    F.col("start").alias("slot_end"))
            .where("slot_start < slot_end"))


FREE_ROOM_SLOTS_SQL = """
WITH span AS (SELECT min(session_date) AS a, max(session_date) AS b FROM bookings),
days AS (SELECT room_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d
         FROM studio_rooms, span WHERE status = 'available'),
busy AS (SELECT room_id, session_date AS d, greatest(session_start_time, 28800) AS s,
                least(session_end_time, 79200) AS e
         FROM bookings WHERE status <> 'cancelled' AND session_end_time > session_start_time),
edges AS (SELECT room_id, d, 28800 AS x FROM days
          UNION SELECT room_id, d, e FROM busy JOIN days USING (room_id, d) WHERE e BETWEEN 28800 AND 79199)
SELECT room_id, d AS slot_date, x AS slot_start,
       CAST(coalesce((SELECT min(s) FROM busy b WHERE b.room_id = g.room_id AND b.d = g.d AND b.s > g.x AND b.s < 79200),
                     79200) AS INTEGER) AS slot_end
FROM edges g
WHERE NOT EXISTS (SELECT 1 FROM busy b WHERE b.room_id = g.room_id AND b.d = g.d AND b.s <= g.x AND g.x < b.e)
"""


def free_room_slots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return free_room_slots(t.studio_rooms, t.bookings)


def service_sales(services: DataFrame, booking_services: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings, units, revenue and list value of every additional service, those never sold included.

    Only confirmed and completed bookings count.  A service's price is that of the whole booking line,
    whatever its quantity, as in the studio's booking total.
    """
    sold = bookings.where(F.col("status").isin("confirmed", "completed")).select("booking_id")
    per_booking = booking_services.join(sold, "booking_id", "left_semi").groupBy("service_id", "booking_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("service_price").alias("revenue"))
    sales = per_booking.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("bookings_count"), F.sum("lines").alias("lines"),
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    none = F.lit(0)
    return services.join(sales, "service_id", "left").select(
        "service_id", "name", "service_type", "price",
        F.coalesce("bookings_count", none).cast("long").alias("bookings_count"),
        F.coalesce("units", none).cast("long").alias("units"),
        F.coalesce("revenue", none).cast("decimal(20,2)").alias("revenue"),
        (F.col("price") * F.coalesce("lines", none)).cast("decimal(20,2)").alias("list_value"))


SERVICE_SALES_SQL = """
SELECT a.service_id, a.name, a.service_type, a.price, count(DISTINCT s.booking_id) AS bookings_count,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(s.service_price), 0) AS DECIMAL(20, 2)) AS revenue,
       CAST(a.price * count(s.booking_id) AS DECIMAL(20, 2)) AS list_value
FROM additional_services a
LEFT JOIN (SELECT * FROM booking_services WHERE booking_id IN
             (SELECT booking_id FROM bookings WHERE status IN ('confirmed', 'completed'))) s
  ON s.service_id = a.service_id
GROUP BY a.service_id, a.name, a.service_type, a.price
"""


def service_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return service_sales(read_raw(spark, base_dir, "additional_services"), t.booking_services, t.bookings)
