"""Updates of many studio rows at once: merging duplicate clients and repricing open bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.columns import PRICE_UPPER
from atelier.operators.mutations import update_where
from atelier.plans.analytics import client_duplicate_emails
from atelier.plans.studio_requests import audit_rows, changes_as_text
from atelier.session import scratch_dir
from atelier.sources.stored import save_run
from atelier.sources.tables import Tables


def merge_duplicate_clients(clients: DataFrame, bookings: DataFrame, folder: str, as_of: dt.datetime) -> DataFrame:
    """Keep the earliest client of each e-mail address and give it the bookings of the others.

    Writes a run of ``folder`` with ``merged`` (which is returned), the new ``studio_clients`` and
    ``bookings``, and ``audit_log`` with one row per moved booking.
    """
    merged = client_duplicate_emails(clients).where("client_id > keeper_id").select("client_id", "keeper_id")
    counts = bookings.groupBy("client_id").agg(F.count(F.lit(1)).alias("moved_bookings"))
    moved = update_where(
        bookings.join(merged, "client_id", "left"), bookings.schema, "booking_id", "bookings", F.col("keeper_id").isNotNull(),
        {"client_id": F.col("keeper_id"), "updated_at": F.lit(as_of)}, as_of,
    )
    return save_run(folder, {
        "merged": merged.join(counts, "client_id", "left").fillna(0, "moved_bookings"),
        "studio_clients": clients.join(merged, "client_id", "left_anti").select(*clients.columns),
        "bookings": moved.table,
        "audit_log": audit_rows(changes_as_text(moved.changes)),
    })["merged"]


def merge_duplicate_clients_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return merge_duplicate_clients(t.studio_clients, t.bookings, scratch_dir(spark, "merged-clients"), dt.datetime(2026, 1, 1))


def reprice_open_bookings(bookings: DataFrame, packages: DataFrame, services: DataFrame, folder: str, as_of: dt.datetime) -> DataFrame:
    """Set the price of bookings that are still open to that of their package and services.

    A total that a booking cannot have leaves the price as it is.  Writes a run of ``folder`` with
    ``prices`` (old and new, which is returned), ``refused`` totals, the new ``bookings`` and ``audit_log``.
    """
    is_open = F.col("status").isin("new", "confirmed") & (F.col("session_date") >= F.lit(as_of.date()))
    extras = services.groupBy("booking_id").agg(F.sum("service_price").alias("extras"))
    base = packages.select(F.col("package_id").alias("tariff_package_id"), "base_price")
    total = F.coalesce("base_price", F.lit(0)) + F.coalesce("extras", F.lit(0))
    totals = bookings.where(is_open).join(extras, "booking_id", "left").join(base, "tariff_package_id", "left").select(
        "booking_id", F.col("total_price").alias("old_price"), total.alias("total")
    )
    allowed = (F.col("total") > 0) & (F.col("total") < PRICE_UPPER)
    prices = totals.withColumn("new_price", F.when(allowed, F.col("total").try_cast("decimal(10,2)")).otherwise(F.col("old_price")))
    repriced = update_where(
        bookings.join(prices.select("booking_id", "new_price"), "booking_id", "left"), bookings.schema, "booking_id", "bookings", is_open,
        {"total_price": F.col("new_price"), "updated_at": F.lit(as_of)}, as_of,
    )
    return save_run(folder, {
        "prices": prices.select("booking_id", "old_price", "new_price"),
        "refused": totals.where(~allowed),
        "bookings": repriced.table,
        "audit_log": audit_rows(changes_as_text(repriced.changes)),
    })["prices"]


def reprice_open_bookings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    folder = scratch_dir(spark, "repriced-bookings")
    return reprice_open_bookings(t.bookings, t.tariff_packages, t.booking_services, folder, dt.datetime(2025, 7, 1))
