"""Posting payments to the ledger: the payments of a day go in together or not at all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.plans.studio_requests import audit_rows, changes_as_text
from atelier.session import scratch_dir
from atelier.sources.stored import finish_run, new_run, of_all_runs, of_last_run, written_to
from atelier.sources.tables import Tables

PAYMENT_METHODS = ("cash", "card", "transfer")
PAYMENT_STATUSES = ("pending", "completed", "refunded")


def post_daily_payments(payments: DataFrame, bookings: DataFrame, folder: str, as_of: dt.datetime) -> DataFrame:
    """Post the payments that the ledger lacks, in one batch per day; return their audit rows.

    One bad payment refuses its day, which is tried again on the next call; a payment without a date is
    bad.  Every call is a run of ``folder`` with the tables ``ledger``, ``audit_log``, ``batches`` (one
    row per day, posted or refused) and ``refused`` (bad payments with their faults).  Readers see a
    run once all of it is written, so ledger and audit log always agree.
    """
    spark, run = payments.sparkSession, f"{folder}/{(name := new_run())}"
    posted_before, logged_before = (of_all_runs(spark, folder, table) for table in ("ledger", "audit_log"))
    due = payments if posted_before is None else payments.join(posted_before.select("payment_id"), "payment_id", "left_anti")
    known = bookings.select("booking_id", F.lit(True).alias("known")).distinct()
    sound = {
        "amount": F.col("amount") > 0, "payment_method": F.col("payment_method").isin(*PAYMENT_METHODS),
        "status": F.col("status").isin(*PAYMENT_STATUSES), "booking_id": F.col("known"), "payment_date": F.col("payment_date").isNotNull(),
    }
    faults = F.array_compact(F.array(*[F.when(~F.coalesce(good, F.lit(False)), F.lit(column)) for column, good in sound.items()]))
    checked = due.join(known, "booking_id", "left").select(
        *payments.columns, F.to_date("payment_date").alias("day"), faults.alias("faults")
    )
    checked = written_to(checked, f"{run}/checked")
    bad = F.size("faults") > 0
    batches = written_to(
        checked.groupBy("day").agg(
            F.count(F.lit(1)).alias("payments"), F.count_if(bad).alias("bad_payments"), (~F.bool_or(bad)).alias("posted")
        ),
        f"{run}/batches",
    )
    checked.where(bad).drop("day").write.parquet(f"{run}/refused")
    ledger = checked.join(batches.where("posted").select("day"), "day", "left_semi").select(*payments.columns)
    ledger = written_to(ledger, f"{run}/ledger")
    image = F.struct(*payments.columns)
    inserts = ledger.select(
        F.lit(None).cast("long").alias("request_id"), F.lit(as_of).cast("timestamp_ntz").alias("ts"), F.lit("payments").alias("table_name"),
        F.lit("INSERT").alias("op"), F.col("payment_id").alias("record_id"), F.when(F.lit(False), image).alias("before"), image.alias("after"),
    )
    last_id = 0 if logged_before is None else logged_before.agg(F.max("audit_id")).first()[0] or 0
    audit_rows(changes_as_text(inserts), last_id + 1).write.parquet(f"{run}/audit_log")
    finish_run(spark, folder, name)
    return of_last_run(spark, folder, "audit_log")


def post_daily_payments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return post_daily_payments(t.payments, t.bookings, scratch_dir(spark, "payment-ledger"), dt.datetime(2026, 1, 1))
