"""Every version of each booking, with the requests that began and ended it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.ordinals import id_bucket, sequential_ids
from atelier.plans.studio_requests import BOOKING_FIELDS, apply_booking_requests
from atelier.session import scratch_dir
from atelier.sources.stored import written_to
from atelier.sources.tables import Tables


def booking_versions(bookings: DataFrame, changes: DataFrame, folder: str) -> DataFrame:
    """Write the version table of bookings and of the changes that requests made to them, in call order.

    The stored row is version 1, each update adds one, and a delete ends the last.  Versions are
    numbered in buckets of request ids and each finds its end by number, so that a booking with a
    large part of all changes is spread over many tasks.
    """
    stored = bookings.select(
        "booking_id", F.lit(None).cast("long").alias("from_request"), F.lit(None).cast("string").alias("op"), *BOOKING_FIELDS
    )
    changed = changes.select(
        F.col("record_id").alias("booking_id"), F.col("request_id").alias("from_request"), "op", *[f"after.{f}" for f in BOOKING_FIELDS]
    )
    states = written_to(stored.unionByName(changed), f"{folder}/states")
    first_bucket = F.lit(-(2**63)).cast("long")
    numbered = written_to(
        sequential_ids(
            states, [F.col("from_request").asc_nulls_first()], F.coalesce(id_bucket("from_request"), first_bucket), "version",
            partition_cols=["booking_id"],
        ),
        f"{folder}/numbered",
    )
    ends = numbered.where("version > 1").select(
        "booking_id", (F.col("version") - 1).alias("version"), F.col("from_request").alias("to_request"), F.lower("op").alias("ended_by")
    )
    versions = numbered.where("op IS NULL OR op = 'UPDATE'").join(ends, ["booking_id", "version"], "left")
    return written_to(
        versions.select("booking_id", F.col("version").cast("int"), *BOOKING_FIELDS, "from_request", "to_request", "ended_by"),
        f"{folder}/versions",
    )


def bookings_after(versions: DataFrame, request_id: int) -> DataFrame:
    """The version of each booking that held right after a request; deleted bookings have none."""
    begun = F.col("from_request").isNull() | (F.col("from_request") <= request_id)
    return versions.where(begun & (F.col("to_request").isNull() | (F.col("to_request") > request_id)))


def booking_versions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    changes = apply_booking_requests(t.api_requests, t.bookings, t.payments, t.booking_services).changes
    return booking_versions(t.bookings, changes, scratch_dir(spark, "booking-versions"))
