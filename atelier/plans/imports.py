"""CSV imports of clients and bookings, with quarantine and a per-file report.

Every data line gets exactly one outcome: ``imported`` or ``rejected`` with
the first rule it breaks.  Checks are column expressions over the bound
fields plus joins to the parent tables; the only order-dependent rule
(an e-mail already taken by an earlier accepted line) is resolved with one
aggregation per e-mail.  New ids continue from the table's highest id in
(file_name, line_no) order, numbered over a range partitioning of that order,
so neither a large upload nor many small ones are funnelled through one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.columns import BOOKING_STATUSES, PRICE_UPPER, row_image
from atelier.functions.ordinals import sequential_ids
from atelier.plans.quality import CLIENT_TEXT_LIMITS
from atelier.session import scratch_dir
from atelier.sources.csv_uploads import bound_lines, upload_files
from atelier.sources.stored import of_all_runs, save_run
from atelier.sources.tables import SPECS, Tables

CLIENT_PREFIX = "uploads/clients_"
BOOKING_PREFIX = "uploads/bookings_"
CLIENT_FIELDS = ["first_name", "last_name", "email", "phone", "is_problem_client"]
BOOKING_IDS = ["client_id", "room_id", "photographer_id", "tariff_package_id"]
BOOKING_FIELDS = BOOKING_IDS + ["session_date", "session_start_time", "session_end_time",
                                "total_price", "status", "notes"]
# Run time stamped on imported rows when the caller gives none.
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)


@dataclass
class ImportResult:
    outcomes: DataFrame     # file_name, line_no, outcome, reason, <id>
    accepted: DataFrame     # new rows in the target table's schema
    rejected: DataFrame     # file_name, line_no, line, reason
    skipped_files: DataFrame  # file_name of uploads that are not .csv


def _number_accepted(ok: DataFrame, existing: DataFrame, key: str, id_col: str) -> DataFrame:
    high = existing.agg(F.coalesce(F.max(key), F.lit(0).cast("long"))).scalar()
    return sequential_ids(ok, ["file_name", "line_no"], id_col=id_col, start=high + 1)


def _finish(checked: DataFrame, numbered: DataFrame, id_col: str) -> DataFrame:
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.lit("rejected").alias("outcome"), "reason",
        F.lit(None).cast("long").alias(id_col))
    imported = numbered.select("file_name", "line_no", F.lit("imported").alias("outcome"),
                               F.lit(None).cast("string").alias("reason"), id_col)
    return imported.unionByName(rejected)


def import_clients_csv(uploads: DataFrame, clients: DataFrame,
                       run_time: dt.datetime = DEFAULT_RUN_TIME) -> ImportResult:
    """Bind, check and number uploaded client lines."""
    lines = bound_lines(uploads, CLIENT_PREFIX, CLIENT_FIELDS)
    required = ["first_name", "last_name", "email", "phone"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    missing = missing | (F.col("has_is_problem_client") & F.col("is_problem_client").isNull())
    too_long = F.lit(False)
    for c, n in CLIENT_TEXT_LIMITS.items():
        too_long = too_long | (F.char_length(c) > n)
    checked = lines.withColumn(
        "reason", F.when(missing, "missing_field").when(too_long, "too_long"))
    # E-mails: taken by an existing client, or by an earlier accepted line.
    taken = clients.select("email").where(F.col("email").isNotNull()).distinct() \
        .withColumn("_taken", F.lit(True))
    passing = checked.where(F.col("reason").isNull()).join(taken, "email", "left")
    first = (passing.where(F.col("_taken").isNull())
             .groupBy("email").agg(F.min(F.struct("file_name", "line_no")).alias("_first")))
    passing = passing.join(first, "email", "left").withColumn(
        "reason",
        F.when(F.col("_taken").isNotNull()
               | (F.struct("file_name", "line_no") != F.col("_first")), "duplicate_email"))
    checked = checked.where(F.col("reason").isNotNull()).unionByName(
        passing.drop("_taken", "_first"))
    ok = checked.where(F.col("reason").isNull())
    numbered = _number_accepted(ok, clients, "client_id", "client_id")
    ts = F.lit(run_time).cast("timestamp_ntz")
    accepted = numbered.select(
        "client_id", "first_name", "last_name", "email", "phone",
        F.coalesce(F.lower(F.col("is_problem_client")) == "true", F.lit(False)).alias("is_problem_client"),
        F.lit(None).cast("string").alias("notes"), ts.alias("created_at"), ts.alias("updated_at"))
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    skipped = upload_files(uploads, CLIENT_PREFIX).where(~F.col("is_csv")).select("file_name")
    return ImportResult(_finish(checked, numbered, "client_id"), accepted, rejected, skipped)


def import_clients_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return import_new_files(t.csv_uploads, t.studio_clients, scratch_dir(spark, "client-imports"), import_clients_csv)


# --------------------------------------------------------------------------
# Bookings

_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIME_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _int_or_null(c: str) -> Column:
    return F.when(F.col(c).rlike(_INT_TEXT), F.trim(F.col(c)).try_cast("long"))


def _seconds_of_day(c: str) -> Column:
    parts = F.split(F.col(c), ":")
    secs = F.get(parts, 2).try_cast("int")
    return (F.get(parts, 0).try_cast("int") * 3600 + F.get(parts, 1).try_cast("int") * 60
            + F.coalesce(secs, F.lit(0)))


def parse_booking_fields(lines: DataFrame) -> DataFrame:
    """Typed values (NULL when unparsable) next to the raw text of each field."""
    # The third decimal alone decides the rounding; cutting the rest keeps long numbers from rounding twice.
    digits = F.regexp_replace(F.trim(F.col("total_price")), r"(\.\d{3})\d+", "$1")
    price = F.round(digits.try_cast("decimal(38,10)"), 2)
    return lines.select(
        "*",
        *[_int_or_null(c).alias(f"{c}_v") for c in BOOKING_IDS],
        F.when(F.col("session_date").rlike(_DATE_TEXT),
               F.try_to_date(F.col("session_date"), "yyyy-MM-dd")).alias("session_date_v"),
        F.when(F.col("session_start_time").rlike(_TIME_TEXT), _seconds_of_day("session_start_time"))
        .alias("session_start_time_v"),
        F.when(F.col("session_end_time").rlike(_TIME_TEXT), _seconds_of_day("session_end_time"))
        .alias("session_end_time_v"),
        F.when(F.col("total_price").rlike(_DECIMAL_TEXT), price).alias("total_price_v"),
    )


def import_bookings_csv(uploads: DataFrame, bookings: DataFrame, clients: DataFrame,
                        rooms: DataFrame, staff: DataFrame, packages: DataFrame,
                        run_time: dt.datetime = DEFAULT_RUN_TIME) -> ImportResult:
    """Bind, parse, check and number uploaded booking lines."""
    lines = parse_booking_fields(bound_lines(uploads, BOOKING_PREFIX, BOOKING_FIELDS))
    must = [c for c in BOOKING_FIELDS if c not in ("status", "notes")]
    missing = F.lit(False)
    for c in must:
        missing = missing | F.col(c).isNull()
    missing = missing | (F.col("has_status") & F.col("status").isNull())
    bad = F.lit(False)
    for c in BOOKING_IDS + ["session_date", "session_start_time", "session_end_time", "total_price"]:
        bad = bad | F.col(f"{c}_v").isNull()
    bad = bad | (F.col("total_price_v") <= 0) | (F.col("total_price_v") >= PRICE_UPPER)
    bad = bad | (F.col("has_status") & ~F.coalesce(F.col("status").isin(*BOOKING_STATUSES), F.lit(False)))
    refs = [(clients, "client_id", "client_id"), (rooms, "room_id", "room_id"),
            (staff, "staff_id", "photographer_id"), (packages, "package_id", "tariff_package_id")]
    for parent, pk, fk in refs:
        lines = lines.join(parent.select(F.col(pk).alias(f"{fk}_v"), F.lit(True).alias(f"{fk}_ok")),
                           f"{fk}_v", "left")
    unknown = F.lit(False)
    for _, _, fk in refs:
        unknown = unknown | F.col(f"{fk}_ok").isNull()
    checked = lines.withColumn(
        "reason", F.when(missing, "missing_field").when(bad, "bad_value")
        .when(unknown, "unknown_reference"))
    ok = checked.where(F.col("reason").isNull())
    numbered = _number_accepted(ok, bookings, "booking_id", "booking_id")
    ts = F.lit(run_time).cast("timestamp_ntz")
    accepted = numbered.select(
        "booking_id", *[F.col(f"{c}_v").alias(c) for c in BOOKING_IDS],
        F.col("session_date_v").alias("session_date"),
        F.col("session_start_time_v").cast("int").alias("session_start_time"),
        F.col("session_end_time_v").cast("int").alias("session_end_time"),
        F.col("total_price_v").cast("decimal(10,2)").alias("total_price"),
        F.when(F.col("has_status"), F.col("status")).otherwise(F.lit("new")).alias("status"),
        F.when(F.col("has_notes"), F.col("notes")).alias("notes"),
        ts.alias("created_at"), ts.alias("updated_at"))
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    skipped = upload_files(uploads, BOOKING_PREFIX).where(~F.col("is_csv")).select("file_name")
    return ImportResult(_finish(checked, numbered, "booking_id"), accepted, rejected, skipped)


def import_bookings_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return import_new_files(
        t.csv_uploads, t.bookings, scratch_dir(spark, "booking-imports"),
        lambda files, bookings: import_bookings_csv(files, bookings, t.studio_clients, t.studio_rooms,
                                                    t.staff_members, t.tariff_packages))


def booking_insert_changes(accepted: DataFrame, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """One INSERT change per imported booking, with its image as text, for the audit trail."""
    cols = SPECS["bookings"].columns
    return accepted.select(
        F.lit(None).cast("long").alias("request_id"),
        F.lit(run_time).cast("timestamp_ntz").alias("ts"),
        F.lit("bookings").alias("table_name"), F.lit("INSERT").alias("op"),
        F.col("booking_id").alias("record_id"),
        F.lit(None).cast("string").alias("before"),
        row_image(cols).alias("after"))


def import_new_files(uploads: DataFrame, table: DataFrame, folder: str,
                     load: Callable[[DataFrame, DataFrame], ImportResult]) -> DataFrame:
    """Import the files that no earlier run of ``folder`` has seen; return the outcomes of their lines.

    ``load`` gets the new files and the table with all rows added so far.  A run holds ``added`` (the
    accepted rows), ``outcomes``, ``rejected`` lines, ``skipped_files`` and the names of its ``files``.
    """
    spark = uploads.sparkSession
    seen, added = (of_all_runs(spark, folder, name) for name in ("files", "added"))
    if seen is not None:
        uploads, table = uploads.join(seen, "file_name", "left_anti"), table.unionByName(added)
    result = load(uploads, table)
    return save_run(folder, {
        "outcomes": result.outcomes, "added": result.accepted, "rejected": result.rejected,
        "skipped_files": result.skipped_files, "files": uploads.select("file_name").distinct()})["outcomes"]


# --------------------------------------------------------------------------
# Report


def import_report(uploads: DataFrame, client_outcomes: DataFrame,
                  booking_outcomes: DataFrame) -> DataFrame:
    """One row per uploaded file: kind, whether it loaded, lines imported and rejected."""
    files = (upload_files(uploads, CLIENT_PREFIX).withColumn("kind", F.lit("clients"))
             .unionByName(upload_files(uploads, BOOKING_PREFIX).withColumn("kind", F.lit("bookings"))))
    counts = (client_outcomes.unionByName(booking_outcomes, allowMissingColumns=True)
              .groupBy("file_name")
              .agg(F.count(F.when(F.col("outcome") == "imported", 1)).alias("imported"),
                   F.count(F.when(F.col("outcome") == "rejected", 1)).alias("errors")))
    zero = F.lit(0).cast("bigint")
    return (files.join(counts, "file_name", "left")
            .select("file_name", "kind",
                    F.when(F.col("is_csv"), "loaded").otherwise("not_csv").alias("file_status"),
                    F.when(F.col("is_csv"), F.coalesce("imported", zero)).otherwise(zero).alias("imported"),
                    F.when(F.col("is_csv"), F.coalesce("errors", zero)).otherwise(zero).alias("errors")))


def import_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    clients = import_clients_csv(t.csv_uploads, t.studio_clients).outcomes
    bookings = import_bookings_csv(t.csv_uploads, t.bookings, t.studio_clients, t.studio_rooms,
                                   t.staff_members, t.tariff_packages).outcomes
    return import_report(t.csv_uploads, clients, bookings)
