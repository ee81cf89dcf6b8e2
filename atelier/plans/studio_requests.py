"""Booking and client requests applied in call order, and the studio audit trail.

Bookings: a request only depends on earlier requests for the same booking,
so :func:`resolve_patches` (a window per booking id) gives the exact
one-at-a-time result.  A delete succeeds at the first DELETE of an existing
booking without payments; every later request for it is ``not_found``.

Clients add one cross-row rule: a new e-mail must not be held by another
current client.  Who holds an e-mail at a given request depends on how
earlier requests of *other* clients ended, so the batch is solved by
fixpoint rounds.  Each round resolves all clients with the current set of
e-mail conflicts, then re-derives the conflicts with one sweep per e-mail
(holder count = acquisitions minus releases before the request).  A
request's outcome depends only on earlier outcomes, so each round fixes at
least the earliest wrong one and the rounds stop when the conflict set no
longer changes, which is the sequential answer.  In practice one or two
rounds suffice; every round's conflict set is checkpointed to the shared
checkpoint folder to keep the plan short.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.columns import BOOKING_STATUSES, PRICE_UPPER
from atelier.functions.ordinals import sequential_ids
from atelier.operators.mutations import update_where
from atelier.operators.sequential import (first_effective_delete,
                                          resolve_patches)
from atelier.session import scratch_dir
from atelier.sources.requests import BOOKING_ROUTES, CLIENT_ROUTES, body_keys, distinct_requests
from atelier.sources.stored import save_run
from atelier.sources.tables import SPECS, Tables

BOOKING_FIELDS = ["status", "total_price", "notes"]
BOOKING_BODY = "status string, total_price decimal(38,18), notes string"
CLIENT_FIELDS = ["first_name", "last_name", "email", "phone", "is_problem_client", "notes"]
CLIENT_BODY = ("first_name string, last_name string, email string, phone string, "
               "is_problem_client boolean, notes string")
# local@domain.tld with no white space.
EMAIL_PATTERN = r"^[^\s@]+@[^\s@]+\.[^\s@]+$"
# Call order (the batch log) and arrival order (the stream).
REQUEST_ORDER = ("request_id",)
ARRIVAL_ORDER = ("received_at", "request_id")


@dataclass
class RequestResult:
    outcomes: DataFrame   # request_id, route, <key>, outcome
    changes: DataFrame    # request_id, ts, table_name, op, record_id, before, after
    table: DataFrame      # the table after the requests
    extra: DataFrame | None = None  # dependent table after cascades (booking_services)


def _prefixed(df: DataFrame, key: str, prefix: str = "init_") -> DataFrame:
    return df.select(key, *[F.col(c).alias(prefix + c) for c in df.columns if c != key],
                     F.lit(True).alias("_exists"))


def _image(columns: list[str], key: str, source: dict[str, str]) -> Column:
    """A row struct: ``source`` maps a column to the column holding its value."""
    return F.struct(*[F.col(source.get(c, f"init_{c}") if c != key else key).alias(c)
                      for c in columns])


def _parse_fields(body_schema: str, fields: list[str]) -> list[Column]:
    j = F.from_json("body", body_schema)
    keys = body_keys("body")
    out = [keys.isNotNull().alias("body_ok")]
    for f in fields:
        out.append(F.coalesce(F.array_contains(keys, F.lit(f)), F.lit(False)).alias(f"has_{f}"))
        out.append(j[f].alias(f"raw_{f}"))
    return out


def _changes(res: DataFrame, table: str, key: str, columns: list[str], fields: list[str]) -> DataFrame:
    before = _image(columns, key, {**{f: f"cur_{f}" for f in fields}, "updated_at": "cur_updated_at"})
    after = _image(columns, key, {**{f: f"after_{f}" for f in fields}, "updated_at": "received_at"})
    op = F.when(F.col("outcome") == "updated", "UPDATE").otherwise("DELETE")
    return (res.where(F.col("outcome").isin("updated", "deleted"))
            .select("request_id", F.col("received_at").alias("ts"), F.lit(table).alias("table_name"),
                    op.alias("op"), F.col(key).alias("record_id"), before.alias("before"),
                    F.when(F.col("outcome") == "updated", after).alias("after")))


def _change_order(order: tuple[str, ...]) -> Column:
    """The order of change rows, which carry received_at as ``ts``."""
    return F.struct(*[F.col("ts" if c == "received_at" else c) for c in order])


def apply_changes(table: DataFrame, changes: DataFrame, key: str,
                   order: tuple[str, ...] = REQUEST_ORDER) -> DataFrame:
    deleted = changes.where(F.col("op") == "DELETE").select(F.col("record_id").alias(key))
    last = (changes.where(F.col("op") == "UPDATE").groupBy("record_id")
            .agg(F.max_by("after", _change_order(order)).alias("after"))
            .join(deleted.select(F.col(key).alias("record_id")), "record_id", "left_anti"))
    kept = table.join(deleted, key, "left_anti").join(
        last.select(F.col("record_id").alias(key)), key, "left_anti")
    return kept.unionByName(last.select("after.*").select(*table.columns))


# --------------------------------------------------------------------------
# Bookings


def apply_booking_requests(requests: DataFrame, bookings: DataFrame, payments: DataFrame,
                           services: DataFrame, order: tuple[str, ...] = REQUEST_ORDER) -> RequestResult:
    d = distinct_requests(requests, BOOKING_ROUTES).select(
        "request_id", "received_at", "route", F.col("target_id").alias("booking_id"),
        *_parse_fields(BOOKING_BODY, BOOKING_FIELDS))
    paid = payments.select("booking_id").distinct().withColumn("_paid", F.lit(True))
    r = d.join(_prefixed(bookings, "booking_id"), "booking_id", "left").join(paid, "booking_id", "left")
    is_delete = F.col("route") == "DELETE /bookings"
    deleting = first_effective_delete(
        r.where(is_delete & F.col("_exists") & F.col("_paid").isNull()), "booking_id", order)
    r = r.join(deleting.withColumnRenamed("deleted_at", "_deleted_at"), "booking_id", "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False)) & (
        F.col("_deleted_at").isNull() | (F.struct(*order) <= F.col("_deleted_at")))
    price = F.round(F.col("raw_total_price"), 2)
    r = r.select(
        "*",
        F.col("raw_status").alias("new_status"),
        price.try_cast("decimal(10,2)").alias("new_total_price"),
        F.col("raw_notes").alias("new_notes"),
        exists.alias("_exists_before"),
        (F.col("has_status") & ~F.coalesce(F.col("raw_status").isin(*BOOKING_STATUSES), F.lit(False))
         | F.col("has_total_price") & ~F.coalesce((price > 0) & (price < PRICE_UPPER), F.lit(False)))
        .alias("_invalid"),
    )
    blocked = (
        F.when(~F.col("_exists_before"), "not_found")
        .when(is_delete, F.when(F.col("_paid").isNotNull(), "blocked").otherwise("deleted"))
        .when(~F.col("body_ok"), "bad_body")
        .when(F.col("_invalid"), "invalid")
    )
    # Outcomes, changes and tables all follow from the resolved requests, so these are computed once.
    res = resolve_patches(r.checkpoint(), "booking_id", BOOKING_FIELDS, blocked, order).checkpoint()
    columns = SPECS["bookings"].columns
    changes = _changes(res, "bookings", "booking_id", columns, BOOKING_FIELDS)
    outcomes = res.select("request_id", "route", "booking_id", "outcome")
    deleted_ids = changes.where(F.col("op") == "DELETE").select(F.col("record_id").alias("booking_id"))
    return RequestResult(outcomes, changes,
                         apply_changes(bookings.select(*columns), changes, "booking_id", order),
                         services.join(deleted_ids, "booking_id", "left_anti"))


def apply_booking_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    result = apply_booking_requests(t.api_requests, t.bookings, t.payments, t.booking_services)
    return save_run(scratch_dir(spark, "booking-requests"), {
        "outcomes": result.outcomes, "changes": result.changes, "bookings": result.table, "booking_services": result.extra})["outcomes"]


# --------------------------------------------------------------------------
# Clients


def _client_requests(requests: DataFrame, clients: DataFrame, bookings: DataFrame,
                     order: tuple[str, ...]) -> DataFrame:
    d = distinct_requests(requests, CLIENT_ROUTES).select(
        "request_id", "received_at", "route", F.col("target_id").alias("client_id"),
        *_parse_fields(CLIENT_BODY, CLIENT_FIELDS))
    booked = bookings.select("client_id").distinct().withColumn("_booked", F.lit(True))
    r = d.join(_prefixed(clients, "client_id"), "client_id", "left").join(booked, "client_id", "left")
    is_delete = F.col("route") == "DELETE /clients"
    deleting = first_effective_delete(
        r.where(is_delete & F.col("_exists") & F.col("_booked").isNull()), "client_id", order)
    r = r.join(deleting.withColumnRenamed("deleted_at", "_deleted_at"), "client_id", "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False)) & (
        F.col("_deleted_at").isNull() | (F.struct(*order) <= F.col("_deleted_at")))

    def bad_text(f: str, limit: int) -> Column:
        return F.col(f"has_{f}") & (F.col(f"raw_{f}").isNull() | (F.char_length(f"raw_{f}") > limit))

    invalid = (bad_text("first_name", 100) | bad_text("last_name", 100) | bad_text("email", 100)
               | bad_text("phone", 20)
               | F.col("has_email") & ~F.coalesce(F.col("raw_email").rlike(EMAIL_PATTERN), F.lit(False)))
    r = r.select("*", *[F.col(f"raw_{f}").alias(f"new_{f}") for f in CLIENT_FIELDS],
                 exists.alias("_exists_before"), invalid.alias("_invalid"))
    static = (
        F.when(~F.col("_exists_before"), "not_found")
        .when(is_delete, F.when(F.col("_booked").isNotNull(), "blocked").otherwise("deleted"))
        .when(~F.col("body_ok"), "bad_body")
        .when(F.col("_invalid"), "invalid")
    )
    return r.withColumn("_static", static)


def _email_conflicts(res: DataFrame, clients: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Request ids whose new e-mail is held by another client just before them.

    Events are placed on the request order ``t`` (a struct of ``order``);
    the initial holders have ``t`` NULL, which sorts before every request.
    """
    t = F.struct(*order)
    queries = res.where((F.col("route") == "PATCH /clients") & F.col("_static").isNull()
                        & F.col("has_email") & F.col("new_email").isNotNull()).select(
        "request_id", F.col("new_email").alias("email"), t.alias("t"),
        F.lit(0).alias("kind"), F.lit(0).alias("delta"),
        F.col("cur_email").eqNullSafe(F.col("new_email")).cast("int").alias("own"))
    moved = res.where((F.col("outcome") == "updated") & F.col("has_email")
                      & ~F.col("after_email").eqNullSafe(F.col("cur_email")))
    gone = res.where(F.col("outcome") == "deleted")
    no_time = F.lit(None).cast(res.select(t.alias("t")).schema["t"].dataType)
    events = (
        clients.select(F.col("email"), no_time.alias("t"), F.lit(1).alias("delta"))
        .unionByName(moved.select(F.col("cur_email").alias("email"), t.alias("t"),
                                  F.lit(-1).alias("delta")))
        .unionByName(moved.select(F.col("after_email").alias("email"), t.alias("t"),
                                  F.lit(1).alias("delta")))
        .unionByName(gone.select(F.col("cur_email").alias("email"), t.alias("t"),
                                 F.lit(-1).alias("delta")))
        .where(F.col("email").isNotNull())
        .join(queries.select("email").distinct(), "email", "left_semi")
        .select("email", "t", F.lit(1).alias("kind"), "delta",
                F.lit(None).cast("long").alias("request_id"), F.lit(0).alias("own"))
    )
    sweep = Window.partitionBy("email").orderBy(F.col("t").asc_nulls_first(), "kind") \
        .rowsBetween(Window.unboundedPreceding, -1)
    swept = queries.unionByName(events).select(
        "request_id", "kind", "own", F.coalesce(F.sum("delta").over(sweep), F.lit(0)).alias("holders"))
    return swept.where((F.col("kind") == 0) & (F.col("holders") - F.col("own") > 0)).select("request_id")


def apply_client_requests(requests: DataFrame, clients: DataFrame, bookings: DataFrame,
                          order: tuple[str, ...] = REQUEST_ORDER) -> RequestResult:
    spark = requests.sparkSession
    base = _client_requests(requests, clients, bookings, order).checkpoint()
    conflicts = spark.createDataFrame([], T.StructType([T.StructField("request_id", T.LongType())]))
    while True:
        r = base.join(conflicts.withColumn("_dup", F.lit(True)), "request_id", "left")
        blocked = F.coalesce(F.col("_static"), F.when(F.col("_dup").isNotNull(), "duplicate_email"))
        res = resolve_patches(r, "client_id", CLIENT_FIELDS, blocked, order).checkpoint()
        found = _email_conflicts(res, clients, order).checkpoint()
        differ = (found.join(conflicts, "request_id", "left_anti").limit(1).count()
                  + conflicts.join(found, "request_id", "left_anti").limit(1).count())
        conflicts = found
        if not differ:
            break
    columns = SPECS["studio_clients"].columns
    changes = _changes(res, "clients", "client_id", columns, CLIENT_FIELDS)
    outcomes = res.select("request_id", "route", "client_id", "outcome")
    return RequestResult(outcomes, changes,
                         apply_changes(clients.select(*columns), changes, "client_id", order))


def apply_client_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    result = apply_client_requests(t.api_requests, t.studio_clients, t.bookings)
    return save_run(scratch_dir(spark, "client-requests"), {
        "outcomes": result.outcomes, "changes": result.changes, "studio_clients": result.table})["outcomes"]


# --------------------------------------------------------------------------
# Set-based status change


def bulk_status_update(bookings: DataFrame, from_status: str, to_status: str,
                       before: dt.date, as_of: dt.datetime) -> RequestResult:
    """Move bookings of one status with sessions before a date to another status."""
    matched = (F.col("status") == from_status) & (F.col("session_date") < F.lit(before))
    flagged = bookings.withColumn("matched", F.coalesce(matched, F.lit(False)))
    columns = SPECS["bookings"].schema
    updated = update_where(flagged, T.StructType([*columns, T.StructField("matched", T.BooleanType())]), "booking_id", "bookings",
                           F.col("matched"), {"status": F.lit(to_status), "updated_at": F.lit(as_of)}, as_of)
    changes = updated.changes.withColumns({image: F.col(image).dropFields("matched") for image in ("before", "after")})
    outcomes = updated.table.select("booking_id", "status", "updated_at", "matched")
    return RequestResult(outcomes, changes, updated.table.drop("matched"))


def bulk_status_update_job(spark: SparkSession, base_dir: str) -> DataFrame:
    result = bulk_status_update(Tables(spark, base_dir).bookings, "confirmed", "completed",
                                dt.date(2025, 1, 1), dt.datetime(2025, 1, 1))
    return save_run(scratch_dir(spark, "status-update"), {
        "outcomes": result.outcomes, "changes": result.changes, "bookings": result.table})["outcomes"]


BULK_STATUS_UPDATE_SQL = """
SELECT booking_id,
       CASE WHEN status = 'confirmed' AND session_date < DATE '2025-01-01' THEN 'completed' ELSE status END AS status,
       CASE WHEN status = 'confirmed' AND session_date < DATE '2025-01-01'
            THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at,
       COALESCE(status = 'confirmed' AND session_date < DATE '2025-01-01', false) AS matched
FROM bookings
"""


# --------------------------------------------------------------------------
# Audit trail


def audited(changes: DataFrame) -> DataFrame:
    """Keep the audited operations: all booking changes, client updates, new payments."""
    return changes.where((F.col("table_name") == "bookings")
                         | ((F.col("table_name") == "payments") & (F.col("op") == "INSERT"))
                         | ((F.col("table_name") == "clients") & (F.col("op") == "UPDATE")))


def change_key() -> Column:
    """Identity of a change, stable across reruns."""
    return F.concat_ws(":", F.col("table_name"), F.col("op"), F.col("record_id").cast("string"),
                       F.coalesce(F.col("request_id").cast("string"), F.lit("import")))


_JSON = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def request_changes(t: Tables) -> DataFrame:
    """Changes that booking and client requests make, with images as text."""
    bookings = apply_booking_requests(t.api_requests, t.bookings, t.payments, t.booking_services).changes
    clients = apply_client_requests(t.api_requests, t.studio_clients, t.bookings).changes
    return changes_as_text(bookings).unionByName(changes_as_text(clients))


def import_changes(t: Tables, run_time: dt.datetime | None = None) -> DataFrame:
    """One insert per booking imported from the uploaded files, with its image as text."""
    from atelier.plans import imports as im

    run_time = run_time or im.DEFAULT_RUN_TIME
    imported = im.import_bookings_csv(t.csv_uploads, t.bookings, t.studio_clients, t.studio_rooms,
                                      t.staff_members, t.tariff_packages, run_time).accepted
    return im.booking_insert_changes(imported, run_time)


def changes_as_text(changes: DataFrame) -> DataFrame:
    """Changes with their row images as JSON text, so tables of any shape share one log."""
    return changes.select("request_id", "ts", "table_name", "op", "record_id",
                          F.to_json("before", _JSON).alias("before"),
                          F.to_json("after", _JSON).alias("after"))


def _audit_columns(changes: DataFrame) -> DataFrame:
    return audited(changes).select(
        "request_id", "table_name", F.col("op").alias("operation"), "record_id",
        F.lit(None).cast("string").alias("changed_by"),
        F.col("before").alias("old_values"), F.col("after").alias("new_values"),
        F.col("ts").alias("change_timestamp"), change_key().alias("change_key"))


def audit_rows(changes: DataFrame, first_id: int | Column = 1, keep_key: bool = False) -> DataFrame:
    """Number the audited changes (images as text) into audit log rows from ``first_id`` on."""
    # Range buckets: one import stamps all its rows with the same time.
    numbered = sequential_ids(_audit_columns(changes), ["change_timestamp", "table_name", "record_id", "change_key"],
                              id_col="audit_id", start=first_id)
    cols = ["audit_id", "table_name", "operation", "record_id", "changed_by", "old_values",
            "new_values", "change_timestamp"]
    return numbered.select(*cols, *(["change_key", "request_id"] if keep_key else []))


def studio_audit_trail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows for imported bookings, booking updates and deletes, client updates."""
    t, folder = Tables(spark, base_dir), scratch_dir(spark, "studio-audit")
    changes = save_run(f"{folder}/changes", {"changes": import_changes(t).unionByName(request_changes(t))})["changes"]
    return save_run(folder, {"audit_log": audit_rows(changes)})["audit_log"]


def request_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit rows caused by requests, not numbered: the reports below show the latest without their ids."""
    return _audit_columns(request_changes(Tables(spark, base_dir)))


def recent_studio_audit(audit: DataFrame, as_of: dt.datetime, days: int = 7,
                        limit: int = 100) -> DataFrame:
    """Audit rows of the last ``days`` before ``as_of`` (no upper bound), newest first."""
    since = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    return (audit.where(F.col("table_name").isin("bookings", "clients", "payments")
                        & (F.col("change_timestamp") >= since))
            .orderBy(F.col("change_timestamp").desc(), "table_name", "operation", "record_id")
            .limit(limit)
            .select("table_name", "operation", "record_id", "old_values", "new_values", "change_timestamp"))


def recent_studio_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_studio_audit(request_audit(spark, base_dir), dt.datetime(2025, 12, 31), 7, 100)


def latest_studio_audit(audit: DataFrame, limit: int = 100) -> DataFrame:
    """The most recent audit rows (a top-k by time)."""
    return (audit.orderBy(F.col("change_timestamp").desc(), "table_name", "operation", "record_id")
            .limit(limit)
            .select("table_name", "operation", "record_id", "old_values", "new_values", "change_timestamp"))


def latest_studio_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_studio_audit(request_audit(spark, base_dir), 100)
