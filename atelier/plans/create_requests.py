"""New clients and bookings from API requests, as if they were created one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions.columns import BOOKING_STATUSES, PRICE_UPPER
from atelier.functions.ordinals import id_bucket, sequential_ids
from atelier.plans.quality import CLIENT_TEXT_LIMITS
from atelier.plans.studio_requests import CLIENT_BODY, EMAIL_PATTERN, audit_rows, changes_as_text
from atelier.sources.requests import body_has, body_keys, distinct_requests
from atelier.sources.stored import finish_run, new_run, of_all_runs, written_to
from atelier.sources.tables import SPECS, conform

CREATE_ROUTES = ("POST /clients", "POST /bookings")
REFERENCES = ("client_id", "room_id", "photographer_id", "tariff_package_id")
BOOKING_BODY = (
    "client_id long, room_id long, photographer_id long, tariff_package_id long, session_date string, session_start_time string, "
    "session_end_time string, total_price decimal(38,18), status string, notes string"
)


def _with_default(field: str, default: object) -> Column:
    """A field of the body, or the default where the body lacks it; an explicit null stays null."""
    return F.when(body_has(field), F.col(f"record.{field}")).otherwise(F.lit(default)).alias(field)


def _seconds_of_day(field: str) -> Column:
    """A time given as seconds since midnight, HH:MM or HH:MM:SS; NULL if it is none of them."""
    text = F.col(f"record.{field}")
    clock = F.split(F.when(text.rlike(r"^([01]\d|2[0-3])(:[0-5]\d){1,2}$"), text), ":")
    seconds = clock[0].cast("int") * 3600 + clock[1].cast("int") * 60 + F.coalesce(F.get(clock, F.lit(2)).cast("int"), F.lit(0))
    plain = text.try_cast("int")
    return F.coalesce(seconds, F.when(plain.between(0, 86399), plain)).alias(field)


def _sound(*conditions: Column) -> Column:
    """Whether all conditions hold; one that is NULL does not."""
    return reduce(Column.__and__, [F.coalesce(c, F.lit(False)) for c in conditions])


def _new_clients(asked: DataFrame, clients: DataFrame) -> DataFrame:
    """Client requests with their outcome: the first sound one for an e-mail address nobody has gets it."""
    given = asked.withColumn("record", F.from_json("body", CLIENT_BODY)).select(
        "request_id", "route", "received_at", body_keys().isNotNull().alias("readable"),
        *[f"record.{f}" for f in (*CLIENT_TEXT_LIMITS, "notes")], _with_default("is_problem_client", False),
    )
    sound = _sound(
        F.col("readable"), F.col("email").rlike(EMAIL_PATTERN), F.col("is_problem_client").isNotNull(),
        *[F.char_length(f) <= longest for f, longest in CLIENT_TEXT_LIMITS.items()],
    )
    given = given.withColumn("sound", sound)
    holders = clients.select("email", F.lit(None).cast("long").alias("holder")).unionByName(
        given.where("sound").select("email", F.col("request_id").alias("holder"))
    )
    # Stored clients come before every request.
    first = holders.groupBy("email").agg(F.min(F.coalesce("holder", F.lit(-(2**63)))).alias("first"))
    return given.join(first, "email", "left").withColumn(
        "outcome", F.when(~F.col("sound"), "invalid").when(F.col("first") != F.col("request_id"), "duplicate_email").otherwise("created")
    )


def _new_bookings(asked: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """Booking requests with their outcome; ``known`` lists the ids per reference and the request (``since``) that made them."""
    given = asked.withColumn("record", F.from_json("body", BOOKING_BODY)).select(
        "request_id", "route", "received_at", body_keys().isNotNull().alias("readable"), *[f"record.{f}" for f in (*REFERENCES, "notes")],
        F.try_to_date("record.session_date", "yyyy-MM-dd").alias("session_date"), _seconds_of_day("session_start_time"),
        _seconds_of_day("session_end_time"), F.round("record.total_price", 2).alias("total_price"), _with_default("status", "new"),
    )
    sound = _sound(
        F.col("readable"), F.col("status").isin(*BOOKING_STATUSES), F.col("total_price") > 0, F.col("total_price") < PRICE_UPPER,
        *[F.col(f).isNotNull() for f in ("session_date", "session_start_time", "session_end_time")],
    )
    found = []
    for reference in REFERENCES:
        given = given.join(known[reference].withColumnRenamed("since", f"{reference}_since"), reference, "left")
        found.append(F.col(f"{reference}_since") < F.col("request_id"))
    return given.withColumn("outcome", F.when(~sound, "invalid").when(~_sound(*found), "unknown_reference").otherwise("created"))


def apply_create_requests(
    requests: DataFrame, clients: DataFrame, bookings: DataFrame, rooms: DataFrame, staff: DataFrame, packages: DataFrame, folder: str
) -> DataFrame:
    """Create clients and bookings in the order of request ids; return the outcome of each request and the id it got.

    A client needs an e-mail address that no stored or earlier created client has; a booking may be for
    a client created before it.  Both rules only look back, and no booking affects a client, so
    all clients are settled first and then all bookings, without going through the requests one by one.

    Every call is a run of ``folder`` with the added ``studio_clients`` and ``bookings``, ``audit_log``
    (one row per booking) and ``outcomes``.  Requests that an earlier run settled are left out, and
    what it created counts as stored, so calling again creates nothing twice.
    """
    spark, run = requests.sparkSession, f"{folder}/{(name := new_run())}"
    settled, more_clients, more_bookings, logged = (
        of_all_runs(spark, folder, table) for table in ("outcomes", "studio_clients", "bookings", "audit_log")
    )
    asked = distinct_requests(requests, CREATE_ROUTES)
    if settled is not None:
        asked = asked.join(settled.select("request_id"), "request_id", "left_anti")
        clients, bookings = clients.unionByName(more_clients), bookings.unionByName(more_bookings)

    def numbered(checked: DataFrame, table: DataFrame, key: str) -> DataFrame:
        last = table.agg(F.max(key)).first()[0] or 0
        rows = checked.where("outcome = 'created'").withColumns({"created_at": F.col("received_at"), "updated_at": F.col("received_at")})
        return written_to(sequential_ids(rows, ["request_id"], id_bucket("request_id"), key, last + 1), f"{run}/numbered/{key}")

    checked_clients = written_to(_new_clients(asked.where("route = 'POST /clients'"), clients), f"{run}/checked/clients")
    new_clients = numbered(checked_clients, clients, "client_id")
    always = F.lit(-(2**63)).alias("since")
    known = {
        "client_id": clients.select("client_id", always).unionByName(new_clients.select("client_id", F.col("request_id").alias("since"))),
        "room_id": rooms.select("room_id", always), "photographer_id": staff.select(F.col("staff_id").alias("photographer_id"), always),
        "tariff_package_id": packages.select(F.col("package_id").alias("tariff_package_id"), always),
    }
    checked_bookings = written_to(_new_bookings(asked.where("route = 'POST /bookings'"), known), f"{run}/checked/bookings")
    new_bookings = numbered(checked_bookings, bookings, "booking_id")

    conform(new_clients, SPECS["studio_clients"]).write.parquet(f"{run}/studio_clients")
    conform(new_bookings, SPECS["bookings"]).write.parquet(f"{run}/bookings")
    image = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SPECS["bookings"].schema])
    inserts = new_bookings.select(
        "request_id", F.col("received_at").alias("ts"), F.lit("bookings").alias("table_name"), F.lit("INSERT").alias("op"),
        F.col("booking_id").alias("record_id"), F.when(F.lit(False), image).alias("before"), image.alias("after"),
    )
    last_id = 0 if logged is None else logged.agg(F.max("audit_id")).first()[0] or 0
    audit_rows(changes_as_text(inserts), last_id + 1).write.parquet(f"{run}/audit_log")
    new_ids = new_clients.select("request_id", F.col("client_id").alias("new_id")).unionByName(
        new_bookings.select("request_id", F.col("booking_id").alias("new_id"))
    )
    outcomes = checked_clients.select("request_id", "route", "outcome").unionByName(checked_bookings.select("request_id", "route", "outcome"))
    outcomes = written_to(outcomes.join(new_ids, "request_id", "left"), f"{run}/outcomes")
    finish_run(spark, folder, name)
    return outcomes
