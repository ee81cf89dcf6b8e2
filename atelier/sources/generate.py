"""A consistent studio data set of any size, generated from integer series.

Every table is ``spark.range(1, n + 1)`` turned into rows by column
expressions, so generation is spread over as many tasks as the row count
needs and no row ever passes through the driver.  Choices (which client,
which room, a flag with probability p) come from a hash of (seed, table,
column, row id), not from ``rand()``: the same seed gives the same rows
whatever the partitioning, and a re-run task after a lost executor
recomputes exactly the rows it lost.

Every reference is drawn from the parent's id range ``1..n_parent``, so all
of them resolve by construction.  Zero-padded numbers (serials, phones)
widen with the row count, so they stay unique at any size.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.sources.tables import SPECS, conform

ROWS_PER_PARTITION = 1_000_000


@dataclass(frozen=True)
class StudioCounts:
    """Row count of each generated table."""
    clients: int = 1200
    staff: int = 24
    rooms: int = 6
    equipment: int = 90
    packages: int = 18
    services: int = 12
    bookings: int = 5000
    payments: int = 3500
    booking_services: int = 8000
    maintenance: int = 700


# Value lists of the studio's enumerated columns.
STAFF_ROLES = ["photographer", "makeup_artist", "admin"]
ROOM_STATUSES = ["available", "maintenance", "closed"]
EQUIPMENT_TYPES = ["camera", "lens", "light", "tripod", "reflector", "backdrop", "other"]
EQUIPMENT_STATUSES = ["working", "maintenance", "broken"]
SESSION_TYPES = ["family", "product", "love_story", "portrait", "event"]
SERVICE_TYPES = ["makeup", "printing", "props", "album", "retouching", "other"]
BOOKING_STATUSES = ["new", "confirmed", "completed", "cancelled"]
PAYMENT_METHODS = ["cash", "card", "transfer"]
PAYMENT_STATUSES = ["pending", "completed", "refunded"]
MAINTENANCE_TYPES = ["repair", "cleaning", "inspection", "calibration"]


GIVEN_NAMES = ["Ada", "Bruno", "Chiara", "Dmitri", "Elif", "Farid", "Greta", "Hugo", "Ines", "Jonas", "Keiko", "Liam"]
FAMILY_NAMES = ["Adler", "Brandt", "Costa", "Duval", "Eriksen", "Fontana", "Grimm", "Hansen", "Ivanov", "Jansen"]
CAMERA_MAKES = ["Halden", "Norvik", "Ostra", "Quill"]
STREETS = ["North light", "Garden", "Loft", "Cellar", "Terrace", "Attic"]


class _Draws:
    """Deterministic pseudo-random columns keyed by (seed, table, column, id)."""

    def __init__(self, seed: int, table: str):
        self.seed = seed
        self.table = table

    def _h(self, name: str) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(self.table), F.lit(name), F.col("id"))

    def pick(self, name: str, n: int) -> Column:
        """A whole number in 1..n."""
        return (F.pmod(self._h(name), F.lit(n)) + 1).cast("long")

    def flag(self, name: str, p: float) -> Column:
        """True with probability ``p``."""
        return F.pmod(self._h(name), F.lit(1_000_000)) < F.lit(int(round(p * 1_000_000)))

    def choice(self, name: str, values: list[str]) -> Column:
        arr = F.array(*[F.lit(v) for v in values])
        return F.element_at(arr, self.pick(name, len(values)).cast("int"))

    def between(self, name: str, lo: int, hi: int) -> Column:
        """A whole number in lo..hi."""
        return (F.lit(lo) + self.pick(name, hi - lo + 1) - 1).cast("long")


def _series(spark: SparkSession, n: int) -> DataFrame:
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    return spark.range(1, n + 1, numPartitions=parts)


def _padded(col: str, n: int, width: int) -> Column:
    """The id zero-padded to at least ``width`` digits, wider when ``n`` needs it."""
    return F.lpad(F.col(col).cast("string"), max(width, len(str(n))), "0")


def _person(d: _Draws, domain: str, n: int) -> list[Column]:
    """Names, an address that the id makes unique, and a phone number."""
    given, family = d.choice("given", GIVEN_NAMES), d.choice("family", FAMILY_NAMES)
    return [
        given.alias("first_name"), family.alias("last_name"),
        F.lower(F.concat_ws(".", given, family, F.concat(F.hex("id"), F.lit(domain)))).alias("email"),
        F.concat(F.lit("+49 30 "), _padded("id", n, 7)).alias("phone"),
    ]


def _money(c: Column) -> Column:
    return c.cast("decimal(10,2)")


def generate_studio_tables(spark: SparkSession, counts: StudioCounts = StudioCounts(),
                           as_of: dt.datetime = dt.datetime(2025, 1, 1), seed: int = 42
                           ) -> dict[str, DataFrame]:
    """Generate the studio tables; every foreign key resolves.

    Sessions fall within 30 days either side of ``as_of``; creation times
    are ``as_of`` minus up to a year.
    """
    c = counts
    ts = F.lit(as_of).cast("timestamp_ntz")
    day = F.lit(as_of.date())

    def created(d: _Draws) -> Column:
        return ts - F.make_dt_interval(d.between("created_days", 0, 364).cast("int"))

    d = _Draws(seed, "clients")
    clients = _series(spark, c.clients).select(
        F.col("id").alias("client_id"),
        *_person(d, "@mail.example", c.clients),
        d.flag("problem", 0.1).alias("is_problem_client"),
        F.lit(None).cast("string").alias("notes"),
        created(d).alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"))

    d = _Draws(seed, "staff")
    staff = _series(spark, c.staff).select(
        F.col("id").alias("staff_id"),
        *_person(d, "@studio.example", c.staff),
        d.choice("role", STAFF_ROLES).alias("role"),
        _money(d.between("rate", 36, 95) * 25).alias("hourly_rate"),
        F.lit(True).alias("is_active"), created(d).alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"))

    d = _Draws(seed, "rooms")
    rooms = _series(spark, c.rooms).select(
        F.col("id").alias("room_id"),
        F.concat_ws(" ", d.choice("name", STREETS), F.lit("room"), F.col("id")).alias("name"),
        d.between("capacity", 3, 24).cast("int").alias("capacity"),
        F.concat_ws(", ", d.choice("first", EQUIPMENT_TYPES), d.choice("second", EQUIPMENT_TYPES)).alias("base_equipment"),
        F.when(d.flag("maintenance", 0.1), "maintenance").otherwise("available").alias("status"),
        _money(d.between("rate", 30, 80) * 45).alias("hourly_rate"),
        created(d).alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"))

    d = _Draws(seed, "equipment")
    equipment = _series(spark, c.equipment).select(
        F.col("id").alias("equipment_id"),
        F.concat_ws(" ", d.choice("make", CAMERA_MAKES), d.between("model", 10, 99)).alias("name"),
        d.choice("type", EQUIPMENT_TYPES).alias("equipment_type"),
        F.concat_ws("-", F.lpad(F.hex(d.between("batch", 0, 4095)), 3, "0"), F.hex("id")).alias("serial_number"),
        d.choice("status", EQUIPMENT_STATUSES).alias("status"),
        d.pick("room", c.rooms).alias("room_id"),
        F.date_sub(day, d.between("age", 200, 2400).cast("int")).alias("purchase_date"),
        F.date_sub(day, d.between("serviced", 0, 199).cast("int")).alias("last_maintenance"),
        F.lit(None).cast("string").alias("notes"),
        created(d).alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"))

    d = _Draws(seed, "packages")
    packages = _series(spark, c.packages).select(
        F.col("id").alias("package_id"),
        F.concat_ws(" ", F.initcap(F.translate(d.choice("type", SESSION_TYPES), "_", " ")), F.lit("no."), F.col("id")).alias("name"),
        d.choice("type", SESSION_TYPES).alias("session_type"),
        (d.between("length", 3, 16) * 15).cast("int").alias("duration_minutes"),
        # Dearer by the quarter of an hour, less so for longer sessions.
        _money(F.round(F.pow(d.between("length", 3, 16).cast("double"), F.lit(0.8)) * 1450, -1)).alias("base_price"),
        (d.between("length", 3, 16) * 12).cast("int").alias("included_photos"),
        d.between("edits", 5, 40).cast("int").alias("included_edits"),
        F.lit(None).cast("string").alias("description"),
        F.lit(True).alias("is_active"), created(d).alias("created_at"),
        F.lit(None).cast("timestamp_ntz").alias("updated_at"))

    d = _Draws(seed, "services")
    services = _series(spark, c.services).select(
        F.col("id").alias("service_id"),
        F.concat_ws(" ", F.initcap(d.choice("type", SERVICE_TYPES)), F.col("id")).alias("name"),
        d.choice("type", SERVICE_TYPES).alias("service_type"),
        _money(d.between("price", 8, 120) * 75).alias("price"),
        F.lit(None).cast("string").alias("description"),
        F.lit(True).alias("is_available"))

    d = _Draws(seed, "bookings")
    start = d.between("start_hour", 8, 19) * 3600
    bookings = _series(spark, c.bookings).select(
        F.col("id").alias("booking_id"),
        d.pick("client", c.clients).alias("client_id"),
        d.pick("room", c.rooms).alias("room_id"),
        d.pick("photographer", c.staff).alias("photographer_id"),
        d.pick("package", c.packages).alias("tariff_package_id"),
        F.date_add(day, (d.between("day", 0, 60) - 30).cast("int")).alias("session_date"),
        start.cast("int").alias("session_start_time"),
        (start + d.between("hours", 1, 4) * 3600).cast("int").alias("session_end_time"),
        _money(d.between("price", 60, 900) * 55).alias("total_price"),
        d.choice("status", BOOKING_STATUSES).alias("status"),
        F.lit(None).cast("string").alias("notes"),
        created(d).alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"))

    d = _Draws(seed, "payments")
    payments = _series(spark, c.payments).select(
        F.col("id").alias("payment_id"),
        d.pick("booking", c.bookings).alias("booking_id"),
        _money(d.between("amount", 30, 900) * 55).alias("amount"),
        d.choice("method", PAYMENT_METHODS).alias("payment_method"),
        (ts - F.make_dt_interval(d.between("days", 0, 60).cast("int"))).alias("payment_date"),
        d.choice("status", PAYMENT_STATUSES).alias("status"),
        F.lit(None).cast("string").alias("notes"),
        created(d).alias("created_at"), F.lit(None).cast("timestamp_ntz").alias("updated_at"))

    d = _Draws(seed, "booking_services")
    booking_services = _series(spark, c.booking_services).select(
        F.col("id").alias("booking_service_id"),
        d.pick("booking", c.bookings).alias("booking_id"),
        d.pick("service", c.services).alias("service_id"),
        d.between("quantity", 1, 3).cast("int").alias("quantity"),
        _money(d.between("price", 8, 120) * 75).alias("service_price"),
        created(d).alias("created_at"))

    d = _Draws(seed, "maintenance")
    maintenance = _series(spark, c.maintenance).select(
        F.col("id").alias("maintenance_id"),
        d.pick("equipment", c.equipment).alias("equipment_id"),
        d.choice("type", MAINTENANCE_TYPES).alias("maintenance_type"),
        F.lit(None).cast("string").alias("description"),
        _money(d.between("cost", 4, 160) * 35).alias("cost"),
        F.date_sub(day, d.between("ago", 0, 400).cast("int")).alias("maintenance_date"),
        F.date_add(day, d.between("ahead", 30, 300).cast("int")).alias("next_maintenance_date"),
        F.concat_ws(" ", d.choice("by", FAMILY_NAMES), F.lit("repairs")).alias("performed_by"),
        created(d).alias("created_at"))

    return {
        "studio_clients": conform(clients, SPECS["studio_clients"]),
        "staff_members": conform(staff, SPECS["staff_members"]),
        "studio_rooms": conform(rooms, SPECS["studio_rooms"]),
        "equipment": equipment,
        "tariff_packages": conform(packages, SPECS["tariff_packages"]),
        "additional_services": services,
        "bookings": conform(bookings, SPECS["bookings"]),
        "payments": conform(payments, SPECS["payments"]),
        "booking_services": conform(booking_services, SPECS["booking_services"]),
        "maintenance_log": maintenance,
    }


# Foreign-key edges of the generated set: (child, column, parent, parent key).
STUDIO_EDGES = [
    ("bookings", "client_id", "studio_clients", "client_id"),
    ("bookings", "room_id", "studio_rooms", "room_id"),
    ("bookings", "photographer_id", "staff_members", "staff_id"),
    ("bookings", "tariff_package_id", "tariff_packages", "package_id"),
    ("payments", "booking_id", "bookings", "booking_id"),
    ("booking_services", "booking_id", "bookings", "booking_id"),
    ("booking_services", "service_id", "additional_services", "service_id"),
    ("equipment", "room_id", "studio_rooms", "room_id"),
    ("maintenance_log", "equipment_id", "equipment", "equipment_id"),
]


def generation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, and rows whose references find no parent (0 when consistent)."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "rows", F.lit(0).cast("long").alias("broken")))
    for child, col, parent, key in STUDIO_EDGES:
        if child not in tables or parent not in tables:
            continue
        parents = tables[parent].select(F.col(key).alias(col))
        orphans = tables[child].where(F.col(col).isNotNull()).join(parents, col, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("broken"))
                     .select(F.lit(child).alias("table_name"), F.lit(0).cast("long").alias("rows"), "broken"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.sum("rows").alias("rows"),
                                           F.sum("broken").alias("broken_references"))


def counts_like(spark: SparkSession, base_dir: str) -> StudioCounts:
    """Row counts matching the delivered studio tables (Parquet footers, no scan)."""
    from atelier.sources.tables import read_raw

    def n(name: str) -> int:
        return read_raw(spark, base_dir, name).count()

    rooms = n("studio_rooms")
    bookings = n("bookings")
    return StudioCounts(
        clients=n("studio_clients"), staff=n("staff_members"), rooms=rooms, equipment=rooms * 12,
        packages=n("tariff_packages"), services=25, bookings=bookings, payments=n("payments"),
        booking_services=n("booking_services"), maintenance=max(1, bookings // 2))


def seed_studio_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Generate a set as large as the delivered one and report its sizes and broken references."""
    return generation_report(generate_studio_tables(spark, counts_like(spark, base_dir)))
