"""The studio's ten tables as one database: reloading all of them, and retiring what is no longer used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.columns import BOOKING_STATUSES, PRICE_UPPER
from atelier.operators.references import Reference, Rules, load_referenced, plan_deletion
from atelier.plans.studio_requests import audit_rows, changes_as_text
from atelier.session import scratch_dir
from atelier.sources.stored import finish_run, new_run, of_last_run, written_to
from atelier.sources.tables import read_raw

KEYS = {
    "studio_clients": "client_id", "staff_members": "staff_id", "studio_rooms": "room_id", "tariff_packages": "package_id",
    "additional_services": "service_id", "equipment": "equipment_id", "bookings": "booking_id",
    "booking_services": "booking_service_id", "payments": "payment_id", "maintenance_log": "maintenance_id",
}

REFERENCES = [
    Reference("equipment", "room_id", "studio_rooms"),
    Reference("bookings", "client_id", "studio_clients"),
    Reference("bookings", "room_id", "studio_rooms"),
    Reference("bookings", "photographer_id", "staff_members"),
    Reference("bookings", "tariff_package_id", "tariff_packages"),
    Reference("booking_services", "booking_id", "bookings", cascade=True),
    Reference("booking_services", "service_id", "additional_services"),
    Reference("payments", "booking_id", "bookings"),
    Reference("maintenance_log", "equipment_id", "equipment", cascade=True),
]

TEXT_LIMITS = {"first_name": 100, "last_name": 100, "email": 100, "name": 100, "serial_number": 100, "performed_by": 100, "phone": 20}
PRICES = {"bookings": "total_price", "tariff_packages": "base_price", "additional_services": "price", "payments": "amount"}
VALUES = {
    "staff_members": {"role": ["photographer", "makeup_artist", "admin"]},
    "studio_rooms": {"status": ["available", "maintenance", "closed"]},
    "tariff_packages": {"session_type": ["family", "product", "love_story", "portrait", "event"]},
    "additional_services": {"service_type": ["makeup", "printing", "props", "album", "retouching", "other"]},
    "bookings": {"status": list(BOOKING_STATUSES)},
    "payments": {"payment_method": ["cash", "card", "transfer"], "status": ["pending", "completed", "refunded"]},
    "equipment": {
        "equipment_type": ["camera", "lens", "light", "tripod", "reflector", "backdrop", "other"],
        "status": ["working", "maintenance", "broken"],
    },
    "maintenance_log": {"maintenance_type": ["repair", "cleaning", "inspection", "calibration"]},
}
UNIQUE = {
    "studio_clients": ["email"], "staff_members": ["email"], "studio_rooms": ["name"], "tariff_packages": ["name"],
    "additional_services": ["name"], "equipment": ["serial_number"],
}


def rules_of(name: str, columns: list[str]) -> Rules:
    """The text lengths, prices, value lists and unique columns that a table's schema declares."""
    checks = {f"{c}_too_long": F.char_length(c) <= most for c, most in TEXT_LIMITS.items() if c in columns}
    if name in PRICES:
        checks[f"{PRICES[name]}_not_positive"] = F.col(PRICES[name]) > 0
        checks[f"{PRICES[name]}_too_large"] = F.col(PRICES[name]) < PRICE_UPPER
    checks |= {f"{c}_not_listed": F.col(c).isin(allowed) for c, allowed in VALUES.get(name, {}).items()}
    return Rules(checks, UNIQUE.get(name, ()))


def reload_studio(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Load the tables into a database folder, in place of what was loaded before.

    Rows that the schema allows are written with ids from 1 and references to the new ids; the others go
    to ``rejected_<table>`` with the rules they break.  The load becomes current when all of it is
    written (see :func:`atelier.sources.stored.of_last_run`).  Returns the outcome of every row.
    """
    spark, run = next(iter(tables.values())).sparkSession, new_run()
    rules = {name: rules_of(name, table.columns) for name, table in tables.items()}

    def keep(df: DataFrame, name: str) -> DataFrame:
        return written_to(df, f"{folder}/{run}/steps/{name}")

    decided, outcomes = load_referenced(tables, KEYS, REFERENCES, rules, keep), []
    for name, rows in decided.items():
        columns, loaded = tables[name].columns, F.col("new_id").isNotNull()
        new = {r.column: f"new_{r.column}" for r in REFERENCES if r.child == name} | {KEYS[name]: "new_id"}
        renamed = [F.col(new.get(c, c)).cast(tables[name].schema[c].dataType).alias(c) for c in columns]
        rows.where(loaded).select(*renamed).write.parquet(f"{folder}/{run}/{name}")
        rows.where(~loaded).select(*columns, "broken").write.parquet(f"{folder}/{run}/rejected_{name}")
        outcomes.append(rows.select(
            F.lit(name).alias("table_name"), F.col(KEYS[name]).cast("long").alias("old_id"),
            F.when(loaded, "loaded").otherwise("rejected").alias("outcome"), "new_id",
        ))
    finish_run(spark, folder, run)
    return reduce(DataFrame.unionByName, outcomes)


def studio_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The ten tables as delivered."""
    return {name: read_raw(spark, base_dir, name) for name in KEYS}


def reload_studio_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return reload_studio(studio_tables(spark, base_dir), scratch_dir(spark, "studio-database"))


def retired() -> dict[str, Column]:
    """Which rows the studio no longer uses."""
    return {
        "bookings": F.col("status") == "cancelled",
        "equipment": F.col("status") == "broken",
        "studio_rooms": F.col("status") == "closed",
        "staff_members": ~F.col("is_active"),
        "tariff_packages": ~F.col("is_active"),
        "additional_services": ~F.col("is_available"),
    }


def retire_studio_records(tables: dict[str, DataFrame], folder: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Delete retired rows, with their dependants, unless rows that stay still need them.

    Writes every table without the deleted rows, and one audit row per deleted booking, to a new run
    of ``folder``.  Returns what became of each marked row and of those deleted along with another.
    """
    spark, run = next(iter(tables.values())).sparkSession, new_run()

    def keep(df: DataFrame, name: str) -> DataFrame:
        return written_to(df, f"{folder}/{run}/steps/{name}")

    references = [r for r in REFERENCES if {r.child, r.parent} <= set(tables)]
    plan = plan_deletion(tables, KEYS, references, retired(), keep)
    for name, table in tables.items():
        plan.rest(table, name, KEYS[name]).write.parquet(f"{folder}/{run}/{name}")
    image = F.struct(*tables["bookings"].columns)
    deleted = tables["bookings"].join(plan.deleted["bookings"].select(F.col("id").alias("booking_id")), "booking_id", "left_semi")
    changes = deleted.select(
        F.lit(None).cast("long").alias("request_id"), F.lit(as_of).cast("timestamp_ntz").alias("ts"),
        F.lit("bookings").alias("table_name"), F.lit("DELETE").alias("op"), F.col("booking_id").alias("record_id"),
        image.alias("before"), F.when(F.lit(False), image).alias("after"),
    )
    audit_rows(changes_as_text(changes)).write.parquet(f"{folder}/{run}/audit_log")
    parts = [
        ids.select(F.lit(name).alias("table_name"), F.col("id").cast("long").alias("record_id"), F.lit(outcome).alias("outcome"))
        for outcome, found in (("deleted", plan.deleted), ("blocked", plan.blocked), ("cascaded", plan.cascaded))
        for name, ids in found.items()
    ]
    reduce(DataFrame.unionByName, parts).write.parquet(f"{folder}/{run}/outcomes")
    finish_run(spark, folder, run)
    return of_last_run(spark, folder, "outcomes")


def retire_studio_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = studio_tables(spark, base_dir)
    del tables["studio_clients"]  # clients are never retired
    return retire_studio_records(tables, scratch_dir(spark, "studio-retirement"))
