"""Studio equipment: where it stands, its maintenance records, and removal.

Equipment may stand in a room or in none (``room_id`` NULL).  The listing
is an inner join, so unplaced equipment is left out, as the studio's own
listing does.  Removing equipment removes its maintenance records too (the
log's reference cascades), so the log never points at missing equipment.

The room table is small but has no size bound, so no broadcast is
forced; adaptive execution broadcasts it when its measured size allows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.sources.tables import read_raw


def equipment_with_room(equipment: DataFrame, rooms: DataFrame) -> DataFrame:
    """id, name, equipment_type, status, room for equipment placed in a known room."""
    return (equipment.join(rooms.select("room_id", F.col("name").alias("room")), "room_id")
            .select(F.col("equipment_id").alias("id"), "name", "equipment_type", "status", "room"))


@dataclass
class EquipmentRemoval:
    equipment: DataFrame     # equipment left
    maintenance: DataFrame   # maintenance records left
    removed: DataFrame       # table_name, rows_removed


def remove_equipment(equipment: DataFrame, maintenance: DataFrame, doomed: Column) -> EquipmentRemoval:
    """Remove equipment matching ``doomed`` and, by cascade, its maintenance records.

    A row whose predicate is NULL stays, as a SQL DELETE leaves it.
    """
    flagged = equipment.withColumn("_doomed", F.coalesce(doomed, F.lit(False)))
    gone = flagged.where("_doomed").select("equipment_id")
    kept = flagged.where(~F.col("_doomed")).drop("_doomed")
    dropped_log = maintenance.join(gone, "equipment_id", "left_semi")
    kept_log = maintenance.join(gone, "equipment_id", "left_anti")
    removed = (gone.agg(F.count(F.lit(1)).alias("rows_removed"))
               .select(F.lit("equipment").alias("table_name"), "rows_removed")
               .unionByName(dropped_log.agg(F.count(F.lit(1)).alias("rows_removed"))
                            .select(F.lit("maintenance_log").alias("table_name"), "rows_removed")))
    return EquipmentRemoval(kept, kept_log, removed)


def equipment_listing(equipment: DataFrame, rooms: DataFrame, maintenance: DataFrame) -> DataFrame:
    """The room listing of equipment with the number of maintenance records of each piece."""
    records = maintenance.groupBy("equipment_id").agg(F.count(F.lit(1)).alias("maintenance_records"))
    placed = equipment_with_room(equipment, rooms)
    return (placed.join(records.withColumnRenamed("equipment_id", "id"), "id", "left")
            .select("id", "name", "equipment_type", "status", "room",
                    F.coalesce("maintenance_records", F.lit(0)).cast("long").alias("maintenance_records")))


def equipment_with_room_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing once broken equipment and its maintenance records are removed."""
    equipment, rooms, log = (read_raw(spark, base_dir, name) for name in ("equipment", "studio_rooms", "maintenance_log"))
    left = remove_equipment(equipment, log, F.col("status") == "broken")
    return equipment_listing(left.equipment, rooms, left.maintenance)


EQUIPMENT_WITH_ROOM_SQL = """
SELECT e.equipment_id AS id, e.name, e.equipment_type, e.status, r.name AS room,
       (SELECT count(*) FROM maintenance_log m WHERE m.equipment_id = e.equipment_id) AS maintenance_records
FROM equipment e JOIN studio_rooms r ON r.room_id = e.room_id
WHERE e.status IS DISTINCT FROM 'broken'
"""


def equipment_maintenance_due(equipment: DataFrame, maintenance: DataFrame, rooms: DataFrame, as_of: dt.date) -> DataFrame:
    """Equipment whose latest maintenance on or before ``as_of`` named a next date that has passed.

    On one day the record with the highest id is the latest.  Equipment outside any known room is kept.
    """
    latest = (maintenance.where(F.col("maintenance_date") <= F.lit(as_of)).groupBy("equipment_id")
              .agg(F.max(F.struct("maintenance_date", "maintenance_id", "next_maintenance_date")).alias("last"))
              .select("equipment_id", "last.next_maintenance_date").where(F.col("next_maintenance_date") < F.lit(as_of)))
    return (equipment.join(latest, "equipment_id")
            .join(rooms.select("room_id", F.col("name").alias("room_name")), "room_id", "left")
            .select("equipment_id", "name", "equipment_type", "room_id", "room_name", "next_maintenance_date",
                    F.date_diff(F.lit(as_of), "next_maintenance_date").alias("days_overdue")))


EQUIPMENT_MAINTENANCE_DUE_SQL = """
SELECT e.equipment_id, e.name, e.equipment_type, e.room_id, r.name AS room_name, m.next_maintenance_date,
       CAST(DATE '2026-01-01' - m.next_maintenance_date AS INTEGER) AS days_overdue
FROM equipment e
JOIN (SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY maintenance_date DESC, maintenance_id DESC) AS n
      FROM maintenance_log WHERE maintenance_date <= DATE '2026-01-01') m ON m.equipment_id = e.equipment_id AND m.n = 1
LEFT JOIN studio_rooms r ON r.room_id = e.room_id
WHERE m.next_maintenance_date < DATE '2026-01-01'
"""


def equipment_maintenance_due_job(spark: SparkSession, base_dir: str) -> DataFrame:
    equipment, log, rooms = (read_raw(spark, base_dir, name) for name in ("equipment", "maintenance_log", "studio_rooms"))
    return equipment_maintenance_due(equipment, log, rooms, dt.date(2026, 1, 1))
