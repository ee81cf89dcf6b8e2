from __future__ import annotations

from pyspark.sql import functions as F

from atelier.plans import equipment as eq


def test_cascade_removes_records_of_removed_equipment_only(spark):
    rooms = spark.createDataFrame([(1, "A"), (2, "B")], "room_id long, name string")
    equipment = spark.createDataFrame([
        (10, "cam", "camera", "working", 1),
        (11, "lamp", "light", "broken", 1),
        (12, "tripod", "tripod", None, None),     # not placed in any room
        (13, "old", "other", "working", 2),
        (14, "spare", None, "working", 9),        # its room is unknown
    ], "equipment_id long, name string, equipment_type string, status string, room_id long")
    log = spark.createDataFrame([(1, 10), (2, 11), (3, 11), (4, 13), (5, 14), (6, 99)],
                                "maintenance_id long, equipment_id long")
    out = eq.remove_equipment(equipment, log, F.col("status") == "broken")
    assert sorted(r.equipment_id for r in out.equipment.collect()) == [10, 12, 13, 14]
    assert sorted(r.maintenance_id for r in out.maintenance.collect()) == [1, 4, 5, 6]
    assert {r.table_name: r.rows_removed for r in out.removed.collect()} == \
        {"equipment": 1, "maintenance_log": 2}
    listing = sorted(tuple(r) for r in eq.equipment_listing(out.equipment, rooms, out.maintenance).collect())
    assert listing == [(10, "cam", "camera", "working", "A", 1), (13, "old", "other", "working", "B", 1)]
