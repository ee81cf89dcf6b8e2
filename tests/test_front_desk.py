from __future__ import annotations

import pytest

from atelier.plans import equipment as eq
from atelier.plans import front_desk as fd
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql

SQL_CASES = {
    "equipment_with_room": (eq.equipment_with_room_job, eq.EQUIPMENT_WITH_ROOM_SQL),
    "equipment_maintenance_due": (eq.equipment_maintenance_due_job, eq.EQUIPMENT_MAINTENANCE_DUE_SQL),
    "free_room_slots": (fd.free_room_slots_job, fd.FREE_ROOM_SLOTS_SQL),
    "service_sales": (fd.service_sales_job, fd.SERVICE_SALES_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    job, sql = SQL_CASES[name]
    got = rows_of_spark(job(spark, base))
    assert got
    assert_same_rows(got, rows_of_sql(base, sql))
