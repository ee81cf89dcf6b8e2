"""Generated request logs: the batch jobs equal the requests applied one at a time."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from atelier.plans import studio_requests as sq
from atelier.sources.tables import SPECS
from tests.test_studio_requests import brute_bookings

MEMBERS = {1, 2, 3}
CONTENT = {1, 2, 3}
T0 = dt.datetime(2025, 1, 1)

# Made-up rating requests: keys may be missing, null or unknown; scores may be out of range.
key_value = st.sampled_from([1, 2, 3, 4, None, "absent"])
body = st.fixed_dictionaries({
    "user_id": key_value, "content_id": key_value,
    "score": st.sampled_from([1, 5, 10, 0, 11, None, "absent"]),
    "review": st.sampled_from(["good", "meh", None, "absent"]),
})
request = st.tuples(st.sampled_from(["POST /ratings", "DELETE /ratings"]), body,
                    st.booleans(), st.integers(0, 1000))


def _text(fields: dict, truncate: bool) -> str:
    text = json.dumps({k: v for k, v in fields.items() if v != "absent"})
    return text[:-1] if truncate else text


# Made-up booking patches and deletes: unknown targets, bad statuses and prices, bodyless patches.
booking_body = st.fixed_dictionaries({
    "status": st.sampled_from(["new", "completed", "bogus", None, "absent"]),
    "total_price": st.sampled_from([100, 250.5, 0, -5, 1.005, "x", None, "absent"]),
    "notes": st.sampled_from(["call first", None, "absent"]),
})
booking_request = st.tuples(st.sampled_from(["PATCH /bookings", "DELETE /bookings"]),
                            st.sampled_from([1, 2, 3, 4]), booking_body, st.integers(0, 50))


def _bookings(spark):
    base = (7, 1, 1, 1, dt.date(2025, 2, 1), 36000, 39600)
    rows = [(i, *base, Decimal("100.00"), s, None, T0, None)
            for i, s in ((1, "new"), (2, "confirmed"), (3, "completed"))]
    return rows, spark.createDataFrame(rows, SPECS["bookings"].schema)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=st.lists(booking_request, min_size=1, max_size=20),
       replays=st.lists(st.integers(0, 19), max_size=3))
def test_generated_booking_logs_equal_one_at_a_time_in_both_orders(spark, log, replays):
    rows = [(i, T0 + dt.timedelta(hours=h), route, target,
             None if route == "DELETE /bookings" else json.dumps({k: v for k, v in body.items() if v != "absent"}))
            for i, (route, target, body, h) in enumerate(log, start=1)]
    rows += [rows[j] for j in replays if j < len(rows)]
    booking_rows, bookings = _bookings(spark)
    payments = spark.createDataFrame([(2,)], "booking_id long")
    services = spark.createDataFrame([(1, 2), (2, 1)], "booking_service_id long, booking_id long")
    requests = spark.createDataFrame(rows, SPECS["api_requests"].schema)
    cols = SPECS["api_requests"].columns
    as_dicts = [dict(zip(cols, r)) for r in rows]
    start = [dict(zip(SPECS["bookings"].columns, r)) for r in booking_rows]

    res = sq.apply_booking_requests(requests, bookings, payments, services)
    want, state = brute_bookings(as_dicts, start, {2})
    assert {r.request_id: (r.booking_id, r.outcome) for r in res.outcomes.collect()} == want
    assert {r.booking_id: r.asDict() for r in res.table.collect()} == state

    # Arrival order: renumber the log by (received_at, request_id) and apply that in id order.
    arrival = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[1], r[0]))
    rank = {r[0]: i for i, r in enumerate(arrival, start=1)}
    renumbered = [dict(d, request_id=rank[d["request_id"]]) for d in as_dicts]
    want_rank, state_arrival = brute_bookings(renumbered, start, {2})
    res = sq.apply_booking_requests(requests, bookings, payments, services, sq.ARRIVAL_ORDER)
    got = {rank[r.request_id]: (r.booking_id, r.outcome) for r in res.outcomes.collect()}
    assert got == want_rank
    assert {r.booking_id: r.asDict() for r in res.table.collect()} == state_arrival
