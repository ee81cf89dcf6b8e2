from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from atelier.plans.create_requests import apply_create_requests
from atelier.sources.stored import of_all_runs
from atelier.sources.tables import SPECS

AT = dt.datetime(2025, 5, 1, 12)
# Made-up people and sessions.
CLIENT = {"first_name": "Ada", "last_name": "Test", "email": "ada@example.net", "phone": "1"}
BOOKING = {
    "client_id": 1, "room_id": 1, "photographer_id": 1, "tariff_package_id": 1, "session_date": "2025-06-01", "session_start_time": 36000,
    "session_end_time": "11:30", "total_price": 10.005,
}


def table(spark, name, rows):
    """Rows of a declared table; columns that a row leaves out are null."""
    schema = SPECS[name].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def log(spark, rows):
    return table(spark, "api_requests", [
        {"request_id": i, "received_at": AT + dt.timedelta(seconds=i), "route": f"POST /{what}",
         "body": body if body is None or isinstance(body, str) else json.dumps(body)}
        for i, what, body in rows])


def studio(spark):
    return (
        table(spark, "studio_clients", [{"client_id": 1, "email": "old@example.net"}, {"client_id": 7, "email": "Ada@example.net"}]),
        table(spark, "bookings", [{"booking_id": 40}]), table(spark, "studio_rooms", [{"room_id": 1}]),
        table(spark, "staff_members", [{"staff_id": 1}]), table(spark, "tariff_packages", [{"package_id": 1}]),
    )


def results(df):
    return {r.request_id: (r.outcome, r.new_id) for r in df.collect()}


def test_outcomes_defaults_and_reruns(spark, tmp_path):
    rows = [
        (1, "bookings", BOOKING | {"client_id": 8}), (2, "clients", CLIENT | {"phone": None}), (3, "clients", CLIENT),
        (4, "clients", CLIENT), (5, "bookings", BOOKING | {"client_id": 8, "status": "confirmed"}), (6, "bookings", BOOKING | {"status": None}),
        (7, "clients", CLIENT | {"email": "old@example.net"}), (8, "clients", CLIENT | {"email": "b@example.net", "is_problem_client": None}),
        (9, "bookings", BOOKING | {"session_start_time": "25:00"}), (10, "bookings", BOOKING | {"room_id": None}), (11, "bookings", BOOKING),
        (12, "bookings", BOOKING | {"total_price": 0.004}), (13, "clients", "{"), (14, "bookings", None),
        (15, "bookings", BOOKING | {"session_date": "2025-02-30"}), (16, "clients", CLIENT | {"email": "c@example.net", "notes": "n"}),
    ]
    folder, tables = str(tmp_path), studio(spark)
    got = results(apply_create_requests(log(spark, rows + rows[:3]), *tables, folder))
    assert {i: o for i, o in got.items() if o[1]} == {3: ("created", 8), 5: ("created", 41), 11: ("created", 42), 16: ("created", 9)}
    refused = {1: "unknown_reference", 2: "invalid", 4: "duplicate_email", 6: "invalid", 7: "duplicate_email", 8: "invalid", 9: "invalid",
               10: "unknown_reference", 12: "invalid", 13: "invalid", 14: "invalid", 15: "invalid"}
    assert {i: o for i, (o, new) in got.items() if not new} == refused

    later = [*rows, (17, "clients", CLIENT), (18, "bookings", BOOKING | {"client_id": 9}), (19, "clients", CLIENT | {"email": "d@example.net"})]
    again = results(apply_create_requests(log(spark, later), *tables, folder))
    assert again == {17: ("duplicate_email", None), 18: ("created", 43), 19: ("created", 10)}
    clients = {r.client_id: r for r in of_all_runs(spark, folder, "studio_clients").collect()}
    assert set(clients) == {8, 9, 10} and (clients[8].is_problem_client, clients[9].notes) == (False, "n")
    bookings = {r.booking_id: r for r in of_all_runs(spark, folder, "bookings").collect()}
    first = bookings[41]
    assert set(bookings) == {41, 42, 43} and (first.status, bookings[42].status) == ("confirmed", "new")
    assert (first.session_start_time, first.session_end_time, first.total_price) == (36000, 41400, Decimal("10.01"))
    assert first.created_at == first.updated_at == AT + dt.timedelta(seconds=5)
    audit = sorted((r.audit_id, r.operation, r.record_id) for r in of_all_runs(spark, folder, "audit_log").collect())
    assert audit == [(1, "INSERT", 41), (2, "INSERT", 42), (3, "INSERT", 43)]


def test_equals_one_request_after_another(spark, tmp_path):
    rng, rows = random.Random(3), []
    for i in range(1, 301):
        if rng.random() < 0.5:
            rows.append((i, "clients", CLIENT | {"email": f"u{rng.randrange(60)}@example.net", "phone": "1" * rng.choice([5, 20, 21])}))
        else:
            rows.append((i, "bookings", BOOKING | {"client_id": rng.randrange(1, 70), "total_price": rng.choice([1, 5, -1])}))
    emails, clients, last_client, last_booking, expected = {"old@example.net", "Ada@example.net"}, {1, 7}, 7, 40, {}
    for i, what, body in rows:
        if what == "clients":
            if len(body["phone"]) > 20:
                expected[i] = ("invalid", None)
            elif body["email"] in emails:
                expected[i] = ("duplicate_email", None)
            else:
                last_client += 1
                emails.add(body["email"])
                clients.add(last_client)
                expected[i] = ("created", last_client)
        elif body["total_price"] < 0:
            expected[i] = ("invalid", None)
        elif body["client_id"] not in clients:
            expected[i] = ("unknown_reference", None)
        else:
            last_booking += 1
            expected[i] = ("created", last_booking)
    rng.shuffle(rows)
    assert results(apply_create_requests(log(spark, rows), *studio(spark), str(tmp_path))) == expected
