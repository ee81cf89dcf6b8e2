from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from atelier.plans import studio_requests as sq
from pyspark.sql import Window
from pyspark.sql import functions as F

from atelier.sources.tables import Tables
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql

STATUSES = {"new", "confirmed", "completed", "cancelled"}


def _body(text):
    if text is None:
        return None
    try:
        v = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _distinct(requests, routes):
    seen, out = set(), []
    for r in sorted(requests, key=lambda r: r["request_id"]):
        if r["route"] in routes and r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return out


def brute_bookings(requests, bookings, paid):
    state = {b["booking_id"]: dict(b) for b in bookings}
    out = {}
    for r in _distinct(requests, sq.BOOKING_ROUTES):
        bid = r["target_id"]
        if bid not in state:
            res = "not_found"
        elif r["route"] == "DELETE /bookings":
            if bid in paid:
                res = "blocked"
            else:
                del state[bid]
                res = "deleted"
        else:
            body = _body(r["body"])
            if body is None:
                res = "bad_body"
            else:
                patch = {k: body[k] for k in sq.BOOKING_FIELDS if k in body}
                bad = False
                if "status" in patch and patch["status"] not in STATUSES:
                    bad = True
                if "total_price" in patch:
                    p = patch["total_price"]
                    if p is None or isinstance(p, (bool, str)):
                        bad = True
                    else:
                        p = Decimal(str(p)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                        bad = bad or not (Decimal(0) < p < Decimal(100000000))
                        patch["total_price"] = p
                if bad:
                    res = "invalid"
                elif all(state[bid][k] == v for k, v in patch.items()):
                    res = "unchanged"
                else:
                    state[bid].update(patch)
                    state[bid]["updated_at"] = r["received_at"]
                    res = "updated"
        out[r["request_id"]] = (bid, res)
    return out, state


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_booking_requests_equal_one_at_a_time(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    res = sq.apply_booking_requests(t.api_requests, t.bookings, t.payments, t.booking_services)
    got = {r.request_id: (r.booking_id, r.outcome) for r in res.outcomes.collect()}
    want, state = brute_bookings([r.asDict() for r in t.api_requests.collect()],
                                 [r.asDict() for r in t.bookings.collect()],
                                 {r.booking_id for r in t.payments.select("booking_id").collect()})
    assert got == want
    table = {r.booking_id: r.asDict() for r in res.table.collect()}
    assert table == state
    assert res.extra.join(res.changes.where("op = 'DELETE'").selectExpr("record_id as booking_id"),
                          "booking_id", "left_semi").count() == 0


def brute_clients(requests, clients, booked):
    state = {c["client_id"]: dict(c) for c in clients}
    out = {}
    email_re = re.compile(r"^[^\s@]+@[^\s@]+\.[^\s@]+$")
    for r in _distinct(requests, sq.CLIENT_ROUTES):
        cid = r["target_id"]
        if cid not in state:
            res = "not_found"
        elif r["route"] == "DELETE /clients":
            if cid in booked:
                res = "blocked"
            else:
                del state[cid]
                res = "deleted"
        else:
            body = _body(r["body"])
            if body is None:
                res = "bad_body"
            else:
                patch = {k: body[k] for k in sq.CLIENT_FIELDS if k in body}
                limits = {"first_name": 100, "last_name": 100, "email": 100, "phone": 20}
                bad = any(k in patch and (patch[k] is None or len(patch[k]) > n) for k, n in limits.items())
                bad = bad or ("email" in patch and not (isinstance(patch["email"], str)
                                                        and email_re.match(patch["email"])))
                if bad:
                    res = "invalid"
                elif "email" in patch and any(o != cid and s["email"] == patch["email"]
                                              for o, s in state.items()):
                    res = "duplicate_email"
                elif all(state[cid][k] == v for k, v in patch.items()):
                    res = "unchanged"
                else:
                    state[cid].update(patch)
                    state[cid]["updated_at"] = r["received_at"]
                    res = "updated"
        out[r["request_id"]] = (cid, res)
    return out, state


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_client_requests_equal_one_at_a_time(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    res = sq.apply_client_requests(t.api_requests, t.studio_clients, t.bookings)
    got = {r.request_id: (r.client_id, r.outcome) for r in res.outcomes.collect()}
    want, state = brute_clients([r.asDict() for r in t.api_requests.collect()],
                                [r.asDict() for r in t.studio_clients.collect()],
                                {r.client_id for r in t.bookings.select("client_id").collect()})
    assert got == want
    assert {r.client_id: r.asDict() for r in res.table.collect()} == state


def test_email_conflicts_chain(spark):
    # Made-up clients and requests: client 2 takes the address client 1 gives up,
    # then client 3 tries to take it too.
    clients = spark.createDataFrame(
        [(1, "A", "B", "a@x.io", "1", False, None, None, None),
         (2, "C", "D", "c@x.io", "2", False, None, None, None),
         (3, "E", "F", "e@x.io", "3", False, None, None, None)],
        sq.SPECS["studio_clients"].schema)
    ts = dt.datetime(2025, 1, 1)
    requests = spark.createDataFrame(
        [(1, ts, "PATCH /clients", 2, '{"email": "a@x.io"}'),
         (2, ts, "PATCH /clients", 1, '{"email": "z@x.io"}'),
         (3, ts, "PATCH /clients", 2, '{"email": "a@x.io"}'),
         (4, ts, "PATCH /clients", 3, '{"email": "a@x.io"}'),
         (5, ts, "PATCH /clients", 1, '{"email": "c@x.io"}'),
         (6, ts, "DELETE /clients", 2, None),
         (7, ts, "PATCH /clients", 3, '{"email": "c@x.io", "phone": null}')],
        sq.SPECS["api_requests"].schema)
    bookings = spark.createDataFrame([], sq.SPECS["bookings"].schema)
    got = {r.request_id: r.outcome
           for r in sq.apply_client_requests(requests, clients, bookings).outcomes.collect()}
    assert got == {1: "duplicate_email", 2: "updated", 3: "updated", 4: "duplicate_email",
                   5: "updated", 6: "deleted", 7: "invalid"}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_bulk_status_update(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(sq.bulk_status_update_job(spark, base)),
                     rows_of_sql(base, sq.BULK_STATUS_UPDATE_SQL))


def test_audit_trail_shapes(spark, sf001):
    audit = sq.studio_audit_trail_job(spark, sf001).cache()
    rows = audit.collect()
    assert len({r.audit_id for r in rows}) == len(rows)
    assert {(r.table_name, r.operation) for r in rows} <= {
        ("bookings", "INSERT"), ("bookings", "UPDATE"), ("bookings", "DELETE"), ("clients", "UPDATE")}
    for r in rows:
        if r.operation == "INSERT":
            assert r.old_values is None and json.loads(r.new_values)["booking_id"] == r.record_id
            assert r.change_timestamp == dt.datetime(2026, 1, 1)
        if r.operation == "DELETE":
            assert r.new_values is None and json.loads(r.old_values)
        if r.operation == "UPDATE":
            old, new = json.loads(r.old_values), json.loads(r.new_values)
            assert set(old) == set(new) and "notes" in old
    latest = sq.latest_studio_audit_job(spark, sf001).collect()
    assert len(latest) <= 100
    assert [r.change_timestamp for r in latest] == sorted((r.change_timestamp for r in latest), reverse=True)
    recent = sq.recent_studio_audit_job(spark, sf001).collect()
    assert all(r.change_timestamp >= dt.datetime(2025, 12, 24) for r in recent)


def test_bucketed_look_back_equals_the_single_window(spark, sf001, monkeypatch):
    from atelier.operators import sequential as seq

    def single_window(key, order):
        before = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return lambda df, values: df.select(
            "*", *[F.last(v, ignorenulls=True).over(before).alias(k) for k, v in values.items()])

    t = Tables(spark, sf001)
    for order in (sq.REQUEST_ORDER, sq.ARRIVAL_ORDER):
        found = []
        for look_back in (seq._look_back, single_window):
            with monkeypatch.context() as patch:
                patch.setattr(seq, "_look_back", look_back)
                result = sq.apply_booking_requests(t.api_requests, t.bookings, t.payments, t.booking_services, order)
                found.append(sorted(rows_of_spark(result.outcomes), key=str))
        assert found[0] and found[0] == found[1]


def test_a_booking_price_is_rounded_once(spark, sf001):
    # Made-up patches: both prices lie just below the half cent.
    t = Tables(spark, sf001)
    one = t.bookings.orderBy("booking_id").limit(1).withColumn("total_price", F.lit("1.00").cast("decimal(10,2)"))
    key = one.first()["booking_id"]
    bodies = ['{"total_price": 1.00499999999}', '{"total_price": 0.00499999999}']
    requests = spark.createDataFrame(
        [(i + 1, "PATCH /bookings", key, body) for i, body in enumerate(bodies)], "request_id long, route string, target_id long, body string"
    ).withColumn("received_at", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    out = sq.apply_booking_requests(requests, one, t.payments.limit(0), t.booking_services.limit(0)).outcomes
    assert [r.outcome for r in out.orderBy("request_id").collect()] == ["unchanged", "invalid"]
