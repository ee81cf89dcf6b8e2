from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from atelier.plans import payment_ledger
from atelier.plans.booking_history import booking_versions, bookings_after
from atelier.plans.payment_ledger import post_daily_payments
from atelier.plans.studio_requests import apply_booking_requests
from atelier.plans.studio_updates import merge_duplicate_clients, reprice_open_bookings
from atelier.sources.stored import of_all_runs, of_last_run, stored
from atelier.sources.tables import SPECS, Tables

NOW = dt.datetime(2026, 1, 1)


def table(spark, name, rows):
    """Rows of a declared table; columns that a row leaves out are null."""
    schema = SPECS[name].schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def payment(number, day, **other):
    return {
        "payment_id": number, "booking_id": 1, "amount": Decimal("5.00"), "payment_method": "cash", "status": "pending",
        "payment_date": day and dt.datetime(2025, 3, day, 23, 59),
    } | other


def test_one_bad_payment_refuses_its_day_until_it_is_mended(spark, tmp_path):
    folder, bookings = str(tmp_path), table(spark, "bookings", [{"booking_id": 1}, {"booking_id": 2}])
    rows = [payment(1, 1), payment(2, 1, notes="a"), payment(3, 2), payment(4, 2, amount=Decimal(0)), payment(5, 3, status="Pending"),
            payment(6, 4, payment_method=None), payment(7, 5, booking_id=9), payment(8, None), payment(9, 6, booking_id=2)]
    posted = {r.record_id: r for r in post_daily_payments(table(spark, "payments", rows), bookings, folder, NOW).collect()}
    assert set(posted) == {1, 2, 9} and {r.audit_id for r in posted.values()} == {1, 2, 3}
    image = json.loads(posted[2].new_values)
    assert set(image) == set(SPECS["payments"].columns) and (image["notes"], image["created_at"]) == ("a", None)
    assert dt.datetime.fromisoformat(image["payment_date"]) == dt.datetime(2025, 3, 1, 23, 59)
    refused = {r.payment_id: r.faults for r in of_last_run(spark, folder, "refused").collect()}
    assert refused == {4: ["amount"], 5: ["status"], 6: ["payment_method"], 7: ["booking_id"], 8: ["payment_date"]}
    assert post_daily_payments(table(spark, "payments", rows), bookings, folder, NOW).count() == 0
    rows[3]["amount"] = Decimal(1)
    mended = post_daily_payments(table(spark, "payments", rows), bookings, folder, NOW).collect()
    assert {(r.record_id, r.audit_id) for r in mended} == {(3, 4), (4, 5)}
    assert of_all_runs(spark, folder, "ledger").count() == of_all_runs(spark, folder, "audit_log").count() == 5


def test_a_stop_between_ledger_and_audit_log_posts_nothing(spark, tmp_path, monkeypatch):
    folder, bookings = str(tmp_path), table(spark, "bookings", [{"booking_id": 1}])
    payments = table(spark, "payments", [payment(1, 1)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(payment_ledger, "audit_rows", stop)
        with pytest.raises(RuntimeError):
            post_daily_payments(payments, bookings, folder, NOW)
    assert of_all_runs(spark, folder, "ledger") is None
    assert post_daily_payments(payments, bookings, folder, NOW).count() == of_all_runs(spark, folder, "ledger").count() == 1


def test_a_failed_read_is_not_taken_for_an_absent_table(spark, tmp_path):
    assert stored(spark, f"{tmp_path}/absent") is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_bytes(b"not parquet")
    with pytest.raises(Exception, match="(?i)footer|parquet"):
        stored(spark, f"{tmp_path}/broken").count()


def test_versions_give_the_bookings_after_any_request(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)

    def run(requests):
        return apply_booking_requests(requests, t.bookings, t.payments, t.booking_services)

    result = run(t.api_requests)
    versions = booking_versions(t.bookings, result.changes, str(tmp_path))
    rows = versions.orderBy("booking_id", "version").collect()
    assert [r.version for r in rows if r.from_request is None] == [1] * t.bookings.count()
    for one, following in zip(rows, rows[1:]):
        if following.version > 1:
            assert (following.booking_id, following.version, following.from_request) == (one.booking_id, one.version + 1, one.to_request)
            assert one.ended_by == "update"
        else:
            assert one.ended_by in (None, "delete") and (one.to_request is None) == (one.ended_by is None)
    assert any(r.ended_by == "delete" for r in rows) and max(r.version for r in rows) > 1
    ids = [r.request_id for r in t.api_requests.select("request_id").distinct().orderBy("request_id").collect()]
    columns = ["booking_id", "status", "total_price", "notes"]
    for request in (ids[0] - 1, ids[len(ids) // 2], ids[-1]):
        replayed = run(t.api_requests.where(F.col("request_id") <= request)).table.select(*columns)
        then = bookings_after(versions, request).select(*columns)
        assert sorted(map(str, replayed.collect())) == sorted(map(str, then.collect()))


def test_merged_clients_leave_their_bookings_to_the_keeper(spark, tmp_path):
    emails = {1: "a@b.c", 2: " A@B.C\t", 3: "ä@b.c", 4: "Ä@B.c", 5: " ", 6: "", 7: None, 8: "a@b.c", 9: "x@b.c"}
    clients = table(spark, "studio_clients", [{"client_id": i, "email": e} for i, e in emails.items()])
    owners = [2, 2, 1, 8, 5, 9, None]
    bookings = table(spark, "bookings", [{"booking_id": i, "client_id": c, "notes": "n"} for i, c in enumerate(owners)])
    merged = merge_duplicate_clients(clients, bookings, str(tmp_path), NOW)
    assert sorted(map(tuple, merged.collect())) == [(2, 1, 2), (4, 3, 0), (8, 1, 1)]
    left, moved = of_last_run(spark, str(tmp_path), "studio_clients"), of_last_run(spark, str(tmp_path), "bookings")
    assert sorted(r.client_id for r in left.collect()) == [1, 3, 5, 6, 7, 9]
    found = {r.booking_id: (r.client_id, r.updated_at, r.notes) for r in moved.collect()}
    assert found == {i: (1, NOW, "n") if c in (2, 8) else (c, None, "n") for i, c in enumerate(owners)}
    audit = of_last_run(spark, str(tmp_path), "audit_log").orderBy("record_id").collect()
    assert [(r.record_id, r.operation, json.loads(r.old_values)["client_id"], json.loads(r.new_values)["client_id"]) for r in audit] == [
        (0, "UPDATE", 2, 1), (1, "UPDATE", 2, 1), (3, "UPDATE", 8, 1)]
    assert merge_duplicate_clients(left, moved, str(tmp_path), NOW).count() == 0


def test_open_bookings_take_the_price_of_package_and_services(spark, tmp_path):
    day, price = dt.date(2026, 1, 1), Decimal("7.00")
    rows = [("new", day, 1), ("confirmed", day, 9), ("confirmed", day, 1), ("completed", day, 1), ("new", dt.date(2025, 12, 31), 1), ("new", day, 2), ("new", day, None)]
    bookings = table(spark, "bookings", [
        {"booking_id": i, "status": s, "session_date": d, "tariff_package_id": p, "total_price": price} for i, (s, d, p) in enumerate(rows)])
    packages = table(spark, "tariff_packages", [{"package_id": 1, "base_price": Decimal(10)}, {"package_id": 2, "base_price": Decimal("99999999.99")}])
    services = table(spark, "booking_services", [
        {"booking_service_id": i, "booking_id": b, "quantity": 3, "service_price": Decimal(p)} for i, (b, p) in enumerate([(0, 1), (0, 1), (3, 5), (5, 1), (6, 4)])])
    prices = {r.booking_id: (r.old_price, r.new_price) for r in reprice_open_bookings(bookings, packages, services, str(tmp_path), NOW).collect()}
    assert prices == {0: (price, 12), 1: (price, price), 2: (price, 10), 5: (price, price), 6: (price, 4)}
    assert {r.booking_id for r in of_last_run(spark, str(tmp_path), "refused").collect()} == {1, 5}
    new = of_last_run(spark, str(tmp_path), "bookings")
    assert {r.booking_id: (r.total_price, r.updated_at) for r in new.collect()} == {
        i: (prices[i][1], NOW) if i in prices else (price, None) for i in range(len(rows))}
    assert of_last_run(spark, str(tmp_path), "audit_log").count() == 5
    again = reprice_open_bookings(new, packages, services, str(tmp_path), NOW)
    assert again.where("old_price <> new_price").isEmpty()
