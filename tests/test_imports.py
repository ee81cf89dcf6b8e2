from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from atelier.plans import imports as im
from atelier.sources.stored import of_all_runs
from atelier.sources.tables import Tables

STATUSES = {"new", "confirmed", "completed", "cancelled"}


def _files(uploads, prefix):
    files = {}
    for r in uploads:
        if r["file_name"].startswith(prefix) and r["file_name"].endswith(".csv"):
            files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    return files


def _rows(lines):
    header = next(csv.reader([lines[1].lstrip("\ufeff")]))
    for no in sorted(lines):
        if no == 1 or lines[no].strip() == "":
            continue
        fields = next(csv.reader([lines[no]]))
        yield no, {h: (fields[i] if i < len(fields) else None) for i, h in enumerate(header)}, header


def brute_clients(uploads, existing_emails, high):
    taken, out = set(existing_emails), {}
    for name, lines in sorted(_files(uploads, "uploads/clients_").items()):
        for no, row, header in _rows(lines):
            req = ["first_name", "last_name", "email", "phone"] + (
                ["is_problem_client"] if "is_problem_client" in header else [])
            if any(row.get(c) is None for c in req):
                reason = "missing_field"
            elif any(len(row[c]) > n for c, n in {"first_name": 100, "last_name": 100,
                                                  "email": 100, "phone": 20}.items()):
                reason = "too_long"
            elif row["email"] in taken:
                reason = "duplicate_email"
            else:
                reason = None
                taken.add(row["email"])
            out[(name, no)] = reason
    ids, n = {}, high
    for k in sorted(out):
        if out[k] is None:
            n += 1
            ids[k] = n
    return {k: ("imported" if v is None else "rejected", v, ids.get(k)) for k, v in out.items()}


def _plain_int(v):
    return re.fullmatch(r"\s*[+-]?[0-9]+\s*", v) is not None


def _date_ok(v):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return False
    try:
        dt.date.fromisoformat(v)
        return True
    except ValueError:
        return False


def _price_ok(v):
    if not re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*", v):
        return False
    try:
        p = Decimal(v.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return False
    return Decimal(0) < p < Decimal(100000000)


def brute_bookings(uploads, parents, high):
    time_re = r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?"
    out = {}
    for name, lines in sorted(_files(uploads, "uploads/bookings_").items()):
        for no, row, header in _rows(lines):
            must = im.BOOKING_IDS + ["session_date", "session_start_time", "session_end_time", "total_price"]
            if any(row.get(c) is None for c in must) or ("status" in header and row.get("status") is None):
                reason = "missing_field"
            elif (not all(_plain_int(row[c]) for c in im.BOOKING_IDS)
                  or not _date_ok(row["session_date"])
                  or not all(re.fullmatch(time_re, row[c]) for c in ("session_start_time", "session_end_time"))
                  or not _price_ok(row["total_price"])
                  or ("status" in header and row["status"] not in STATUSES)):
                reason = "bad_value"
            elif any(int(row[c]) not in parents[c] for c in im.BOOKING_IDS):
                reason = "unknown_reference"
            else:
                reason = None
            out[(name, no)] = reason
    ids, n = {}, high
    for k in sorted(out):
        if out[k] is None:
            n += 1
            ids[k] = n
    return {k: ("imported" if v is None else "rejected", v, ids.get(k)) for k, v in out.items()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_client_import_equals_line_by_line(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    res = im.import_clients_csv(t.csv_uploads, t.studio_clients)
    got = {(r.file_name, r.line_no): (r.outcome, r.reason, r.client_id) for r in res.outcomes.collect()}
    clients = t.studio_clients.select("client_id", "email").collect()
    want = brute_clients([r.asDict() for r in t.csv_uploads.collect()],
                         {r.email for r in clients if r.email is not None},
                         max(r.client_id for r in clients))
    assert got == want
    assert res.accepted.count() == sum(1 for v in want.values() if v[0] == "imported")


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_booking_import_equals_line_by_line(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    res = im.import_bookings_csv(t.csv_uploads, t.bookings, t.studio_clients, t.studio_rooms,
                                 t.staff_members, t.tariff_packages)
    got = {(r.file_name, r.line_no): (r.outcome, r.reason, r.booking_id) for r in res.outcomes.collect()}
    parents = {
        "client_id": {r[0] for r in t.studio_clients.select("client_id").collect()},
        "room_id": {r[0] for r in t.studio_rooms.select("room_id").collect()},
        "photographer_id": {r[0] for r in t.staff_members.select("staff_id").collect()},
        "tariff_package_id": {r[0] for r in t.tariff_packages.select("package_id").collect()},
    }
    high = t.bookings.agg({"booking_id": "max"}).first()[0]
    want = brute_bookings([r.asDict() for r in t.csv_uploads.collect()], parents, high)
    assert got == want
    acc = res.accepted.collect()
    assert all(r.session_start_time is not None and r.total_price > 0 for r in acc)


def test_import_report_balances(spark, sf001):
    t = Tables(spark, sf001)
    rows = im.import_report_job(spark, sf001).collect()
    per_file = {}
    for r in t.csv_uploads.where("line_no > 1 and trim(line) <> ''").collect():
        per_file[r.file_name] = per_file.get(r.file_name, 0) + 1
    for r in rows:
        if r.file_status == "loaded":
            assert r.imported + r.errors == per_file.get(r.file_name, 0)
        else:
            assert r.imported == r.errors == 0


def test_quoting_and_short_rows(spark):
    # Made-up upload: quoted names with doubled quotes, a short row, a BOM header.
    lines = [
        ("uploads/clients_x.csv", 1, "\ufefffirst_name,last_name,email,phone,is_problem_client"),
        ("uploads/clients_x.csv", 2, 'Ann,"O""Brien, jr",a@x.io,+1,TRUE'),
        ("uploads/clients_x.csv", 3, "Bob,Lee,b@x.io,"),
        ("uploads/clients_x.csv", 4, "Bob,Lee,b@x.io"),
        ("uploads/clients_x.csv", 5, "   "),
        ("uploads/clients_x.csv", 6, "Cy,Lee,a@x.io,,yes"),
        ("uploads/clients_y.txt", 1, "first_name,last_name,email,phone"),
    ]
    uploads = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    clients = spark.createDataFrame([(7, "z@x.io")], "client_id long, email string")
    res = im.import_clients_csv(uploads, clients)
    got = {r.line_no: (r.outcome, r.reason, r.client_id) for r in res.outcomes.collect()}
    assert got == {2: ("imported", None, 8), 3: ("rejected", "missing_field", None),
                   4: ("rejected", "missing_field", None), 6: ("rejected", "duplicate_email", None)}
    acc = res.accepted.first()
    assert (acc.last_name, acc.is_problem_client) == ('O"Brien, jr', True)
    assert [r.file_name for r in res.skipped_files.collect()] == ["uploads/clients_y.txt"]


def test_files_are_imported_once(spark, odd_dir, tmp_path):
    t, folder = Tables(spark, odd_dir), str(tmp_path)
    names = sorted(r.file_name for r in t.csv_uploads.where("file_name LIKE 'uploads/clients%'").select("file_name").distinct().collect())
    some = t.csv_uploads.where(f"file_name <= '{names[len(names) // 2]}'")
    first = im.import_new_files(some, t.studio_clients, folder, im.import_clients_csv)
    rest = im.import_new_files(t.csv_uploads, t.studio_clients, folder, im.import_clients_csv)
    at_once = im.import_clients_csv(t.csv_uploads, t.studio_clients).outcomes
    assert sorted(map(str, first.unionByName(rest).collect())) == sorted(map(str, at_once.collect()))
    assert im.import_new_files(t.csv_uploads, t.studio_clients, folder, im.import_clients_csv).count() == 0
    assert of_all_runs(spark, folder, "added").count() == at_once.where("outcome = 'imported'").count() > 0
