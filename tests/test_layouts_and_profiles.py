from __future__ import annotations

import datetime as dt
import glob
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from atelier.plans.request_profile import profile_request_bodies
from atelier.sources.tables import Tables, write_along_curve


def files_read(path, column, value):
    """How many files of a folder may hold a value, by their statistics."""
    read = 0
    for name in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(name).metadata
        at = meta.schema.names.index(column)
        groups = [meta.row_group(i).column(at).statistics for i in range(meta.num_row_groups)]
        read += any(g is None or not g.has_min_max or g.min <= value <= g.max for g in groups)
    return read


def test_rows_along_the_curve_serve_every_column(spark, sf001, tmp_path):
    bookings = Tables(spark, sf001).bookings
    columns = ["room_id", "session_date", "client_id"]
    write_along_curve(bookings, f"{tmp_path}/curve", columns, 64)
    bookings.repartitionByRange(64, *columns).sortWithinPartitions(*columns).write.parquet(f"{tmp_path}/sorted")
    written = spark.read.parquet(f"{tmp_path}/curve")
    assert written.count() == bookings.count() and written.exceptAll(bookings).isEmpty()
    one = bookings.orderBy("booking_id").first()
    curve, by_sort = ([files_read(f"{tmp_path}/{layout}", c, one[c]) for c in columns] for layout in ("curve", "sorted"))
    # A sort serves its last column badly; along the curve none needs more than half of the files.
    assert max(curve) <= 32 and curve[2] < by_sort[2] and sum(curve) < sum(by_sort)


def test_layout_keeps_rows_without_values(spark, tmp_path):
    rows = spark.createDataFrame([(None, None), (1, None), (1, dt.date(2025, 1, 1))] * 2, "a int, b date")
    write_along_curve(rows, f"{tmp_path}/rows", ["a", "b"], 2)
    assert sorted(map(str, spark.read.parquet(f"{tmp_path}/rows").collect())) == sorted(map(str, rows.collect()))


def values_in(value, path=""):
    """Every path inside a parsed value with its JSON type."""
    inner = {}
    if isinstance(value, dict):
        inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
    elif isinstance(value, list):
        inner = [(f"{path}[]", v) for v in value]
    for at, v in inner:
        kinds = [("boolean", bool), ("number", (int, float)), ("string", str), ("array", list), ("object", dict), ("null", type(None))]
        yield at, next(kind for kind, types in kinds if isinstance(v, types))
        yield from values_in(v, at)


# Bodies made up for the test.
BODIES = [
    '{"user_id": 1, "score": 2.5, "review": null}', '{"user_id": "1", "user_id": 7}', '{"genres": ["a", 1, null, ["b"], {"x": true}]}',
    '{"a": {"b": 1}, "a.b": 2, "items": [{"id": 1}, {"id": 2}]}', '{}', '[1]', '{"a": ', '{"a": 1} b', None, '"text"', '{"user_id": 123456789012345678901234567890}',
]


@pytest.mark.parametrize("made_up", [True, False])
def test_body_profile_equals_a_walk_through_every_body(spark, odd_dir, tmp_path, made_up):
    requests = Tables(spark, odd_dir).api_requests
    if made_up:
        rows = [(i, dt.datetime(2025, 1, 1), "POST /ratings", None, body) for i, body in enumerate(BODIES)]
        requests = spark.createDataFrame([*rows, rows[0]], requests.select("request_id", "received_at", "route", "target_id", "body").schema)
    counts, senders = Counter(), {}
    for r in requests.select("request_id", "route", "body").distinct().collect():
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        for path, kind in values_in(body) if isinstance(body, dict) else ():
            counts[r.route, path, kind] += 1
            senders.setdefault((r.route, path, kind), set()).add(r.request_id)
    found = {(r.route, r.path, r.json_type): r for r in profile_request_bodies(requests, str(tmp_path)).collect()}
    assert {k: (r.requests, r.value_count) for k, r in found.items()} == {k: (len(senders[k]), n) for k, n in counts.items()}
    if made_up:
        assert {k[1:] for k, r in found.items() if r.declared} == {("user_id", "number"), ("score", "number"), ("review", "null")}
    assert profile_request_bodies(requests.where(F.lit(False)), f"{tmp_path}/none").count() == 0
