from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from atelier.plans import analytics as an
from atelier.plans import quality as q
from atelier.sources.tables import Tables
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql

SQL_CASES = {
    "validate_bookings": (q.validate_bookings_job, q.VALIDATE_BOOKINGS_SQL),
    "validate_clients": (q.validate_clients_job, q.VALIDATE_CLIENTS_SQL),
    "validate_ratings": (q.validate_ratings_job, q.VALIDATE_RATINGS_SQL),
    "validate_member_lists": (q.validate_member_lists_job, q.VALIDATE_MEMBER_LISTS_SQL),
    "client_duplicate_emails": (an.client_duplicate_emails_job, an.CLIENT_DUPLICATE_EMAILS_SQL),
    "room_day_conflicts": (an.room_day_conflicts_job, an.ROOM_DAY_CONFLICTS_SQL),
    "photographer_day_conflicts": (an.photographer_day_conflicts_job, an.PHOTOGRAPHER_DAY_CONFLICTS_SQL),
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    job, sql = SQL_CASES[name]
    assert_same_rows(rows_of_spark(job(spark, base)), rows_of_sql(base, sql))


def test_load_report(spark, sf001, odd_dir):
    rows = {r.table_name: r for r in q.load_typed_tables_job(spark, sf001).collect()}
    assert set(rows) == set(q.SPECS)
    assert all(r.schema_ok for r in rows.values())
    assert rows["bookings"].null_required == 0
    odd = {r.table_name: r for r in q.load_typed_tables_job(spark, odd_dir).collect()}
    assert sum(r.null_required for r in odd.values()) >= 0


def test_strict_load_stops_on_mismatch(spark, tmp_path):
    bad = tmp_path / "t"
    spark.createDataFrame([(1, "x")], "room_id string, name string").write.parquet(
        str(bad / "studio_rooms.parquet"))
    report = q.load_typed_tables(spark, str(bad), ["studio_rooms"], register=False).report.first()
    assert not report.schema_ok
    assert report.type_mismatches == ["room_id"]
    assert "capacity" in report.missing_columns
    with pytest.raises(q.SchemaMismatch):
        q.load_typed_tables(spark, str(bad), ["studio_rooms"], strict=True)


def _brute_clusters(clients):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for c in clients:
        e = re.sub(r"^\s+|\s+$", "", c["email"] or "").lower()
        d = re.sub(r"[^0-9]", "", c["phone"] or "")
        if c["email"] is not None and e:
            by_key["e:" + e].append(c["client_id"])
        if len(d) >= 7:
            by_key["p:" + d].append(c["client_id"])
    for ids in by_key.values():
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for c in {i for ids in by_key.values() for i in ids}:
        members[find(c)].append(c)
    return {c: (min(ids), len(ids)) for ids in members.values() if len(ids) > 1 for c in ids}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_identity_clusters_equal_union_find(spark, request, which):
    base = request.getfixturevalue(which)
    clients = Tables(spark, base).studio_clients
    got = {r.client_id: (r.cluster_id, r.cluster_size)
           for r in an.client_identity_clusters(clients).collect()}
    assert got == _brute_clusters([r.asDict() for r in clients.collect()])


def test_transitive_links(spark):
    # Made-up client rows: 1-2 share an e-mail, 2-3 share a phone, 4 is alone.
    clients = spark.createDataFrame(
        [(1, "A@x.io", "+7 900 111-22-33"), (2, " a@x.io", "8 900 555 66 77"),
         (3, "c@x.io", "89005556677"), (4, "d@x.io", "123")],
        "client_id long, email string, phone string")
    got = {r.client_id: (r.cluster_id, r.cluster_size) for r in an.client_identity_clusters(clients).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_sketches_within_bounds(spark, sf001):
    t = Tables(spark, sf001)
    import json

    exact = defaultdict(set)
    for r in t.ratings.select("content_id", "user_id").collect():
        if r.user_id is not None and r.content_id is not None:
            exact[r.content_id].add(r.user_id)
    for r in t.api_requests.where("route = 'POST /ratings'").collect():
        try:
            b = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        if isinstance(b, dict) and b.get("user_id") is not None and b.get("content_id") is not None:
            exact[b["content_id"]].add(b["user_id"])
    got = {r.content_id: r.raters for r in an.approx_raters_per_content(t.ratings, t.api_requests).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())

    prices = defaultdict(list)
    for r in t.bookings.where("status = 'completed'").select("room_id", "total_price").collect():
        prices[r.room_id].append(float(r.total_price))
    for r in an.approx_session_price_quantiles(t.bookings).collect():
        vals = sorted(prices[r.room_id])
        n = len(vals)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


def test_heavy_hitters(spark, sf001):
    import json

    t = Tables(spark, sf001)
    seen, counts = set(), Counter()
    for r in t.api_requests.where("route = 'POST /ratings'").collect():
        if r.request_id in seen:
            continue
        seen.add(r.request_id)
        try:
            b = json.loads(r.body)
        except (TypeError, ValueError):
            continue
        if isinstance(b, dict) and b.get("content_id") is not None:
            counts[b["content_id"]] += 1
    n = sum(counts.values())
    got = {r.content_id: r.requests for r in an.heavy_hitter_content(t.api_requests).collect()}
    assert {k for k, v in counts.items() if v >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(v - counts[k]) <= 0.001 * n for k, v in got.items())


def test_components_of_a_long_chain_converge_quickly(spark):
    # Node i shares key i with node i + 1: one component of 300 nodes, listed in reverse
    # so the least label has to travel the whole chain.
    n = 300
    edges = spark.range(1, n + 1).select(
        F.col("id").alias("client_id"), F.concat(F.lit("k"), F.col("id")).alias("key")).unionByName(
        spark.range(2, n + 1).select(F.col("id").alias("client_id"),
                                     F.concat(F.lit("k"), F.col("id") - 1).alias("key")))
    labels = an.connected_components(edges.select((F.lit(n + 1) - F.col("client_id")).alias("client_id"),
                                                  "key"))
    got = labels.agg(F.count("*"), F.countDistinct("label"), F.min("label")).first()
    assert tuple(got) == (n, 1, 1)
