from __future__ import annotations

import json

import pytest

from atelier.plans import list_requests as lq
from atelier.sources import requests as rq
from atelier.sources.tables import Tables
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql


def brute_force_lists(requests, members, content):
    """Apply list appends one at a time."""
    lists = {}
    for m in members:
        for lst in m["lists"] or []:
            lists[lst["list_id"]] = {i["content_id"]: i["position"] for i in lst["items"] or []}
    seen, out = set(), {}
    for req in sorted(requests, key=lambda r: r["request_id"]):
        if req["route"] != "POST /lists/items" or req["request_id"] in seen:
            continue
        seen.add(req["request_id"])
        try:
            body = json.loads(req["body"]) if req["body"] is not None else None
        except ValueError:
            body = None
        lid = req["target_id"]
        cid = body.get("content_id") if isinstance(body, dict) else None
        if not isinstance(body, dict):
            res = ("bad_body", None)
        elif lid is None or lid not in lists:
            res = ("unknown_list", None)
        elif cid is None or cid not in content:
            res = ("unknown_content", None)
        elif cid in lists[lid]:
            res = ("duplicate", None)
        else:
            pos = 1 + max([p for p in lists[lid].values() if p is not None], default=0)
            lists[lid][cid] = pos
            res = ("added", pos)
        out[req["request_id"]] = (lid, cid) + res
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_list_appends_equal_one_at_a_time(spark, request, which):
    base = request.getfixturevalue(which)
    t = Tables(spark, base)
    got = {r.request_id: (r.list_id, r.content_id, r.outcome, r.position)
           for r in lq.append_list_items(t.api_requests, t.members, t.content_items).outcomes.collect()}
    want = brute_force_lists(
        [r.asDict() for r in t.api_requests.collect()],
        [r.asDict(recursive=True) for r in t.members.collect()],
        {r.content_id for r in t.content_items.select("content_id").collect()},
    )
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_cascade_delete_counts(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(lq.cascade_delete_members_job(spark, base)),
                     rows_of_sql(base, lq.CASCADE_DELETE_MEMBERS_SQL))


def test_cascade_leaves_no_orphans(spark, sf001):
    t = Tables(spark, sf001)
    res = lq.cascade_delete_members(t.members, t.ratings, lq.DELETE_MEMBER_IDS)
    assert res.members.where("member_id in (1, 2, 3)").count() == 0
    assert res.ratings.where("user_id in (1, 2, 3)").count() == 0
    kept = res.ratings.count() + dict(rows_of_spark(res.report))["ratings"]
    assert kept == t.ratings.count()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_validate_api_requests(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same_rows(rows_of_spark(rq.validate_api_requests_job(spark, base)),
                     rows_of_sql(base, rq.VALIDATE_API_REQUESTS_SQL))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_list_appends_in_arrival_order_equal_one_at_a_time(spark, request, which):
    t = Tables(spark, request.getfixturevalue(which))
    requests = [r.asDict() for r in t.api_requests.collect()]
    first_copy = {}
    for r in requests:
        first_copy.setdefault(r["request_id"], r)
    arrival = sorted(first_copy.values(), key=lambda r: (r["received_at"], r["request_id"]))
    rank = {r["request_id"]: i for i, r in enumerate(arrival, start=1)}
    want = brute_force_lists(
        [dict(r, request_id=rank[r["request_id"]]) for r in requests],
        [r.asDict(recursive=True) for r in t.members.collect()],
        {r.content_id for r in t.content_items.select("content_id").collect()},
    )
    res = lq.append_list_items(t.api_requests, t.members, t.content_items, lq.ARRIVAL_ORDER)
    got = {rank[r.request_id]: (r.list_id, r.content_id, r.outcome, r.position)
           for r in res.outcomes.collect()}
    assert got == want
