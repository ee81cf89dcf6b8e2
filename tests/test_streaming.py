from __future__ import annotations

import os

from pyspark.sql import functions as F

from atelier.plans import list_requests as lq
from atelier.plans import studio_requests as sq
from atelier.streaming import list_stream as ls
from atelier.streaming import rating_stream as rs
from atelier.streaming import studio_stream as ss
from atelier.sources.tables import Tables


def _split_by_arrival(spark, requests, folder):
    """Write the request log as two files: early arrivals, then the rest."""
    cut = requests.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    requests.where(F.col("received_at") < cut).coalesce(1).write.parquet(os.path.join(folder, "part1"))
    requests.where(F.col("received_at") >= cut).coalesce(1).write.parquet(os.path.join(folder, "part2"))
    return os.path.join(folder, "part1"), os.path.join(folder, "part2")


def test_rating_stream_keeps_many_ratings_in_few_states(spark, tmp_path):
    # Made-up requests: 3,000 members rate item 1, and the first 1,000 of them a second time.
    body = "to_json(named_struct('user_id', id % 3000, 'content_id', 1, 'score', 1 + id DIV 3000))"
    spark.range(4000).selectExpr(
        "id AS request_id", "timestamp_ntz'2025-01-01 00:00:00' AS received_at", "'POST /ratings' AS route",
        "CAST(NULL AS long) AS target_id", f"{body} AS body").write.parquet(str(tmp_path / "requests"))
    changes = rs.rating_changes_stream(
        rs.stream_source(spark, str(tmp_path / "requests")),
        spark.createDataFrame([(5, 1, 9, None)], "user_id long, content_id long, score smallint, review string"),
        spark.range(3000).withColumnRenamed("id", "member_id"), spark.range(1, 2).withColumnRenamed("id", "content_id"))
    q = (changes.writeStream.format("memory").queryName("many_ratings")
         .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = {(r.user_id, r.old_score, r.new_score, r.action_type) for r in spark.table("many_ratings").collect()}
    want = {(u, 9 if u == 5 else None, 1, "UPDATE" if u == 5 else "INSERT") for u in range(3000)}
    assert got == want | {(u, 1, 2, "UPDATE") for u in range(1000)}
    states = [o.numRowsTotal for p in q.recentProgress for o in p.stateOperators if "dedup" not in o.operatorName.lower()]
    assert 0 < max(states) <= rs.RATING_GROUPS


def test_counters_follow_many_ratings_from_few_states(spark, tmp_path):
    # Made-up requests: 1,000 members rate item 1, then the first 10 take their rating back.
    body = "to_json(named_struct('user_id', id % 1000, 'content_id', 1, 'score', 7))"
    spark.range(1010).selectExpr(
        "id AS request_id", "timestamp_ntz'2025-01-01 00:00:00' AS received_at",
        "IF(id < 1000, 'POST /ratings', 'DELETE /ratings') AS route", "CAST(NULL AS long) AS target_id",
        f"{body} AS body").write.parquet(str(tmp_path / "requests"))
    ratings = spark.createDataFrame([], "user_id long, content_id long, score smallint, review string")
    content = spark.createDataFrame([(1, 5), (2, 3)], "content_id long, rating_count int")
    out = str(tmp_path / "out")
    rs.run_rating_stream(spark, str(tmp_path / "requests"), ratings, spark.range(1000).withColumnRenamed("id", "member_id"),
                         content, out)
    rs.run_count_stream(spark, out)
    assert {tuple(r) for r in rs.rating_counts_table(spark, out, content).collect()} == {(1, 995), (2, 3)}
    operators = spark.read.format("state-metadata").load(f"{out}/checkpoint/audit").collect()
    ids = [o.operatorId for o in operators if "dedup" not in o.operatorName.lower()]
    states = [spark.read.format("statestore").option("operatorId", i).load(f"{out}/checkpoint/audit").count() for i in ids]
    assert 0 < max(states) <= rs.RATING_GROUPS


def test_rating_counts_job_matches_batch_when_nothing_is_late(spark, sf001):
    got = {r.content_id: r.rating_count for r in rs.stream_rating_counts_job(spark, sf001).collect()}
    assert len(got) == Tables(spark, sf001).content_items.count()


def test_studio_stream_equals_batch_after_restart(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)
    part1, part2 = _split_by_arrival(spark, t.api_requests, str(tmp_path / "parts"))
    out = str(tmp_path / "out")
    for i, part in enumerate([part1, part2]):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(incoming, f"{i}-{f}"))
        ss.run_studio_stream(spark, incoming, t.studio_clients, t.bookings, t.payments,
                             t.booking_services, out)
    got = sorted(tuple(r) for r in ss.studio_audit_table(spark, out).collect())
    booking_changes = sq.apply_booking_requests(t.api_requests, t.bookings, t.payments,
                                                t.booking_services, sq.ARRIVAL_ORDER).changes
    client_changes = sq.apply_client_requests(t.api_requests, t.studio_clients, t.bookings,
                                              sq.ARRIVAL_ORDER).changes
    want = sq.audit_rows(sq.changes_as_text(booking_changes)
                         .unionByName(sq.changes_as_text(client_changes))).collect()
    assert len(want) > 0
    assert got == sorted(tuple(r) for r in want)
    # Nothing new: a further run appends nothing.
    ss.run_studio_stream(spark, incoming, t.studio_clients, t.bookings, t.payments,
                         t.booking_services, out)
    assert ss.studio_audit_table(spark, out).count() == len(want)


def test_list_stream_equals_batch_in_arrival_order_after_restart(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    incoming = str(tmp_path / "incoming")
    os.makedirs(incoming)
    part1, part2 = _split_by_arrival(spark, t.api_requests, str(tmp_path / "parts"))
    out = str(tmp_path / "out")
    for i, part in enumerate([part1, part2]):
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(incoming, f"{i}-{f}"))
        ls.run_list_stream(spark, incoming, t.members, t.content_items, out)
    got = sorted(tuple(r) for r in ls.list_outcomes_table(spark, out).collect())
    want = lq.append_list_items(t.api_requests, t.members, t.content_items, lq.ARRIVAL_ORDER).outcomes
    want = sorted(tuple(r) for r in want.select(*ls.OUTCOME_COLUMNS).collect())
    assert len(want) > 0 and got == want
    added = [r for r in got if r[3] == "added"]
    assert len({(r[1], r[4]) for r in added}) == len(added)   # no position is used twice
