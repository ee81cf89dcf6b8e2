from __future__ import annotations

import dataclasses

from pyspark.sql import functions as F

from atelier.sources import generate as gen

COUNTS = gen.StudioCounts(clients=2000, staff=30, rooms=9, equipment=500, packages=12, services=10,
                          bookings=6000, payments=4000, booking_services=7000, maintenance=900)


def test_generated_tables_have_their_sizes_and_no_broken_reference(spark):
    report = {r.table_name: (r.rows, r.broken_references)
              for r in gen.generation_report(gen.generate_studio_tables(spark, COUNTS)).collect()}
    assert report["bookings"] == (6000, 0)
    assert report["maintenance_log"] == (900, 0)
    assert report["booking_services"] == (7000, 0)
    assert report["equipment"] == (500, 0)
    assert all(b == 0 for _, b in report.values())
    assert len(report) == 10


def test_same_seed_gives_same_rows_under_other_partitionings(spark, monkeypatch):
    small = dataclasses.replace(COUNTS, bookings=3000)
    first = gen.generate_studio_tables(spark, small, seed=5)["bookings"].collect()
    monkeypatch.setattr(gen, "ROWS_PER_PARTITION", 7)
    again = gen.generate_studio_tables(spark, small, seed=5)["bookings"]
    assert again.rdd.getNumPartitions() > 100
    assert sorted(again.collect()) == sorted(first)
    other = gen.generate_studio_tables(spark, small, seed=6)["bookings"].collect()
    assert sorted(other) != sorted(first)


def test_serials_stay_unique_past_a_hundred_thousand(spark):
    big = dataclasses.replace(COUNTS, equipment=120_000)
    eq = gen.generate_studio_tables(spark, big)["equipment"]
    stats = eq.agg(F.countDistinct("serial_number")).first()
    assert stats[0] == 120_000


def test_flags_and_choices_follow_their_rates(spark):
    clients = gen.generate_studio_tables(spark, dataclasses.replace(COUNTS, clients=50_000))["studio_clients"]
    share = clients.agg(F.avg(F.col("is_problem_client").cast("double"))).first()[0]
    assert 0.09 < share < 0.11
    statuses = {r[0] for r in gen.generate_studio_tables(spark, COUNTS)["bookings"]
                .select("status").distinct().collect()}
    assert statuses == set(gen.BOOKING_STATUSES)
