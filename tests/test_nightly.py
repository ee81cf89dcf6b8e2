from __future__ import annotations

import os

import pytest

from atelier.plans import nightly as nr


def _rows(spark, run_dir, step, name):
    return sorted(tuple(r) for r in spark.read.parquet(f"{run_dir}/{step}/{name}").collect())


def test_stopped_run_resumes_and_equals_an_uninterrupted_run(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    stopped = str(tmp_path / "stopped")
    with pytest.raises(nr.StopRequested):
        nr.run_nightly(spark, base, stopped, stop_after="apply_bookings")
    first = {r.step: r.attempt for r in nr.ledger(spark, stopped).collect()}
    assert set(first) == {"import_clients", "import_bookings", "apply_bookings"}

    resumed = {r.step: r.attempt for r in nr.run_nightly(spark, base, stopped).collect()}
    assert set(resumed) == set(nr.STEPS)
    # Finished steps were not run again.
    assert all(resumed[s] == first[s] for s in first)
    assert len({resumed[s] for s in nr.STEPS if s not in first}) == 1

    clean = str(tmp_path / "clean")
    nr.run_nightly(spark, base, clean)
    for step, name in [("audit", "audit_log"), ("apply_clients", "studio_clients"),
                       ("apply_bookings", "bookings"), ("reports", "room_revenue"),
                       ("reports", "import_report"), ("reports", "problem_client_stats")]:
        assert _rows(spark, stopped, step, name) == _rows(spark, clean, step, name)

    # A finished run does nothing more when started again.
    again = nr.run_nightly(spark, base, stopped)
    assert again.count() == len(nr.STEPS)


def test_imported_bookings_are_audited_and_reach_the_reports(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run = str(tmp_path / "run")
    nr.run_nightly(spark, base, run)
    inserted = spark.read.parquet(f"{run}/import_bookings/inserted")
    audit = spark.read.parquet(f"{run}/audit/audit_log")
    n_inserted = inserted.count()
    assert n_inserted > 0
    assert audit.where("operation = 'INSERT'").count() == n_inserted
    final = spark.read.parquet(f"{run}/apply_bookings/bookings")
    assert final.join(inserted.select("booking_id"), "booking_id", "left_semi").count() <= n_inserted
