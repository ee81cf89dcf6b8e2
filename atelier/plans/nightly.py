"""The studio's nightly run: imports, queued requests, audit rows, reports.

Steps, in order, each writing Parquet under ``<run_dir>/<step>``:

==================  =========================================================
import_clients      client CSV uploads -> clients table, quarantine
import_bookings     booking CSV uploads -> bookings table, quarantine, inserts
apply_bookings      booking PATCH/DELETE requests -> bookings, services, changes
apply_clients       client PATCH/DELETE requests -> clients, changes
audit               audit rows of imports and requests
reports             room revenue, photographer income, packages, problem
                    clients, payment reconciliation, import report
==================  =========================================================

Every step reads what earlier steps *wrote*, never their plans, so a step's
lineage starts at Parquet files in the shared run folder: a lost executor
recomputes at most one step's tasks, and a stopped run restarts from files.
A step counts as finished once its row is in ``<run_dir>/_ledger``, which
is appended only after all of the step's writes succeeded.  Running again
with the same ``run_dir`` skips finished steps; an interrupted step is
redone from the start, and since every step overwrites its own outputs the
result is the same as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.plans import imports as im
from atelier.plans import studio_reports as sr
from atelier.plans import studio_requests as sq
from atelier.session import scratch_dir
from atelier.sources.stored import stored
from atelier.sources.tables import SPECS, Tables

STEPS = ["import_clients", "import_bookings", "apply_bookings", "apply_clients", "audit", "reports"]
LEDGER_SCHEMA = "step string, attempt string, outputs long, rows_written long, finished_at timestamp"


class StopRequested(RuntimeError):
    """Raised to stop a run after a named step (used to rehearse restarts)."""


class _Run:
    def __init__(self, spark: SparkSession, base_dir: str, run_dir: str, run_time: dt.datetime,
                 attempt: str):
        self.spark = spark
        self.t = Tables(spark, base_dir)
        self.dir = run_dir.rstrip("/")
        self.run_time = run_time
        self.attempt = attempt
        self.written: dict[str, int] = {}

    def path(self, step: str, name: str) -> str:
        return f"{self.dir}/{step}/{name}"

    def write(self, step: str, name: str, df: DataFrame) -> None:
        path = self.path(step, name)
        df.write.mode("overwrite").parquet(path)
        self.written[name] = self.spark.read.parquet(path).count()

    def read(self, step: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(step, name))

    # -- steps ---------------------------------------------------------------

    def import_clients(self) -> None:
        t = self.t
        res = im.import_clients_csv(t.csv_uploads, t.studio_clients, self.run_time)
        cols = SPECS["studio_clients"].columns
        self.write("import_clients", "outcomes", res.outcomes)
        self.write("import_clients", "quarantine", res.rejected)
        self.write("import_clients", "studio_clients",
                   t.studio_clients.select(*cols).unionByName(res.accepted.select(*cols)))

    def import_bookings(self) -> None:
        t = self.t
        clients = self.read("import_clients", "studio_clients")
        res = im.import_bookings_csv(t.csv_uploads, t.bookings, clients, t.studio_rooms,
                                     t.staff_members, t.tariff_packages, self.run_time)
        cols = SPECS["bookings"].columns
        self.write("import_bookings", "outcomes", res.outcomes)
        self.write("import_bookings", "quarantine", res.rejected)
        self.write("import_bookings", "bookings",
                   t.bookings.select(*cols).unionByName(res.accepted.select(*cols)))
        self.write("import_bookings", "inserted", res.accepted.select(*cols))

    def apply_bookings(self) -> None:
        t = self.t
        bookings = self.read("import_bookings", "bookings")
        res = sq.apply_booking_requests(t.api_requests, bookings, t.payments, t.booking_services)
        self.write("apply_bookings", "outcomes", res.outcomes)
        self.write("apply_bookings", "changes", res.changes)
        self.write("apply_bookings", "bookings", res.table)
        self.write("apply_bookings", "booking_services", res.extra)

    def apply_clients(self) -> None:
        t = self.t
        clients = self.read("import_clients", "studio_clients")
        bookings = self.read("apply_bookings", "bookings")
        res = sq.apply_client_requests(t.api_requests, clients, bookings)
        self.write("apply_clients", "outcomes", res.outcomes)
        self.write("apply_clients", "changes", res.changes)
        self.write("apply_clients", "studio_clients", res.table)

    def audit(self) -> None:
        inserted = self.read("import_bookings", "inserted")
        changes = im.booking_insert_changes(inserted, self.run_time)
        for step in ("apply_bookings", "apply_clients"):
            changes = changes.unionByName(sq.changes_as_text(self.read(step, "changes")))
        self.write("audit", "audit_log", sq.audit_rows(changes))

    def reports(self) -> None:
        t = self.t
        bookings = self.read("apply_bookings", "bookings")
        clients = self.read("apply_clients", "studio_clients")
        self.write("reports", "room_revenue", sr.room_revenue(t.studio_rooms, bookings))
        self.write("reports", "photographer_income_all_time",
                   sr.photographer_income_all_time(t.staff_members, bookings))
        self.write("reports", "popular_packages", sr.popular_packages(t.tariff_packages, bookings))
        self.write("reports", "problem_client_stats", sr.problem_client_stats(clients, bookings))
        self.write("reports", "payment_reconciliation", sr.payment_reconciliation(bookings, t.payments))
        self.write("reports", "import_report",
                   im.import_report(t.csv_uploads, self.read("import_clients", "outcomes"),
                                    self.read("import_bookings", "outcomes")))


def ledger(spark: SparkSession, run_dir: str) -> DataFrame:
    """Finished steps of a run (empty before the first one finishes)."""
    steps = stored(spark, f"{run_dir.rstrip('/')}/_ledger")
    return spark.createDataFrame([], LEDGER_SCHEMA) if steps is None else steps


def run_nightly(spark: SparkSession, base_dir: str, run_dir: str,
                run_time: dt.datetime = im.DEFAULT_RUN_TIME, stop_after: str | None = None
                ) -> DataFrame:
    """Run the steps not yet finished in ``run_dir``; return the ledger.

    ``stop_after`` stops the run right after that step is recorded.
    """
    attempt = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    run = _Run(spark, base_dir, run_dir, run_time, attempt)
    done = {r["step"] for r in ledger(spark, run_dir).select("step").collect()}
    actions: dict[str, Callable[[], None]] = {s: getattr(run, s) for s in STEPS}
    for step in STEPS:
        if step not in done:
            run.written = {}
            actions[step]()
            row = [(step, attempt, len(run.written), sum(run.written.values()),
                    dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
            spark.createDataFrame(row, LEDGER_SCHEMA).write.mode("append").parquet(f"{run.dir}/_ledger")
        if step == stop_after:
            raise StopRequested(step)
    return ledger(spark, run_dir)


def nightly_studio_run_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One full nightly run in a fresh folder under the shared checkpoint folder."""
    return run_nightly(spark, base_dir, scratch_dir(spark, "nightly"))
