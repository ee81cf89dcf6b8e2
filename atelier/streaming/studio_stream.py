"""Client and booking requests as a stream, appending the studio audit log.

Pipeline:

1. ``readStream`` of the request files, studio routes only, replays dropped
   with ``dropDuplicates(request_id)``.  No watermark: a late request is
   applied when it arrives, never dropped.
2. ``foreachBatch`` applies each micro-batch with the batch jobs of
   :mod:`atelier.plans.studio_requests`, in arrival order (received_at,
   then request_id), to the *current* clients and bookings.  That state is
   the delivered table plus the change log of all earlier batches, which
   lives next to the output (``changes/<table>/batch_id=N``).  The e-mail
   rule needs every current client's address, so the state is a table, not
   per-key memory.
3. The batch's changes are written under its batch id (overwrite), then its
   audit rows, numbered after the rows of the earlier batches.  A batch
   replayed after a stop reads the same earlier batches and so writes the
   same files again: nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.plans import studio_requests as sq
from atelier.session import scratch_dir
from atelier.sources.requests import BOOKING_ROUTES, CLIENT_ROUTES
from atelier.sources.stored import stored
from atelier.sources.tables import SPECS, Tables, table_path
from atelier.streaming.rating_stream import single_file_glob, stream_source

AUDIT_COLUMNS = ["audit_id", "table_name", "operation", "record_id", "changed_by", "old_values",
                 "new_values", "change_timestamp"]


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (None before the first write)."""
    rows = stored(spark, path)
    return None if rows is None else rows.where(F.col("batch_id") < batch_id).drop("batch_id")


def _compacted(spark: SparkSession, out_dir: str, table: str, batch_id: int) -> DataFrame | None:
    """The latest change per record after all batches before ``batch_id``."""
    versions = stored(spark, f"{out_dir}/compacted/{table}")
    if versions is None:
        return None
    versions = versions.where(F.col("batch_id") < batch_id)
    last = versions.agg(F.max("batch_id")).first()[0]
    return None if last is None else versions.where(F.col("batch_id") == last).drop("batch_id")


def _compact(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Keep one change per record: the one applied last (an update's image or a delete).

    A later batch applies after all earlier ones, even where its requests bear an earlier time.
    """
    both = changes.withColumn("_batch", F.lit(1))
    if previous is not None:
        both = both.unionByName(previous.withColumn("_batch", F.lit(0)))
    latest = Window.partitionBy("record_id").orderBy(F.col("_batch").desc(), F.col("ts").desc(), F.col("request_id").desc())
    return both.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).drop("_n", "_batch")


def _current(base: DataFrame, compacted: DataFrame | None, key: str) -> DataFrame:
    if compacted is None:
        return base
    return sq.apply_changes(base, compacted, key, sq.ARRIVAL_ORDER)


def _batch_writer(clients: DataFrame, bookings: DataFrame, payments: DataFrame,
                  services: DataFrame, out_dir: str):
    client_cols = SPECS["studio_clients"].columns
    booking_cols = SPECS["bookings"].columns

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prior_bookings = _compacted(spark, out_dir, "bookings", batch_id)
        prior_clients = _compacted(spark, out_dir, "clients", batch_id)
        cur_bookings = _current(bookings.select(*booking_cols), prior_bookings, "booking_id")
        cur_clients = _current(clients.select(*client_cols), prior_clients, "client_id")
        booked = sq.apply_booking_requests(batch, cur_bookings, payments, services, sq.ARRIVAL_ORDER)
        client = sq.apply_client_requests(batch, cur_clients, bookings, sq.ARRIVAL_ORDER)
        written = {}
        for table, changes, prior in (("bookings", booked.changes, prior_bookings),
                                      ("clients", client.changes, prior_clients)):
            path = f"{out_dir}/changes/{table}/batch_id={batch_id}"
            changes.write.mode("overwrite").parquet(path)
            written[table] = spark.read.parquet(path)
            (_compact(prior, written[table]).write.mode("overwrite")
             .parquet(f"{out_dir}/compacted/{table}/batch_id={batch_id}"))
        text = sq.changes_as_text(written["bookings"]).unionByName(sq.changes_as_text(written["clients"]))
        prior = _earlier(spark, f"{out_dir}/audit", batch_id)
        first = 1 + (prior.count() if prior is not None else 0)
        (sq.audit_rows(text, first_id=first, keep_key=True)
         .write.mode("overwrite").parquet(f"{out_dir}/audit/batch_id={batch_id}"))

    return write


def run_studio_stream(spark: SparkSession, source_path: str, clients: DataFrame, bookings: DataFrame,
                      payments: DataFrame, services: DataFrame, out_dir: str) -> None:
    """Consume every request file present now (``availableNow``) and stop.

    Calling it again with the same ``out_dir`` resumes from the checkpoint:
    only files that arrived since are read, and the dedup state carries over.
    """
    requests = (stream_source(spark, source_path)
                .where(F.col("route").isin(*CLIENT_ROUTES, *BOOKING_ROUTES))
                .dropDuplicates(["request_id"]))
    q = (requests.writeStream.foreachBatch(_batch_writer(clients, bookings, payments, services, out_dir))
         .option("checkpointLocation", f"{out_dir}/checkpoint/studio")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def studio_audit_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/audit").select(*AUDIT_COLUMNS)


def stream_studio_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the whole request table through the studio jobs; return the audit log."""
    t = Tables(spark, base_dir)
    out = scratch_dir(spark, "studio-stream")
    run_studio_stream(spark, single_file_glob(table_path(base_dir, "api_requests")), t.studio_clients,
                      t.bookings, t.payments, t.booking_services, out)
    return studio_audit_table(spark, out)
