"""List appends as a stream, in arrival order, surviving restarts.

``readStream`` of the request files keeps ``POST /lists/items`` requests and
drops replayed request ids.  Each micro-batch is applied by
:func:`atelier.plans.list_requests.append_list_items` in arrival order
(received_at, then request_id) on top of the members' lists plus the items
appended by earlier batches.  Those appended items are the stream's state:
an append-only log under ``added/batch_id=N``, as large as the number of
items actually added.  Outcomes and appended items are written under the
batch id (overwrite), so a batch replayed after a stop writes the same
files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.plans import list_requests as lq
from atelier.session import scratch_dir
from atelier.sources.requests import LIST_ROUTES
from atelier.sources.stored import stored
from atelier.sources.tables import Tables, table_path
from atelier.streaming.rating_stream import single_file_glob, stream_source

OUTCOME_COLUMNS = ["request_id", "list_id", "content_id", "outcome", "position"]


def _added_before(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame | None:
    added = stored(spark, f"{out_dir}/added")
    return None if added is None else added.where(F.col("batch_id") < batch_id).drop("batch_id")


def _batch_writer(members: DataFrame, content: DataFrame, out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        res = lq.append_list_items(batch, members, content, lq.ARRIVAL_ORDER,
                                   _added_before(spark, out_dir, batch_id))
        outcomes_path = f"{out_dir}/outcomes/batch_id={batch_id}"
        res.outcomes.write.mode("overwrite").parquet(outcomes_path)
        (spark.read.parquet(outcomes_path).where(F.col("outcome") == "added")
         .select("list_id", "content_id", "position")
         .write.mode("overwrite").parquet(f"{out_dir}/added/batch_id={batch_id}"))

    return write


def run_list_stream(spark: SparkSession, source_path: str, members: DataFrame, content: DataFrame,
                    out_dir: str) -> None:
    """Consume every request file present now (``availableNow``) and stop; rerun to resume."""
    requests = (stream_source(spark, source_path).where(F.col("route").isin(*LIST_ROUTES))
                .dropDuplicates(["request_id"]))
    q = (requests.writeStream.foreachBatch(_batch_writer(members, content, out_dir))
         .option("checkpointLocation", f"{out_dir}/checkpoint/lists")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def list_outcomes_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/outcomes").select(*OUTCOME_COLUMNS)


def stream_list_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the whole request table through the list appends; return one outcome per request."""
    t = Tables(spark, base_dir)
    out = scratch_dir(spark, "list-stream")
    run_list_stream(spark, single_file_glob(table_path(base_dir, "api_requests")), t.members,
                    t.content_items, out)
    return list_outcomes_table(spark, out)
