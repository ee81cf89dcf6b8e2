"""Rating requests as a stream: current ratings kept as streaming state.

Pipeline (one query, then a second one fed by the first one's change log):

1. ``readStream`` of the request files, replays dropped with
   ``dropDuplicates(request_id)`` (its state holds one id per request).
2. Static checks (body, score range, known member, known content) are
   stream-static joins; rejected requests never reach the state.
3. ``applyInPandasWithState`` applies the surviving requests of each rating
   (user_id, content_id) in arrival order (received_at, then request_id) to
   the rating's state - exists, score, review - initialised from the ratings
   table on first sight.  It emits one change row per insert, update or
   delete.  Ratings are dealt by hash into a fixed number of groups, each
   with one state that holds all its ratings, since a call to Python costs
   far more than a request.  No watermark: late requests are applied when
   they arrive.
4. ``foreachBatch`` writes the batch's changes and audit rows under its
   batch id (overwriting that folder, so a replayed batch writes the same
   files once).  Audit ids continue from the row counts of earlier batches,
   kept in a one-row-per-batch side table.
5. The counter query streams the change log, sums +1/-1 per item in update
   mode and writes each batch's updated totals under its batch id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from atelier.functions.ordinals import sequential_ids
from atelier.plans.rating_requests import KEY, _static_outcome, initial_ratings
from atelier.session import scratch_dir
from atelier.sources.requests import RATING_ROUTES, body_keys
from atelier.sources.stored import stored
from atelier.sources.tables import SPECS, Tables, read_raw, table_path

CHANGE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("content_id", T.LongType()),
    T.StructField("old_score", T.ShortType()),
    T.StructField("new_score", T.ShortType()),
    T.StructField("action_type", T.StringType()),
])
# One group's ratings, column by column; all lists have the same length.
STATE_SCHEMA = T.StructType([
    T.StructField("user_ids", T.ArrayType(T.LongType())),
    T.StructField("content_ids", T.ArrayType(T.LongType())),
    T.StructField("exists", T.ArrayType(T.BooleanType())),
    T.StructField("scores", T.ArrayType(T.LongType())),
    T.StructField("reviews", T.ArrayType(T.StringType())),
])
# Groups of ratings that share a state.  A checkpoint is only valid for the number it was made with.
RATING_GROUPS = 256
AUDIT_COLUMNS = ["audit_id", "user_id", "content_id", "old_score", "new_score", "action_type",
                 "action_at"]


def stream_source(spark: SparkSession, path: str) -> DataFrame:
    """The request log as a file stream (a folder, a file glob or a table path)."""
    return spark.readStream.schema(SPECS["api_requests"].schema).parquet(path)


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def _apply_group(_, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Apply one group's requests in arrival order to the state of its ratings."""
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["received_at", "request_id"])
    ratings = {}
    if state.exists:
        user_ids, content_ids, *values = state.get
        ratings = dict(zip(zip(user_ids, content_ids), zip(*values)))
    out = []
    for r in pdf.itertuples(index=False):
        key = (r.user_id, r.content_id)
        if key in ratings:
            exists, score, review = ratings[key]
        else:
            exists = bool(_none(r.init_exists) or False)
            score = int(r.init_score) if exists else None
            review = _none(r.init_review) if exists else None
        if r.route == "POST /ratings":
            new_review = _none(r.review)
            out.append((r.request_id, r.received_at, *key, score, int(r.score), "UPDATE" if exists else "INSERT"))
            review = (new_review if new_review is not None else review) if exists else new_review
            score, exists = int(r.score), True
        elif exists:
            out.append((r.request_id, r.received_at, *key, score, None, "DELETE"))
            exists, score, review = False, None, None
        ratings[key] = exists, score, review
    state.update(tuple(map(list, zip(*(key + value for key, value in ratings.items())))))
    frame = pd.DataFrame(out, columns=[f.name for f in CHANGE_SCHEMA.fields])
    yield frame.astype({"old_score": "Int16", "new_score": "Int16"})


def rating_changes_stream(source: DataFrame, ratings: DataFrame, members: DataFrame,
                          content: DataFrame) -> DataFrame:
    """Streaming rating changes (one row per insert, update or delete)."""
    req = source.where(F.col("route").isin(*RATING_ROUTES)).dropDuplicates(["request_id"])
    j = F.from_json("body", "user_id long, content_id long, score long, review string")
    parsed = req.select("request_id", "received_at", "route",
                        body_keys("body").isNotNull().alias("body_ok"),
                        j["user_id"].alias("user_id"), j["content_id"].alias("content_id"),
                        j["score"].alias("score"), j["review"].alias("review"))
    effective = _static_outcome(parsed, members, content).where(F.col("static_outcome").isNull())
    init = initial_ratings(ratings).select(
        *KEY, F.lit(True).alias("init_exists"), F.col("score").cast("long").alias("init_score"),
        F.col("review").alias("init_review"))
    keyed = effective.join(init, KEY, "left").select(
        *KEY, "request_id", "received_at", "route", "score", "review",
        "init_exists", "init_score", "init_review",
        F.pmod(F.xxhash64(*KEY), F.lit(RATING_GROUPS)).alias("rating_group"))
    return keyed.groupBy("rating_group").applyInPandasWithState(
        _apply_group, CHANGE_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        n = batch.count()
        counts = stored(spark, f"{out_dir}/batch_counts")
        earlier = 0 if counts is None else counts.where(F.col("batch_id") < batch_id).agg(F.sum("n")).first()[0] or 0
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")
        audit = sequential_ids(batch, ["received_at", "request_id"], id_col="audit_id", start=earlier + 1)
        (audit.select(*AUDIT_COLUMNS[:-1], F.col("received_at").alias("action_at"), "request_id")
         .write.mode("overwrite").parquet(f"{out_dir}/audit/batch_id={batch_id}"))
        (spark.createDataFrame([(n,)], "n long").write.mode("overwrite")
         .parquet(f"{out_dir}/batch_counts/batch_id={batch_id}"))
        batch.unpersist()
    return write


def run_rating_stream(spark: SparkSession, source_path: str, ratings: DataFrame, members: DataFrame,
                      content: DataFrame, out_dir: str) -> None:
    """Consume every request file present now (``availableNow``) and stop.

    Calling it again with the same ``out_dir`` resumes from the checkpoint:
    only files that arrived since are read, and the state carries over.
    """
    changes = rating_changes_stream(stream_source(spark, source_path), ratings, members, content)
    q = (changes.writeStream.foreachBatch(_write_batch(out_dir))
         .option("checkpointLocation", f"{out_dir}/checkpoint/audit")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def rating_audit_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/audit").select(*AUDIT_COLUMNS)


def _write_counts(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")
    return write


def run_count_stream(spark: SparkSession, out_dir: str) -> None:
    """Sum the change log into per-item deltas, one update per micro-batch."""
    log_schema = T.StructType(CHANGE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    log = (spark.readStream.schema(log_schema)
           .parquet(f"{out_dir}/changes"))
    deltas = (log.where(F.col("action_type").isin("INSERT", "DELETE"))
              .groupBy("content_id")
              .agg(F.sum(F.when(F.col("action_type") == "INSERT", 1).otherwise(-1)).alias("delta")))
    q = (deltas.writeStream.outputMode("update").foreachBatch(_write_counts(out_dir))
         .option("checkpointLocation", f"{out_dir}/checkpoint/counts")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def rating_counts_table(spark: SparkSession, out_dir: str, content: DataFrame) -> DataFrame:
    """Stored counters plus the latest streamed delta of each item."""
    updates = stored(spark, f"{out_dir}/counts")
    if updates is None:
        updates = spark.createDataFrame([], "content_id long, delta long, batch_id long")
    latest = updates.groupBy("content_id").agg(F.max_by("delta", "batch_id").alias("delta"))
    if "rating_count" not in content.columns:
        content = content.withColumn("rating_count", F.lit(0))
    return (content.join(latest, "content_id", "left")
            .select("content_id", (F.coalesce("rating_count", F.lit(0))
                                   + F.coalesce("delta", F.lit(0))).cast("int").alias("rating_count")))


def stream_rating_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = scratch_dir(spark, "rating-stream")
    run_rating_stream(spark, single_file_glob(table_path(base_dir, "api_requests")), t.ratings, t.members,
                      t.content_items, out)
    return rating_audit_table(spark, out)


def stream_rating_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = scratch_dir(spark, "rating-counts")
    run_rating_stream(spark, single_file_glob(table_path(base_dir, "api_requests")), t.ratings, t.members,
                      t.content_items, out)
    run_count_stream(spark, out)
    return rating_counts_table(spark, out, read_raw(spark, base_dir, "content_items"))


def single_file_glob(path: str) -> str:
    """A path the file stream source accepts for a single file or a folder."""
    return path[:-1] + f"[{path[-1]}]"
