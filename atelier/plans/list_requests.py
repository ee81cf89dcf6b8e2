"""Appending requested content to members' lists, and cascading member deletes.

List appends run in call order per list.  Whether a request is a duplicate
only depends on the list's initial items and on earlier *accepted* requests
for the same (list, content) pair, so the first valid request per pair is
found with an aggregation.  Positions are 1 + the list's highest initial
position plus the request's rank among the list's accepted requests; that
rank is computed by :func:`sequential_ids` with id buckets, so one very
busy list is spread over many tasks instead of landing in one window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.ordinals import id_bucket, sequential_ids
from atelier.plans.library_reports import collection_entries, list_entries, list_items
from atelier.session import scratch_dir
from atelier.sources.requests import LIST_ROUTES, body_keys, distinct_requests
from atelier.sources.stored import save_run
from atelier.sources.tables import Tables


@dataclass
class ListAppendResult:
    outcomes: DataFrame   # request_id, list_id, content_id, outcome, position
    items: DataFrame      # list_id, content_id, position: the list items afterwards


REQUEST_ORDER = ("request_id",)
ARRIVAL_ORDER = ("received_at", "request_id")


def append_list_items(requests: DataFrame, members: DataFrame, content: DataFrame,
                      order: tuple[str, ...] = REQUEST_ORDER,
                      added_before: DataFrame | None = None) -> ListAppendResult:
    """Apply list appends in ``order`` (call order by default).

    ``added_before`` holds items (list_id, content_id, position) appended by
    earlier runs, which count as already listed and move the next position.
    """
    d = distinct_requests(requests, LIST_ROUTES)
    req = d.select(
        "request_id", "received_at", F.col("target_id").alias("list_id"),
        body_keys("body").isNotNull().alias("body_ok"),
        F.from_json("body", "content_id long")["content_id"].alias("content_id"),
    )
    initial = list_items(members).select("list_id", "content_id", "position")
    if added_before is not None:
        initial = initial.unionByName(added_before.select("list_id", "content_id", "position"))
    tops = initial.groupBy("list_id").agg(F.max("position").alias("_top"))
    lists = (list_entries(members).select("list_id", F.lit(True).alias("_list_ok"))
             .join(tops, "list_id", "left")
             .select("list_id", F.coalesce("_top", F.lit(0)).alias("top"), "_list_ok"))
    existing = initial.select("list_id", "content_id", F.lit(True).alias("_listed"))
    known_content = content.select("content_id", F.lit(True).alias("_content_ok"))
    r = (req.join(lists, "list_id", "left")
         .join(known_content, "content_id", "left")
         .join(existing.dropDuplicates(["list_id", "content_id"]), ["list_id", "content_id"], "left"))
    static = (
        F.when(~F.col("body_ok"), "bad_body")
        .when(F.col("_list_ok").isNull(), "unknown_list")
        .when(F.col("_content_ok").isNull(), "unknown_content")
        .when(F.col("_listed").isNotNull(), "duplicate")
    )
    r = r.withColumn("static", static)
    at = F.struct(*order)
    candidates = r.where(F.col("static").isNull())
    firsts = (candidates.groupBy("list_id", "content_id").agg(F.min(at).alias("_first_at")))
    candidates = candidates.join(firsts, ["list_id", "content_id"], "left") \
        .withColumn("_first", at == F.col("_first_at"))
    # Id buckets follow call order; any other order is range-bucketed on itself.
    bucket = id_bucket("request_id") if tuple(order) == REQUEST_ORDER else None
    added = sequential_ids(
        candidates.where(F.col("_first")),
        list(order), bucket, id_col="position",
        start=F.col("top") + 1, partition_cols=["list_id"],
    ).select("request_id", "list_id", "content_id", F.lit("added").alias("outcome"),
             F.col("position").cast("int").alias("position"))
    others = (
        r.where(F.col("static").isNotNull())
        .select("request_id", "list_id", "content_id", F.col("static").alias("outcome"))
        .unionByName(candidates.where(~F.col("_first"))
                     .select("request_id", "list_id", "content_id", F.lit("duplicate").alias("outcome")))
        .withColumn("position", F.lit(None).cast("int"))
    )
    outcomes = added.unionByName(others)
    items = initial.unionByName(added.select("list_id", "content_id", "position"))
    return ListAppendResult(outcomes, items)


def append_list_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    result = append_list_items(t.api_requests, t.members, t.content_items)
    items = result.items.repartitionByRange("list_id", "position").sortWithinPartitions("list_id", "position")
    return save_run(scratch_dir(spark, "list-items"), {"outcomes": result.outcomes, "list_items": items})["outcomes"]


# --------------------------------------------------------------------------
# Cascading member deletes


@dataclass
class MemberDeleteResult:
    report: DataFrame    # table_name, deleted_rows
    members: DataFrame   # members left
    ratings: DataFrame   # ratings left


def cascade_delete_members(members: DataFrame, ratings: DataFrame, member_ids: list[int]) -> MemberDeleteResult:
    """Delete members with their collections, lists, items and ratings.

    Collections and lists live inside the member row, so dropping the row
    removes them and their items with it; ratings are removed with an anti
    join against the id list.
    """
    spark = members.sparkSession
    ids = spark.createDataFrame(
        [(int(i),) for i in sorted(set(member_ids))],
        T.StructType([T.StructField("member_id", T.LongType())]))
    gone = members.join(ids, "member_id", "left_semi")
    colls = collection_entries(gone)
    lsts = list_entries(gone)
    gone_ratings = ratings.join(ids.withColumnRenamed("member_id", "user_id"), "user_id", "left_semi")
    zero = F.lit(0).cast("bigint")

    def one(name: str, df: DataFrame, n) -> DataFrame:
        return df.agg(F.coalesce(n, zero).cast("bigint").alias("deleted_rows")) \
            .select(F.lit(name).alias("table_name"), "deleted_rows")

    parts = [
        one("members", gone, F.count(F.lit(1))),
        one("collections", colls, F.count(F.lit(1))),
        one("collection_items", colls, F.sum(F.coalesce(F.size("content_ids"), F.lit(0)))),
        one("lists", lsts, F.count(F.lit(1))),
        one("list_items", lsts, F.sum(F.coalesce(F.size("items"), F.lit(0)))),
        one("ratings", gone_ratings, F.count(F.lit(1))),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return MemberDeleteResult(
        report,
        members.join(ids, "member_id", "left_anti"),
        ratings.join(ids.withColumnRenamed("member_id", "user_id"), "user_id", "left_anti"),
    )


DELETE_MEMBER_IDS = [1, 2, 3, 999999999999]

CASCADE_DELETE_MEMBERS_SQL = """
WITH gone AS (SELECT * FROM members WHERE member_id IN (1, 2, 3, 999999999999))
SELECT 'members' AS table_name, CAST(count(*) AS BIGINT) AS deleted_rows FROM gone
UNION ALL SELECT 'collections', CAST(COALESCE(sum(len(collections)), 0) AS BIGINT) FROM gone
UNION ALL SELECT 'collection_items', CAST(COALESCE(sum(len(c.content_ids)), 0) AS BIGINT)
  FROM gone, unnest(gone.collections) t(c)
UNION ALL SELECT 'lists', CAST(COALESCE(sum(len(lists)), 0) AS BIGINT) FROM gone
UNION ALL SELECT 'list_items', CAST(COALESCE(sum(len(l.items)), 0) AS BIGINT)
  FROM gone, unnest(gone.lists) t(l)
UNION ALL SELECT 'ratings', CAST(count(*) AS BIGINT) FROM ratings
  WHERE user_id IN (1, 2, 3, 999999999999)
"""


def cascade_delete_members_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    result = cascade_delete_members(t.members, t.ratings, DELETE_MEMBER_IDS)
    return save_run(scratch_dir(spark, "deleted-members"), {
        "report": result.report, "members": result.members, "ratings": result.ratings})["report"]
