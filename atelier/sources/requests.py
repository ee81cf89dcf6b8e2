"""The API request log: de-duplication of replays and body classification.

Replayed requests are exact copies of an earlier row (same ``request_id``),
delivered later.  Every mutation job starts from :func:`distinct_requests`,
which keeps one row per id with a plain aggregation (partial per partition,
so replays cost one small shuffle keyed on the id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.functions.ordinals import id_bucket, max_before
from atelier.session import scratch_dir
from atelier.sources.stored import save_run
from atelier.sources.tables import Tables

RATING_ROUTES = ("POST /ratings", "DELETE /ratings")
LIST_ROUTES = ("POST /lists/items",)
CLIENT_ROUTES = ("PATCH /clients", "DELETE /clients")
BOOKING_ROUTES = ("PATCH /bookings", "DELETE /bookings")
BODYLESS_ROUTES = ("DELETE /bookings", "DELETE /clients")


def body_keys(body: str | Column = "body") -> Column:
    """Top-level keys of a JSON object body; NULL when missing or not an object."""
    return F.json_object_keys(F.col(body) if isinstance(body, str) else body)


def body_has(key: str, body: str | Column = "body") -> Column:
    return F.coalesce(F.array_contains(body_keys(body), F.lit(key)), F.lit(False))


def distinct_requests(requests: DataFrame, routes: tuple[str, ...] | None = None) -> DataFrame:
    """One row per request_id (replays dropped), optionally for some routes only."""
    if routes:
        requests = requests.where(F.col("route").isin(*routes))
    return requests.groupBy("request_id").agg(
        F.first("received_at").alias("received_at"),
        F.first("route").alias("route"),
        F.first("target_id").alias("target_id"),
        F.first("body").alias("body"),
        F.count(F.lit(1)).alias("copies"),
    )


def validate_api_requests(requests: DataFrame) -> DataFrame:
    """Per distinct request: copies, body status and whether it arrived late.

    ``late`` means some earlier request id was received later; the running
    maximum of received_at is carried over id buckets (see ``ordinals``), so
    no single task ever holds the whole log.
    """
    d = distinct_requests(requests)
    keys = body_keys("body")
    status = (
        F.when(F.col("route").isin(*BODYLESS_ROUTES),
               F.when(F.col("body").isNull(), "ok").otherwise("not_expected"))
        .when(F.col("body").isNull(), "missing")
        .when(keys.isNull(), "malformed")
        .otherwise("ok")
    )
    d = d.select("request_id", "route", "received_at", "copies", status.alias("body_status"))
    d = max_before(d, ["request_id"], "received_at", id_bucket("request_id"), "_latest_before")
    return d.select(
        "request_id", "route", "received_at", "copies", "body_status",
        F.coalesce(F.col("_latest_before") > F.col("received_at"), F.lit(False)).alias("late"),
    )


VALIDATE_API_REQUESTS_SQL = """
WITH d AS (
  SELECT request_id, any_value(route) AS route, any_value(received_at) AS received_at,
         any_value(body) AS body, count(*) AS copies
  FROM api_requests GROUP BY request_id)
SELECT request_id, route, received_at, copies,
       CASE WHEN route IN ('DELETE /bookings', 'DELETE /clients')
                 THEN CASE WHEN body IS NULL THEN 'ok' ELSE 'not_expected' END
            WHEN body IS NULL THEN 'missing'
            WHEN NOT COALESCE(json_valid(body), false) THEN 'malformed'
            WHEN json_type(CAST(body AS JSON)) <> 'OBJECT' THEN 'malformed'
            ELSE 'ok' END AS body_status,
       COALESCE(max(received_at) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING
                                       AND 1 PRECEDING) > received_at, false) AS late
FROM d
"""


def validate_api_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = Tables(spark, base_dir).api_requests
    log = distinct_requests(requests).repartitionByRange("request_id").sortWithinPartitions("request_id")
    return save_run(scratch_dir(spark, "request-log"), {"checked": validate_api_requests(requests), "requests": log})["checked"]
