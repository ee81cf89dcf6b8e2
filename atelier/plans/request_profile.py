"""What callers of the API send: every field inside the request bodies, whatever its shape."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.session import scratch_dir
from atelier.sources.requests import distinct_requests
from atelier.sources.stored import written_to
from atelier.sources.tables import Tables

# The fields that each route declares, with the JSON types it takes.
DECLARED = {
    "POST /ratings": {"user_id": "number", "content_id": "number", "score": "number", "review": "string null"},
    "DELETE /ratings": {"user_id": "number", "content_id": "number"},
    "POST /lists/items": {"content_id": "number"},
    "PATCH /bookings": {"status": "string", "total_price": "number", "notes": "string null"},
    "PATCH /clients": {
        "first_name": "string", "last_name": "string", "email": "string", "phone": "string",
        "is_problem_client": "boolean", "notes": "string null",
    },
}
DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def profile_request_bodies(requests: DataFrame, folder: str) -> DataFrame:
    """Count the values per route, path and JSON type over all bodies that are JSON objects.

    Bodies are parsed once, into variant values, and opened level by level, so their shape need not be
    known.  Of a key repeated in one object the last value counts.  Each level is written to ``folder``.
    """
    spark = requests.sparkSession
    kind = F.schema_of_variant("value")
    json_type = (
        F.when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array").when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number")
    )
    before = spark.conf.get(DUPLICATE_KEYS)
    spark.conf.set(DUPLICATE_KEYS, "true")
    try:
        bodies = distinct_requests(requests).select(
            "request_id", "route", "body", F.lit(None).cast("string").alias("path"), F.try_parse_json("body").alias("value")
        )
        # The parser stops at the object's end, so what follows is checked apart.
        bodies = bodies.where(F.col("body").rlike(r"\}\s*$")).drop("body")
        level = written_to(bodies.where("value IS NOT NULL").withColumn("json_type", json_type), f"{folder}/level-0")
    finally:
        spark.conf.set(DUPLICATE_KEYS, before)
    level, levels = level.where("json_type = 'object'"), []
    while not level.isEmpty():
        parents = level.select("request_id", "route", F.col("path").alias("parent"), F.col("value").alias("opened"))
        path = F.when(F.col("key").isNull(), F.concat("parent", F.lit("[]"))).otherwise(F.concat_ws(".", "parent", "key"))
        values = parents.lateralJoin(spark.tvf.variant_explode(F.col("opened").outer())).select("request_id", "route", path.alias("path"), "value")
        levels.append(written_to(values.withColumn("json_type", json_type), f"{folder}/level-{len(levels) + 1}"))
        level = levels[-1].where("json_type IN ('object', 'array')")
    found = [part.select("request_id", "route", "path", "json_type") for part in levels or [level]]
    per_request = reduce(DataFrame.unionByName, found).groupBy("request_id", "route", "path", "json_type").agg(F.count(F.lit(1)).alias("n"))
    declared = [
        F.array(F.lit(route), F.lit(name), F.lit(one))
        for route, fields in DECLARED.items() for name, types in fields.items() for one in types.split()
    ]
    return per_request.groupBy("route", "path", "json_type").agg(F.count(F.lit(1)).alias("requests"), F.sum("n").alias("value_count")).withColumn(
        "declared", F.array("route", "path", "json_type").isin(*declared)
    )


def profile_request_bodies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_request_bodies(Tables(spark, base_dir).api_requests, scratch_dir(spark, "request-profile"))
