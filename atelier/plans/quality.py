"""Constraint checks over the delivered tables, and the typed-load report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.columns import BOOKING_STATUSES
from atelier.operators.constraints import (
    check_domain, check_foreign_key, check_max_length, check_not_null, check_predicate,
    check_unique_earliest, union_all,
)
from atelier.plans.library_reports import collection_entries, list_entries
from atelier.session import scratch_dir
from atelier.sources.stored import save_run
from atelier.sources.tables import SPECS, Tables, conform, read_raw

# Text limits of the client table, in characters.
CLIENT_TEXT_LIMITS = {"first_name": 100, "last_name": 100, "email": 100, "phone": 20}


def validate_bookings(bookings, clients, rooms, staff, packages) -> DataFrame:
    """(booking_id, rule) for every declared booking constraint that is broken."""
    k = ["booking_id"]
    return union_all([
        check_not_null(bookings, k, ["client_id", "room_id", "photographer_id", "tariff_package_id",
                                     "session_date", "session_start_time", "session_end_time",
                                     "total_price", "status"]),
        check_predicate(bookings, k, F.col("total_price") > 0, "price_positive"),
        check_domain(bookings, k, "status", BOOKING_STATUSES, "status_domain"),
        check_foreign_key(bookings, k, "client_id", clients, "client_id", "client_fk"),
        check_foreign_key(bookings, k, "room_id", rooms, "room_id", "room_fk"),
        check_foreign_key(bookings, k, "photographer_id", staff, "staff_id", "photographer_fk"),
        check_foreign_key(bookings, k, "tariff_package_id", packages, "package_id", "package_fk"),
    ]).distinct()


VALIDATE_BOOKINGS_SQL = """
SELECT DISTINCT booking_id, rule FROM (
  SELECT booking_id, 'not_null' AS rule FROM bookings
   WHERE client_id IS NULL OR room_id IS NULL OR photographer_id IS NULL OR tariff_package_id IS NULL
      OR session_date IS NULL OR session_start_time IS NULL OR session_end_time IS NULL
      OR total_price IS NULL OR status IS NULL
  UNION ALL SELECT booking_id, 'price_positive' FROM bookings WHERE total_price <= 0
  UNION ALL SELECT booking_id, 'status_domain' FROM bookings
   WHERE status NOT IN ('new', 'confirmed', 'cancelled', 'completed')
  UNION ALL SELECT booking_id, 'client_fk' FROM bookings
   WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM studio_clients WHERE client_id IS NOT NULL)
  UNION ALL SELECT booking_id, 'room_fk' FROM bookings
   WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT room_id FROM studio_rooms WHERE room_id IS NOT NULL)
  UNION ALL SELECT booking_id, 'photographer_fk' FROM bookings
   WHERE photographer_id IS NOT NULL AND photographer_id NOT IN (SELECT staff_id FROM staff_members WHERE staff_id IS NOT NULL)
  UNION ALL SELECT booking_id, 'package_fk' FROM bookings
   WHERE tariff_package_id IS NOT NULL AND tariff_package_id NOT IN (SELECT package_id FROM tariff_packages WHERE package_id IS NOT NULL))
"""


def validate_bookings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    folder = scratch_dir(spark, "checked-bookings")
    broken = save_run(f"{folder}/rules", {"rules": validate_bookings(
        t.bookings, t.studio_clients, t.studio_rooms, t.staff_members, t.tariff_packages)})["rules"]
    rules = broken.groupBy("booking_id").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    save_run(folder, {"clean": t.bookings.join(rules, "booking_id", "left_anti"), "flagged": t.bookings.join(rules, "booking_id")})
    return broken


def validate_clients(clients) -> DataFrame:
    k = ["client_id"]
    return union_all([
        check_not_null(clients, k, ["first_name", "last_name", "email", "phone"]),
        check_max_length(clients, k, CLIENT_TEXT_LIMITS),
        check_unique_earliest(clients, k, ["email"], "client_id", "duplicate_email"),
    ]).distinct()


VALIDATE_CLIENTS_SQL = """
SELECT DISTINCT client_id, rule FROM (
  SELECT client_id, 'not_null' AS rule FROM studio_clients
   WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL OR phone IS NULL
  UNION ALL SELECT client_id, 'too_long' FROM studio_clients
   WHERE length(first_name) > 100 OR length(last_name) > 100 OR length(email) > 100 OR length(phone) > 20
  UNION ALL SELECT c.client_id, 'duplicate_email' FROM studio_clients c
   WHERE c.email IS NOT NULL AND EXISTS (SELECT 1 FROM studio_clients d
         WHERE d.email = c.email AND d.client_id < c.client_id))
"""


def validate_clients_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_clients(Tables(spark, base_dir).studio_clients)


def validate_ratings(ratings, members, content) -> DataFrame:
    k = ["user_id", "content_id"]
    repeated = (ratings.groupBy(*k).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .select(*k, F.lit("duplicate_key").alias("rule")))
    return union_all([
        check_predicate(ratings, k, F.col("score").between(1, 10), "score_range"),
        check_foreign_key(ratings, k, "user_id", members, "member_id", "user_fk"),
        check_foreign_key(ratings, k, "content_id", content, "content_id", "content_fk"),
        repeated,
    ]).distinct()


VALIDATE_RATINGS_SQL = """
SELECT DISTINCT user_id, content_id, rule FROM (
  SELECT user_id, content_id, 'score_range' AS rule FROM ratings WHERE score < 1 OR score > 10
  UNION ALL SELECT user_id, content_id, 'user_fk' FROM ratings
   WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
  UNION ALL SELECT user_id, content_id, 'content_fk' FROM ratings
   WHERE content_id IS NOT NULL AND content_id NOT IN (SELECT content_id FROM content_items WHERE content_id IS NOT NULL)
  UNION ALL SELECT user_id, content_id, 'duplicate_key' FROM ratings
   GROUP BY user_id, content_id HAVING count(*) > 1)
"""


def validate_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return validate_ratings(t.ratings, t.members, t.content_items)


def validate_member_lists(members, content) -> DataFrame:
    """Name, position, content and repeat checks of collections and lists."""
    colls = collection_entries(members).select(
        "member_id", F.lit("collection").alias("kind"), F.col("collection_id").alias("container_id"),
        F.col("collection_name").alias("name"),
        F.transform(F.coalesce("content_ids", F.array()),
                    lambda c: F.struct(c.alias("content_id"),
                                       F.lit(None).cast("int").alias("position"))).alias("items"))
    lsts = list_entries(members).select(
        "member_id", F.lit("list").alias("kind"), F.col("list_id").alias("container_id"),
        F.col("list_name").alias("name"), F.coalesce("items", F.array()).alias("items"))
    containers = colls.unionByName(lsts)
    null_content = F.lit(None).cast("bigint").alias("content_id")
    dup_name = (
        check_unique_earliest(containers, ["kind", "container_id"], ["member_id", "kind", "name"],
                              "container_id", "duplicate_name")
        .select("kind", "container_id", null_content, "rule"))
    items = containers.select("kind", "container_id", F.explode("items").alias("i")).select(
        "kind", "container_id", F.col("i.content_id").alias("content_id"),
        F.col("i.position").alias("position"))
    dup_pos = check_unique_earliest(items.where(F.col("kind") == "list"),
                                    ["kind", "container_id", "content_id"],
                                    ["container_id", "position"], "content_id", "duplicate_position")
    unknown = (items.where(F.col("content_id").isNotNull())
               .join(content.select("content_id"), "content_id", "left_anti")
               .select("kind", "container_id", "content_id", F.lit("content_fk").alias("rule")))
    repeated = (items.groupBy("kind", "container_id", "content_id").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .select("kind", "container_id", "content_id", F.lit("duplicate_item").alias("rule")))
    return union_all([dup_name, dup_pos, unknown, repeated]).distinct()


VALIDATE_MEMBER_LISTS_SQL = """
WITH c AS (
  SELECT m.member_id, 'collection' AS kind, c.collection_id AS container_id, c.name
  FROM members m, unnest(m.collections) t(c)
  UNION ALL
  SELECT m.member_id, 'list', l.list_id, l.name FROM members m, unnest(m.lists) t(l)),
ci AS (
  SELECT 'collection' AS kind, c.collection_id AS container_id, unnest(c.content_ids) AS content_id,
         CAST(NULL AS INTEGER) AS position
  FROM members m, unnest(m.collections) t(c)),
li AS (
  SELECT 'list' AS kind, l.list_id AS container_id, unnest(l.items) AS i
  FROM members m, unnest(m.lists) t(l)),
items AS (
  SELECT kind, container_id, content_id, position FROM ci
  UNION ALL SELECT kind, container_id, i.content_id, i.position FROM li)
SELECT DISTINCT kind, container_id, content_id, rule FROM (
  SELECT a.kind, a.container_id, CAST(NULL AS BIGINT) AS content_id, 'duplicate_name' AS rule
  FROM c a WHERE EXISTS (SELECT 1 FROM c b WHERE b.member_id = a.member_id AND b.kind = a.kind
                         AND b.name = a.name AND b.container_id < a.container_id)
  UNION ALL
  SELECT a.kind, a.container_id, a.content_id, 'duplicate_position' FROM items a
  WHERE a.kind = 'list' AND a.position IS NOT NULL AND a.content_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM items b WHERE b.kind = 'list' AND b.container_id = a.container_id
                AND b.position = a.position AND b.content_id < a.content_id)
  UNION ALL
  SELECT kind, container_id, content_id, 'content_fk' FROM items
  WHERE content_id IS NOT NULL AND content_id NOT IN (SELECT content_id FROM content_items)
  UNION ALL
  SELECT kind, container_id, content_id, 'duplicate_item' FROM items
  GROUP BY kind, container_id, content_id HAVING count(*) > 1)
"""


def validate_member_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return validate_member_lists(t.members, t.content_items)


# --------------------------------------------------------------------------
# Typed load


class SchemaMismatch(RuntimeError):
    """Raised when a delivered table does not match its declared schema."""


def _text_array(values: list[str]):
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _type_text(dt: T.DataType) -> str:
    return dt.simpleString()


@dataclass
class TypedLoad:
    report: DataFrame
    tables: dict[str, DataFrame]


def load_typed_tables(spark: SparkSession, base_dir: str, names: list[str] | None = None,
                      register: bool = True, strict: bool = False) -> TypedLoad:
    """Read every table against its declared schema and report per table.

    Schema comparison uses file metadata only; the row and NULL counts are one
    aggregation per table.  With ``register`` the conformed tables become temp
    views under their names; with ``strict`` a mismatch raises
    :class:`SchemaMismatch` so dependent jobs do not start.
    """
    reports = []
    tables = {}
    for name in names or list(SPECS):
        spec = SPECS[name]
        raw = read_raw(spark, base_dir, name)
        stored = {f.name: f.dataType for f in raw.schema.fields}
        declared = {f.name: f.dataType for f in spec.schema.fields}
        missing = sorted(set(declared) - set(stored))
        extra = sorted(set(stored) - set(declared))
        mismatched = sorted(c for c in declared if c in stored
                            and _type_text(stored[c]) != _type_text(declared[c]))
        required = [c for c in spec.required if c in stored]
        any_null = F.lit(False)
        for c in required:
            any_null = any_null | F.col(c).isNull()
        ok = not (missing or extra or mismatched)
        reports.append(raw.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(any_null, 1)).alias("null_required"),
        ).select(F.lit(name).alias("table_name"), "rows", _text_array(missing).alias("missing_columns"),
                 _text_array(extra).alias("extra_columns"), _text_array(mismatched).alias("type_mismatches"),
                 "null_required", F.lit(ok).alias("schema_ok")))
        if strict and not ok:
            raise SchemaMismatch(f"{name}: missing {missing}, extra {extra}, types {mismatched}")
        tables[name] = conform(raw, spec)
        if register:
            tables[name].createOrReplaceTempView(name)
    return TypedLoad(union_all(reports), tables)


def load_typed_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_typed_tables(spark, base_dir).report
