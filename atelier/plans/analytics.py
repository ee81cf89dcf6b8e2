"""Client identity, room conflicts and sketch-based catalogue statistics.

* Duplicate e-mails and identity clusters group clients by normalised keys.
  Connected components use iterative minimum-label propagation over the
  client-key bipartite graph: each round is two aggregations (per key, per
  client), so a key shared by a huge number of clients is absorbed by
  partial aggregation, and no round ever emits all pairs of a group.
* Room conflicts use a sweep over start/end events per room and day, which
  counts overlapping pairs as "all pairs minus pairs that end before the
  other starts" - linear in the bookings, never quadratic.
* Distinct raters and price quantiles use HyperLogLog++ and the
  Greenwald-Khanna sketch built into Spark; both merge partial sketches
  map-side, so a hot item costs one sketch, not one task full of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.plans.rating_requests import parse_rating_requests
from atelier.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
# Phones with fewer digits than this are not identifying.
MIN_PHONE_DIGITS = 7


def normalised_email(col: str = "email") -> Column:
    """E-mail without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def phone_digits(col: str = "phone") -> Column:
    return F.regexp_replace(F.col(col), r"[^0-9]", "")


def client_duplicate_emails(clients: DataFrame) -> DataFrame:
    """Clients whose normalised e-mail is shared, with the group's keeper."""
    c = clients.select("client_id", normalised_email().alias("norm_email")) \
        .where(F.col("norm_email").isNotNull() & (F.col("norm_email") != ""))
    groups = (c.groupBy("norm_email")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("client_id").alias("keeper_id"))
              .where(F.col("group_size") >= 2))
    return c.join(groups, "norm_email").select("client_id", "norm_email", "group_size", "keeper_id")


CLIENT_DUPLICATE_EMAILS_SQL = r"""
WITH c AS (SELECT client_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS norm_email
           FROM studio_clients),
g AS (SELECT norm_email, count(*) AS group_size, min(client_id) AS keeper_id FROM c
      WHERE norm_email IS NOT NULL AND norm_email <> '' GROUP BY norm_email HAVING count(*) >= 2)
SELECT c.client_id, c.norm_email, g.group_size, g.keeper_id FROM c JOIN g USING (norm_email)
"""


def client_duplicate_emails_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return client_duplicate_emails(Tables(spark, base_dir).studio_clients)


def _client_keys(clients: DataFrame) -> DataFrame:
    email = normalised_email()
    digits = phone_digits()
    by_email = clients.select("client_id", F.concat(F.lit("e:"), email).alias("key")) \
        .where(email.isNotNull() & (email != ""))
    by_phone = clients.select("client_id", F.concat(F.lit("p:"), digits).alias("key")) \
        .where(F.length(digits) >= MIN_PHONE_DIGITS)
    return by_email.unionByName(by_phone).distinct()


def connected_components(edges: DataFrame, node: str = "client_id", key: str = "key") -> DataFrame:
    """Minimum node id of each node's component in a node-key bipartite graph.

    Repeats "key takes the least label of its nodes, node takes the least
    label of its keys, node takes its label's label" until no label
    changes.  A label is always a node of the same component, so the last
    step (pointer jumping) is safe and shortens long chains geometrically
    instead of by one link per round.  Each round's result is checkpointed
    to the shared checkpoint folder, which cuts the lineage and lets a lost
    executor recompute from the last round only.
    """
    edges = edges.select(node, key).checkpoint()
    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        key_min = (edges.join(labels, node).groupBy(key).agg(F.min("label").alias("klabel")))
        proposed = (edges.join(key_min, key).groupBy(node).agg(F.min("klabel").alias("new")))
        stepped = labels.join(proposed, node, "left").select(
            node, "label", F.least("label", F.coalesce("new", "label")).alias("next"))
        hops = stepped.select(F.col(node).alias("next"), F.col("next").alias("hop"))
        updated = (stepped.join(hops, "next", "left")
                   .select(node, F.least("next", F.coalesce("hop", "next")).alias("new_label"), "label")
                   .select(node, F.col("new_label").alias("label"),
                           (F.col("new_label") < F.col("label")).alias("changed"))
                   .checkpoint())
        changed = updated.where("changed").limit(1).count()
        labels = updated.drop("changed")
        if not changed:
            return labels


def client_identity_clusters(clients: DataFrame) -> DataFrame:
    """Clients linked by e-mail or phone, transitively, in clusters of two or more."""
    labels = connected_components(_client_keys(clients))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes.where(F.col("cluster_size") >= 2), "label")
            .select("client_id", F.col("label").alias("cluster_id"), "cluster_size"))


def client_identity_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return client_identity_clusters(Tables(spark, base_dir).studio_clients)


# --------------------------------------------------------------------------
# Room conflicts


def day_conflicts(bookings: DataFrame, key: str) -> DataFrame:
    """Overlapping pairs and peak concurrency per (``key``, day), by a start/end sweep."""
    live = bookings.where((F.col("status") != "cancelled")
                          & (F.col("session_end_time") > F.col("session_start_time")))
    # One row per instant first, so a day has at most 86,400 of them whatever its sessions.
    starts = live.select(key, "session_date", F.col("session_start_time").alias("t"),
                         F.lit(1).alias("started"), F.lit(0).alias("ended"))
    ends = live.select(key, "session_date", F.col("session_end_time").alias("t"),
                       F.lit(0).alias("started"), F.lit(1).alias("ended"))
    instants = (starts.unionByName(ends).groupBy(key, "session_date", "t")
                .agg(F.sum("started").alias("started"), F.sum("ended").alias("ended")))
    # Ends count before starts at the same instant: touching sessions do not overlap.
    sweep = Window.partitionBy(key, "session_date").orderBy("t") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = instants.select(key, "session_date", "started", F.sum("ended").over(sweep).alias("over"),
                         F.sum(F.col("started") - F.col("ended")).over(sweep).alias("running"))
    per_day = ev.groupBy(key, "session_date").agg(
        F.sum("started").alias("n"),
        F.sum(F.col("started") * F.col("over")).alias("apart"),
        F.max("running").cast("int").alias("peak"),
    )
    return (per_day.select(key, "session_date",
                           F.expr("n * (n - 1) DIV 2 - apart").alias("pairs"),
                           "peak")
            .where(F.col("pairs") > 0))


def room_day_conflicts(bookings: DataFrame) -> DataFrame:
    """Room-days with overlapping sessions: overlapping pairs and peak parallel sessions."""
    return day_conflicts(bookings, "room_id")


def photographer_day_conflicts(bookings: DataFrame) -> DataFrame:
    """Photographer-days with overlapping sessions: the same person booked twice at once."""
    return day_conflicts(bookings, "photographer_id")


def photographer_day_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return photographer_day_conflicts(Tables(spark, base_dir).bookings)


ROOM_DAY_CONFLICTS_SQL = """
WITH b AS (SELECT booking_id, room_id, session_date, session_start_time AS s, session_end_time AS e
           FROM bookings WHERE status <> 'cancelled' AND session_end_time > session_start_time),
p AS (SELECT a.room_id, a.session_date, count(*) AS pairs FROM b a JOIN b c
        ON a.room_id = c.room_id AND a.session_date = c.session_date AND a.booking_id < c.booking_id
       AND a.s < c.e AND c.s < a.e GROUP BY 1, 2),
k AS (SELECT a.room_id, a.session_date, a.booking_id, count(*) AS inprog FROM b a JOIN b c
        ON a.room_id = c.room_id AND a.session_date = c.session_date AND c.s <= a.s AND a.s < c.e
      GROUP BY 1, 2, 3)
SELECT p.room_id, p.session_date, CAST(p.pairs AS BIGINT) AS pairs, CAST(max(k.inprog) AS INTEGER) AS peak
FROM p JOIN k ON k.room_id = p.room_id AND k.session_date = p.session_date
GROUP BY p.room_id, p.session_date, p.pairs
"""


PHOTOGRAPHER_DAY_CONFLICTS_SQL = ROOM_DAY_CONFLICTS_SQL.replace("room_id", "photographer_id")


def room_day_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return room_day_conflicts(Tables(spark, base_dir).bookings)


# --------------------------------------------------------------------------
# Sketches


def approx_raters_per_content(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Approximate distinct members who rated or asked to rate each item."""
    asked = (parse_rating_requests(requests)
             .where(F.col("body_ok") & (F.col("route") == "POST /ratings"))
             .select("content_id", "user_id"))
    both = ratings.select("content_id", "user_id").unionByName(asked) \
        .where(F.col("content_id").isNotNull() & F.col("user_id").isNotNull())
    return both.groupBy("content_id").agg(
        F.approx_count_distinct("user_id", rsd=DISTINCT_RSD).cast("bigint").alias("raters"))


def approx_raters_per_content_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return approx_raters_per_content(t.ratings, t.api_requests)


def approx_session_price_quantiles(bookings: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of completed prices per room."""
    q = F.percentile_approx("total_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return (bookings.where(F.col("status") == "completed")
            .groupBy("room_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("room_id", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


def approx_session_price_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_session_price_quantiles(Tables(spark, base_dir).bookings)


# Items drawing at least this share of rating requests are heavy hitters.
HEAVY_SHARE = 0.01


def heavy_hitter_content(requests: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Items drawing at least ``share`` of all rating submissions.

    Counts per item are exact: a grouped count is a map-side-combined
    aggregation whose output has one row per item, so there is nothing to
    gain from a frequency sketch and the reported counts carry no error.
    """
    asked = (parse_rating_requests(requests)
             .where(F.col("body_ok") & (F.col("route") == "POST /ratings")
                    & F.col("content_id").isNotNull())
             .select("content_id"))
    total = asked.agg(F.count(F.lit(1))).scalar()
    counts = asked.groupBy("content_id").agg(F.count(F.lit(1)).alias("requests"))
    return counts.where(F.col("requests") >= F.lit(share) * total)


def heavy_hitter_content_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_hitter_content(Tables(spark, base_dir).api_requests)
