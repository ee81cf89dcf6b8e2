"""Library reports over members (with nested collections and lists), content and ratings.

Collections and lists are stored inside each member row, so per-member
counts (collections, lists, items) are plain array expressions evaluated
row by row with no shuffle.  Bridge-style reports explode the arrays locally
and join the catalogue; rating aggregates are computed per key before any
join so the largest table is shuffled as partial aggregates only.  Content 1
draws about a tenth of all ratings: the aggregations absorb that with their
map-side partial step, and the one fact-to-dimension join of raw ratings
(``rating_details``) relies on adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.sources.tables import Tables


def _zero() -> Column:
    return F.lit(0).cast("bigint")


# --------------------------------------------------------------------------
# Exploded bridges


def collection_entries(members: DataFrame) -> DataFrame:
    """One row per collection: member_id, display_name, collection fields."""
    return members.select(
        "member_id", "display_name", F.explode("collections").alias("c")
    ).select("member_id", "display_name", F.col("c.collection_id").alias("collection_id"),
             F.col("c.name").alias("collection_name"), F.col("c.created_at").alias("created_at"),
             F.col("c.content_ids").alias("content_ids"))


def collection_items(members: DataFrame) -> DataFrame:
    """One row per (collection, content id) entry."""
    return collection_entries(members).select(
        "member_id", "display_name", "collection_id", "collection_name",
        F.explode("content_ids").alias("content_id"))


def list_entries(members: DataFrame) -> DataFrame:
    """One row per list: member_id, display_name, list fields."""
    return members.select(
        "member_id", "display_name", F.explode("lists").alias("l")
    ).select("member_id", "display_name", F.col("l.list_id").alias("list_id"),
             F.col("l.name").alias("list_name"), F.col("l.list_type").alias("list_type"),
             F.col("l.items").alias("items"))


def list_items(members: DataFrame) -> DataFrame:
    """One row per list item: list keys plus content_id and position."""
    return list_entries(members).select(
        "member_id", "display_name", "list_id", "list_name", "list_type",
        F.explode("items").alias("i")
    ).select("member_id", "display_name", "list_id", "list_name", "list_type",
             F.col("i.content_id").alias("content_id"), F.col("i.position").alias("position"))


def _collections_count(distinct: bool) -> Column:
    ids = F.transform(F.coalesce("collections", F.array()), lambda c: c["collection_id"])
    ids = F.filter(ids, lambda x: x.isNotNull()) if distinct else ids
    return F.size(F.array_distinct(ids) if distinct else ids).cast("bigint")


def _lists_count(distinct: bool) -> Column:
    ids = F.transform(F.coalesce("lists", F.array()), lambda lst: lst["list_id"])
    ids = F.filter(ids, lambda x: x.isNotNull()) if distinct else ids
    return F.size(F.array_distinct(ids) if distinct else ids).cast("bigint")


def _items_in_collections() -> Column:
    return F.aggregate(
        F.coalesce("collections", F.array()), F.lit(0).cast("bigint"),
        lambda acc, c: acc + F.coalesce(F.size(c["content_ids"]), F.lit(0)).cast("bigint"),
    )


# --------------------------------------------------------------------------
# Join reports


def rating_details(ratings, members, content) -> DataFrame:
    """Every rating with the rater's display name and the item's title."""
    return (
        ratings.join(members.select(F.col("member_id").alias("user_id"), "display_name"), "user_id")
        .join(content.select("content_id", "title"), "content_id")
        .select("user_id", "content_id", "display_name", "title", "score", "review")
    )


RATING_DETAILS_SQL = """
SELECT r.user_id, r.content_id, m.display_name, c.title, r.score, r.review
FROM ratings r JOIN members m ON m.member_id = r.user_id JOIN content_items c ON c.content_id = r.content_id
"""


def rating_details_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return rating_details(t.ratings, t.members, t.content_items)


def user_ratings(ratings, content, user_id: int) -> DataFrame:
    """One member's rated items, best first."""
    return (
        ratings.where(F.col("user_id") == user_id).select("content_id", "score")
        .join(content.select("content_id", "title"), "content_id")
        .select("content_id", "title", "score")
        .orderBy(F.col("score").desc(), "content_id")
    )


USER_RATINGS_SQL = """
SELECT r.content_id, c.title, r.score FROM ratings r JOIN content_items c ON c.content_id = r.content_id
WHERE r.user_id = 1 ORDER BY r.score DESC, r.content_id
"""


def user_ratings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return user_ratings(t.ratings, t.content_items, 1)


def collection_contents(members, content) -> DataFrame:
    """Every item of every collection with owner, collection name, title and type."""
    return (
        collection_items(members)
        .join(content.select("content_id", F.col("title").alias("content_title"), "content_type"),
              "content_id")
        .select("collection_id", "content_id", "display_name", "collection_name",
                "content_title", "content_type")
        .orderBy("display_name", "collection_name", "collection_id", "content_id")
    )


COLLECTION_CONTENTS_SQL = """
WITH e AS (
  SELECT m.display_name, c.collection_id, c.name AS collection_name, unnest(c.content_ids) AS content_id
  FROM members m, unnest(m.collections) t(c))
SELECT e.collection_id, e.content_id, e.display_name, e.collection_name,
       ci.title AS content_title, ci.content_type
FROM e JOIN content_items ci ON ci.content_id = e.content_id
ORDER BY e.display_name, e.collection_name, e.collection_id, e.content_id
"""


def collection_contents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return collection_contents(t.members, t.content_items)


def list_contents(members, content) -> DataFrame:
    """Every item on every list with owner, list name and type, position and title."""
    return (
        list_items(members)
        .join(content.select("content_id", F.col("title").alias("content_title")), "content_id")
        .select("list_id", "content_id", "display_name", "list_name", "list_type", "position",
                "content_title")
        .orderBy("display_name", "list_name", F.col("position").asc_nulls_last(), "content_id",
                 "list_id")
    )


LIST_CONTENTS_SQL = """
WITH e AS (
  SELECT m.display_name, l.list_id, l.name AS list_name, l.list_type, unnest(l.items) AS i
  FROM members m, unnest(m.lists) t(l))
SELECT e.list_id, e.i.content_id AS content_id, e.display_name, e.list_name, e.list_type,
       e.i.position AS position, ci.title AS content_title
FROM e JOIN content_items ci ON ci.content_id = e.i.content_id
ORDER BY e.display_name, e.list_name, position NULLS LAST, content_id, e.list_id
"""


def list_contents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return list_contents(t.members, t.content_items)


# --------------------------------------------------------------------------
# Catalogue filters


def content_by_type_year(content, content_type: str, lo: int, hi: int) -> DataFrame:
    return (content.where((F.col("content_type") == content_type)
                          & F.col("release_year").between(lo, hi))
            .select("content_id", "title", "content_type", "release_year")
            .orderBy(F.col("release_year").desc(), "content_id"))


CONTENT_BY_TYPE_YEAR_SQL = """
SELECT content_id, title, content_type, release_year FROM content_items
WHERE content_type = 'MOVIE' AND release_year BETWEEN 2000 AND 2020
ORDER BY release_year DESC, content_id
"""


def content_by_type_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return content_by_type_year(Tables(spark, base_dir).content_items, "MOVIE", 2000, 2020)


def content_by_language(content, language: str) -> DataFrame:
    """Items in one language ordered by title in code point order."""
    return (content.where(F.col("language") == language)
            .select("content_id", "title", "language").orderBy("title", "content_id"))


CONTENT_BY_LANGUAGE_SQL = """
SELECT content_id, title, language FROM content_items WHERE language = 'en'
ORDER BY title COLLATE "binary", content_id
"""


def content_by_language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return content_by_language(Tables(spark, base_dir).content_items, "en")


def content_by_title_prefix(content, prefix: str) -> DataFrame:
    """Items whose title starts with ``prefix``, case-sensitive (pushed to the scan)."""
    return content.where(F.col("title").startswith(prefix)).select("content_id", "title")


CONTENT_BY_TITLE_PREFIX_SQL = """
SELECT content_id, title FROM content_items WHERE starts_with(title, 'The')
"""


def content_by_title_prefix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return content_by_title_prefix(Tables(spark, base_dir).content_items, "The")


# --------------------------------------------------------------------------
# Aggregates


def content_count_by_type(content) -> DataFrame:
    return content.groupBy("content_type").agg(F.count(F.lit(1)).alias("items_count"))


CONTENT_COUNT_BY_TYPE_SQL = """
SELECT content_type, count(*) AS items_count FROM content_items GROUP BY content_type
"""


def content_count_by_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return content_count_by_type(Tables(spark, base_dir).content_items)


def _rating_stats(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("content_id").agg(
        F.avg("score").alias("avg_score"), F.count(F.lit(1)).alias("ratings_count"))


def content_avg_rating(content, ratings) -> DataFrame:
    """Average score and count for every item; unrated items have NULL average."""
    return (
        content.select("content_id", "title", "content_type")
        .join(_rating_stats(ratings), "content_id", "left")
        .select("content_id", "title", "content_type", "avg_score",
                F.coalesce("ratings_count", _zero()).alias("ratings_count"))
    )


CONTENT_AVG_RATING_SQL = """
SELECT c.content_id, c.title, c.content_type, avg(r.score) AS avg_score,
       count(r.score) AS ratings_count
FROM content_items c LEFT JOIN ratings r ON r.content_id = c.content_id
GROUP BY c.content_id, c.title, c.content_type
"""


def content_avg_rating_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return content_avg_rating(t.content_items, t.ratings)


def top_rated_content(content, ratings) -> DataFrame:
    return (
        content_avg_rating(content, ratings)
        .select("content_id", "title", "avg_score", "ratings_count")
        .orderBy(F.col("avg_score").desc_nulls_last(), "content_id")
    )


TOP_RATED_CONTENT_SQL = """
SELECT c.content_id, c.title, avg(r.score) AS avg_score, count(r.score) AS ratings_count
FROM content_items c LEFT JOIN ratings r ON r.content_id = c.content_id
GROUP BY c.content_id, c.title
ORDER BY avg_score DESC NULLS LAST, c.content_id
"""


def top_rated_content_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return top_rated_content(t.content_items, t.ratings)


def user_rating_counts(members, ratings) -> DataFrame:
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        members.select(F.col("member_id").alias("user_id"), "display_name")
        .join(per_user, "user_id", "left")
        .select("user_id", "display_name", F.coalesce("n", _zero()).alias("ratings_count"))
        .orderBy(F.col("ratings_count").desc(), "user_id")
    )


USER_RATING_COUNTS_SQL = """
SELECT m.member_id AS user_id, m.display_name, count(r.user_id) AS ratings_count
FROM members m LEFT JOIN ratings r ON r.user_id = m.member_id
GROUP BY m.member_id, m.display_name
ORDER BY ratings_count DESC, user_id
"""


def user_rating_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return user_rating_counts(t.members, t.ratings)


def collection_sizes(members) -> DataFrame:
    """Size of every collection with its owner's display name; empty ones give 0."""
    return collection_entries(members).select(
        "collection_id", "collection_name", "display_name",
        F.coalesce(F.size("content_ids"), F.lit(0)).cast("bigint").alias("items_count"))


COLLECTION_SIZES_SQL = """
SELECT c.collection_id, c.name AS collection_name, m.display_name,
       CAST(COALESCE(len(c.content_ids), 0) AS BIGINT) AS items_count
FROM members m, unnest(m.collections) t(c)
"""


def collection_sizes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return collection_sizes(Tables(spark, base_dir).members)


def user_collections_summary(members) -> DataFrame:
    return members.select(
        F.col("member_id").alias("user_id"), "display_name",
        _collections_count(distinct=True).alias("collections_count"),
        _items_in_collections().alias("total_items_in_collections"))


USER_COLLECTIONS_SUMMARY_SQL = """
WITH c AS (SELECT m.member_id, c.collection_id, len(c.content_ids) AS n
           FROM members m, unnest(m.collections) t(c))
SELECT m.member_id AS user_id, m.display_name,
       CAST(count(DISTINCT c.collection_id) AS BIGINT) AS collections_count,
       CAST(COALESCE(sum(c.n), 0) AS BIGINT) AS total_items_in_collections
FROM members m LEFT JOIN c ON c.member_id = m.member_id
GROUP BY m.member_id, m.display_name
"""


def user_collections_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_collections_summary(Tables(spark, base_dir).members)


def user_collection_items(members) -> DataFrame:
    return (members.select(F.col("member_id").alias("user_id"), "display_name",
                           _items_in_collections().alias("items_in_collections"))
            .orderBy(F.col("items_in_collections").desc(), "user_id"))


USER_COLLECTION_ITEMS_SQL = """
WITH c AS (SELECT m.member_id, len(c.content_ids) AS n FROM members m, unnest(m.collections) t(c))
SELECT m.member_id AS user_id, m.display_name,
       CAST(COALESCE(sum(c.n), 0) AS BIGINT) AS items_in_collections
FROM members m LEFT JOIN c ON c.member_id = m.member_id
GROUP BY m.member_id, m.display_name
ORDER BY items_in_collections DESC, user_id
"""


def user_collection_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_collection_items(Tables(spark, base_dir).members)


def user_activity(members, ratings) -> DataFrame:
    """Ratings, lists and collections per member, each counted on its own.

    Ratings are reduced to one distinct count per user before the join, so the
    three counts never multiply each other.
    """
    rated = (ratings.select("user_id", "content_id").where(F.col("content_id").isNotNull())
             .groupBy("user_id").agg(F.count_distinct("content_id").alias("n")))
    return (
        members.select(F.col("member_id").alias("user_id"), "display_name",
                       _lists_count(distinct=True).alias("lists_count"),
                       _collections_count(distinct=True).alias("collections_count"))
        .join(rated, "user_id", "left")
        .select("user_id", "display_name", F.coalesce("n", _zero()).alias("ratings_count"),
                "lists_count", "collections_count")
    )


USER_ACTIVITY_SQL = """
WITH r AS (SELECT user_id, count(DISTINCT content_id) AS n FROM ratings GROUP BY user_id),
     l AS (SELECT m.member_id, count(DISTINCT l.list_id) AS n FROM members m, unnest(m.lists) t(l) GROUP BY 1),
     c AS (SELECT m.member_id, count(DISTINCT c.collection_id) AS n FROM members m, unnest(m.collections) t(c) GROUP BY 1)
SELECT m.member_id AS user_id, m.display_name, CAST(COALESCE(r.n, 0) AS BIGINT) AS ratings_count,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS lists_count, CAST(COALESCE(c.n, 0) AS BIGINT) AS collections_count
FROM members m LEFT JOIN r ON r.user_id = m.member_id LEFT JOIN l ON l.member_id = m.member_id
LEFT JOIN c ON c.member_id = m.member_id
"""


def user_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return user_activity(t.members, t.ratings)


def most_active_users(members, ratings) -> DataFrame:
    return (user_activity(members, ratings)
            .select("user_id", "display_name", "lists_count", "ratings_count")
            .orderBy(F.col("ratings_count").desc(), F.col("lists_count").desc(), "user_id"))


MOST_ACTIVE_USERS_SQL = """
WITH r AS (SELECT user_id, count(DISTINCT content_id) AS n FROM ratings GROUP BY user_id),
     l AS (SELECT m.member_id, count(DISTINCT l.list_id) AS n FROM members m, unnest(m.lists) t(l) GROUP BY 1)
SELECT m.member_id AS user_id, m.display_name, CAST(COALESCE(l.n, 0) AS BIGINT) AS lists_count,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS ratings_count
FROM members m LEFT JOIN r ON r.user_id = m.member_id LEFT JOIN l ON l.member_id = m.member_id
ORDER BY ratings_count DESC, lists_count DESC, user_id
"""


def most_active_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return most_active_users(t.members, t.ratings)


def user_library_stats(members, ratings, user_ids: list[int]) -> DataFrame:
    """Collections, lists, ratings and average score for a batch of member ids.

    The id batch is an argument, usually small enough for Spark to broadcast, and used to
    cut ratings down with a semi join before anything is aggregated.
    """
    spark = members.sparkSession
    ids = spark.createDataFrame(
        [(int(i),) for i in sorted(set(user_ids))],
        T.StructType([T.StructField("user_id", T.LongType())]))
    per_user = (ratings.join(ids, "user_id", "left_semi").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("avg_user_score")))
    known = (members.join(ids.withColumnRenamed("user_id", "member_id"), "member_id", "left_semi")
             .select(F.col("member_id").alias("user_id"),
                     _collections_count(distinct=False).alias("cc"),
                     _lists_count(distinct=False).alias("lc")))
    return (
        ids.join(known, "user_id", "left").join(per_user, "user_id", "left")
        .select("user_id", F.coalesce("cc", _zero()).alias("collections_count"),
                F.coalesce("lc", _zero()).alias("lists_count"),
                F.coalesce("n", _zero()).alias("ratings_count"), "avg_user_score")
    )


LIBRARY_STATS_IDS = [1, 2, 1000000001, 999999999999]

USER_LIBRARY_STATS_SQL = """
WITH ids(user_id) AS (VALUES (1::BIGINT), (2), (1000000001), (999999999999)),
     r AS (SELECT user_id, count(*) AS n, avg(score) AS a FROM ratings GROUP BY user_id)
SELECT ids.user_id, CAST(COALESCE(len(m.collections), 0) AS BIGINT) AS collections_count,
       CAST(COALESCE(len(m.lists), 0) AS BIGINT) AS lists_count,
       CAST(COALESCE(r.n, 0) AS BIGINT) AS ratings_count, r.a AS avg_user_score
FROM ids LEFT JOIN members m ON m.member_id = ids.user_id LEFT JOIN r ON r.user_id = ids.user_id
"""


def user_library_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return user_library_stats(t.members, t.ratings, LIBRARY_STATS_IDS)


def next_list_position(members) -> DataFrame:
    """For every list: 1 + the highest non-NULL position, or 1 when none."""
    return list_entries(members).select(
        "list_id",
        (F.coalesce(F.array_max(F.transform(F.coalesce("items", F.array()),
                                            lambda i: i["position"])), F.lit(0)) + 1)
        .cast("int").alias("next_position"))


NEXT_LIST_POSITION_SQL = """
WITH l AS (SELECT l.list_id, l.items FROM members m, unnest(m.lists) t(l))
SELECT l.list_id, CAST(COALESCE((SELECT max(i.position) FROM unnest(l.items) u(i)), 0) + 1 AS INTEGER)
       AS next_position
FROM l
"""


def next_list_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return next_list_position(Tables(spark, base_dir).members)


def total_members(members) -> DataFrame:
    return members.agg(F.count(F.lit(1)).alias("total_users"))


TOTAL_MEMBERS_SQL = "SELECT count(*) AS total_users FROM members"


def total_members_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_members(Tables(spark, base_dir).members)


def content_rating_histogram(ratings) -> DataFrame:
    """Ratings per (content, score) and their share of the item's ratings.

    Counts are aggregated first; the per-item total is then a window over at
    most a handful of aggregated rows per item, so a hot item is harmless.
    """
    from pyspark.sql import Window

    counts = ratings.groupBy("content_id", "score").agg(F.count(F.lit(1)).alias("ratings"))
    total = F.sum("ratings").over(Window.partitionBy("content_id"))
    return counts.select("content_id", "score", "ratings",
                         (F.col("ratings").cast("double") / total.cast("double")).alias("share"))


CONTENT_RATING_HISTOGRAM_SQL = """
SELECT content_id, score, count(*) AS ratings,
       count(*) / sum(count(*)) OVER (PARTITION BY content_id) AS share
FROM ratings GROUP BY content_id, score
"""


def content_rating_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return content_rating_histogram(Tables(spark, base_dir).ratings)
