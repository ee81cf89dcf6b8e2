"""What members see while they look for something new: similar items, search suggestions and weekly charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.sources.tables import Tables, read_raw

# Items of one member that are paired in one row; a member with more is spread over several rows.
PAIRED_ITEMS = 64


def similar_content(ratings: DataFrame, items: DataFrame, companions: int = 10, paired_items: int = PAIRED_ITEMS) -> DataFrame:
    """The items whose raters overlap most with those of each item (Jaccard similarity of the rater sets).

    Only items that share a member are ever compared: each member's items are paired, and a pair's
    shared members are the times it comes up, counted before the shuffle as far as possible.  The items
    of a very active member fall into parts, and each two parts meet in a row of their own, so no task
    pairs more than ``2 * paired_items`` items or so at once.  Very popular items need no care of their own: their
    pairs are spread by the other item, and only the best companions of each task reach the ranking.
    """
    rated = ratings.select("user_id", "content_id").dropna().join(items.select("content_id"), "content_id", "left_semi").distinct()
    raters = rated.groupBy("content_id").agg(F.count(F.lit(1)).alias("raters"))
    parts = rated.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / paired_items).cast("int").alias("parts")).where("parts > 0")
    part = F.pmod(F.xxhash64("content_id"), F.col("parts")).cast("int")
    item = F.struct("content_id", "raters")
    meetings = (
        rated.join(raters, "content_id").join(parts, "user_id")
        .select("user_id", item.alias("item"), part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .groupBy("user_id", "low", "high")
        .agg(F.collect_list(F.when(F.col("part") == F.col("low"), F.col("item"))).alias("lows"),
             F.collect_list(F.when(F.col("part") == F.col("high"), F.col("item"))).alias("highs"))
    )
    shared = (
        meetings.select("low", "high", "highs", F.explode("lows").alias("a"))
        .select("low", "high", "a", F.explode("highs").alias("b"))
        .where("low < high OR a.content_id < b.content_id")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_raters"))
    )
    similarity = F.col("shared_raters") / (F.col("a.raters") + F.col("b.raters") - F.col("shared_raters"))
    both_ways = F.explode(F.array(
        F.struct(F.col("a.content_id").alias("content_id"), F.col("b.content_id").alias("similar_id")),
        F.struct(F.col("b.content_id").alias("content_id"), F.col("a.content_id").alias("similar_id")),
    ))
    best_first = Window.partitionBy("content_id").orderBy(F.col("similarity").desc(), "similar_id")
    return (
        shared.select(both_ways.alias("pair"), "shared_raters", similarity.alias("similarity"))
        .select("pair.*", "shared_raters", "similarity")
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= companions)
        .select("content_id", "rank", "similar_id", "shared_raters", "similarity")
    )


def similar_content_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return similar_content(t.ratings, t.content_items)


SIMILAR_CONTENT_SQL = """
WITH rated AS (SELECT DISTINCT user_id, content_id FROM ratings WHERE content_id IN (SELECT content_id FROM content_items)),
raters AS (SELECT content_id, count(*) AS raters FROM rated GROUP BY content_id),
shared AS (
  SELECT a.content_id, b.content_id AS similar_id, count(*) AS shared_raters
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.content_id <> b.content_id GROUP BY ALL),
scored AS (
  SELECT s.*, shared_raters / (a.raters + b.raters - shared_raters) AS similarity
  FROM shared s JOIN raters a ON a.content_id = s.content_id JOIN raters b ON b.content_id = s.similar_id)
SELECT content_id, row_number() OVER (PARTITION BY content_id ORDER BY similarity DESC, similar_id) AS rank,
       similar_id, shared_raters, similarity
FROM scored QUALIFY rank <= 10
"""


def title_suggestions(items: DataFrame, ratings: DataFrame, longest: int = 20, suggestions: int = 10) -> DataFrame:
    """For every text of up to ``longest`` characters that begins a word of a title, the most-rated items it may mean.

    Case and repeated spaces do not matter.  Texts carry only the item's id and rating count to the
    ranking, which keeps the best of each task first, so that short texts that match much of the
    catalogue stay cheap; titles are added to the ranked rows.
    """
    counts = ratings.groupBy("content_id").agg(F.count(F.lit(1)).alias("ratings_count"))
    words = F.split(F.trim(F.regexp_replace(F.lower("title"), " +", " ")), " ")
    # A text of n characters spans fewer than n words, so later words are not needed.
    begun = F.transform(words, lambda _, at: F.array_join(F.slice(words, at + 1, longest), " ").substr(1, longest))
    typed = F.flatten(F.transform(
        begun, lambda text: F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1))), lambda n: text.substr(F.lit(1), n))
    ))
    texts = (
        items.select("content_id", F.explode(F.array_distinct(typed)).alias("typed"))
        .where((F.col("typed") != "") & ~F.col("typed").endswith(" "))
    )
    most_rated = Window.partitionBy("typed").orderBy(F.col("ratings_count").desc(), "content_id")
    ranked = (
        texts.join(counts, "content_id", "left").fillna(0, "ratings_count")
        .withColumn("rank", F.row_number().over(most_rated)).where(F.col("rank") <= suggestions)
    )
    return ranked.join(items.select("content_id", "title"), "content_id").select("typed", "rank", "content_id", "title", "ratings_count")


def title_suggestions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return title_suggestions(t.content_items, t.ratings)


TITLE_SUGGESTIONS_SQL = """
WITH titles AS (SELECT content_id, title, trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' ') AS t FROM content_items),
starts AS (SELECT content_id, title, t, unnest(range(1, length(t) + 1)) AS s FROM titles),
texts AS (
  SELECT DISTINCT content_id, title, substr(t, s, n) AS typed
  FROM (SELECT *, unnest(range(1, least(20, length(t) - s + 1) + 1)) AS n FROM starts WHERE s = 1 OR substr(t, s - 1, 1) = ' ')
  WHERE NOT ends_with(substr(t, s, n), ' ')),
counts AS (SELECT content_id, count(*) AS n FROM ratings GROUP BY content_id)
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY coalesce(n, 0) DESC, content_id) AS rank,
       content_id, title, coalesce(n, 0) AS ratings_count
FROM texts LEFT JOIN counts USING (content_id) QUALIFY rank <= 10
"""


def weekly_content_charts(ratings: DataFrame, items: DataFrame, places: int = 20) -> DataFrame:
    """The most-rated items of each type and week, with their place a week before and their weeks on the chart.

    Ratings are counted per item and week before anything is joined; past places are looked up among
    the chart's own rows only.
    """
    counts = ratings.groupBy(F.to_date(F.date_trunc("week", "rated_at")).alias("week_start"), "content_id").agg(
        F.count(F.lit(1)).alias("ratings_count")
    )
    most_rated = Window.partitionBy("week_start", "content_type").orderBy(F.col("ratings_count").desc(), "content_id")
    chart = (
        counts.dropna(subset=["week_start"]).join(items.select("content_id", "content_type", "title"), "content_id")
        .withColumn("rank", F.row_number().over(most_rated)).where(F.col("rank") <= places)
    )
    weeks = Window.partitionBy("content_id").orderBy("week_start")
    week_before = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    return chart.select(
        "week_start", "content_type", "rank", "content_id", "title", "ratings_count",
        F.when(week_before, F.lag("rank").over(weeks)).alias("previous_rank"), F.row_number().over(weeks).alias("weeks_on_chart"),
    )


def weekly_content_charts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly_content_charts(read_raw(spark, base_dir, "dated_ratings"), Tables(spark, base_dir).content_items)


WEEKLY_CONTENT_CHARTS_SQL = """
WITH counts AS (
  SELECT CAST(date_trunc('week', rated_at) AS DATE) AS week_start, content_type, content_id, title, count(*) AS ratings_count
  FROM dated_ratings JOIN content_items USING (content_id) GROUP BY ALL),
chart AS (
  SELECT *, row_number() OVER (PARTITION BY week_start, content_type ORDER BY ratings_count DESC, content_id) AS rank
  FROM counts QUALIFY rank <= 20)
SELECT c.week_start, c.content_type, c.rank, c.content_id, c.title, c.ratings_count, p.rank AS previous_rank,
       (SELECT count(*) FROM chart e WHERE e.content_id = c.content_id AND e.week_start <= c.week_start) AS weeks_on_chart
FROM chart c LEFT JOIN chart p ON p.content_id = c.content_id AND p.week_start = c.week_start - 7
"""
