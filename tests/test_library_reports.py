from __future__ import annotations

import pytest

from atelier.plans import library_reports as lr
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql

CASES = {
    "rating_details": (lr.rating_details_job, lr.RATING_DETAILS_SQL, False),
    "user_ratings": (lr.user_ratings_job, lr.USER_RATINGS_SQL, True),
    "collection_contents": (lr.collection_contents_job, lr.COLLECTION_CONTENTS_SQL, True),
    "list_contents": (lr.list_contents_job, lr.LIST_CONTENTS_SQL, True),
    "content_by_type_year": (lr.content_by_type_year_job, lr.CONTENT_BY_TYPE_YEAR_SQL, True),
    "content_by_language": (lr.content_by_language_job, lr.CONTENT_BY_LANGUAGE_SQL, True),
    "content_by_title_prefix": (lr.content_by_title_prefix_job, lr.CONTENT_BY_TITLE_PREFIX_SQL, False),
    "content_count_by_type": (lr.content_count_by_type_job, lr.CONTENT_COUNT_BY_TYPE_SQL, False),
    "content_avg_rating": (lr.content_avg_rating_job, lr.CONTENT_AVG_RATING_SQL, False),
    "top_rated_content": (lr.top_rated_content_job, lr.TOP_RATED_CONTENT_SQL, True),
    "user_rating_counts": (lr.user_rating_counts_job, lr.USER_RATING_COUNTS_SQL, True),
    "collection_sizes": (lr.collection_sizes_job, lr.COLLECTION_SIZES_SQL, False),
    "user_collections_summary": (lr.user_collections_summary_job, lr.USER_COLLECTIONS_SUMMARY_SQL, False),
    "user_collection_items": (lr.user_collection_items_job, lr.USER_COLLECTION_ITEMS_SQL, True),
    "user_activity": (lr.user_activity_job, lr.USER_ACTIVITY_SQL, False),
    "most_active_users": (lr.most_active_users_job, lr.MOST_ACTIVE_USERS_SQL, True),
    "user_library_stats": (lr.user_library_stats_job, lr.USER_LIBRARY_STATS_SQL, False),
    "next_list_position": (lr.next_list_position_job, lr.NEXT_LIST_POSITION_SQL, False),
    "total_members": (lr.total_members_job, lr.TOTAL_MEMBERS_SQL, False),
    "content_rating_histogram": (lr.content_rating_histogram_job, lr.CONTENT_RATING_HISTOGRAM_SQL, False),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    job, sql, ordered = CASES[name]
    assert_same_rows(rows_of_spark(job(spark, base)), rows_of_sql(base, sql), ordered)


def _members(spark):
    # A tiny hand-built library: member 1 has two collections sharing item 10,
    # member 2 has an empty collection and a list with NULL positions, member 3
    # owns nothing.
    rows = [
        (1, "a@x.io", "h", "Ann", None,
         [(1, "fav", None, [10, 11]), (2, "more", None, [10])],
         [(1, "read", "READING", [(10, 3), (11, 7)])]),
        (2, "b@x.io", "h", "Bob", None, [(3, "empty", None, [])],
         [(2, "watch", "WATCHING", [(10, None), (12, None)]), (3, "none", "CUSTOM", [])]),
        (3, "c@x.io", "h", "Cy", None, [], []),
    ]
    from atelier.sources.tables import SPECS

    return spark.createDataFrame(rows, SPECS["members"].schema)


def test_counts_do_not_inflate(spark):
    members = _members(spark)
    ratings = spark.createDataFrame([(1, 10, 8, None), (1, 11, 9, None), (1, 12, 7, None)],
                                    "user_id long, content_id long, score short, review string")
    got = {r.user_id: (r.ratings_count, r.lists_count, r.collections_count)
           for r in lr.user_activity(members, ratings).collect()}
    assert got == {1: (3, 1, 2), 2: (0, 2, 1), 3: (0, 0, 0)}
    summary = {r.user_id: (r.collections_count, r.total_items_in_collections)
               for r in lr.user_collections_summary(members).collect()}
    assert summary == {1: (2, 3), 2: (1, 0), 3: (0, 0)}


def test_next_position_skips_nulls_and_gaps(spark):
    got = {r.list_id: r.next_position for r in lr.next_list_position(_members(spark)).collect()}
    assert got == {1: 8, 2: 1, 3: 1}


def test_unknown_ids_give_zero_stats(spark):
    members = _members(spark)
    ratings = spark.createDataFrame([(1, 10, 8, None), (1, 11, 9, None)],
                                    "user_id long, content_id long, score short, review string")
    got = {r.user_id: tuple(r)[1:] for r in lr.user_library_stats(members, ratings, [1, 3, 99, 99]).collect()}
    assert got == {1: (2, 1, 2, 8.5), 3: (0, 0, 0, None), 99: (0, 0, 0, None)}
