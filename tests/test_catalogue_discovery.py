from __future__ import annotations

import pytest

from atelier.plans import catalogue_discovery as cd
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (cd.similar_content_job, cd.SIMILAR_CONTENT_SQL),
    (cd.title_suggestions_job, cd.TITLE_SUGGESTIONS_SQL),
    (cd.weekly_content_charts_job, cd.WEEKLY_CONTENT_CHARTS_SQL),
])
def test_jobs_match_their_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(job(spark, base)), rows_of_sql(base, sql))


def test_similar_items_equal_all_pairs_with_a_popular_item_and_an_active_member(spark):
    # Item 1 is rated by a third of all members, member 0 rates everything, and item 99 is not in the catalogue.
    rated = {(u, 1) for u in range(0, 90, 3)} | {(0, c) for c in range(1, 41)} | {(u, 2 + u * 7 % 39) for u in range(90)} | {(5, 99)}
    rated |= {(u, 2 + u * u % 39) for u in range(90)}
    rows = [*rated, *list(rated)[:50], (None, 3), (4, None)]
    items = spark.range(1, 42).withColumnRenamed("id", "content_id")
    got = cd.similar_content(spark.createDataFrame(rows, "user_id long, content_id long"), items, companions=4, paired_items=5)
    sets = {c: {u for u, x in rated if x == c} for c in range(1, 41)}
    expected = []
    for c, own in sets.items():
        scored = [(-len(own & o) / len(own | o), d, len(own & o)) for d, o in sets.items() if d != c and own & o]
        expected += [(c, rank, d, n, -s) for rank, (s, d, n) in enumerate(sorted(scored)[:4], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_suggestions_ignore_case_and_spacing(spark):
    items = spark.createDataFrame(
        [(1, "  The   Hobbit "), (2, "HOB hob"), (3, ""), (4, " "), (5, None), (6, "Été \U0001f600x")], "content_id long, title string")
    ratings = spark.createDataFrame([(1,), (1,), (2,)], "content_id long")
    found = {(r.typed, r["rank"]): (r.content_id, r.title, r.ratings_count) for r in cd.title_suggestions(items, ratings).collect()}
    assert found["hob", 1] == (1, "  The   Hobbit ", 2) and found["hob", 2] == (2, "HOB hob", 1) and ("hob", 3) not in found
    assert found["the h", 1][0] == 1 and found["été \U0001f600", 1] == (6, "Été \U0001f600x", 0)
    assert not any(typed != typed.strip() or not typed or typed.startswith("obb") for typed, _ in found)
