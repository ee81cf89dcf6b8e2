from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from atelier.functions.ordinals import running_sums
from atelier.plans import client_accounts as ca
from tests.conftest import assert_same_rows, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_statements_match_their_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(ca.client_statements_job(spark, base)), rows_of_sql(base, ca.CLIENT_STATEMENTS_SQL))


def test_running_sums_of_a_busy_key_go_on_over_its_parts(spark):
    # Key 0 holds two thirds of the rows; every seventh value is missing.
    rows = spark.range(900).select(
        F.when(F.col("id") % 3 == 2, F.col("id") % 5).otherwise(0).alias("key"), (F.col("id") * 37 % 900).alias("at"),
        F.when(F.col("id") % 7 > 0, F.col("id") - 400).alias("value"))
    got = running_sums(rows, ["key"], ["at"], {"n": F.lit(1), "total": F.col("value")}, buckets=6).collect()
    sums: dict[int, tuple[int, int]] = {}
    for row in sorted(got, key=lambda r: (r.key, r.at)):
        n, total = sums.get(row.key, (0, 0))
        sums[row.key] = (n + 1, total + (row.value or 0))
        assert (row.n, row.total) == sums[row.key]
    assert len(got) == 900
