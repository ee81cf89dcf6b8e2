"""Declared constraints as labelling jobs.

Each check returns the offending rows' keys with a ``rule`` label instead of
refusing a write, so one pass over a table reports every broken rule.  All
checks are column expressions, aggregations or anti joins; none collects
rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _label(df: DataFrame, keys: Sequence[str], rule: str, cond: Column) -> DataFrame:
    return df.where(cond).select(*keys, F.lit(rule).alias("rule"))


def check_not_null(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   rule: str = "not_null") -> DataFrame:
    """Rows with NULL in any of ``columns`` (empty strings pass)."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return _label(df, keys, rule, cond)


def check_predicate(df: DataFrame, keys: Sequence[str], predicate: Column, rule: str) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes, as in a CHECK constraint."""
    return _label(df, keys, rule, ~F.coalesce(predicate, F.lit(True)))


def check_domain(df: DataFrame, keys: Sequence[str], column: str, allowed: Sequence[str],
                 rule: str) -> DataFrame:
    """Rows whose value is outside ``allowed`` (exact text; NULL passes)."""
    return check_predicate(df, keys, F.col(column).isin(*allowed), rule)


def check_max_length(df: DataFrame, keys: Sequence[str], limits: dict[str, int],
                     rule: str = "too_long") -> DataFrame:
    """Rows where a text column exceeds its limit, counted in characters."""
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.char_length(F.col(c)) > n, F.lit(False))
    return _label(df, keys, rule, cond)


def check_foreign_key(child: DataFrame, keys: Sequence[str], fk: str, parent: DataFrame,
                      pk: str, rule: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` has no parent row."""
    parents = parent.select(F.col(pk).alias(fk)).distinct()
    return (child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti")
            .select(*keys, F.lit(rule).alias("rule")))


def check_unique_earliest(df: DataFrame, keys: Sequence[str], unique_cols: Sequence[str],
                          order_col: str, rule: str) -> DataFrame:
    """Rows that repeat ``unique_cols`` of a row with a smaller ``order_col``.

    A key containing NULL never clashes.  The earliest row per key is found
    with an aggregation (partial per partition), so a key shared by a third of
    the table costs no more than any other.
    """
    live = df
    for c in unique_cols:
        live = live.where(F.col(c).isNotNull())
    first = live.groupBy(*unique_cols).agg(F.min(order_col).alias("_first"))
    return (live.join(first, list(unique_cols))
            .where(F.col(order_col) > F.col("_first"))
            .select(*keys, F.lit(rule).alias("rule")))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
