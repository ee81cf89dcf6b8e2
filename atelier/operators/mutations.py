"""Generic row insertion and updates: defaults, checks, new ids, assignments, and table reloads.

Tables are immutable DataFrames, so an insert returns the new table plus the
accepted rows (with their ids and defaults) and the rejected rows with the
first rule each breaks.  Checks are the constraint operators of
:mod:`atelier.operators.constraints`; ids come from
:func:`atelier.functions.ordinals.sequential_ids`, so numbering a large
batch never runs in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.functions.ordinals import sequential_ids
from atelier.sources.tables import TableSpec, conform

# Marks a default that takes the insert time.
NOW = object()


def apply_defaults(rows: DataFrame, spec: TableSpec, defaults: dict[str, object],
                   as_of: dt.datetime, keep_other: bool = False) -> DataFrame:
    """Fill columns the rows do not carry: a constant, or ``as_of`` for :data:`NOW`.

    A column the rows carry keeps its values, NULLs included, as an explicit
    NULL in an INSERT does.  The result has the table's columns and types,
    followed by the rows' other columns when ``keep_other`` is set.
    """
    added = {}
    for name, value in defaults.items():
        if name not in rows.columns:
            added[name] = F.lit(as_of).cast("timestamp_ntz") if value is NOW else F.lit(value)
    if keep_other:
        other = [f for f in rows.schema.fields if f.name not in spec.columns]
        spec = TableSpec(spec.name, T.StructType(spec.schema.fields + other), spec.required, spec.key)
    return conform(rows.withColumns(added) if added else rows, spec)


def assign_ids(rows: DataFrame, id_col: str, high_water: int, order: Sequence[str | Column]) -> DataFrame:
    """Give rows increasing ids after ``high_water`` in ``order``.

    The caller passes the high-water mark (the largest id ever issued), since
    the largest id still present would reuse the ids of deleted rows.
    """
    return sequential_ids(rows.drop(id_col) if id_col in rows.columns else rows, order,
                          id_col=id_col, start=high_water + 1)


@dataclass
class InsertResult:
    table: DataFrame      # the table with the accepted rows added
    accepted: DataFrame   # accepted rows as stored: ids and defaults filled
    rejected: DataFrame   # the offered rows that failed, with ``reason``


def insert_rows(table: DataFrame, rows: DataFrame, spec: TableSpec, *, id_col: str, high_water: int,
                order: Sequence[str | Column], defaults: dict[str, object] | None = None,
                rules: dict[str, Column] | None = None, unique: Sequence[str] = (),
                as_of: dt.datetime | None = None) -> InsertResult:
    """Validate and insert ``rows`` into ``table``.

    Checks, in order: required columns of ``spec`` (other than the id),
    each of ``rules`` (a named condition that must not be false; NULL
    passes, as a CHECK constraint does), then ``unique`` columns against the
    table and against earlier rows of the batch (in ``order``).  Accepted
    rows get new ids after ``high_water``.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    offered = apply_defaults(rows, spec, defaults or {}, as_of, keep_other=True)
    reason = F.lit(None).cast("string")
    checks: list[tuple[str, Column]] = []
    for c in spec.required:
        if c != id_col:
            checks.append((f"missing_{c}", F.col(c).isNull()))
    for name, cond in (rules or {}).items():
        checks.append((name, ~F.coalesce(cond, F.lit(True))))
    for name, failed in reversed(checks):
        reason = F.when(failed, F.lit(name)).otherwise(reason)
    checked = offered.withColumn("reason", reason)
    for col in unique:
        taken = table.select(col).where(F.col(col).isNotNull()).distinct().withColumn("_taken", F.lit(True))
        passing = checked.where(F.col("reason").isNull()).join(taken, col, "left")
        first = (passing.where(F.col("_taken").isNull() & F.col(col).isNotNull())
                 .groupBy(col).agg(F.min(F.struct(*order)).alias("_first")))
        passing = passing.join(first, col, "left").withColumn(
            "reason", F.when(F.col("_taken").isNotNull()
                             | (F.col(col).isNotNull() & (F.struct(*order) != F.col("_first"))),
                             F.lit(f"duplicate_{col}")))
        checked = checked.where(F.col("reason").isNotNull()).unionByName(passing.drop("_taken", "_first"))
    ok = checked.where(F.col("reason").isNull()).drop("reason")
    accepted = conform(assign_ids(ok, id_col, high_water, order), spec)
    rejected = checked.where(F.col("reason").isNotNull())
    return InsertResult(conform(table, spec).unionByName(accepted), accepted, rejected)


def reload_table(df: DataFrame, path: str, id_col: str, order: Sequence[str | Column]) -> DataFrame:
    """Write ``df`` to ``path`` with ids renumbered from 1 in ``order``; return the written table.

    ``path`` must not be a path ``df`` reads from: the write replaces it.
    """
    renumbered = assign_ids(df, id_col, 0, order).select(*df.columns)
    renumbered.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class UpdateResult:
    table: DataFrame    # the table with the assignments made
    changes: DataFrame  # one row per matched row, with its images before and after


def update_where(rows: DataFrame, schema: T.StructType, key: str, name: str, matched: Column,
                 assignments: dict[str, Column], as_of: dt.datetime) -> UpdateResult:
    """Set columns of the rows that match, all from the values before the update.

    ``rows`` is the table, possibly with more columns that the condition and the assigned values
    use; ``schema`` lists the table's own.  A condition that is NULL does not match.  Changes carry
    the table's ``name`` and are at ``as_of``.
    """
    hit = F.coalesce(matched, F.lit(False))
    values = {f.name: assignments[f.name].cast(f.dataType) if f.name in assignments else F.col(f.name) for f in schema}
    table = rows.select(*[F.when(hit, v).otherwise(F.col(c)).alias(c) if c in assignments else v for c, v in values.items()])
    changes = rows.where(hit).select(
        F.lit(None).cast("long").alias("request_id"), F.lit(as_of).cast("timestamp_ntz").alias("ts"), F.lit(name).alias("table_name"),
        F.lit("UPDATE").alias("op"), F.col(key).alias("record_id"), F.struct(*schema.names).alias("before"),
        F.struct(*[v.alias(c) for c, v in values.items()]).alias("after"))
    return UpdateResult(table, changes)
