"""Tables that refer to each other: loading them with new ids, and deleting rows as far as others allow.

Both walk the declared references table by table.  What happens to a row can depend on rows several
references away, but each table is decided after the tables it depends on, as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.functions.ordinals import id_bucket, sequential_ids


@dataclass(frozen=True)
class Reference:
    """A column that names rows of a parent table; ``cascade`` rows are deleted with their parent."""

    child: str
    column: str
    parent: str
    cascade: bool = False


@dataclass(frozen=True)
class Rules:
    """What a table allows: named conditions that must not be false, and columns without repeats."""

    checks: dict[str, Column] = field(default_factory=dict)
    unique: Sequence[str] = ()


def load_referenced(
    tables: dict[str, DataFrame], keys: dict[str, str], references: Sequence[Reference], rules: dict[str, Rules],
    keep: Callable[[DataFrame, str], DataFrame],
) -> dict[str, DataFrame]:
    """Decide which rows can be loaded together, and number them anew.

    Returns each table with ``broken`` (the rules that a row breaks), ``new_id`` (1, 2, 3 by old id; null
    for rows that break a rule) and, for each reference, ``new_<column>``.  A reference to a row that is
    missing or breaks a rule itself breaks ``unknown_<column>``; so does, in turn, whatever refers to
    that row.  Of rows that repeat a unique value, those after the least id among rows without other
    faults break ``repeated_<column>``.  Null breaks nothing.  ``keep`` writes a decided table and
    reads it back, under a name.
    """
    order = TopologicalSorter({name: [r.parent for r in references if r.child == name] for name in tables})
    decided: dict[str, DataFrame] = {}
    for name in order.static_order():
        key, rows = keys[name], tables[name]
        broken = [F.when(~condition, F.lit(rule)) for rule, condition in rules[name].checks.items()]
        for reference in (r for r in references if r.child == name):
            parents = decided[reference.parent].where("new_id IS NOT NULL").select(
                F.col(keys[reference.parent]).alias(reference.column), F.col("new_id").alias(f"new_{reference.column}")
            )
            rows = rows.join(parents, reference.column, "left")
            unknown = F.col(reference.column).isNotNull() & F.col(f"new_{reference.column}").isNull()
            broken.append(F.when(unknown, F.lit(f"unknown_{reference.column}")))
        rows = rows.withColumn("broken", F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>"))
        rows = keep(rows, f"checked-{name}")
        sound, repeated = F.size("broken") == 0, []
        for column in rules[name].unique:
            first = rows.where(sound & F.col(column).isNotNull()).groupBy(column).agg(F.min(key).alias(f"first_{column}"))
            rows = rows.join(first, column, "left")
            repeated.append(F.when(F.col(key) > F.col(f"first_{column}"), F.lit(f"repeated_{column}")))
        if repeated:
            rows = rows.withColumn("broken", F.concat("broken", F.array_compact(F.array(*repeated))))
            rows = rows.drop(*(f"first_{column}" for column in rules[name].unique))
        numbered = sequential_ids(rows.where(sound).select(key), [key], id_bucket(key), "new_id")
        decided[name] = keep(rows.join(numbered, key, "left").withColumn("new_id", F.col("new_id").cast("int")), f"decided-{name}")
    return decided


@dataclass
class Deletion:
    """Ids per table: deleted as marked, marked but still needed, and deleted with another row."""

    deleted: dict[str, DataFrame]
    blocked: dict[str, DataFrame]
    cascaded: dict[str, DataFrame]

    def rest(self, table: DataFrame, name: str, key: str) -> DataFrame:
        """The rows of a table that stay."""
        gone = self.deleted[name].unionByName(self.cascaded[name]).select(F.col("id").alias(key))
        return table.join(gone, key, "left_anti").select(*table.columns)


def plan_deletion(
    tables: dict[str, DataFrame], keys: dict[str, str], references: Sequence[Reference], marked: dict[str, Column],
    keep: Callable[[DataFrame, str], DataFrame],
) -> Deletion:
    """Delete as many of the marked rows as the references allow.

    A row can go unless a row that stays refers to it.  Rows that refer to it by a cascading reference go
    along, unless one of them is itself needed, which holds the first row too.  One pass decides all
    tables unless what a table needs depends, over other references, on its own deletions; then passes
    are repeated until no more rows turn out to be needed.  ``keep`` writes ids and reads them back,
    under a name.
    """
    # "held" rows are needed by others that stay; "gone" rows are deleted in either way.
    after: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for name in tables:
        below = [r for r in references if r.parent == name]
        above = [r for r in references if r.child == name and r.cascade]
        after["held", name] = [("held" if r.cascade else "gone", r.child) for r in below]
        after["gone", name] = [("held", name), *(("gone", r.parent) for r in above)]
    try:
        steps, repeated = list(TopologicalSorter(after).static_order()), False
    except CycleError:
        steps, repeated = [("held", name) for name in reversed(tables)] + [("gone", name) for name in tables], True

    def ids(name: str, column: str | None = None) -> DataFrame:
        return tables[name].select(F.col(keys[name]).alias("id"), *([F.col(column).alias("refers")] if column else []))

    # Before its first turn, nothing of a table counts as needed and all of it as gone.
    held = {name: ids(name).limit(0) for name in tables}
    gone = {name: ids(name) for name in tables}
    plan, size, turn = Deletion({}, {}, {}), None, 0
    while True:
        for step, name in steps:
            if step == "held":
                needed = [held[name]]
                for r in (r for r in references if r.parent == name):
                    rows = ids(r.child, r.column).where("refers IS NOT NULL")
                    kind, others = ("left_semi", held[r.child]) if r.cascade else ("left_anti", gone[r.child])
                    needed.append(rows.join(others, "id", kind).select(F.col("refers").alias("id")))
                held[name] = keep(reduce(DataFrame.unionByName, needed).distinct(), f"held-{name}-{turn}")
                continue
            wanted = ids(name).limit(0)
            if name in marked:
                wanted = tables[name].where(marked[name]).select(F.col(keys[name]).alias("id"))
            plan.deleted[name] = wanted.join(held[name], "id", "left_anti")
            along = [
                ids(name, r.column).join(gone[r.parent].select(F.col("id").alias("refers")), "refers", "left_semi").select("id")
                for r in references if r.child == name and r.cascade
            ]
            with_parents = reduce(DataFrame.unionByName, along, ids(name).limit(0)).distinct()
            plan.cascaded[name] = with_parents.join(plan.deleted[name], "id", "left_anti")
            plan.blocked[name] = wanted.join(held[name], "id", "left_semi").join(plan.cascaded[name], "id", "left_anti")
            gone[name] = keep(plan.deleted[name].unionByName(plan.cascaded[name]), f"gone-{name}-{turn}")
        if not repeated:
            return plan
        # Needed rows only grow in number and deleted ones only shrink, so equal numbers mean equal rows.
        last, size, turn = size, [found.count() for found in (*held.values(), *gone.values())], turn + 1
        if size == last:
            return plan
