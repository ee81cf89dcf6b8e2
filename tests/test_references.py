from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from atelier.operators.references import Reference, Rules, load_referenced, plan_deletion
from atelier.plans.studio_database import KEYS, REFERENCES, reload_studio, retire_studio_records, studio_tables
from atelier.sources.stored import finished_runs, of_last_run, written_to

# b and c refer to a, c and d to b, d to c.
GRAPH = [
    Reference("b", "a_id", "a"), Reference("c", "a_id", "a", cascade=True), Reference("c", "b_id", "b"),
    Reference("d", "b_id", "b", cascade=True), Reference("d", "c_id", "c"),
]
COLUMNS = {"a": [], "b": ["a_id"], "c": ["a_id", "b_id"], "d": ["b_id", "c_id"]}


def random_rows(rng, missing):
    """Rows per table: id, value, text and references, some of them null or (if wanted) to absent rows."""
    return {
        name: [
            {"id": i, "value": rng.choice([None, 1, 2, 3, 4, -1]), "text": rng.choice([None, *"pqrstuvwxyz"])}
            | {c: rng.choice([None, *range(10, 32 if missing else 30)]) for c in columns}
            for i in range(10, 30)
        ]
        for name, columns in COLUMNS.items()
    }


def frames(spark, rows):
    return {
        name: spark.createDataFrame(
            [tuple(r.values()) for r in rows[name]], "id long, value int, text string" + "".join(f", {c} long" for c in columns)
        )
        for name, columns in COLUMNS.items()
    }


def keeper(tmp_path):
    folder = iter(range(100))
    return lambda df, name: written_to(df, f"{tmp_path}/{next(folder)}-{name}")


@pytest.mark.parametrize("seed", [1, 2])
def test_loading_equals_row_by_row(spark, tmp_path, seed):
    rows = random_rows(random.Random(seed), True)
    rules = {name: Rules({"negative": F.col("value") > 0}, ["text"] if name in "ac" else []) for name in COLUMNS}
    decided = load_referenced(frames(spark, rows), dict.fromkeys(COLUMNS, "id"), GRAPH, rules, keeper(tmp_path))
    new_ids = {}
    for name in "abcd":
        new_ids[name], texts, expected = {}, set(), []
        for row in rows[name]:
            broken = ["negative"] if row["value"] == -1 else []
            moved = {}
            for r in (r for r in GRAPH if r.child == name):
                moved[r.column] = new_ids[r.parent].get(row[r.column])
                if row[r.column] is not None and moved[r.column] is None:
                    broken.append(f"unknown_{r.column}")
            if name in "ac" and row["text"] in texts:
                broken.append("repeated_text")
            elif row["text"] is not None and not broken:
                texts.add(row["text"])
            if not broken:
                new_ids[name][row["id"]] = len(new_ids[name]) + 1
            expected.append((row["id"], sorted(broken), new_ids[name].get(row["id"]), moved))
        found = decided[name].orderBy("id").collect()
        assert expected == [(r.id, sorted(r.broken), r.new_id, {c: r[f"new_{c}"] for c in COLUMNS[name]}) for r in found]


@pytest.mark.parametrize("seed", [3, 4, 5])
def test_deletion_removes_as_much_as_references_allow(spark, tmp_path, seed):
    rows = random_rows(random.Random(seed), False)
    tables = frames(spark, rows)
    plan = plan_deletion(tables, dict.fromkeys(COLUMNS, "id"), GRAPH, {name: F.col("value") > 1 for name in "abd"}, keeper(tmp_path))
    marked = {(name, r["id"]) for name in "abd" for r in rows[name] if (r["value"] or 0) > 1}
    links = [(ref, (ref.child, r["id"]), (ref.parent, r[ref.column])) for ref in GRAPH for r in rows[ref.child] if r[ref.column]]
    held = set()
    while True:
        gone = marked - held
        for _ in COLUMNS:
            gone |= {child for ref, child, parent in links if ref.cascade and parent in gone}
        needed = {parent for ref, child, parent in links if (child in held if ref.cascade else child not in gone)}
        if needed <= held:
            break
        held |= needed
    found = {kind: {(name, r.id) for name, ids in getattr(plan, kind).items() for r in ids.collect()} for kind in ("deleted", "blocked", "cascaded")}
    assert found["deleted"] | found["cascaded"] == gone and found["deleted"] == marked - held
    assert found["blocked"] == marked - gone and not found["deleted"] & found["cascaded"]
    for name, table in tables.items():
        assert {r.id for r in plan.rest(table, name, "id").collect()} == {r["id"] for r in rows[name]} - {i for n, i in gone if n == name}


def check_references(spark, folder, names):
    tables = {name: of_last_run(spark, folder, name) for name in names}
    for r in REFERENCES:
        if {r.child, r.parent} <= set(names):
            parents = tables[r.parent].select(F.col(KEYS[r.parent]).alias(r.column))
            assert tables[r.child].where(F.col(r.column).isNotNull()).join(parents, r.column, "left_anti").isEmpty()
    return tables


def test_a_second_load_replaces_the_first(spark, odd_dir, tmp_path):
    tables = studio_tables(spark, odd_dir)
    first = {(r.table_name, r.old_id): (r.outcome, r.new_id) for r in reload_studio(tables, str(tmp_path)).collect()}
    fewer = tables | {"studio_rooms": tables["studio_rooms"].where("room_id > 1")}
    second = {(r.table_name, r.old_id): (r.outcome, r.new_id) for r in reload_studio(fewer, str(tmp_path)).collect()}
    assert len(finished_runs(spark, str(tmp_path))) == 2 and len(second) == len(first) - 1
    loaded = check_references(spark, str(tmp_path), list(KEYS))
    for name, table in loaded.items():
        ids = sorted(r[0] for r in table.select(KEYS[name]).collect())
        assert ids == list(range(1, len(ids) + 1)) == sorted(new for (t, _), (_, new) in second.items() if t == name and new)
        assert of_last_run(spark, str(tmp_path), f"rejected_{name}").where("size(broken) = 0").isEmpty()
    in_first_room = tables["bookings"].where("room_id = 1").select("booking_id").collect()
    assert in_first_room and all(second["bookings", r.booking_id][0] == "rejected" for r in in_first_room)


def test_retirement_leaves_no_open_reference_and_nothing_to_retire(spark, odd_dir, tmp_path):
    tables = studio_tables(spark, odd_dir)
    del tables["studio_clients"]
    outcomes = {k: list(v) for k, v in itertools.groupby(sorted(map(tuple, retire_studio_records(tables, str(tmp_path)).collect())), lambda r: r[2])}
    rest = check_references(spark, str(tmp_path), list(tables))
    assert of_last_run(spark, str(tmp_path), "audit_log").count() == tables["bookings"].count() - rest["bookings"].count() > 0
    again = retire_studio_records(rest, str(tmp_path)).groupBy("outcome").count().collect()
    assert [r.outcome for r in again] == ["blocked"] and "deleted" in outcomes and "cascaded" in outcomes
