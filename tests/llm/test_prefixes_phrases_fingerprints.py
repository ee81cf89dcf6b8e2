"""Conversation prefixes, collocations and SimHash groups against brute force over small rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from atelier.llm import collocations, simhash, texts, turn_tries

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


@pytest.fixture(scope="module")
def conversations(spark):
    """Made-up chat turns: shared starts, copies, missing roles, texts and turn numbers, a repeated row."""
    rng, rows = random.Random(5), []
    for c in [*range(40), 100, 107, 205, 2**40]:
        for turn in range(rng.randint(1, 9)):
            rows.append((c, turn if rng.random() < 0.9 else None, rng.choice(["user", None]), rng.choice(["Hi", "Größe?", "", None, "ok"])))
    rows += [rows[0], *((c, t, "user", "same") for c in range(300, 330) for t in range(8)), (None, 0, "user", "lost")]
    return spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, digests string")


def expected_nodes(rows) -> list[tuple]:
    turns = defaultdict(list)
    for c, turn, role, text, _ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(own)] for c, own in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c, own in turns.items():
        taken = zlib.crc32(str(c).encode()) % 6
        whole = tuple(turns.get(c - c % 100, [])[:taken] + own[taken:])
        ends[whole].append(c)
        for d in range(len(whole) + 1):
            members[whole[:d]].append(c)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return [
        (min(ids), len(n), min(members[n[:-1]]) if n else None, len(ids), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest())
        for n, ids in members.items()
    ]


@pytest.mark.parametrize("size", [7, 40_000])
def test_prefix_nodes_equal_all_prefixes(conversations, size, monkeypatch):
    monkeypatch.setattr(turn_tries, "RANGE_TURNS", size)
    found = turn_tries.prefix_nodes(turn_tries.with_shared_starts(turn_tries.digested(conversations)))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected_nodes(conversations.collect()), key=str)


def test_no_conversations_have_no_nodes(conversations):
    empty = turn_tries.digested(conversations.where("false"))
    assert turn_tries.prefix_nodes(turn_tries.with_shared_starts(empty)).count() == 0


def test_middles_reach_every_place_once():
    assert [sorted(turn_tries.middles(n)) for n in (0, 1, 2, 9)] == [list(range(n)) for n in (0, 1, 2, 9)]


def expected_phrases(rows, wanted: int) -> list[tuple]:
    counts, total, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().translate(LOWER)):
            words = re.findall(rb"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if a >= 30 and len(p) > 1}
        inner = {p[i : i + n] for p, a in phrases.items() for n in range(2, len(p)) for i in range(len(p) - n + 1) if 5 * a >= 4 * count[p[i : i + n]]}
        scored = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, b" ".join(p), count[p[:k]], count[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:wanted], 1)]
    return sorted(found)


@pytest.mark.parametrize("wanted", [4, 2000])
def test_collocations_equal_counts_of_all_phrases(spark, wanted, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE", 3000)
    rng = random.Random(8)
    common = ["new", "York", "city", "Ünder", "of", "the", "a", "b", "c", "d"]
    made_up = [" ".join(rng.choice(common) + rng.choice(["", "", "", ",", "."]) for _ in range(n)) for n in (3, 40, 800, 4000)]
    rows = [(rng.choice(["en", None]), rng.choice(made_up) + rng.choice([" new York city hall", "\tof the\vd", ""])) for _ in range(60)]
    rows += [("fr", None), ("fr", ""), ("de", "ein " * 29 + "Wort"), ("de", " . \n")]
    documents = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, n int").repartition(3)
    found = collocations.collocations(documents, wanted=wanted)
    assert sorted(map(tuple, found.collect())) == expected_phrases(rows, wanted)
    assert collocations.collocations(documents.where("false")).count() == 0


def expected_groups(rows) -> list[tuple]:
    codes = []
    for _, text in rows:
        words = (text or "").encode().translate(LOWER).split()
        hashes = [xxh64_intdigest(b" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
        codes.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = {code: {code} for code in codes}
    for one in set(codes):
        for other in set(codes):
            if (one ^ other).bit_count() <= 3 and group[one] is not group[other]:
                joined = group[one] | group[other]
                group.update(dict.fromkeys(joined, joined))
    least = {code: min((i for (i, _), c in zip(rows, codes, strict=True) if i is not None and c in group[code]), default=None) for code in group}
    return [(i, f"{code:016x}", least[code]) for (i, _), code in zip(rows, codes, strict=True)]


def test_simhash_groups_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(6)
    base = [" ".join(rng.choice(["Sea", "sky", "ä", "x", "stone"]) + str(rng.randrange(50)) for _ in range(n)) for n in (400, 300, 2, 1, 5)]
    rows = [(i, text) for i, text in enumerate(base)]
    for i in range(120):
        words = base[i % 2].split(" ")
        words[rng.randrange(len(words))] = f"other{i}"
        rows.append((1000 - i, "\n".join(words)))
    rows += [(7, ""), (8, None), (8, base[0]), (None, base[1]), (None, "alone in here"), (9, " \t "), (10, "word " * 5000)]
    documents = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, code string").repartition(3)
    for long in (5, 20_000):
        monkeypatch.setattr(simhash, "LONG_LIST", long)
        found = [tuple(row) for row in simhash.simhash_groups(documents).collect()]
        assert sorted(found, key=str) == sorted(expected_groups(rows), key=str)
    assert simhash.simhash_groups(documents.where("false")).count() == 0


def test_long_and_short_runs_connect_alike(monkeypatch):
    rng = random.Random(2)
    codes = [rng.getrandbits(64) for _ in range(4)]
    codes += [rng.choice(codes) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 4))) % 2**64 for _ in range(200)]
    codes = np.array(sorted(set(codes)), np.uint64)
    runs = np.array([0, 90, len(codes)])
    short = simhash.linked_to_least(codes, runs)
    monkeypatch.setattr(simhash, "SHORT_RUN", 1_000)
    assert len(set(short)) > 4
    assert len({(a, b) for a, b in zip(short, simhash.linked_to_least(codes, runs), strict=True)}) == len(set(short))


def test_fours_of_positions_fit_any_five():
    assert all(any(set(four) <= set(range(8)) - {a, b, c} for four in simhash.FOURS) for a in range(8) for b in range(8) for c in range(8))


def test_long_texts_are_cut_at_white_space():
    text = b"one two\n three four  five " * 50
    assert [word for run in texts.word_runs(text, 40) for word in run] == text.split()
    parts = list(texts.stretches(text, 40, 3))
    assert b"".join(part[:own] for part, own in parts) == text
    before = 0
    for part, own in parts:
        before += own
        assert part[own:].split() == text[before:].split()[:3]
