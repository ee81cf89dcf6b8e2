"""Corpus jobs against brute-force versions over small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atelier.llm import decontamination, mixing, near_duplicates, nearest, quality, repeated_passages
from atelier.llm import token_counts, token_files, toxicity, web_archive
from atelier.llm.tables import in_order, scratch_path

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, code string, score double"


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode().translate(LOWER))


def made_up_text(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(["river", "stone", "Äpfel", "blue", "seven7", "walks", "over", "the", "and"]) + rng.choice(["", "", "s", ","]) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, shared passages, empty, null, very short and very long ones."""
    rng = random.Random(4)
    base = [made_up_text(rng, n) for n in (60, 120, 200, 300, 8, 3, 40, 9000)]
    near = base[3].split(" ")
    near[10] = "changed"
    passage = made_up_text(rng, 30)
    rows = [*base, base[1], " ".join(near), base[0] + " " + passage, passage + " " + base[2], "", None, " \n ", "a" * 700, "a" * 500, "word"]
    return [(3 * i, text) for i, text in enumerate(rows)] + [(None, base[2]), (None, None), (9, base[3])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The documents with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, None if i == 3 else "en", "big", None, "x", 0.5) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(documents, texts, nothing):
    sets = {}
    for i, text in texts:
        w = words(text)
        sets.setdefault(frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else None, []).append(i)
    known = [s for s in sets if s is not None]
    joined = {s: {s} for s in known}
    links = dict.fromkeys(known, 0)
    for a in known:
        for b in known:
            if a is not b and len(a & b) / len(a | b) >= 0.8:
                links[a] += 1
                group = joined[a] | joined[b]
                for s in group:
                    joined[s] = group
    expected = []
    for s, ids in sets.items():
        least = min((i for other in joined.get(s, ()) for i in sets[other] if i is not None), default=None)
        expected += [(i, least if s else i, links.get(s, 0), len(ids) if s else 1) for i in ids]
    found = [tuple(row) for row in near_duplicates.near_duplicates(documents).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    needed = near_duplicates.matches_needed(0.8)
    assert needed[-1] < 96 * 0.8 - 15 and needed[8] <= 2 and needed == sorted(needed)


def test_repeated_passages_equal_brute_force(documents, texts, nothing):
    known = sorted((i, (t or "").encode()) for i, t in texts if i is not None)
    first: dict[bytes, int] = {}
    for i, data in known:
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    expected = [(None, len((t or "").encode()), (t or "").encode()) for i, t in texts if i is None]
    for i, data in known:
        gone = set()
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < i:
                gone.update(range(p, p + 50))
        expected.append((i, len(data), bytes(b for p, b in enumerate(data) if p not in gone)))
    for size in (2000, 1 << 20):
        found = repeated_passages.remove_repeated_passages(documents, block_bytes=size, part_bytes=4 * size).collect()
        assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept)) for r in found), key=str) == sorted(expected, key=str)
        assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.removed) for r in found)
    assert repeated_passages.remove_repeated_passages(nothing).count() == 0


def test_suffix_levels_grow_geometrically():
    levels = repeated_passages.SuffixLevels()
    for start in range(0, 4000, 10):
        batch = np.arange(start, start + 10, dtype=np.uint64)
        assert not levels.seen(batch).any()
        levels.add(batch)
    assert levels.seen(np.array([0, 3999, 4000], np.uint64)).tolist() == [True, True, False]
    assert len(levels.levels) < 10


@pytest.mark.parametrize("most", [700, 4 << 20])
def test_benchmark_matches_equal_a_scan(spark, documents, texts, nothing, most, monkeypatch):
    items = [(1, texts[0][1][20:200]), (2, texts[4][1]), (3, "word"), (4, None), (5, ""), (10, texts[3][1]), (None, texts[1][1]), (3, "word")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "TEST_BYTES", most)
    index = decontamination.build_index(documents)
    found = [(r.id, r.n_words, r.n_hit, tuple(r["items"])) for r in decontamination.search_index(index, tests).collect()]
    expected = []
    for i, text in texts:
        w, hit, matched = words(text), set(), set()
        for item, test in items:
            t = words(test)
            for window in [t[k : k + 10] for k in range(max(1, len(t) - 9))] if t else []:
                for k in range(len(w) - len(window) + 1):
                    if w[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        matched |= {item} - {None}
        expected.append((i, len(w), len(hit), tuple(sorted(matched))))
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert decontamination.search_index(decontamination.build_index(nothing), tests).count() == 0
    assert decontamination.search_index(index, tests.limit(0)).where("n_hit > 0").count() == 0


def test_proximity_matches_allow_moved_words(spark):
    documents = spark.createDataFrame([(1, "one two extra three four"), (2, "one two"), (3, "three four")], "doc_id long, text string")
    tests = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    index = decontamination.build_index(documents)
    hits = {slack: [r.id for r in decontamination.search_index(index, tests, slack=slack).where("n_hit > 0").collect()] for slack in (0, 1)}
    assert hits == {0: [], 1: [1]}


def test_short_items_at_the_end_of_a_text_match_there(spark):
    documents = spark.createDataFrame([(1, "a b c"), (2, "d c")], "doc_id long, text string").coalesce(1)
    tests = spark.createDataFrame([("x", "c")], "item_id string, text string")
    found = decontamination.search_index(decontamination.build_index(documents), tests, slack=2)
    assert sorted(map(tuple, found.collect())) == [(1, 3, 3, ["x"]), (2, 2, 2, ["x"])]


def test_token_files_round_trip(spark, documents, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    found = token_files.encode_corpus(spark, documents, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i or 0))
    sums = {}
    for i, text in texts:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        sums.setdefault(i, []).append((len(ids), zlib.crc32(ids.tobytes())))
    start = 0
    for row in found:
        assert row.start == start and (row.n_tokens, row.ids_crc32) in sums[row.doc_id]
        start += row.n_tokens
    assert token_files.encode_corpus(spark, nothing, path).count() == 0


def test_pieces_are_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, rng = Tokenizer.from_file(path), random.Random(2)
    parts = ["'", "s", "t", "re", " ", "  ", "\n", "a", "é", "1", "!", "ll", "ve", "<|endoftext|>", "　"]
    texts = ["".join(rng.choice(parts[: 15 if k % 50 == 0 else 13]) for _ in range(rng.randint(0, 14))) for k in range(3000)]
    for some in (texts[1:50], texts):
        ids, counts = token_files.encoder(path).encode(some)
        expected = [done.ids for done in whole.encode_batch(some, add_special_tokens=False)]
        assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]


def test_elias_fano_selects_every_value():
    for values in ([], [0], [5, 5, 5], [0, 1, 2**63 + 5], np.cumsum(np.random.default_rng(0).integers(0, 900, 2000))):
        coded = token_files.EliasFano.from_bytes(token_files.EliasFano.encode(values).to_bytes())
        assert coded.values().tolist() == [coded.select(i) for i in range(len(values))] == [int(v) for v in values]


def test_piece_counts_equal_greedy_matching():
    first, later = [b"un", b"aff", b"a", b"u", b"f"], [b"aff", b"able", b"a", b"b", b"l", b"e", b"f", b"n"]
    counter, rng = token_counts.PieceCounter(first, later), random.Random(1)

    def greedy(word: bytes) -> int:
        count, at = 0, 0
        while at < len(word):
            size = max((len(p) for p in (later if at else first) if word.startswith(p, at)), default=0)
            if not size:
                return 1
            count, at = count + 1, at + size
        return count

    for word in [b"", b"unaffable", *(bytes(rng.choice(b"unafble") for _ in range(rng.randint(1, 12))) for _ in range(3000))]:
        assert counter.count(word) == greedy(word), word


def test_piece_counts_of_documents(documents, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_counts.count_pieces(documents, path).select("doc_id", "counts.*").collect()
    assert sorted((r.n_words for r in found)) == sorted(len((t or "").encode().split()) for _, t in texts)
    assert all((r.n_pieces > 0) == (r.n_words > 0) for r in found)
    assert token_counts.count_pieces(nothing, path).count() == 0


def test_nearest_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=16).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(300, vectors[7][1]), (301, vectors[7][1]), (302, [0.0] * 16), (303, None), (304, [float("nan")] * 16), (305, [None] * 16), (306, [])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>").repartition(4)
    found = nearest.nearest_vectors(table.where("vec_id % 20 = 0"), table).orderBy("query_id", "rank").collect()
    data = np.array([v for _, v in vectors[:302]], float)
    expected = []
    for query in range(0, 301, 20):
        scores = (data[query] * data).sum(axis=1)
        best = sorted((-score, i) for i, score in enumerate(scores) if i != query)[:20]
        expected += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert [tuple(row) for row in found] == expected
    assert nearest.nearest_vectors(table.limit(0), table).count() == 0
    assert nearest.nearest_vectors(table.where("vec_id < 3"), table.where("vec_id < 3")).count() == 6


@pytest.mark.parametrize("kind", ["float", "double"])
def test_nearest_vectors_are_the_same_over_many_cells(spark, monkeypatch, kind):
    rng = np.random.default_rng(8)
    rows = [(i, rng.normal(size=8 if i % 5 else 3).tolist()) for i in range(400)]
    rows += [(i, rows[2][1]) for i in range(400, 600)]
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>").repartition(3)
    queries = table.where("vec_id % 4 = 0")
    whole = nearest.nearest_vectors(queries, table, 5).collect()
    for name, size in {"QUERY_BLOCK": 6, "CANDIDATE_BLOCK": 20, "GROUP": 3, "STRIPE": 4}.items():
        monkeypatch.setattr(nearest, name, size)
    assert sorted(nearest.nearest_vectors(queries, table, 5).collect()) == sorted(whole) and len(whole) == 5 * 150


def test_archives_round_trip_and_repeat(spark):
    big, small = "<p>Äh</p>" * 40, "tiny"
    pages = [(5, "http://a/ b", big), (2, "u", big), (9, None, big), (1, "v", small), (3, "w", small), (4, "x", None), (None, "y", big), (6, "z", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    contents = []
    for parts in (1, 5):
        manifest = web_archive.write_archives(table.repartition(parts), scratch_path(spark, "archive-test"), file_bytes=900)
        files = sorted(r.path for r in manifest.collect())
        contents.append([open(f.removeprefix("file:"), "rb").read() for f in files])
        assert len(files) > 1
    assert contents[0] == contents[1]
    expected = []
    for page, _, html in pages:
        data = (html or "").encode()
        target = 2 if html == big and page not in (2, None) else None
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if target else "response", target))
    found = [tuple(row) for row in web_archive.read_archives(manifest).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert web_archive.read_archives(web_archive.write_archives(table.limit(0), scratch_path(spark, "archive-test"))).count() == 0


def test_raked_weights_meet_the_targets(spark, documents, nothing):
    rows = [(s, g, t, 10 + 7 * i * j + k) for i, s in enumerate("ab") for j, g in enumerate("xyz") for k, t in enumerate("pq")]
    cells = spark.createDataFrame(rows, "source string, lang string, topic string, n_tokens long")
    shares = {"source": {"a": 0.5, "b": 0.5}, "lang": {"x": 0.2, "y": 0.3, "z": 0.5}, "topic": {"p": 0.6, "q": 0.4}}
    targets = spark.createDataFrame([(k, v, s) for k, part in shares.items() for v, s in part.items()], "key string, value string, share double")
    fitted = mixing.rake(cells, targets, rounds=12)
    total = cells.agg(F.sum("n_tokens")).first()[0]
    for key, part in shares.items():
        for row in fitted.groupBy(key).agg(F.sum("weight")).collect():
            assert abs(row[1] / total - part[row[0]]) < 1e-3
    kept = mixing.keep_probabilities(fitted, 0.6).agg(F.sum(F.col("n_tokens") * F.col("probability"))).first()[0]
    assert abs(kept / total - 0.6) < 1e-6
    mixed = mixing.mix_sources(spark, documents, "")
    assert mixed.columns == documents.columns and mixed.exceptAll(documents).count() == 0
    assert mixing.mix_sources(spark, nothing, "").count() == 0


def test_classifiers_learn_made_up_classes(documents, nothing):
    rng = random.Random(8)
    # Made-up insults and made-up noise mark the two classes.
    sample = [(made_up_text(rng, 60) + (" blockhead" if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(900)]
    model = toxicity.fit_toxicity(sample[:600])
    scores = np.concatenate([model.scores(part) for part in toxicity.text_slices(toxicity.pa.array([t for t, _ in sample[600:]]))])
    assert np.mean((scores >= 0.3) == [y for _, y in sample[600:]]) > 0.95
    sample = [(made_up_text(rng, 60) if k % 4 else made_up_text(rng, 30).upper() + " !!!" * 20, int(k % 4 > 0)) for k in range(900)]
    good = quality.fit_quality(sample[:600])
    scores = np.concatenate([good.scores(part) for part in toxicity.text_slices(toxicity.pa.array([t for t, _ in sample[600:]]))])
    assert np.mean((scores >= 0.7) == [y for _, y in sample[600:]]) > 0.95
    for add, fitted in ((toxicity.score_toxicity, model), (quality.score_quality, good), (toxicity.score_toxicity, toxicity.fit_toxicity([])), (quality.score_quality, quality.fit_quality([])), (quality.score_quality, quality.fit_quality([("a b", 1)]))):
        found = add(documents, fitted)
        assert found.columns == documents.columns
        assert found.where("score BETWEEN 0 AND 1").count() == documents.count()
        assert add(nothing, fitted).count() == 0


def test_toxic_words_of_a_rare_language_are_learnt():
    rng = random.Random(12)
    # Made-up insults: one marks toxic texts of the common language, the other the few of a rare one.
    sample = [(made_up_text(rng, 40) + (" blockhead" if k % 5 == 0 else ""), int(k % 5 == 0)) for k in range(1000)]
    sample += [("piedra azul camina " * 9 + ("zoquete" if k % 5 == 0 else "siete"), int(k % 5 == 0)) for k in range(50)]
    rng.shuffle(sample)
    model = toxicity.fit_toxicity(sample)
    unseen = ["piedra camina " * 12 + "zoquete", "piedra camina " * 12 + "siete", made_up_text(rng, 50) + " blockhead", made_up_text(rng, 50)]
    assert list(model.scores(toxicity.pa.array(unseen, toxicity.pa.large_string())) >= toxicity.TOXIC_FROM) == [True, False, True, False]


def test_ordered_shards_stay_even_for_any_ids(spark):
    far = [*range(3000), 10**15]
    clusters = [base + i for base in (-(1 << 63), 0, 10**12, (1 << 63) - 1000) for i in range(1000)]
    copies = [None] * 2000 + [7] * 2000
    for ids, text, together, most in ((far, "x{}", True, 300), (clusters, "x{}", True, 300), ([None] * 3000, "x{}", True, 400), (copies, "same", False, 500), (copies, "same", True, 2000)):
        rows = [(i, text.format(k)) for k, i in enumerate(ids)]
        table = spark.createDataFrame(rows, "id long, text string").repartition(5)
        dealt = in_order(table, "id", F.lit(9), 2000, together).withColumn("shard", F.spark_partition_id()).collect()
        assert sorted((r.id is not None, r.id or 0, r.text) for r in dealt) == sorted((i is not None, i or 0, t) for i, t in rows)
        found = [(r.id is not None, r.id or 0) for r in sorted(dealt, key=lambda r: r.shard)]
        assert found == sorted(found)
        sizes = np.bincount([r.shard for r in dealt])
        assert sizes.min() > 0 and sizes.max() <= most
        if together:
            assert len({(r.id, r.shard) for r in dealt if r.id is not None}) == len({r.id for r in dealt if r.id is not None})


def test_blocks_of_rows_without_an_id_are_bounded():
    pa = repeated_passages.pa
    batch = pa.RecordBatch.from_arrays([pa.array([None] * 40 + [1] * 10 + [2], pa.int64()), pa.array([b"a" * 10] * 51)], ["id", "text"])
    blocks = list(repeated_passages.blocks_of(iter([batch, batch]), 100))
    assert sum(block.num_rows for block in blocks) == 102 and max(block.num_rows for block in blocks) <= 20
