"""Join of near duplicates by the Jaccard similarity of their word shingles, with Bayesian pruning.

Texts with the same set of shingles form a class and are compared once.  MinHash bands bring classes
that may be alike into one neighbourhood.  Within it, pairs are compared a few MinHash values at a
time and dropped as soon as the probability, given the matches so far, that they reach the
similarity falls below a tolerance; the pairs left are checked on their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.tables import arrow_batches, read_table, written
from atelier.llm.texts import join_texts, mix, shingles_of, slice_bounds, words_of
from atelier.plans.analytics import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8

# At a similarity of 0.8, three pairs in a million share none of the bands.
BANDS, BAND_VALUES = 24, 4
VALUES = BANDS * BAND_VALUES

# Values compared between two prunings, and the probability below which a pair is dropped.
STEP = 8
TOLERANCE = 1e-6

# Classes compared with each other in one task.
BLOCK = 512
VOCABULARY_BITS = 1 << 15

_FLIPS, _FACTORS = np.random.default_rng(3).integers(0, 1 << 32, (2, VALUES), dtype=np.uint32) | np.uint32(1)


def minhashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The MinHash values of each text; zeros for a text without shingles."""
    filled = np.diff(bounds) > 0
    out = np.zeros((len(filled), VALUES), np.uint32)
    low = shingles.astype(np.uint32)
    if len(low):
        for k in range(VALUES):
            out[filled, k] = np.minimum.reduceat((low ^ _FLIPS[k]) * _FACTORS[k], bounds[:-1][filled])
    return out


def set_codes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit code of each text's whole set of shingles."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(77)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def matches_needed(similarity: float, tolerance: float = TOLERANCE) -> list[int]:
    """Per number of compared values, the fewest matches that keep a pair.

    With every similarity equally likely beforehand, m matches among n values leave the probability
    P(Binomial(n + 1, similarity) <= m) that a pair reaches the similarity.
    """
    needed = []
    for n in range(VALUES + 1):
        total, m = 0.0, -1
        while total < tolerance and m < n:
            m += 1
            total += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed.append(m)
    return needed


def likely_pairs(values: np.ndarray, first: np.ndarray, second: np.ndarray, needed: list[int]) -> np.ndarray:
    """Which of the pairs survive the comparison of their MinHash values, step by step."""
    alive, matches = np.arange(len(first)), np.zeros(len(first), np.int16)
    for k in range(0, VALUES, STEP):
        same = values[first[alive], k : k + STEP] == values[second[alive], k : k + STEP]
        matches = matches + same.sum(axis=1, dtype=np.int16)
        kept = matches >= needed[k + STEP]
        alive, matches = alive[kept], matches[kept]
    return alive


def shared_counts(sets: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """How many shingles the sets of each pair have in common, from bit sets over the shared ones."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, entry, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    places = np.cumsum(counts > 1) - 1
    shared = counts[entry] > 1
    owner, entry = owner[shared], places[entry[shared]]
    found = np.zeros(len(first), np.int64)
    for low in range(0, int(entry.max(initial=-1)) + 1, VOCABULARY_BITS):
        here = (entry >= low) & (entry < low + VOCABULARY_BITS)
        width = min(VOCABULARY_BITS, int(entry.max()) + 1 - low)
        bits = np.zeros((len(sets), width), bool)
        bits[owner[here], entry[here] - low] = True
        packed = np.packbits(bits, axis=1)
        for part in range(0, len(first), 2048):
            both = packed[first[part : part + 2048]] & packed[second[part : part + 2048]]
            found[part : part + 2048] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
    return found


def compare_block(table: pa.Table, similarity: float, needed: list[int]) -> pa.Table:
    """Links between the classes of one block, or of two blocks of one neighbourhood.

    Each linked class comes back with its number of links here and the least class it is joined to.
    """
    code = table["code"].to_numpy()
    code, rows = np.unique(code, return_index=True)
    group, side, crossed = (table[c].to_numpy()[rows] for c in ("neighbourhood", "side", "crossed"))
    values = np.frombuffer(b"".join(table["minhash"].take(rows).to_pylist()), np.uint32).reshape(-1, VALUES)
    packed = table["shingles"].take(rows).to_pylist()
    order = np.argsort(group, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(group[order])) + 1, len(order))
    kept, start = [np.empty((2, 0), np.int64)], 0
    for end in ends:
        members = order[start:end]
        for k in range(len(members) - 1):
            others = members[k + 1 :]
            if crossed[members[k]]:
                others = others[side[others] != side[members[k]]]
            first = np.full(len(others), members[k])
            alive = likely_pairs(values, first, others, needed)
            kept.append(np.array([first[alive], others[alive]]))
        start = end
    first, second = np.concatenate(kept, axis=1)
    used, places = np.unique([first, second], return_inverse=True)
    linked = np.zeros(0, bool)
    if len(used):
        sets = [np.frombuffer(packed[i], np.uint64) for i in used]
        shared = shared_counts(sets, *places.reshape(2, -1))
        sizes = np.array([len(packed[i]) // 8 for i in range(len(code))])
        linked = shared >= similarity * (sizes[first] + sizes[second] - shared) - 1e-9
    first, second = first[linked], second[linked]
    links = np.bincount(first, minlength=len(code)) + np.bincount(second, minlength=len(code))
    least = np.arange(len(code))
    while True:
        before = least.copy()
        lower = np.minimum(least[first], least[second])
        np.minimum.at(least, first, lower)
        np.minimum.at(least, second, lower)
        least = least[least]
        if (least == before).all():
            break
    has = links > 0
    return pa.table({"code": code[has], "links": links[has], "least": code[least[has]]})


def shingle_rows(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for start, count in slice_bounds(batch.column(column)):
        words = words_of(join_texts(batch.column(column).slice(start, count)))
        yield start, count, *shingles_of(words, SHINGLE_WORDS)


def sketches(documents: DataFrame) -> DataFrame:
    """Id, class code and MinHash values of every row; both are null for a text without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count, shingles, bounds in shingle_rows(batch, 1):
                empty = np.diff(bounds) == 0
                rows = [None if e else v.tobytes() for v, e in zip(minhashes(shingles, bounds), empty)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, count), pa.array(set_codes(shingles, bounds), mask=empty), pa.array(rows, pa.binary())],
                    ["id", "code", "minhash"],
                )

    return documents.mapInArrow(sketch, f"id {documents.schema[0].dataType.simpleString()}, code long, minhash binary")


def neighbourhoods(classes: DataFrame) -> DataFrame:
    """Classes that share a MinHash band with another, directly or through others, and their group."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            if batch.num_rows:
                values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, BANDS, BAND_VALUES // 2)
                keys = mix(mix(values[:, :, 0] + salt) + values[:, :, 1]).view(np.int64)
                code = np.repeat(batch.column(0).to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(keys.ravel())], ["code", "band"])

    banded = written(classes.select("code", "minhash").mapInArrow(bands, "code long, band long"), "bands")
    leaders = banded.groupBy("band").agg(F.min("code").alias("leader"), F.max("code").alias("last"))
    met = banded.join(leaders.where("leader < last"), "band").select("code", "leader").distinct()
    return connected_components(met, "code", "leader").withColumnRenamed("label", "neighbourhood")


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: its group of near duplicates and its number of links.

    Two texts are linked when the Jaccard similarity of their sets of five-word shingles reaches
    ``similarity``; a text of fewer words is one shingle.  ``class_id`` is the least id among the
    documents that links or equal sets join, over any number of steps; ``links`` counts the different
    sets linked to the document's own, ``copies`` the documents with an equal set.  A text without
    words is alone: its class is its own id.  Repeated rows each count and come back; rows without an
    id take part too, but never name a class.  Other columns are not read.
    """
    spark = documents.sparkSession
    arrow_batches(spark)
    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sketched = written(sketches(rows), "sketches")
    classes = written(
        sketched.where("code IS NOT NULL").groupBy("code")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("minhash").alias("minhash")),
        "classes",
    )
    near = written(neighbourhoods(classes), "neighbourhoods")
    links = written(_links(rows, classes, near, similarity), "links")
    joined = connected_components(links.select("code", "least"), "code", "least")
    found = (
        classes.select("code", "first", "copies")
        .join(links.groupBy("code").agg(F.sum("links").alias("links")), "code", "left")
        .join(joined, "code", "left")
        .withColumn("label", F.coalesce("label", "code"))
    )
    found = written(found, "found")
    least = found.groupBy("label").agg(F.min("first").alias("class_id"))
    found = found.join(least, "label").select("code", "class_id", "links", "copies")
    return sketched.select("id", "code").join(found, "code", "left").select(
        F.col("id").alias(id),
        F.when(F.col("code").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
    )


def _links(rows: DataFrame, classes: DataFrame, near: DataFrame, similarity: float) -> DataFrame:
    """Compare the classes of each neighbourhood; large ones in pairs of blocks, small ones together."""
    total = near.count()
    sizes = near.groupBy("neighbourhood").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = (
        near.join(sizes, "neighbourhood")
        .withColumn("block", F.pmod(F.xxhash64("code"), F.col("blocks")).cast("int"))
        .join(classes.select("code", F.col("first").alias("first_id")), "code")
    )

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count, shingles, bounds in shingle_rows(batch, 1):
                part = batch.slice(start, count)
                right = np.flatnonzero(set_codes(shingles, bounds) == part.column(2).to_numpy())
                values = minhashes(shingles, bounds)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(k).take(pa.array(right)) for k in range(2, 6)),
                        pa.array([values[i].tobytes() for i in right], pa.binary()),
                        pa.array([shingles[bounds[i] : bounds[i + 1]].tobytes() for i in right], pa.binary()),
                    ],
                    ["code", "neighbourhood", "blocks", "block", "minhash", "shingles"],
                )

    texts = rows.join(placed, F.col("id").eqNullSafe(F.col("first_id"))).select(
        "id", "text", "code", "neighbourhood", "blocks", "block"
    )
    sets = texts.mapInArrow(
        shingle, "code long, neighbourhood long, blocks int, block int, minhash binary, shingles binary"
    )
    together = F.pmod(F.xxhash64("neighbourhood"), F.lit(max(1, total // BLOCK)))
    lower, upper = F.least("block", "other"), F.greatest("block", "other")
    tiles = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "code", "neighbourhood", "minhash", "shingles",
        F.when(F.col("blocks") == 1, together).otherwise(F.xxhash64("neighbourhood", lower, upper)).alias("tile"),
        F.col("block").alias("side"),
        (F.col("block") != F.col("other")).alias("crossed"),
    )
    needed = matches_needed(similarity)
    return tiles.groupBy("tile").applyInArrow(
        lambda table: compare_block(table, similarity, needed), "code long, links long, least long"
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents without those whose group of near duplicates has one of a smaller id.

    Rows that share an id are one document and stay or go together; rows without an id stay.
    """
    others = near_duplicates(documents).where("doc_id > class_id").select("doc_id").distinct()
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)
