"""Near duplicates by SimHash: fingerprints that differ in at most three bits, found byte by byte.

A fingerprint has eight bytes.  Two that differ in at most three bits agree in at least five of them, so
an inverted index from bytes at their positions to fingerprints brings such pairs together: candidates
are tallied by the positional bytes they share, those below five are dropped and the rest are verified
bit by bit.  Lists of one byte would hold a 256th of all fingerprints each.  The index therefore lists
four positions at a time, in fourteen choices of which one fits any five positions, and lists that are
still long take in a fifth position.

Only different fingerprints are indexed, and a list yields who is connected, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from atelier.llm.tables import arrow_batches, join_groups, read_table, written
from atelier.llm.texts import word_runs
from atelier.plans.analytics import connected_components

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
LEAST_BYTES = 8 - MOST_BITS

# Fours of byte positions whose numbers cancel out under XOR: any five positions contain one of them.
FOURS = [four for four in combinations(range(8), 4) if four[0] ^ four[1] ^ four[2] ^ four[3] == 0]

# Longer lists are divided by a fifth byte; 2**24 fingerprints at most agree in five.
LONG_LIST = 20_000
SHORT_RUN = 48


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's three-word shingles; zero for a text without words."""
    ones, total, before = np.zeros(64, np.int64), 0, []
    for words in word_runs(text.lower()):
        words = before + words
        if len(words) >= SHINGLE_WORDS:
            hashes = _hashes(words)
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
            total += len(hashes)
        before = words[1 - SHINGLE_WORDS :]
    if not total and before:
        return xxh64_intdigest(b" ".join(before), SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _hashes(words: list[bytes]) -> np.ndarray:
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: -SHINGLE_WORDS]]).tolist()
    stops = (ends[SHINGLE_WORDS - 1 :] - 1).tolist()
    found = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=True)]
    return np.array(found, np.uint64)


def fingerprinted(documents: DataFrame) -> DataFrame:
    """The id and fingerprint of every row of (id, text)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint((text.as_py() or "").encode()) for text in batch.column(1)]
            codes = pa.array(np.array(codes, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), codes], ["id", "code"])

    return documents.mapInArrow(sketch, f"id {documents.schema[0].dataType.simpleString()}, code long")


def close(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether fingerprints share enough positional bytes and then differ in few enough bits."""
    apart = one ^ other
    near = np.flatnonzero((apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1) >= LEAST_BYTES)
    linked = np.zeros(len(apart), bool)
    linked[near] = np.bitwise_count(apart[near]) <= MOST_BITS
    return linked


def linked_to_least(codes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """For each fingerprint, the place of the first one that links join it to within its run.

    ``runs`` holds where each run starts, and the end of the last.
    """
    least, sizes = np.arange(len(codes)), np.diff(runs)
    end = np.repeat(runs[1:], sizes)
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    pairs = []
    for step in range(1, min(SHORT_RUN, int(sizes.max(initial=1)))):
        first = np.flatnonzero(short[: len(codes) - step] & (np.arange(step, len(codes)) < end[: len(codes) - step]))
        linked = close(codes[first], codes[first + step])
        pairs.append((first[linked], first[linked] + step))
    if pairs:
        first, second = (np.concatenate(side) for side in zip(*pairs, strict=True))
        while (least[first] != least[second]).any():
            lower = np.minimum(least[first], least[second])
            np.minimum.at(least, least[first], lower)
            np.minimum.at(least, least[second], lower)
            np.minimum.at(least, first, lower)
            np.minimum.at(least, second, lower)
            least = least[least]
    for k in np.flatnonzero(sizes > SHORT_RUN):
        # Whoever has been reached is compared once with those not reached yet.
        rest = np.arange(runs[k], runs[k + 1])
        while len(rest):
            start, queue, rest = rest[0], [rest[0]], rest[1:]
            while queue and len(rest):
                linked = close(codes[rest], codes[queue.pop()])
                least[rest[linked]] = start
                queue.extend(rest[linked])
                rest = rest[~linked]
    return least


def links(codes: DataFrame) -> DataFrame:
    """Fingerprints with others within reach, each with one that it is connected to."""
    masks = [sum(0xFF << 8 * place for place in four) for four in FOURS]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    held = [F.struct(F.lit(k).alias("places"), F.col("code").bitwiseAND(F.lit(mask)).alias("held")) for k, mask in enumerate(signed)]
    postings = codes.select("code", F.explode(F.array(*held)).alias("list")).select("code", "list.*")
    sizes = postings.groupBy("places", "held").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    postings = postings.join(sizes, ["places", "held"])
    others = F.array(*[F.array(*[F.lit(p) for p in range(8) if p not in four]) for four in FOURS])
    fifth = F.when(F.col("size") > LONG_LIST, others[F.col("places")]).otherwise(F.array(F.lit(-1)))
    postings = postings.withColumn("fifth", F.explode(fifth))
    byte = F.expr("CASE WHEN fifth < 0 THEN 0L ELSE shiftrightunsigned(code, 8 * fifth) & 255L END")
    postings = postings.select("places", "held", "fifth", byte.alias("byte"), "code")
    key = ["places", "held", "fifth", "byte"]

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, key):
            codes = table["code"].to_numpy().view(np.uint64)
            least = linked_to_least(codes, run_starts(table, key))
            joined = np.zeros(len(codes), bool)
            joined[least[least != np.arange(len(codes))]] = True
            joined |= least != np.arange(len(codes))
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[joined].view(np.int64)), pa.array(codes[least[joined]].view(np.int64))], ["code", "least"]
            )

    dealt = postings.repartition(*key).sortWithinPartitions(*key, "code")
    return dealt.mapInArrow(connect, "code long, least long").distinct()


def run_starts(table: pa.Table, key: list[str]) -> np.ndarray:
    """Where each run of rows with an equal key starts, and the number of rows."""
    new = np.zeros(max(0, table.num_rows - 1), bool)
    for name in key:
        values = table[name].to_numpy()
        new |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [table.num_rows]])


def whole_runs(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Sorted batches joined and cut so that rows with an equal key stay together."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if kept and all(kept[0][name][0] == batch[name][batch.num_rows - 1] for name in key):
            kept.append(batch)
            continue
        table = pa.Table.from_batches([*kept, batch])
        last = int(run_starts(table, key)[-2])
        kept = table.slice(last).combine_chunks().to_batches()
        if last:
            yield table.slice(0, last)
    if kept:
        yield pa.Table.from_batches(kept)


def simhash_groups(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its fingerprint and the least id that links lead to.

    Words are what lies between white space, with A-Z taken as a-z.  Each of the 64 bits of a fingerprint is
    set if it is set in over half of the XXH64 hashes of the text's three-word shingles, repeats counted; a
    text of fewer words is one shingle, one without words or null has the fingerprint zero and is linked
    like any other.  Repeated rows all come back; rows without an id take part but never name a group.
    Other columns are not read.
    """
    arrow_batches(documents.sparkSession)
    rows = written(fingerprinted(documents.select(F.col(id).alias("id"), F.col(text).alias("text"))), "fingerprints")
    codes = written(rows.groupBy("code").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "codes")
    labels = connected_components(written(links(codes.select("code")), "links"), "code", "least")
    labelled = codes.join(labels, "code", "left").withColumn("label", F.coalesce("label", "code"))
    least = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    groups = written(labelled.join(least, "label").select("code", "copies", "component_id"), "components")
    found = join_groups(rows, groups, "code", "copies")
    return found.select(F.col("id").alias(id), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash_groups(read_table(spark, base_dir, "documents"))
