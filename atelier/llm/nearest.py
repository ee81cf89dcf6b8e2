"""Nearest vectors by a block matrix join over 8-bit products with bounded error.

Queries and candidates are packed into blocks, which are dealt to the cells of a grid: groups of query
blocks are its rows and stripes of candidate blocks its columns.  A block is copied only along its own
row or column, and each cell compares its queries with one candidate block after another.  Their 8-bit codes are multiplied as matrices; each product lies within a known distance
of the true inner product, so a candidate whose upper bound stays below the k-th best lower bound
cannot be among the nearest.  The pairs left are computed again in double precision, and a heap per
query merges them from block to block.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.tables import arrow_batches, read_table, written

NEAREST = 20
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
# Query blocks that a cell of the grid holds at once, and candidate blocks that it reads.
GROUP = 8
STRIPE = 16

# Whole-number products of 8-bit codes stay exact in single precision over so many components.
EXACT = 1024


@dataclass
class Block:
    """Vectors with their ids, 8-bit codes, scales, and the lengths of codes and of coding errors."""

    ids: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        self.scales = np.abs(self.vectors).max(axis=1) / 127
        self.codes = np.rint(self.vectors / self.scales[:, None]).astype(np.int8)
        coded = self.codes * self.scales[:, None]
        self.lengths = np.linalg.norm(coded, axis=1)
        self.errors = np.linalg.norm(self.vectors - coded, axis=1)
        self.whole = np.linalg.norm(self.vectors, axis=1)


def tile(queries: Block, candidates: Block) -> tuple[np.ndarray, np.ndarray]:
    """Approximate inner products of all pairs and how far off each may be."""
    products = np.zeros((len(queries.ids), len(candidates.ids)), np.float32)
    for k in range(0, queries.codes.shape[1], EXACT):
        part = slice(k, k + EXACT)
        products += queries.codes[:, part].astype(np.float32) @ candidates.codes[:, part].astype(np.float32).T
    products *= queries.scales[:, None].astype(np.float32)
    products *= candidates.scales.astype(np.float32)
    off = np.outer(queries.errors, candidates.whole) + np.outer(queries.lengths, candidates.errors)
    off += 1e-5 * np.outer(queries.whole, candidates.whole)
    return products, off.astype(np.float32)


def search(queries: Block, candidates: Block, heaps: list[list[tuple[float, int]]], nearest: int) -> None:
    """Merge a block of candidates into each query's heap of (score, -id), the worst first."""
    products, off = tile(queries, candidates)
    lower = products - off
    least = np.full(len(heaps), -np.inf)
    if lower.shape[1] > nearest:
        least = np.partition(lower, -nearest - 1, axis=1)[:, -nearest - 1]
    best = np.array([heap[0][0] if len(heap) == nearest else -np.inf for heap in heaps])
    rows, columns = np.nonzero(products + off >= np.maximum(least, best)[:, None])
    apart = queries.ids[rows] != candidates.ids[columns]
    rows, columns = rows[apart], columns[apart]
    for start in range(0, len(rows), 1 << 17):
        row, column = rows[start : start + (1 << 17)], columns[start : start + (1 << 17)]
        scores = (queries.vectors[row] * candidates.vectors[column]).sum(axis=1)
        for query, score, candidate in zip(row.tolist(), scores.tolist(), candidates.ids[column].tolist()):
            heap = heaps[query]
            if len(heap) < nearest:
                heapq.heappush(heap, (score, -candidate))
            elif (score, -candidate) > heap[0]:
                heapq.heapreplace(heap, (score, -candidate))


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """Ids and vectors without those that are null, zero, or hold null or non-finite components."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kind = "array<float>" if dict(vectors.dtypes)[vector] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(vector).cast(kind).alias("v"))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """Vectors in blocks of up to ``size``, one row each, with the number of the part that they come from."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, bytes]]] = {}

        def row(width: int, rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
            ids = np.array([key for key, _ in rows], np.int64).tobytes()
            return pa.RecordBatch.from_pylist([{"width": width, "ids": ids, "vectors": b"".join(data for _, data in rows)}])

        for batch in batches:
            lists = batch.column(1)
            values, bounds = lists.values.to_numpy(), lists.offsets.to_numpy()
            for key, a, b in zip(batch.column(0).to_pylist(), bounds[:-1], bounds[1:]):
                rows = waiting.setdefault(int(b - a), [])
                rows.append((key, values[a:b].tobytes()))
                if len(rows) == size:
                    yield row(int(b - a), waiting.pop(int(b - a)))
        for width, rows in waiting.items():
            yield row(width, rows)

    return vectors.mapInArrow(pack, "width long, ids binary, vectors binary").withColumn("part", F.spark_partition_id())


def nearest_vectors(queries: DataFrame, candidates: DataFrame, nearest: int = NEAREST, id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """For each query the ``nearest`` candidates of the largest inner product, other than itself.

    Scores are in double precision; ties go to the smaller id; fewer candidates give fewer rows.
    Vectors that are null, zero, or hold null or non-finite components take no part, and vectors only
    meet those of their own length.  Rows that repeat an id count once, with the first vector in order.
    """
    spark = queries.sparkSession
    arrow_batches(spark)
    sides = []
    for side, size, name in ((queries, QUERY_BLOCK, "query"), (candidates, CANDIDATE_BLOCK, "candidate")):
        once = usable(side, id, vector).groupBy("id").agg(F.min("v").alias("v"))
        parts = max(1, -(-once.count() // size))
        sides.append(written(packed(once.repartition(parts, "id"), size), name))
    blocks, others = (side.count() for side in sides)
    stripes = max(1, others // STRIPE)
    # Smaller groups than a cell could hold, as long as there are fewer cells than tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(1, min(blocks, max(-(-blocks // GROUP), tasks // stripes)))

    def dealt(side: DataFrame, along: str, count: int, across: str, copies: int) -> DataFrame:
        place = F.pmod("part", F.lit(count)).alias(along)
        return side.select("width", "ids", "vectors", place, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(across))

    cells = dealt(sides[0], "group", groups, "stripe", stripes).withColumn("candidates", F.lit(False)).unionByName(
        dealt(sides[1], "stripe", stripes, "group", groups).withColumn("candidates", F.lit(True))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[Block, list]] = []
        now = None
        for batch in batches:
            for i in range(batch.num_rows):
                *cell, is_candidates, ids, vectors = (column[i] for column in batch.columns)
                place = [part.as_py() for part in cell]
                if place != now:
                    yield from (best_of(block, heaps) for block, heaps in held)
                    held, now = [], place
                block = block_of(ids, vectors, place[-1])
                if is_candidates.as_py():
                    for asked, heaps in held:
                        search(asked, block, heaps, nearest)
                else:
                    held.append((block, [[] for _ in block.ids]))
        yield from (best_of(block, heaps) for block, heaps in held)

    # Within a cell, vectors of one length come together, and queries before candidates.
    found = (
        cells.select("group", "stripe", "width", "candidates", "ids", "vectors")
        .repartition("group", "stripe").sortWithinPartitions("group", "stripe", "width", "candidates")
        .mapInArrow(compare, "query_id long, found array<struct<score: double, vec_id: long>>")
    )
    order = "(a, b) -> CASE WHEN a.score > b.score OR (a.score = b.score AND a.vec_id < b.vec_id) THEN -1 ELSE 1 END"
    ranked = found.groupBy("query_id").agg(F.flatten(F.collect_list("found")).alias("found"))
    return ranked.select("query_id", F.posexplode(F.slice(F.expr(f"array_sort(found, {order})"), 1, nearest))).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )


def block_of(ids: pa.Scalar, vectors: pa.Scalar, width: int) -> Block:
    """A block from its packed form, whose vectors are in single or double precision."""
    keys, data = np.frombuffer(ids.as_buffer(), np.int64), vectors.as_buffer()
    kind = f"f{data.size // (len(keys) * width)}"
    return Block(keys, np.frombuffer(data, kind).reshape(-1, width).astype(float))


def best_of(block: Block, heaps: list[list[tuple[float, int]]]) -> pa.RecordBatch:
    rows = [
        {"query_id": query, "found": [{"score": score, "vec_id": -key} for score, key in heap]}
        for query, heap in zip(block.ids.tolist(), heaps)
    ]
    kind = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))
    return pa.RecordBatch.from_pylist(rows, pa.schema([("query_id", pa.int64()), ("found", kind)]))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest embeddings to every twentieth one."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_vectors(vectors.where("vec_id % 20 = 0"), vectors)
