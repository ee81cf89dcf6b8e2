"""Long passages that earlier documents have too, found with a family of sorted suffix arrays.

Documents are stored in blocks in rising order of their ids.  Two of their suffixes match when their
first 50 bytes are equal, so a suffix array here holds the fingerprints of those bytes in rising
order.  Each part of the fingerprints' range is a task of its own: the blocks' arrays arrive one after
another, each is scanned against the arrays of all earlier blocks, then joins them, and arrays of
similar size are merged, so that there are never more than a few.

Few suffixes need a place of their own.  Of the short strings in each 50 bytes, the one with the least
hash stands for them, and neighbouring suffixes with the same stand-in form a run.  Equal bytes have
equal stand-ins, so runs whose stand-in no other document has match nothing.  The others are indexed
as a whole, and suffix by suffix only where one stand-in has different runs: at the ends of passages.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.tables import arrow_batches, in_order, read_table, scratch_path, shared_file, written
from atelier.llm.texts import Bytes, Fingerprints, distinct, join_texts, mix

MATCH_BYTES = 50
STAND_IN_BYTES = 26

SHARD_BYTES = 32 << 20
BLOCK_BYTES = 3 << 20
PART_BYTES = 12 << 20


class SuffixLevels:
    """Suffix arrays of growing size: each is more than twice as large as the next."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def seen(self, suffixes: np.ndarray) -> np.ndarray:
        """Which of the suffixes, in rising order, match one that was added before."""
        found = np.zeros(len(suffixes), bool)
        for level in self.levels:
            found |= among(suffixes, level)
        return found

    def add(self, suffixes: np.ndarray) -> None:
        """Add suffixes in rising order as a new array and merge arrays of similar size."""
        if len(suffixes):
            self.levels.append(suffixes)
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            last = self.levels.pop()
            self.levels[-1] = np.union1d(self.levels[-1], last)


class Block:
    """The suffixes of a block of documents, in runs that share a stand-in.

    ``order`` numbers the documents' ids from 0; documents without an id have no suffixes here.
    """

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.texts: Bytes = join_texts(texts)
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        values = ids.fill_null(0).to_numpy()
        order = np.cumsum(np.append(False, values[1:] != values[:-1])[: len(values)])
        lasts = np.where(known, self.texts.bounds[1:] - MATCH_BYTES, -1)
        least = stand_ins(self.texts.data)
        opens = np.append(True, least[1:] != least[:-1])[: len(least)]
        begins, ends = self.texts.bounds[:-1][lasts > self.texts.bounds[:-1]], lasts[lasts > self.texts.bounds[:-1]]
        opens[begins] = True
        opens[ends[ends < len(opens)]] = True
        self.starts = np.flatnonzero(opens)
        stops = np.append(self.starts[1:], len(least))[: len(self.starts)]
        document = np.searchsorted(self.texts.bounds, self.starts, side="right") - 1
        inside = stops <= lasts[document]
        self.starts, self.stops, self.order = self.starts[inside], stops[inside], order[document[inside]]
        self.run_codes = mix(least[self.starts])
        self.stand_ins = distinct(self.run_codes)

    def shared_runs(self, elsewhere: np.ndarray) -> Runs:
        """The runs whose stand-in another document has.

        ``elsewhere`` tells for each of ``stand_ins`` whether other blocks have it.
        """
        place = np.searchsorted(self.stand_ins, self.run_codes)
        first, last = np.full(len(self.stand_ins), len(self.texts.bounds)), np.full(len(self.stand_ins), -1)
        np.minimum.at(first, place, self.order)
        np.maximum.at(last, place, self.order)
        chosen = ((elsewhere > 0) | (first < last))[place]
        prints = Fingerprints(self.texts.data)
        starts, stops = self.starts[chosen], self.stops[chosen]
        codes = np.stack([self.run_codes[chosen], prints.of(starts, stops + MATCH_BYTES - 1)], axis=1)
        return Runs(prints, starts, stops, self.order[chosen], codes)


def stand_ins(data: np.ndarray, step: int = 1 << 16) -> np.ndarray:
    """For each start of 50 bytes, the least hash of the short strings in them."""
    count, found = len(data) - MATCH_BYTES + 1, [np.empty(0, np.uint64)]
    for start in range(0, count, step):
        least, width = Fingerprints(data[start : start + step + MATCH_BYTES - 1]).windows(STAND_IN_BYTES), 1
        strings = MATCH_BYTES - STAND_IN_BYTES + 1
        while 2 * width <= strings:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        found.append(np.minimum(least[: len(least) - strings + width], least[strings - width :]))
    return np.concatenate(found)


def first_orders(order: np.ndarray, entry: np.ndarray, count: int) -> np.ndarray:
    first = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(first, entry, order)
    return first


class Runs:
    """Runs of suffixes, each with the codes of its stand-in and of all its bytes."""

    def __init__(self, prints: Fingerprints, starts: np.ndarray, stops: np.ndarray, order: np.ndarray, codes: np.ndarray):
        self.prints, self.starts, self.stops, self.order = prints, starts, stops, order
        ranks = np.lexsort((codes[:, 1], codes[:, 0]))
        opens = np.append(True, (codes[ranks][1:] != codes[ranks][:-1]).any(axis=1))[: len(ranks)]
        self.codes = codes[ranks][opens]
        self.entry = np.empty(len(ranks), np.int64)
        self.entry[ranks] = np.cumsum(opens) - 1

    def settle(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts of the suffixes in runs that match as a whole, then those that must be looked up.

        The latter come with the order of their documents and their fingerprints.
        """
        earlier, varied = (answers & 1 > 0)[self.entry], (answers & 2 > 0)[self.entry]
        matched = earlier | (self.order > first_orders(self.order, self.entry, len(self.codes))[self.entry])
        whole, _ = self.suffixes(matched)
        starts, order = self.suffixes(varied & ~earlier)
        return whole, starts, order, self.prints.of(starts, starts + MATCH_BYTES)

    def suffixes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, lengths = self.starts[chosen], (self.stops - self.starts)[chosen]
        shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
        return np.arange(len(shift)) + shift, np.repeat(self.order[chosen], lengths)


def sent(block: int, path: str, codes: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row per part of the range of codes, which rise; a block without codes still has a row."""
    leading = codes if codes.ndim == 1 else codes[:, 0]
    high = leading.astype(np.uint64) >> np.uint64(0 if codes.dtype == np.uint32 else 32)
    present, first = np.unique((high * np.uint64(parts)) >> np.uint64(32), return_index=True)
    data = [codes[a:b].tobytes() for a, b in zip(first, [*first[1:], len(codes)])]
    parts_sent, data = (present.astype(np.int64), data) if data else (np.zeros(1, np.int64), [b""])
    rows = [pa.array([block] * len(data), pa.int64()), pa.array([path] * len(data)), pa.array(parts_sent), pa.array(data, pa.binary())]
    return pa.RecordBatch.from_arrays(rows, ["block", "path", "part", "codes"])


def received(answers: list[dict]) -> np.ndarray:
    """The answers for a block's codes, put together from the parts of the range."""
    return np.frombuffer(b"".join(row["answers"] for row in sorted(answers, key=lambda row: row["part"])), np.uint8)


def answer(table: pa.Table, kind: type, ask: Callable[[list[np.ndarray]], list[np.ndarray]]) -> pa.Table:
    """Answer for the codes of each block, given in the blocks' order, with a byte for each."""
    table = table.select(["block", "path", "part", "codes"]).sort_by("block")
    answers = [found.astype(np.uint8).tobytes() for found in ask([np.frombuffer(row.as_buffer(), kind) for row in table["codes"]])]
    return table.drop(["codes"]).append_column("answers", pa.array(answers, pa.binary()))


def repeated_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return distinct(values[1:][values[1:] == values[:-1]])


def among(values: np.ndarray, rising: np.ndarray) -> np.ndarray:
    """Which values occur in an array in rising order."""
    if not len(rising):
        return np.zeros(len(values), bool)
    return rising[np.minimum(np.searchsorted(rising, values), len(rising) - 1)] == values


def in_several(codes: list[np.ndarray]) -> list[np.ndarray]:
    """Which codes occur in more than one block."""
    several = repeated_values(np.concatenate(codes))
    return [among(block, several) for block in codes]


def in_earlier(codes: list[np.ndarray]) -> list[np.ndarray]:
    """Which codes, in rising order, occur in a block before their own."""
    levels, found = SuffixLevels(), []
    for block in codes:
        found.append(levels.seen(block))
        levels.add(block)
    return found


def run_answers(codes: list[np.ndarray]) -> list[np.ndarray]:
    """For each run, 1 if it occurs in a block before its own, plus 2 if its stand-in has other runs too."""
    pairs = [block.reshape(-1, 2) for block in codes]
    ranks = [np.argsort(block[:, 1]) for block in pairs]
    earlier = in_earlier([block[rank, 1] for block, rank in zip(pairs, ranks)])
    new = np.concatenate([block[rank, 0][~seen] for block, rank, seen in zip(pairs, ranks, earlier)])
    several = repeated_values(new)
    out = []
    for block, rank, seen in zip(pairs, ranks, earlier):
        found = 2 * among(block[:, 0], several).astype(np.uint8)
        found[rank] += seen
        out.append(found)
    return out


def remove_repeated_passages(documents: DataFrame, id: str = "doc_id", text: str = "text",
                             block_bytes: int = BLOCK_BYTES, part_bytes: int = PART_BYTES) -> DataFrame:
    """Remove every byte covered by a 50-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes, null as none; matches stay within a document, and all are judged on
    the texts as given.  Returns for each row its id, ``n_bytes``, the maximal ``removed`` stretches
    (start and end) and the remaining bytes (``kept``).  Rows that share an id do not repeat each other;
    rows without an id are left whole and repeat nothing.  A task holds about ``block_bytes`` of text, or
    the matching suffixes of ``part_bytes`` of text, at a time.
    """
    spark = documents.sparkSession
    arrow_batches(spark)
    folder = scratch_path(spark, "blocks")
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    total = int(rows.agg(F.sum(size)).first()[0] or 0)
    few, many = total // (16 * part_bytes) + 1, total // part_bytes + 1

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for table in blocks_of(batches, block_bytes):
            path = f"{folder}/{uuid.uuid4().hex}.parquet"
            with shared_file(path, "wb") as file:
                pq.write_table(table, file, compression="zstd")
            yield sent(block, path, distinct((Block(*table.columns).stand_ins >> np.uint64(32)).astype(np.uint32)), few)
            block += 1

    def shared_runs(path: str, answers: list[dict]) -> tuple[pa.Table, Block, Runs]:
        table = read_block(path)
        block = Block(*table.columns)
        short = (block.stand_ins >> np.uint64(32)).astype(np.uint32)
        return table, block, block.shared_runs(received(answers)[np.searchsorted(distinct(short), short)])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, path, shared in block_rows(batches):
            yield sent(number, path, shared_runs(path, shared)[2].codes, many)

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, path, shared, settled in block_rows(batches):
            codes = shared_runs(path, shared)[2].settle(received(settled))[3]
            yield sent(number, path, distinct(codes), many)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, path, shared, settled, earlier in block_rows(batches):
            table, block, found = shared_runs(path, shared)
            whole, starts, order, codes = found.settle(received(settled))
            entry = np.searchsorted(distinct(codes), codes)
            answers = received(earlier)
            single = (answers[entry] > 0) | (order > first_orders(order, entry, len(answers))[entry])
            yield without(table.column(0), block.texts, np.concatenate([whole, starts[single]]))

    sent_schema = "block long, path string, part long, codes binary"
    ordered = in_order(rows, "id", size, SHARD_BYTES)
    stored = written(ordered.mapInArrow(store, sent_schema), "stand-ins")
    blocks = max(1, stored.select("block").distinct().count())

    def asked(codes: DataFrame, kind: type, ask: Callable, name: str) -> DataFrame:
        """The answers for all codes, gathered for each block."""
        answers = codes.groupBy("part").applyInArrow(
            lambda table: answer(table, kind, ask), "block long, path string, part long, answers binary"
        )
        return answers.groupBy("block", "path").agg(F.collect_list(F.struct("part", "answers")).alias(name))

    known = written(asked(stored, np.uint32, in_several, "shared"), "shared-stand-ins")
    for find, ask, name in ((runs, run_answers, "settled"), (suffixes, in_earlier, "earlier")):
        codes = known.repartition(blocks, "block").mapInArrow(find, sent_schema)
        known = written(known.join(asked(codes, np.uint64, ask, name), ["block", "path"]), name)
    return known.repartition(blocks, "block").mapInArrow(
        remove, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    ).withColumnRenamed("id", id)


def blocks_of(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Consecutive rows with about ``most`` bytes of text; rows that share an id stay together, those without one need not."""
    waiting, held = [], 0
    for batch in batches:
        ids = batch.column(0).to_pylist()
        sizes = batch.column(1).fill_null(b"")
        start = 0
        for i, value in enumerate(sizes):
            before = ids[i - 1] if i else (waiting[-1].column(0)[-1].as_py() if waiting else ids[i])
            if held >= most and (ids[i] is None or ids[i] != before):
                yield pa.Table.from_batches([*waiting, batch.slice(start, i - start)]).combine_chunks()
                waiting, held, start = [], 0, i
            held += len(value.as_buffer())
        if start < batch.num_rows:
            waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield [column[row].as_py() for column in batch.columns]


def read_block(path: str) -> pa.Table:
    with shared_file(path, "rb") as file:
        return pq.read_table(file).combine_chunks()


def without(ids: pa.ChunkedArray, texts: Bytes, starts: np.ndarray) -> pa.RecordBatch:
    """Each document without the bytes that strings from these starts cover."""
    change = np.zeros(len(texts.data) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + MATCH_BYTES, -1)
    covered = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(covered.view(np.int8), prepend=0, append=0)).reshape(-1, 2)
    spans = np.searchsorted(edges[:, 0], texts.bounds)
    removed, kept = [], []
    for a, b, low, high in zip(texts.bounds[:-1], texts.bounds[1:], spans[:-1], spans[1:]):
        removed.append([{"start": int(s - a), "end": int(e - a)} for s, e in edges[low:high]])
        text = texts.data[a : b - 1]
        kept.append((text[~covered[a : b - 1]] if high > low else text).tobytes())
    return pa.RecordBatch.from_arrays(
        [
            ids.combine_chunks() if isinstance(ids, pa.ChunkedArray) else ids, pa.array(np.diff(texts.bounds) - 1),
            pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
        ],
        ["id", "n_bytes", "removed", "kept"],
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document earlier documents have, and the digest of the rest."""
    found = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
