"""Benchmark passages in a corpus, found with a distributed positional inverted index.

The corpus is indexed in blocks of documents.  A block stores, for each of its words, the sorted
positions at which it stands.  A phrase is looked up by taking the positions of its rarest word,
shifting them to where the phrase would start, and intersecting them with the shifted positions of
its other words from the rarest to the most common.  The stored index serves any number of test sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyarrow.dataset import dataset
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from atelier.llm.tables import arrow_batches, read_table, scratch_path, written
from atelier.llm.texts import join_texts, slice_bounds, words_of

WINDOW_WORDS = 10

# Words of the corpus in one block of the index, by the bytes of their texts, and bytes of test texts
# that are looked up together.
BLOCK_BYTES = 2 << 20
TEST_BYTES = 4 << 20


def build_index(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Positional inverted index of the texts, one row per block of documents.

    ``words`` holds the 64-bit codes of the block's words in rising order, ``positions`` the places of
    each in turn and ``bounds`` where they begin.  Places count through the block and skip one after
    each document, so that no phrase runs from one document into the next.  ``counts`` are the words
    per document.  Null and empty texts have no words; repeated rows are indexed each for itself.
    """
    kind = documents.schema[id].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, count in slice_bounds(batch.column(1), BLOCK_BYTES):
                words = words_of(join_texts(batch.column(1).slice(start, count)))
                counts = np.diff(words.bounds)
                places = np.arange(len(words.codes)) + np.repeat(np.arange(count), counts)
                order = np.argsort(words.codes, kind="stable")
                codes = words.codes[order]
                first = np.flatnonzero(np.diff(codes, prepend=codes[:1] ^ np.uint64(1)))
                block += 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block], pa.int64()),
                        pa.array([batch.column(0).slice(start, count).to_pylist()], pa.list_(batch.column(0).type)),
                        *(
                            pa.array([part.tobytes()], pa.binary())
                            for part in (
                                counts.astype(np.uint32), codes[first],
                                np.append(first, len(codes)).astype(np.uint32), places[order].astype(np.uint32),
                            )
                        ),
                    ],
                    ["block", "ids", "counts", "words", "bounds", "positions"],
                )

    arrow_batches(documents.sparkSession)
    return documents.select(id, text).mapInArrow(
        index, f"block long, ids array<{kind}>, counts binary, words binary, bounds binary, positions binary"
    )


@dataclass
class Block:
    """One block of the index, ready for lookups."""

    counts: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    positions: np.ndarray

    def __post_init__(self) -> None:
        self.starts = np.concatenate([[0], np.cumsum(self.counts.astype(np.int64) + 1)])

    def entries(self, codes: np.ndarray) -> np.ndarray:
        """The place of each word in the block's vocabulary, -1 for words it doesn't have."""
        if not len(self.words):
            return np.full(len(codes), -1)
        place = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return np.where(self.words[place] == codes, place, -1)

    def postings(self, entry: int) -> np.ndarray:
        return self.positions[self.bounds[entry] : self.bounds[entry + 1]].astype(np.int64)

    def find(self, entries: np.ndarray, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Where the phrase of these words starts, and the number of the document it stands in.

        With ``slack``, each word may stand up to so many places off, within the document; the start
        is then the one that the rarest word suggests.
        """
        sizes = self.bounds[entries + 1] - self.bounds[entries]
        order = np.argsort(sizes, kind="stable")
        rarest = self.postings(entries[order[0]])
        document = np.searchsorted(self.starts, rarest, side="right") - 1
        starts = rarest - order[0]
        for offset in order[1:]:
            places = self.postings(entries[offset])
            low = np.maximum(starts + offset - slack, self.starts[document])
            high = np.minimum(starts + offset + slack, self.starts[document + 1] - 2)
            found = np.searchsorted(places, high, side="right") > np.searchsorted(places, low)
            starts, document = starts[found], document[found]
            if not len(starts):
                break
        return starts, document


@dataclass
class Phrases:
    """Windows of test items: word codes and sizes of each, and the places of its items in ``items``."""

    windows: list[np.ndarray]
    owners: list[list[int]]
    items: list


def phrases_of(ids: list, texts: list[str | None], width: int) -> Phrases:
    """The distinct windows of ``width`` words; an item of fewer words, but not none, is one window."""
    words = words_of(join_texts(pa.array(texts, pa.large_string())))
    owners: dict[bytes, set[int]] = {}
    for i, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        for k in range(start, max(start + 1, end - width + 1) if end > start else start):
            owners.setdefault(words.codes[k : min(k + width, end)].tobytes(), set()).add(i)
    return Phrases([np.frombuffer(w, np.uint64) for w in owners], [sorted(o) for o in owners.values()], ids)


class Matches:
    """What the documents of one block share with the test texts seen so far."""

    def __init__(self, block: Block):
        self.block = block
        self.hits: list[list[np.ndarray]] = [[] for _ in block.counts]
        self.items: list[set] = [set() for _ in block.counts]

    def add(self, phrases: Phrases, slack: int = 0) -> None:
        """Look up every phrase; one with a word that the block lacks ends there."""
        sizes = np.array([len(w) for w in phrases.windows])
        if not len(sizes):
            return
        entries = self.block.entries(np.concatenate(phrases.windows))
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        for k in np.flatnonzero(np.minimum.reduceat(entries, first) >= 0):
            for start, doc in zip(*self.block.find(entries[first[k] : first[k] + sizes[k]], slack), strict=True):
                begin, end = self.block.starts[doc], self.block.starts[doc + 1] - 1
                self.hits[doc].append(np.arange(max(start - slack, begin), min(start + sizes[k] + slack, end)))
                self.items[doc].update(phrases.items[i] for i in phrases.owners[k])

    def hit_counts(self) -> list[int]:
        return [len(np.unique(np.concatenate(places))) if places else 0 for places in self.hits]


def stored_phrases(folder: str, width: int) -> Iterator[Phrases]:
    """The phrases of each group of test texts in a shared folder, one group in memory at a time."""
    store, path = fs.FileSystem.from_uri(folder)
    for batch in dataset(path, filesystem=store, format="parquet").to_batches(batch_size=1, batch_readahead=0, fragment_readahead=0):
        for group in batch.to_pylist():
            yield phrases_of(group["items"], group["texts"], width)


def search_index(index: DataFrame, tests: DataFrame, id: str = "item_id", text: str = "text",
                 width: int = WINDOW_WORDS, slack: int = 0) -> DataFrame:
    """Search an index for every window of ``width`` consecutive words of the test texts.

    Returns for each indexed row its ``id``, ``n_words``, the number of words inside matches
    (``n_hit``) and the ids of the items matched (``items``, distinct, in rising order).  With
    ``slack`` a match may have each word up to so many places off (a proximity match).  Items without
    an id are searched for like others but not listed; items without words match nothing.

    The test texts are kept in a shared folder in groups of about ``TEST_BYTES``.  A task reads its part
    of the index once and takes the groups in turn, so neither side is copied or held whole.
    """
    arrow_batches(index.sparkSession)
    known = tests.select(F.col(id).alias("item"), F.col(text).alias("words")).where("words IS NOT NULL")
    count = int((known.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // TEST_BYTES) + 1
    entry = F.struct("item", "words")
    groups = known.groupBy(F.pmod(F.xxhash64("item", "words"), F.lit(count)).alias("id")).agg(F.collect_list(entry).alias("all"))
    folder = scratch_path(index.sparkSession, "test-texts")
    groups.select(F.col("all.item").alias("items"), F.col("all.words").alias("texts")).write.option("parquet.block.size", TEST_BYTES).parquet(folder)
    kind_of_item = to_arrow_type(known.schema["item"].dataType)
    id_type, item_type = index.schema["ids"].dataType.elementType.simpleString(), known.schema["item"].dataType.simpleString()
    only: list[Phrases] = []

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = (np.uint32, np.uint64, np.int32, np.uint32)
            rows = [[column[row] for column in batch.columns[1:]] for row in range(batch.num_rows)]
            found = [Matches(Block(*(np.frombuffer(part.as_buffer(), kind) for part, kind in zip(parts, kinds, strict=True)))) for _, *parts in rows]
            if count == 1 and not only:
                only.extend(stored_phrases(folder, width))
            for phrases in only if count == 1 else stored_phrases(folder, width):
                for matches in found:
                    matches.add(phrases, slack)
            for (ids, *_), matches in zip(rows, found, strict=True):
                items = [sorted(item for item in listed if item is not None) for listed in matches.items]
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values, pa.array(matches.block.counts.astype(np.int64)), pa.array(matches.hit_counts(), pa.int64()),
                        pa.array(items, pa.list_(kind_of_item)),
                    ],
                    ["id", "n_words", "n_hit", "items"],
                )

    return index.mapInArrow(search, f"id {id_type}, n_words long, n_hit long, items array<{item_type}>")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark, over whole texts."""
    index = written(build_index(read_table(spark, base_dir, "documents")), "word-index")
    found = search_index(index, read_table(spark, base_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents without those that hold a benchmark passage.

    Rows that share an id are one document and stay or go together; rows without an id stay.
    """
    index = written(build_index(documents), "word-index")
    found = search_index(index, read_table(spark, base_dir, "benchmark"))
    return documents.join(found.where("n_hit > 0").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(
        *documents.columns
    )
