"""Numbers of word pieces without the pieces: greedy longest match by a linear automaton.

The vocabulary is a trie.  Where a word leaves it, a failure link leads to the state in which the
longest match would go on, and the number of pieces that this match completes is stored with the link.
One step or link per byte then gives the number of pieces.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.tables import arrow_batches, read_table
from atelier.llm.texts import Fingerprints, join_texts, text_slices
from atelier.llm.token_files import shown_bytes

REMEMBERED = 500_000


class PieceCounter:
    """Counts the pieces into which words fall when the longest match is taken again and again.

    ``first`` are the pieces that may begin a word, ``later`` those that may follow.  A word that they
    cannot spell is a single unknown piece.
    """

    def __init__(self, first: Iterable[bytes], later: Iterable[bytes]):
        self.go: dict[int, int] = {}
        self.links, self.completed = [-1, -1], [0, 0]
        ends, states = set(), 2
        for root, pieces in ((0, first), (1, later)):
            for piece in pieces:
                state = root
                for byte in piece:
                    state = self.go.setdefault(state << 8 | byte, states)
                    states = max(states, state + 1)
                if state > 1:
                    ends.add(state)
        self.links += [-1] * (states - 2)
        self.completed += [0] * (states - 2)
        below: dict[int, list[tuple[int, int]]] = {}
        for step, state in self.go.items():
            below.setdefault(step >> 8, []).append((step & 255, state))
        level = [0, 1]
        while level:
            after = []
            for parent in level:
                for byte, state in below.get(parent, ()):
                    after.append(state)
                    if state in ends:
                        self.links[state], self.completed[state] = 1, 1
                        continue
                    link, count = self.links[parent], self.completed[parent]
                    while link >= 0 and (link << 8 | byte) not in self.go:
                        link, count = self.links[link], count + self.completed[link]
                    if link >= 0:
                        self.links[state], self.completed[state] = self.go[link << 8 | byte], count
            level = after

    def count(self, word: bytes) -> int:
        go, links, completed = self.go, self.links, self.completed
        state, pieces = 0, 0
        for byte in word:
            while (after := go.get(state << 8 | byte)) is None:
                pieces += completed[state]
                state = links[state]
                if state < 0:
                    return 1
            state = after
        while state > 1:
            pieces += completed[state]
            state = links[state]
        return pieces if state >= 0 else 1


@lru_cache(maxsize=2)
def piece_counter(path: str) -> tuple[PieceCounter, dict[int, int]]:
    """The counter for a byte-level vocabulary, whose pieces that begin with a space begin words."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    bytes_of = {chr(character): byte for byte, character in enumerate(shown_bytes().tolist())}
    pieces = [bytes(bytes_of[c] for c in name) for name in vocabulary if all(c in bytes_of for c in name)]
    first = [piece[1:] for piece in pieces if piece[:1] == b" " and len(piece) > 1]
    single = [piece for piece in pieces if len(piece) == 1]
    return PieceCounter([*first, *single], [piece for piece in pieces if piece[:1] != b" "]), {}


def count_texts(texts: pa.Array, counter: PieceCounter, known: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Words and pieces of each text; equal words are counted once and remembered."""
    joined = join_texts(texts)
    edges = np.flatnonzero(np.diff((joined.data > 32).view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    codes, first, entry = np.unique(Fingerprints(joined.data).of(starts, ends), return_index=True, return_inverse=True)
    if len(known) > REMEMBERED:
        known.clear()
    data, sizes = joined.data.tobytes(), []
    for code, i in zip(codes.tolist(), first):
        if (size := known.get(code)) is None:
            size = known[code] = counter.count(data[starts[i] : ends[i]])
        sizes.append(size)
    passed = np.concatenate([[0], np.cumsum(np.array(sizes, np.int64)[entry])]) if len(starts) else np.zeros(1, np.int64)
    bounds = np.searchsorted(starts, joined.bounds)
    return np.diff(bounds), np.diff(passed[bounds])


def count_pieces(documents: DataFrame, vocabulary: str, text: str = "text", name: str = "counts") -> DataFrame:
    """Add ``n_words`` and ``n_pieces`` of each whole text in a struct called ``name``.

    Words are runs of bytes other than white space and control characters.  Null and empty texts have
    none.  All rows are kept, repeated ones too.
    """

    @F.arrow_udf("n_words long, n_pieces long")
    def count(texts: pa.Array) -> pa.Array:
        found = [(np.empty(0, np.int64),) * 2, *(count_texts(part, *piece_counter(vocabulary)) for part in text_slices(texts))]
        words, pieces = (pa.array(np.concatenate(part), pa.int64()) for part in zip(*found))
        return pa.StructArray.from_arrays([words, pieces], ["n_words", "n_pieces"])

    arrow_batches(documents.sparkSession)
    return documents.withColumn(name, count(F.col(text)))


def document_piece_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return count_pieces(documents, vocabulary).select("doc_id", "counts.n_words", "counts.n_pieces")
