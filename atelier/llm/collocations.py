"""The phrases of each language whose words belong together, grown word by word from the best starts.

A phrase scores by how often it occurs against how often its parts do, at the cut where that is least.  What
grows from a phrase occurs no more often than the phrase, so the counts of a start bound the scores of
everything that begins with it.  The search keeps a level of scores for each language: starts whose bound
reaches it are grown, phrases that score as much are checked against those one word longer, and the rest waits.
If fewer phrases than wanted survive, the level falls and the language is searched again; a level of zero
leaves out nothing.

Each step reads the texts once and counts phrases that pass filters of a fixed size, in which every phrase of
interest is marked by its hash.  Others that fall on the same marks are counted too, exactly, and change nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from atelier.llm.tables import arrow_batches, read_table, written
from atelier.llm.texts import join_texts, mix, stretches, text_slices

LEAST_COUNT = 30
MOST_WORDS = 4
WANTED = 2_000
SCALE = 2_000_000

# Marks of a filter, as a power of two: 8 MB.
MARK_BITS = 26
SLICE = 4 << 20

_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, MOST_WORDS, dtype=np.uint64) | np.uint64(1)
_SPACES, _BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"


def _byte_kinds() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lower, inside, breaks = np.arange(256, dtype=np.uint8), np.ones(256, bool), np.zeros(256, bool)
    lower[ord("A") : ord("Z") + 1] += 32
    inside[list(_SPACES + _BREAKS)] = False
    breaks[list(_BREAKS)] = True
    return lower, inside, breaks


LOWER, INSIDE, BREAKS = _byte_kinds()


class Pieces:
    """The words of some texts of one language, numbered, with the piece that each lies in."""

    def __init__(self, texts: pa.Array, lang: str, own: int | None = None):
        data = join_texts(texts).data
        inside = INSIDE[data]
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[data[inside]])]
        ).dictionary_encode()
        self.words = words.dictionary
        self.ids = words.indices.to_numpy().astype(np.int64)
        self.codes = word_codes(self.words.to_pylist(), lang)[self.ids]
        self.piece = np.searchsorted(np.flatnonzero(BREAKS[data]), starts)
        # Phrases that begin further on belong to the next stretch of a long text.
        self.own = len(starts) if own is None else int(np.searchsorted(starts, own))

    def marked(self, marks: np.ndarray, length: int) -> np.ndarray:
        """Whether the phrase of this length at each word is marked; False where none fits in a piece."""
        count = len(self.ids) - length + 1
        found = np.zeros(len(self.ids), bool)
        if count > 0:
            cells = phrase_cells([self.codes[k : k + count] for k in range(length)])
            found[:count] = (marks[cells >> 6] >> (cells & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            found[:count] &= self.piece[:count] == self.piece[length - 1 :]
        return found

    def counted(self, at: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
        """The different phrases of this length that begin at these words, and how often."""
        at = at[at < self.own]
        numbers, first = self.ids[at], np.arange(len(at))
        for k in range(1, length):
            numbers = numbers * len(self.words) + self.ids[at + k]
            _, first, numbers = np.unique(numbers, return_index=True, return_inverse=True)
        if length == 1:
            _, first, numbers = np.unique(numbers, return_index=True, return_inverse=True)
        parts = [self.words.take(pa.array(self.ids[at[first] + k])) for k in range(length)]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if length > 1 else parts[0]
        return phrases, np.bincount(numbers, minlength=len(first))


def word_codes(words: list[bytes], lang: str) -> np.ndarray:
    seed = xxh64_intdigest(lang.encode())
    return np.fromiter((xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def phrase_cells(codes: list[np.ndarray]) -> np.ndarray:
    """The mark of each phrase, from the codes of its first words, of its second words and so on."""
    total = sum((code * factor for code, factor in zip(codes, _FACTORS, strict=False)), np.zeros(1, np.uint64))
    return (mix(total) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def marks_of(phrases: DataFrame, length: int) -> np.ndarray:
    """A filter with the marks of all phrases of this length in (lang, phrase)."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            rows = [word_codes(p.encode().split(b" "), lang) for lang, p in zip(langs, batch.column(1).to_pylist(), strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(phrase_cells(list(np.array(rows).T)))], ["cell"])

    bit = F.expr("shiftleft(1L, CAST(cell % 64 AS INT))")
    found = phrases.select("lang", "phrase").mapInArrow(cells, "cell long").groupBy(F.expr("cell div 64").alias("at")).agg(F.bit_or(bit).alias("bits"))
    table = found.toArrow()
    marks = np.zeros(1 << MARK_BITS - 6, np.uint64)
    marks[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return marks


def count_phrases(texts: DataFrame, choose: Callable[[Pieces], dict[int, np.ndarray]], total: bool = False) -> DataFrame:
    """Count the phrases that ``choose`` picks, as length to first words, over all texts of (lang, text).

    Only phrases that occur often enough are returned.  With ``total``, the empty phrase stands for all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                column = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for texts in text_slices(column, SLICE):
                    whole = len(texts) > 1 or (pc.binary_length(texts)[0].as_py() or 0) <= SLICE
                    parts = [(texts, None)] if whole else (
                        (pa.array([part], pa.binary()), own) for part, own in stretches(texts[0].as_py().encode(), SLICE, MOST_WORDS)
                    )
                    for part, own in parts:
                        pieces = Pieces(part, lang, own)
                        chosen = {length: pieces.counted(at, length) for length, at in choose(pieces).items()}
                        if total:
                            chosen[0] = pa.array([b""], pa.large_binary()), np.array([pieces.own])
                        for length, (phrases, counts) in chosen.items():
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([lang] * len(counts), pa.string()), phrases.cast(pa.string()),
                                 pa.array(np.full(len(counts), length, np.int32)), pa.array(counts)],
                                ["lang", "phrase", "length", "n"],
                            )

    found = texts.mapInArrow(count, "lang string, phrase string, length int, n long")
    return found.groupBy("lang", "phrase", "length").agg(F.sum("n").alias("n")).where((F.col("n") >= LEAST_COUNT) | (F.col("length") == 0))


def rated(phrases: DataFrame, known: DataFrame, length: int) -> DataFrame:
    """Phrases with the score of their weakest cut, its parts' counts, and a bound for all that grows from them.

    Phrases with a part that ``known`` lacks are left out.
    """
    cut = phrases.where(F.col("length") == length).select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.lit(length - 1))).alias("k"))
    cut = cut.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr(f"substring_index(phrase, ' ', k - {length})")})
    for side, count in (("left", "l"), ("right", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score, bound = (F.expr(f"CAST({SCALE} AS DECIMAL(18, 0)) * a div (CAST(l AS DECIMAL(19, 0)) + {other})") for other in ("r", "a"))
    cuts = cut.select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"), bound.alias("bound"))
    whole = cuts.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"), F.min("bound").alias("bound"), F.count(F.lit(1)).alias("cuts"))
    return whole.where(F.col("cuts") == length - 1).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", "bound")


def levels(scores: DataFrame, rank: int) -> DataFrame:
    """Per language, the score at this rank, or zero where there are fewer."""
    counts = scores.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    reached = counts.withColumn("above", above).where(F.col("above") >= rank)
    return scores.select("lang").distinct().join(reached.groupBy("lang").agg(F.max("score").alias("level")), "lang", "left").fillna(0, "level")


def surviving(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases without a longer one around them that occurs at least four fifths as often.

    If one that is several words longer does, so does one that is longer by a word.
    """
    inner = F.array(F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))
    around = longer.select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    often = F.col("around").cast("decimal(19,0)") * 5 >= F.col("a").cast("decimal(19,0)") * 4
    return phrases.join(around, ["lang", "phrase"], "left").where(~F.coalesce(often, F.lit(False))).drop("around")


def best_of_each(phrases: DataFrame, wanted: int) -> DataFrame:
    """The first phrases of each language by score, count and text, numbered; parts of a language are cut first."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    few = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= wanted)
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= wanted)


def search(texts: DataFrame, known: DataFrame, pairs: DataFrame, level: DataFrame) -> DataFrame:
    """All surviving phrases of (lang, level)'s languages that score at least the level."""
    often = marks_of(known.where("length = 2"), 2)
    above, grows = F.col("score") >= F.col("level"), F.col("bound") >= F.col("level")
    pairs = pairs.join(level, "lang")
    good, start = marks_of(pairs.where(above), 2), marks_of(pairs.where(above | grows), 2)

    def threes(pieces: Pieces) -> dict[int, np.ndarray]:
        common, best = pieces.marked(often, 2), pieces.marked(good, 2)
        both = common[:-1] & common[1:] & (pieces.marked(start, 2)[:-1] | best[1:])
        return {3: np.flatnonzero(both & (pieces.piece[:-1] == pieces.piece[1:]))}

    triples = written(count_phrases(texts, threes), "three-word-phrases")
    rated_triples = written(rated(triples, known, 3).join(level, "lang"), "rated-three-word-phrases")
    best_triples, growing = marks_of(rated_triples.where(above), 3), rated_triples.where(above | grows)
    start_triples = marks_of(growing, 3)
    rests = marks_of(growing.select("lang", F.expr("substring_index(phrase, ' ', -2)").alias("phrase")).distinct(), 2)

    def fours(pieces: Pieces) -> dict[int, np.ndarray]:
        common = pieces.marked(often, 2)
        three = common[:-1] & common[1:]
        best = pieces.marked(best_triples, 3)
        four = three[:-1] & common[2:] & (pieces.marked(start_triples, 3)[:-2] | best[1:-1])
        return {3: np.flatnonzero(three & pieces.marked(rests, 2)[:-1]), 4: np.flatnonzero(four)}

    longer = written(count_phrases(texts, fours), "four-word-phrases")
    counted = known.unionByName(triples).unionByName(longer.where("length = 3")).distinct()
    quadruples = rated(longer, counted, 4).join(level, "lang")
    kept = [surviving(pairs.where(above), triples), surviving(rated_triples.where(above), longer.where("length = 4")), quadruples.where(above)]
    return reduce(DataFrame.unionByName, kept)


def collocations(documents: DataFrame, lang: str = "lang", text: str = "text", wanted: int = WANTED) -> DataFrame:
    """The first ``wanted`` phrases of two to four words per language, by score.

    Texts are lower-cased (A-Z) and end a piece at punctuation and line ends; words lie between blanks.  A phrase
    that occurs at least 30 times scores 2,000,000 a / (l + r), rounded down, for a occurrences and l and r of its
    two parts at the cut where this is least.  Phrases that mostly occur inside a longer one are left out.
    Equal scores go by count, then by text.  A missing language is ``und``, a missing text is empty, repeated
    rows count each time, and ``n`` is the number of words of the language.  Other columns are not read.
    """
    arrow_batches(documents.sparkSession)
    texts = documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = written(count_phrases(texts, lambda pieces: {1: np.arange(len(pieces.ids))}, total=True), "words")
    common = marks_of(words.where("length = 1"), 1)

    def twos(pieces: Pieces) -> dict[int, np.ndarray]:
        often = pieces.marked(common, 1)
        return {2: np.flatnonzero(often[:-1] & often[1:] & (pieces.piece[:-1] == pieces.piece[1:]))}

    known = words.where("length = 1").unionByName(written(count_phrases(texts, twos), "two-word-phrases"))
    pairs = written(rated(known, known, 2), "rated-two-word-phrases")
    rank, done, level = 3 * wanted, [], levels(pairs, 3 * wanted)
    while True:
        level = written(level, "levels")
        found = written(search(texts.join(F.broadcast(level.select("lang")), "lang", "left_semi"), known, pairs, level), "phrases")
        enough = found.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
        level = written(level.join(enough, "lang", "left"), "searched-levels")
        settled = (F.col("level") == 0) | (F.coalesce("found", F.lit(0)) >= wanted)
        done.append(found.join(level.where(settled).select("lang"), "lang", "left_semi"))
        open_langs = level.where(~settled).select("lang")
        if open_langs.isEmpty():
            break
        rank *= 4
        level = levels(pairs.join(open_langs, "lang", "left_semi"), rank)
    best = best_of_each(reduce(DataFrame.unionByName, done), wanted)
    totals = words.where("length = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language of the documents."""
    return collocations(read_table(spark, base_dir, "documents"))
