"""Text quality: random-indexing word vectors, pooled per document and read by a small network.

Every frequent word owns a sparse random vector.  A word's meaning is its own vector plus those of
the words found near it; rare words share the vectors of their shapes (capitals, length, digits),
and a word said again shares that of repetition.  The mean over a text's words goes through a
two-layer network, whose output is divided by a temperature fitted on texts it did not learn from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.tables import arrow_batches, held_out, labelled_sample, read_table
from atelier.llm.texts import Bytes, Fingerprints, join_texts, text_slices

SAMPLE_TEXTS = 8000
GOOD_FROM = 0.7

DIMENSIONS = 64
VOCABULARY = 20_000
LEAST_TEXTS = 5
NEARBY = 2
HIDDEN = 32

# Shared entries before those of the vocabulary: 4 lengths of each shape, and repetition.
SHAPES = 5
AGAIN = 4 * SHAPES
SHARED = AGAIN + 1


def byte_kinds() -> np.ndarray:
    """0 for white space and control characters, 1 for symbols, 2 for letters and digits."""
    kinds = np.ones(256, np.int8)
    kinds[:33] = 0
    kinds[128:] = 2
    for first, last in ("09", "az", "AZ"):
        kinds[ord(first) : ord(last) + 1] = 2
    return kinds


KINDS = byte_kinds()


@dataclass
class Tokens:
    """Codes of the words and symbol runs of some texts, their shapes, and the bounds of each text."""

    codes: np.ndarray
    shapes: np.ndarray
    again: np.ndarray
    bounds: np.ndarray


def tokens_of(texts: Bytes) -> Tokens:
    kinds = KINDS[texts.data]
    edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    starts, ends = edges[:-1], edges[1:]
    filled = kinds[starts] > 0 if len(starts) else np.empty(0, bool)
    starts, ends = starts[filled], ends[filled]
    codes = Fingerprints(texts.data).of(starts, ends)
    upper = np.concatenate([[0], np.cumsum((texts.data >= 65) & (texts.data <= 90))])
    digit = np.concatenate([[0], np.cumsum((texts.data >= 48) & (texts.data <= 57))])
    capitals, digits, lengths = upper[ends] - upper[starts], digit[ends] - digit[starts], ends - starts
    shape = np.select(
        [kinds[starts] == 1, digits > 0, (capitals > 1) & (2 * capitals > lengths), capitals > 0], [0, 1, 2, 3], 4
    )
    bounds = np.searchsorted(starts, texts.bounds)
    again = np.zeros(len(codes), bool)
    for back in (1, 2):
        again[back:] |= (codes[back:] == codes[:-back]) & (kinds[starts[back:]] == 2)
    inner = bounds[(bounds < len(codes))]
    again[inner] = False
    return Tokens(codes, 4 * shape + np.minimum(lengths // 4, 3), again, bounds)


@dataclass
class QualityModel:
    """Vocabulary codes in rising order, a vector per entry, and the network."""

    vocabulary: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def entries(self, tokens: Tokens) -> np.ndarray:
        """The entry of each token: repetition, its word, or its shape."""
        out = tokens.shapes.astype(np.int32)
        if len(self.vocabulary):
            place = np.minimum(np.searchsorted(self.vocabulary, tokens.codes), len(self.vocabulary) - 1)
            out = np.where(self.vocabulary[place] == tokens.codes, place + SHARED, out)
        return np.where(tokens.again, AGAIN, out)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """The mean vector of each text; zeros for a text without words."""
        tokens = tokens_of(join_texts(texts))
        counts = np.diff(tokens.bounds)
        out = np.zeros((len(counts), DIMENSIONS), np.float32)
        if len(tokens.codes):
            sums = np.add.reduceat(self.vectors[self.entries(tokens)], tokens.bounds[:-1][counts > 0], axis=0)
            out[counts > 0] = sums / counts[counts > 0, None]
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        shift, scale, w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - shift) / scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: pa.Array) -> np.ndarray:
        return probability(self.logits(self.pooled(texts)), self.temperature)


def probability(logits: np.ndarray, temperature: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits.astype(float) / temperature, -30, 30)))


def word_vectors(entries: list[np.ndarray], size: int, rng: np.random.Generator) -> np.ndarray:
    """Random indexing: each entry's own sparse vector plus the mean of those found near it."""
    own = np.zeros((size, DIMENSIONS), np.float32)
    places = rng.integers(0, DIMENSIONS, (size, 4))
    np.put_along_axis(own, places, rng.choice(np.array([-1, 1], np.float32), (size, 4)), axis=1)
    near, seen = np.zeros_like(own), np.ones(size, np.float32)
    for text in entries:
        for step in range(1, NEARBY + 1):
            for here, there in ((text[step:], text[:-step]), (text[:-step], text[step:])):
                pairs, counts = np.unique(here.astype(np.int64) * size + there, return_counts=True)
                if not len(pairs):
                    continue
                at, other = np.divmod(pairs, size)
                first = np.flatnonzero(np.diff(at, prepend=-1))
                near[at[first]] += np.add.reduceat(own[other] * counts[:, None].astype(np.float32), first, axis=0)
                seen[at[first]] += np.add.reduceat(counts, first)
    return own + near / seen[:, None]


def fit_network(x: np.ndarray, y: np.ndarray, rng: np.random.Generator, rounds: int = 60) -> list[np.ndarray]:
    """Two layers trained with Adam on the logistic loss, in small batches."""
    shift, scale = x.mean(0), x.std(0) + 1e-3
    layers = [
        rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, HIDDEN)), np.zeros(HIDDEN),
        rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(()),
    ]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    x, step = (x - shift) / scale, 0
    for _ in range(rounds):
        order = rng.permutation(len(x))
        for part in np.array_split(order, max(1, len(x) // 128)):
            w1, b1, w2, b2 = layers
            hidden = np.tanh(x[part] @ w1 + b1)
            off = (probability(hidden @ w2 + b2, 1.0) - y[part]) / len(part)
            back = off[:, None] * w2 * (1 - hidden**2)
            slopes = [x[part].T @ back + 1e-4 * w1, back.sum(0), hidden.T @ off + 1e-4 * w2, off.sum()]
            step += 1
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                rate = 0.003 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                layers[i] = layers[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)
    return [shift, scale, *layers]


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature under which the labels are likeliest."""
    choices = np.geomspace(0.25, 20, 80)
    loss = [-np.mean(np.log(np.where(y == 1, p, 1 - p) + 1e-12)) for t in choices for p in [probability(logits, t)]]
    return float(choices[int(np.argmin(loss))])


def fit_quality(sample: list[tuple[str, int]], seed: int = 11) -> QualityModel:
    """Fit vectors and network on four fifths of a labelled sample, and the temperature on the rest.

    Without texts of both classes, every text gets the same score: the share of good ones, or one half
    when nothing is labelled.
    """
    rng = np.random.default_rng(seed)
    y = np.array([label for _, label in sample], float)
    parts = list(text_slices(pa.array([text for text, _ in sample], pa.large_string())))
    found = [np.empty(0, np.uint64)]
    for part in parts:
        tokens = tokens_of(join_texts(part))
        found += [np.unique(tokens.codes[a:b]) for a, b in zip(tokens.bounds[:-1], tokens.bounds[1:])]
    codes, texts = np.unique(np.concatenate(found), return_counts=True)
    known = np.sort(codes[np.argsort(-texts, kind="stable")][: min(VOCABULARY, int(np.sum(texts >= LEAST_TEXTS)))])
    model = QualityModel(known, np.zeros((len(known) + SHARED, DIMENSIONS), np.float32), [])
    entries = (model.entries(tokens_of(join_texts(part))) for part in parts)
    model.vectors = word_vectors(entries, len(model.vectors), rng)
    if len(set(y)) < 2:
        share = np.log(0.98 / 0.02) * (2 * y.mean() - 1) if len(y) else 0.0
        width = np.zeros(DIMENSIONS)
        model.layers = [width, width + 1, np.zeros((DIMENSIONS, 1)), np.zeros(1), np.zeros(1), np.array(share)]
        return model
    pooled = np.vstack([model.pooled(part) for part in parts])
    last = np.arange(len(y)) % 5 == 4
    model.layers = fit_network(pooled[~last], y[~last], rng)
    if last.any():
        model.temperature = fit_temperature(model.logits(pooled[last]), y[last])
    return model


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that each whole text is good; null and empty texts count as texts without words.

    All rows and columns are kept, repeated rows too; a column called ``name`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0), *(model.scores(part) for part in text_slices(texts))]))

    arrow_batches(documents.sparkSession)
    return documents.withColumn(name, score(F.col(text)))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out fold."""
    documents = read_table(spark, base_dir, "documents")
    model = fit_quality(labelled_sample(documents, read_table(spark, base_dir, "labels"), "quality", SAMPLE_TEXTS))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )
