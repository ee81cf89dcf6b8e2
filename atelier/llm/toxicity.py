"""Toxicity by compression: which of two zstandard dictionaries shortens a text's windows more.

Every word is written as a 16-byte code, so that a word costs a compressor the same whatever its
length and one that its dictionary holds is a single match.  One dictionary holds the words telling
of toxic texts, the other those telling of ordinary texts.  There is such a pair for strongly telling
words and one that also holds the weaker ones, as words of less common languages are.  A text is cut
into windows of words and each window is compressed with every dictionary; the differences in length
give the probability that the text is toxic.  They are weighed by cross-fitting: every labelled text
helps to choose the words, and is measured with words chosen on other texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.tables import arrow_batches, held_out, labelled_sample, read_table
from atelier.llm.texts import distinct, join_texts, mix, text_slices, words_of

WINDOW_WORDS = 32
SAMPLE_TEXTS = 8000
TOXIC_FROM = 0.3

FOLDS = 5

# A word is telling when its share of texts differs between the classes by this likelihood ratio
# statistic: strongly (about one word in four billion by chance), or at least weakly (one in ten thousand).
TELLING = (40.0, 15.0)


def wide_codes(codes: np.ndarray) -> bytes:
    """Two 64-bit codes for each word."""
    both = np.empty((len(codes), 2), np.uint64)
    both[:, 0] = codes
    both[:, 1] = mix(codes + np.uint64(1))
    return both.tobytes()


def telling_words(texts: list[np.ndarray], classes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Codes of the words found in more toxic, and in more ordinary texts than chance explains.

    ``texts`` hold each text's distinct words.  There is a pair for each strength of ``TELLING``.
    """
    words = np.unique(np.concatenate([np.empty(0, np.uint64), *texts]))
    found = np.zeros((2, len(words)))
    for codes, toxic in zip(texts, classes):
        found[int(toxic), np.searchsorted(words, codes)] += 1
    sizes = np.array([np.sum(classes == 0), np.sum(classes == 1)], float)
    if not sizes.all() or not len(words):
        return [(words[:0], words[:0])] * len(TELLING)
    total = found.sum(0)
    expected = total * (sizes / sizes.sum())[:, None]
    statistic = 2 * np.where(found > 0, found * np.log(np.maximum(found, 1e-9) / expected), 0).sum(0)
    order = np.argsort(total, kind="stable")
    chosen = []
    for least in TELLING:
        told = order[statistic[order] >= least]
        chosen.append((words[told[found[1, told] > expected[1, told]]], words[told[found[0, told] > expected[0, told]]]))
    return chosen


@dataclass
class ToxicityModel:
    """Pairs of dictionaries (toxic, ordinary) and the weights that turn length differences into a probability."""

    dictionaries: list[tuple[bytes, bytes]]
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text and pair: the most that the toxic dictionary saves in a window, and in all windows."""
        words = words_of(join_texts(texts))
        data = wide_codes(words.codes)
        step = 16 * WINDOW_WORDS
        out = np.zeros((len(texts), 2 * len(self.dictionaries)))
        for pair, (toxic_words, ordinary_words) in enumerate(self.dictionaries):
            toxic, ordinary = compressor(toxic_words).compress, compressor(ordinary_words).compress
            for i, (start, end) in enumerate(zip(words.bounds[:-1] * 16, words.bounds[1:] * 16)):
                saved = [
                    len(ordinary(window)) - len(toxic(window))
                    for k in range(int(start), int(end), step)
                    if (window := data[k : min(k + step, end)])
                ]
                if saved:
                    out[i, 2 * pair : 2 * pair + 2] = max(0, max(saved)), sum(saved)
        return np.log1p(np.maximum(out, 0))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(with_ones(self.features(texts)) @ self.weights)


def compressor(words: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(words or bytes(16), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=1, dict_data=held, write_content_size=False)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def with_ones(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def logistic_weights(features: np.ndarray, classes: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of a lightly held logistic regression, the last for the constant, by Newton steps."""
    x, w = with_ones(features), np.zeros(features.shape[1] + 1)
    hold = np.diag([0.1] * features.shape[1] + [0.01])
    for _ in range(rounds):
        p = sigmoid(x @ w)
        slope = x.T @ (classes - p) - hold @ w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, slope)
    return w


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel:
    """Choose the dictionaries on all texts of a sample and weigh them by cross-fitting.

    Without texts of both classes, every text gets the same score: the share of toxic ones.
    """
    classes = np.array([label for _, label in sample], float)
    texts = pa.array([text for text, _ in sample], pa.large_string())
    codes = []
    for part in text_slices(texts):
        words = words_of(join_texts(part))
        codes += [distinct(words.codes[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    fold = np.arange(len(sample)) % FOLDS

    def chosen_on(picked: np.ndarray) -> ToxicityModel:
        pairs = telling_words([codes[i] for i in np.flatnonzero(picked)], classes[picked])
        return ToxicityModel([(wide_codes(toxic), wide_codes(ordinary)) for toxic, ordinary in pairs],
                             np.zeros(2 * len(TELLING) + 1))

    features = np.zeros((len(sample), 2 * len(TELLING)))
    for k in range(FOLDS):
        others, own = chosen_on(fold != k), texts.filter(pa.array(fold == k))
        features[fold == k] = np.vstack([features[:0], *(others.features(part) for part in text_slices(own))])
    model = chosen_on(np.ones(len(sample), bool))
    model.weights = logistic_weights(features, classes)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic; null and empty texts count as texts without words.

    All rows and columns are kept, repeated rows too; a column called ``name`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(part) for part in text_slices(texts)]
        return pa.array(np.concatenate([np.empty(0), *parts]))

    arrow_batches(documents.sparkSession)
    return documents.withColumn(name, score(F.col(text)))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out fold."""
    documents = read_table(spark, base_dir, "documents")
    model = fit_toxicity(labelled_sample(documents, read_table(spark, base_dir, "labels"), "toxic", SAMPLE_TEXTS))
    return score_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents without those that are likely toxic; repeated rows are judged alike."""
    labels = read_table(spark, base_dir, "labels")
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", SAMPLE_TEXTS))
    scored = score_toxicity(documents, model, name="_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_FROM).select(*documents.columns)
