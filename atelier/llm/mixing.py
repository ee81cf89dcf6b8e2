"""Mixing a corpus to target weights by iterative proportional fitting.

Documents are counted in cells of source, language and topic.  The cells' token weights are raked: in
turn scaled to the wanted share of every source, of every language and of every topic, until all
agree.  A cell's fitted weight over its tokens says how likely its documents are to be kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.tables import read_table, written

KEYS = ("source", "lang", "topic")

# Wanted shares are the present ones to this power, scaled to add up to one: below 1 evens them out.
EVENNESS = {"source": 0.8, "lang": 0.8, "topic": 0.9}
KEPT = 0.8
ROUNDS = 8

# Kinds of text by what they hold, the first that fits.
TOPICS = {
    "licence": ["licensed under", "license", "copyright"],
    "contact": ["@", "http://", "https://"],
    "table": [" | ", "\t"],
}


def topic_of(text: str, topics: dict[str, list[str]] | None = None) -> Column:
    """The first topic one of whose terms the lower-cased text holds, else ``other``."""
    lower, out = F.lower(F.coalesce(F.col(text), F.lit(""))), None
    for name, terms in (TOPICS if topics is None else topics).items():
        fits = F.lit(False)
        for term in terms:
            fits = fits | F.contains(lower, F.lit(term))
        out = F.when(fits, name) if out is None else out.when(fits, name)
    return F.lit("other") if out is None else out.otherwise("other")


def token_count(text: str) -> Column:
    """Words of a text, by the single spaces and line ends between them; at least one."""
    value = F.coalesce(F.col(text), F.lit(""))
    return (F.length(value) - F.length(F.translate(value, " \n", "")) + 1).cast("long")


def target_shares(cells: DataFrame, evenness: dict[str, float] | None = None) -> DataFrame:
    """The wanted share of each value of each key: its present share to a power, scaled to add up to one."""
    parts = None
    for key, power in (evenness or EVENNESS).items():
        amounts = cells.groupBy(F.col(key).alias("value")).agg(F.pow(F.sum("n_tokens").cast("double"), F.lit(power)).alias("part"))
        total = amounts.agg(F.sum("part").alias("total"))
        shares = amounts.crossJoin(F.broadcast(total)).select(F.lit(key).alias("key"), "value", (F.col("part") / F.col("total")).alias("share"))
        parts = shares if parts is None else parts.unionByName(shares)
    return parts


def rake(cells: DataFrame, targets: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Add ``weight``: the cells' tokens, scaled until the shares of each key's values are those wanted.

    ``targets`` has ``key``, ``value`` and ``share``.  Values without a target keep no weight, and
    shares are met as far as the cells that have tokens allow.
    """
    total = cells.agg(F.sum("n_tokens")).first()[0] or 0
    targets = written(targets.withColumn("wanted", F.col("share") * F.lit(float(total))), "targets")
    fitted = cells.withColumn("weight", F.col("n_tokens").cast("double"))
    for _ in range(rounds):
        for key in KEYS:
            present = fitted.groupBy(key).agg(F.sum("weight").alias("present"))
            wanted = targets.where(F.col("key") == key).select(F.col("value").alias(key), "wanted")
            factors = present.join(wanted, key).select(key, (F.col("wanted") / F.col("present")).alias("factor"))
            scaled = fitted.join(factors, key).withColumn("weight", F.col("weight") * F.col("factor"))
            # The weights are read twice in every step, so a plan over several steps would double with each.
            fitted = written(scaled.select(*cells.columns, "weight"), "raked")
    return fitted


def keep_probabilities(fitted: DataFrame, kept: float = KEPT) -> DataFrame:
    """Add ``probability``, in proportion to weight over tokens and one at most.

    The factor is the one with which a share ``kept`` of all tokens is expected to stay.
    """
    ratio, factor = F.col("weight") / F.col("n_tokens"), 0.0
    while True:
        full = ratio * F.lit(factor) >= 1
        tokens, taken, open_weight = fitted.agg(
            F.sum("n_tokens"), F.sum(F.when(full, F.col("n_tokens"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            break
        higher = (kept * tokens - (taken or 0)) / open_weight
        if higher <= factor * (1 + 1e-9):
            break
        factor = higher
    return fitted.withColumn("probability", F.least(F.lit(1.0), ratio * F.lit(factor)))


def described(documents: DataFrame, topics: dict[str, list[str]] | None = None) -> DataFrame:
    """Add ``_mix``: source, language, topic, tokens and a draw between 0 and 1 from the id and the text.

    A null source or language counts as an empty one.  Equal rows have equal draws.
    """
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return documents.withColumn("_mix", F.struct(
        F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
        topic_of("text", topics).alias("topic"), token_count("text").alias("n_tokens"), draw.alias("draw"),
    ))


def probabilities(facts: DataFrame, targets: DataFrame | None = None, kept: float = KEPT) -> DataFrame:
    """The probability of being kept for each source, language and topic among described documents."""
    cells = written(facts.groupBy(*KEYS).agg(F.sum("n_tokens").alias("n_tokens")), "cells")
    fitted = rake(cells, target_shares(cells) if targets is None else targets)
    return written(keep_probabilities(fitted, kept).select(*KEYS, "probability"), "probabilities")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its cell, its probability of being kept and whether it is."""
    documents = read_table(spark, base_dir, "documents")
    facts = written(described(documents).select("doc_id", "_mix.*"), "facts")
    return facts.join(probabilities(facts), [*KEYS]).select(
        "doc_id", *KEYS, "n_tokens", "probability", (F.col("draw") < F.col("probability")).alias("kept")
    )


def mix_sources(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents drawn for the wanted mix; equal rows stay or go together."""
    chances = probabilities(described(documents).select("_mix.*"))
    chances = chances.select(F.struct(*KEYS).alias("_cell"), F.col("probability").alias("_probability"))
    cell = F.struct(*(F.col(f"_mix.{key}").alias(key) for key in KEYS))
    drawn = described(documents).withColumn("_cell", cell).join(chances, "_cell")
    return drawn.where(F.col("_mix.draw") < F.col("_probability")).select(*documents.columns)
