"""From raw documents to token files: the stages that turn a corpus into training data.

Each stage takes the documents that the one before it kept and decides on all of them: toxic texts go,
one document stays of each group of near duplicates, texts with benchmark passages go, sources,
languages and topics are mixed to their wanted weights, and what is left is written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atelier.llm.decontamination import drop_contaminated
from atelier.llm.mixing import mix_sources
from atelier.llm.near_duplicates import keep_one_of_each
from atelier.llm.tables import read_table, written
from atelier.llm.token_files import encode_corpus
from atelier.llm.toxicity import drop_toxic


def write_tokens(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Token files of the documents, as read back; ``base_dir`` holds nothing that this stage needs."""
    return encode_corpus(spark, documents)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder; each one's result is written before the next starts."""
    documents = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        documents = written(stage(spark, documents, base_dir), name)
    return STAGES[-1][1](spark, documents, base_dir)
