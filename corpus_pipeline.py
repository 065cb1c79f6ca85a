"""Training-data pipeline over `documents`: filter, deduplicate, redact, mix and pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxiflow.llm import mixing, packing, personal_data, simhash, toxicity
from taxiflow.llm.queries import SEQUENCE_TOKENS, read, vocabulary
from taxiflow.llm.staging import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the labelled ones doesn't reject as toxic."""
    return toxicity.without_toxic(docs, toxicity.learn_toxicity(docs, read(spark, data_dir, "labels")))


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: 4-word shingles, at most 4 differing bits."""
    return simhash.keep_one_per_group(docs, width=4, radius=4)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with e-mail addresses, IP addresses, cards and phone numbers replaced by their kind."""
    return personal_data.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of every remaining row in sequences of at most 1024 tokens."""
    return packing.pack(docs, vocabulary(), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", one_per_group),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the `documents` table; returns the packed pieces."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
