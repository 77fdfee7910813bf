"""Corpus pipeline: from raw documents to the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the documents of the next stage. All but
the last return documents with the columns they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import bpe_codec, jobs, mixing, ngram_join, quality_rules
from gridlens.sources.sinks import new_run_dir


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out short texts and those that repeat themselves."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles."""
    return ngram_join.keep_first_copies(docs, width=5, percent=80)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by linked pseudonyms."""
    return jobs.pseudonymise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe_codec.encode_and_decode(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written to the shared folder and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = jobs.documents(spark, sf_dir)
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
