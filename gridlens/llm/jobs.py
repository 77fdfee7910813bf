"""Jobs over the tables of one folder: each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import (
    bpe_codec,
    collocations,
    language_id,
    merkle,
    mixing,
    ngram_join,
    packing,
    pseudonyms,
    quality_rules,
    secret_scan,
    token_counts,
    token_shards,
    topk_index,
)
from gridlens.sources.sinks import new_run_dir

#: Names the key of pseudonyms in the environment of the process that plans the job.
KEY_VARIABLE = "PSEUDONYM_KEY"
TOKEN_LIMIT = 4096


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret key of pseudonyms; a fixed one where the environment has none, for trials only."""
    return os.environ.get(KEY_VARIABLE, "trial key")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by linked pseudonyms."""
    return pseudonymise(documents(spark, root))


def pseudonymise(docs: DataFrame) -> DataFrame:
    """Documents with pseudonyms under the configured key."""
    return pseudonyms.pseudonymise(docs, pseudonym_key())


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return topk_index.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of every document and whether it stays."""
    return quality_rules.score_repetition(documents(spark, root))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Shingles and group of near copies of every document."""
    return ngram_join.near_copies(documents(spark, root), width=3, percent=90)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150 % of all words takes from each document, with its source's size and target."""
    members = F.array("source")
    docs = documents(spark, root).select("doc_id", "source", mixing.word_count("text").alias("size"))
    mix = mixing.plan_mix(docs.select(members.alias("members"), F.col("doc_id").alias("key"), "size"))
    rows = [(name, size, mix.targets[name]) for name, size in mix.sizes.items()]
    sources = spark.createDataFrame(rows, "name string, source_size long, target double")
    taken = mix.add_copies(docs, members)
    # A row per source, as summed on the driver.
    return taken.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")), "left").select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by kind, a digest of the pattern findings, and all findings."""
    found = F.col("findings")
    known = F.filter(found, lambda f: f["kind"] < 3)

    def count(kind: int) -> Column:
        # A second parameter of the lambda would be the finding's place in the array.
        return F.size(F.filter(found, lambda f: f["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(secret_scan.KINDS[:3])]
    return secret_scan.find_secrets(documents(spark, root)).select(
        "doc_id", *counts, F.sha2(secret_scan.describe(known), 256).alias("base_sha256"), secret_scan.describe(found).alias("spans")
    )


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as binary shards, and report each document as read back from them."""
    folder = new_run_dir(spark, "token-shards")
    manifest = token_shards.write_token_shards(
        documents(spark, root), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    return token_shards.read_token_shards(manifest, folder)


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    coded = bpe_codec.encode_and_decode(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.count_tokens(documents(spark, root), tokenizer_file("piece_bpe_32k.model"), TOKEN_LIMIT)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out third."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(docs.where(~held_out))
    return language_id.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    return packing.pack(documents(spark, root), tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=TOKEN_LIMIT)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, and whether it still holds after a change to the texts of some.

    A fifth of the documents, chosen by checksum, get their text in lower case
    after the manifest was made; their proofs must fail where that changed it.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    later = F.when(chosen, merkle.row_digest([*map(F.col, fields[:-1]), changed]))
    proofs = merkle.manifest(documents(spark, root), fields, carry={"later": later})
    folded = proofs.withColumn("folded_root", merkle.fold(F.coalesce("later", "leaf"), F.col("path")))
    proof = F.sha2(merkle.path_text(F.col("path")), 256).alias("proof_sha256")
    return folded.select("doc_id", "leaf", "subroot", "root", proof, "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words per language."""
    return collocations.mine_phrases(documents(spark, root), min_count=10, report=2000)
