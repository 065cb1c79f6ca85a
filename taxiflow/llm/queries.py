"""Runnable corpus jobs, each over the whole tables in `data_dir`.

`data_dir` holds `documents`, `labels`, `pages` and `embeddings` as Parquet.
Every job calls its operator with production parameters and reduces the
operator's output to the columns it reports.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxiflow.llm import (
    alignment,
    language,
    license_scan,
    mixing,
    neighbours,
    packing,
    repeats,
    simhash,
    sketches,
    toxicity,
    url_filter,
    vector_search,
    whitening,
)
from taxiflow.llm.personal_data import KINDS as PERSONAL_KINDS
from taxiflow.llm.personal_data import personal_spans as personal_data_spans

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
SEQUENCE_TOKENS = 1024


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def vocabulary(name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a tokenizer's vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2, 3 in turn, takes of each document."""
    return mixing.mixed_words(read(spark, data_dir, "documents")).drop("source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by 4-word SimHash within 4 bits."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), width=4, radius=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict of every page by host rules and redirect-equivalent addresses."""
    pages = read(spark, data_dir, "pages")
    return url_filter.judge_urls(
        pages.select("page_id", "url"), url_filter.rule_table(pages, URL_RULES), url_filter.alias_edges(pages)
    ).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of at most 1024 tokens."""
    return packing.pack(read(spark, data_dir, "documents"), vocabulary(), SEQUENCE_TOKENS)


def id_remainder(divisor: int) -> Column:
    """crc32 of doc_id as text, modulo `divisor`: the fold that a document is in."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled four of five folds."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, read(spark, data_dir, "labels").where(id_remainder(5) != 0))
    return toxicity.score_texts(docs, model).select("doc.doc_id", "score").select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    docs = read(spark, data_dir, "documents")
    model = language.learn_languages(docs.where(id_remainder(3) != 1).select("doc_id", "text", "lang"))
    return language.identify(docs, model).select(
        "doc_id", (id_remainder(3) == 1).alias("held_out"), "lang_pred", "score"
    )


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, of a half-replaced edit of it, and how alike they and the next document are."""

    def compare(rows: Iterator[tuple[int, str, str | None]]) -> Iterator[tuple]:
        following: tuple[str | None, np.ndarray] = (None, sketches.sketch(None))
        for doc_id, text, successor in rows:
            own = following[1] if following[0] == text else sketches.sketch(text)
            following = successor, sketches.sketch(successor)
            half = len(text) // 2
            edited = text[: len(text) - half] + (successor or "")[:half]
            changed = sketches.sketch(edited)
            yield (
                doc_id, len(text), sha256(edited.encode()).hexdigest(), sketches.encode(own), sketches.encode(changed),
                sketches.resemblance(own, changed), sketches.resemblance(own, following[1]),
            )

    return neighbours.with_successor(
        read(spark, data_dir, "documents"), compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings with the largest inner product for every fiftieth one."""
    vectors = vector_search.whole_vectors(read(spark, data_dir, "embeddings"), "embedding")
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: base spans counted and hashed, and all spans listed."""
    found = personal_data_spans(read(spark, data_dir, "documents"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) AS bigint)").alias(f"n_{k}") for k in PERSONAL_KINDS],
        F.sha2(F.expr(listed.format("base")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 200 bytes that start elsewhere too."""
    return repeats.without_repeats(read(spark, data_dir, "documents"), 200).select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        (F.length("data") - F.length("kept")).cast("long").alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes: places of the named ones, all labels, and a score."""
    found = license_scan.scan(read(spark, data_dir, "documents"))
    joined = "array_join(array_sort(array_distinct({})), ',')"
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.expr("array_min(named.start)").alias("first_word"), F.expr("array_max(named.start)").alias("last_word"),
        F.expr(joined.format("named.label")).alias("base_labels"),
        F.expr(joined.format("concat(named.label, quoted.label)")).alias("labels"),
        F.expr("CASE WHEN size(named) > 0 THEN 1D ELSE coalesce(array_max(quoted.share), 0D) END").alias("score"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every document, with corpus-wide counts of linked ids."""
    aligned = alignment.align(read(spark, data_dir, "documents"), vocabulary(), vocabulary("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in up to 32 whitened components, with its distance from the mean and the fit's quality."""
    vectors = vector_search.whole_vectors(read(spark, data_dir, "embeddings"), "embedding", 64).select(
        "vec_id", F.expr("transform(vector, x -> x + 1000000)").alias("vector")
    )
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = whitening.fit(vectors)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], columns)
    white = whitening.whiten(vectors, model)
    error = whitening.identity_error(white, model.n, len(model.variances))
    explained = F.array(*map(F.lit, model.explained))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"), "whitened",
        F.get(explained, "at").alias("explained"), F.lit(error).alias("identity_error"),
    )
