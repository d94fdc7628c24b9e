"""Corpus jobs over a folder of tables: documents, labels, pages, embeddings, conversations."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (contamination, language_model, lexical_search, licences, mixing, packing, quality_model, quality_rules, urls, vector_search,
                           whitening)
from orderlens.llm.near_duplicates import near_duplicate_groups
from orderlens.sources.tables import read_table


def fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """A fixed split of documents by the CRC-32 of their id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replaces the token ids of packed pieces by the CRC-32 of their little-endian 32-bit values."""
    at = pieces.columns.index("ids")
    schema = pieces.drop("ids").schema.add("ids_crc32", "long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = rows.column(at)
            data, ends = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            crc = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield rows.remove_column(at).append_column("ids_crc32", pa.array(np.array(crc, np.int64)))

    return pieces.mapInArrow(digest, schema)


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return with_checksums(packing.pack_documents(read_table(spark, base_dir, "documents"), ranks))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in an order that follows the target weights of their sources."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.in_mixed_order(mixing.mix_sources(docs)).select("doc_id", "source", "block", "place", "text")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, learned from the labels outside the held-out fold."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = quality_model.fit_quality(docs, read_table(spark, base_dir, "labels").where(fold() != 0))
    return quality_model.score_quality(docs, model).select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted")


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page by its url.

    The number in a url's path names the document that the page shows, so the
    quality label of that document is the page's known outcome.
    """
    pages = read_table(spark, base_dir, "pages").select(
        "page_id", "url", F.regexp_extract("url", r"/(\d{1,18})(?:[/.?#]|$)", 1).try_cast("long").alias("shown"))
    outcomes = read_table(spark, base_dir, "labels").where(F.col("quality").isin(0, 1)).groupBy(
        F.col("doc_id").alias("shown")).agg(F.min("quality").alias("good"))
    return urls.judge_urls(pages.join(outcomes, "shown", "left")).select(
        "page_id", "host", "path", "rule", "verdict", "good_share")


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document under a byte model trained without the held-out fold."""
    docs = read_table(spark, base_dir, "documents")
    return language_model.score_corpus(docs, fold() != 1).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = vector_search.usable_vectors(read_table(spark, base_dir, "embeddings"))
    return vector_search.nearest_vectors(vectors.where("vec_id % 20 = 0"), vector_search.build_index(vectors))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence found in the documents, with its place in the text."""
    return licences.find_licences(read_table(spark, base_dir, "documents"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and a digest of those items' ids."""
    found = contamination.find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    hit = contamination.covered_words(F.col("spans"))
    return found.select("doc_id", F.col("n_words").cast("long"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whitening.whiten_vectors(read_table(spark, base_dir, "embeddings"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match every benchmark item best by its words."""
    return lexical_search.rank_documents(read_table(spark, base_dir, "benchmark"), read_table(spark, base_dir, "documents"))
