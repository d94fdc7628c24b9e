"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, as a stored table,
and returns a table again; all but the last keep the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import mixing, near_duplicates, packing, quality_model, quality_rules
from orderlens.llm.storing import stored
from orderlens.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model.fit_quality(docs, read_table(spark, base_dir, "labels"))
    return quality_model.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def drop_odd_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the rules for their language and source keep."""
    return quality_rules.judge_quality(docs).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs, near_duplicates.near_duplicate_groups(docs))


def mix_by_weight(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, in an order that follows the target weights of their sources; ``place`` keeps it for packing."""
    return mixing.in_mixed_order(mixing.mix_sources(docs)).select(*docs.columns, "place")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences, which follow the mixed order."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_in_order(docs, ranks, mixing.mixed_order())


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("quality rules", drop_odd_texts),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing the result of each."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
