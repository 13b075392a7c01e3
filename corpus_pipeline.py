"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before kept, and its result is written before the
next one starts, so a run can be looked into and taken up again at any stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hotelpulse import workspace
from hotelpulse.llm import boilerplate, bpe, common, mixing, near_copies, quality_ranking


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_ranking.accepted_documents(docs, common.labels(spark, sf_dir))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that most of their source's documents share."""
    return boilerplate.documents_without_boilerplate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents by target weights of domains, languages and sources, repeated where need be."""
    return mixing.mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, n_tokens, ids, offsets."""
    return bpe.encode(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)))


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = common.documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = workspace.stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
