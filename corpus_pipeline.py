"""From raw documents to packed training sequences: quality rules, deduplication, mixing and packing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyshelf.llm.corpus import read_table, staged
from keyshelf.llm.exact_copies import find_exact_copies
from keyshelf.llm.mixing import take_mix
from keyshelf.llm.near_copies import drop_near_copies
from keyshelf.llm.packing import pack_documents
from keyshelf.llm.quality import keep_good


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"), stratum_col="lang")


def drop_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text."""
    return find_exact_copies(docs, keep="largest").where("kept").select("row.*")


def drop_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares at least 80 percent of its five-word shingles."""
    return drop_near_copies(docs, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    return take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document piece in a training sequence."""
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_quality),
    ("exact copies", drop_exact),
    ("near copies", drop_near),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
