"""From raw documents to packed training sequences.

Each stage takes what the one before kept and is stored before the next begins,
so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailframe.llm import line_dedup, line_quality, mixing, near_dedup, packing
from trailframe.llm.common import read_documents
from trailframe.llm.tokens import tokenizer_path
from trailframe.runtime import stage as store

#: Documents that score less are more likely bad than good.
LEAST_QUALITY = 0.5
#: Documents that share so much of their text, in percent, are near-duplicates.
NEAR_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model, trained on the folder's labels, finds good."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").filter(~line_quality.held_out())
    model = line_quality.train(read_documents(spark, sf_dir), labels)
    return line_quality.score_documents(docs, model).filter(F.col("score") >= LEAST_QUALITY).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one has."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs, NEAR_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's share of the mix asks for."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every token in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
