"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept.  ``run`` writes every stage's
output as Parquet to the shared folder and reads it again, so a failure costs
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.packing import pack
from shopscope.llm.quality import quality_model
from shopscope.llm.queries import GOOD_QUALITY, TOXIC, table, tokenizer_file
from shopscope.llm.repeats import text_without_repeats
from shopscope.llm.scratch import write_shared
from shopscope.llm.simhash import keep_one_of_each_group
from shopscope.llm.toxicity import fit_toxicity


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model, _ = quality_model(docs, table(spark, folder, "labels"))
    return docs.where(model.score_text(F.col("text")) >= GOOD_QUALITY)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity models reject."""
    model = fit_toxicity(docs, table(spark, folder, "labels"))
    return docs.where(model.score_text(F.col("text")) < TOXIC)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs, shingle_words=3, max_bits=2)


def repeats_cut(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts."""
    return text_without_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("repeated passages", repeats_cut),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = write_shared(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
