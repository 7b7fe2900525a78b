"""From raw documents to training tokens, in five stages.

Low quality goes first, then near-duplicates, so that later stages read less.
Personal data is masked before sources are mixed, and the mix is encoded in
training order.  A table that is read again comes in any order, so the column
``position`` carries that order from the mix to the tokens.  Each stage is written as a table and read again by the next
one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm import bpe, mixing, personal_data, quality, simhash
from verdant.session import checkpointed


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier does not reject."""
    net = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_quality(docs, net, name="_score").where(F.col("_score") >= 0.5).drop("_score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by 4 differing bits or fewer."""
    return simhash.drop_near_duplicates(spark, docs, shingle_words=4, max_distance=4)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each span of personal data replaced by its kind."""
    masked = personal_data.redact(spark, docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, repeated or left out as the source weights ask, each with its ``position`` in training."""
    return mixing.each_pass(mixing.mix_sources(spark, docs)).select(*docs.columns, "position")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in training order, by the vocabulary in the folder ``TOKENIZER_DIR``."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Sorting before encoding spares a second encoding for the bounds of the ranges.
    coded = bpe.encode_texts(docs.orderBy("position", "doc_id"), rank_file)
    return coded.select("position", "doc_id", "source", "lang", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("PII", mask_personal_data),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; sorting by ``position`` gives the training order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir), spark)
    return docs
