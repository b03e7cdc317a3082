"""Raw documents to packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept, and is written as Parquet before the next
one reads it. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.llm import language_id as languages
from leakwise.llm import packing
from leakwise.llm.near_duplicates import keep_one_of_each
from leakwise.llm.passage_dedup import drop_repeated_passages
from leakwise.llm.surrogates import replace_personal_data
from leakwise.llm.queries import read_documents, surrogate_key
from leakwise.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, or in any if none is labelled; texts without a letter go."""
    model = languages.train(docs)
    if model.languages == [languages.UNKNOWN]:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.predict(docs, model)
    return found.where(F.col("lang_pred") != languages.UNKNOWN).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has; those left without a word go."""
    kept = drop_repeated_passages(docs)
    kept = kept.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return with_length(kept).select(*docs.columns)


def no_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with stand-ins for personal data."""
    return with_length(replace_personal_data(docs, surrogate_key(spark))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token ids and their places in sequences of 1024 ids."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def with_length(docs: DataFrame) -> DataFrame:
    """`docs` with n_chars, if it is there, counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("repeated_passages", new_passages),
    ("personal_data", no_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`; tables between them go below spark.checkpoint.dir."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
