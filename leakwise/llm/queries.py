"""Jobs over a folder of document tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakwise.llm import language_id as languages
from leakwise.llm import packing, sentencepiece_codec, simhash_components, token_alignment
from leakwise.llm.language_model import score_documents
from leakwise.llm.line_quality import judge_documents
from leakwise.llm.near_duplicates import near_duplicate_classes
from leakwise.llm.passage_dedup import drop_repeated_passages
from leakwise.llm.site_quality import host_of, section_of, site_quality, visible_text
from leakwise.llm.surrogates import replace_personal_data

WORD_GAP = "[\\x20\\x09-\\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def surrogate_key(spark: SparkSession) -> str:
    """The secret key for stand-ins: the setting spark.leakwise.surrogateKey, or a new one for this run."""
    return spark.conf.get("spark.leakwise.surrogateKey", None) or secrets.token_hex(32)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per document, and whether line-first cleaning keeps it."""
    return judge_documents(read_documents(spark, data_dir)).drop("cleaned")


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that repeat a passage of 50 words from a smaller doc_id, and a digest of the rest."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WORD_GAP, " "))
    kept = F.when(words == "", 0).otherwise(F.size(F.split(words, " "))).cast("long")
    return drop_repeated_passages(docs).select(
        "doc_id", (kept + F.col("n_removed")).alias("n_words"), "n_removed", F.sha2(words, 256).alias("kept_sha256")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 1024 ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(read_documents(spark, data_dir), tokenizer)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SentencePiece ids, and the digest of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = sentencepiece_codec.decode(sentencepiece_codec.encode(read_documents(spark, data_dir), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; the others are held out."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(languages.fold_of(F.col("doc_id"), 3) == 1, F.lit(False))
    model = languages.train(docs.where(~held_out))
    return languages.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a neural model learned from six sevenths of them."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(languages.fold_of(F.col("doc_id"), 7) == 2, F.lit(False))
    scores = score_documents(docs, docs.where(~held_out & F.col("doc_id").isNotNull()))
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scores.select("doc_id", held_out.alias("held_out"), *columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document: five-word shingles, similarity 0.8 or more."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text with personal data replaced by keyed stand-ins."""
    return replace_personal_data(read_documents(spark, data_dir), surrogate_key(spark)).select("doc_id", "n_entities", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document from its text, its source as the site, and its language there as the section."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return site_quality(read_documents(spark, data_dir), labels, F.col("source"), F.col("lang"))


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each web page from its text, its host and its first folder there; labelled documents teach the text model."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(F.col("page_id").alias("doc_id"), "url", visible_text(F.col("html")).alias("text"))
    found = site_quality(pages, labels, host_of(F.col("url")), section_of(F.col("url")), labelled=read_documents(spark, data_dir))
    return found.withColumnRenamed("doc_id", "page_id")


def fingerprint_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of each document's three-word shingles, and the group of documents within three bits of one another."""
    found = simhash_components.simhash_components(read_documents(spark, data_dir))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment.align(read_documents(spark, data_dir), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups")
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return token_alignment.with_link_counts(aligned).select(*columns)
