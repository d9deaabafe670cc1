"""The operators applied to whole tables of a folder: each takes (spark, folder)."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from learnpulse.llm import fingerprints, html_text, language_id, mixing, near_duplicates, packing, passages, quality, sharding, token_files, url_rules
from learnpulse.llm.staging import Workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level tokenizer file below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the weighted mix of sources takes of each document, in words."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, distances from ordinary text and the verdict for each document."""
    return quality.score_quality(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), default_tokenizer(), with_ids=False)


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words repeated passages cost each document, and a digest of what stays."""

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return texts.map(passages.kept_digest)

    cut = passages.remove_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", digest("text").alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, none over 64 MiB."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


#: Which hosts and sections of them a crawl may keep.
CRAWL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed, and the rule that says so."""
    return url_rules.judge_urls(_table(spark, folder, "pages"), CRAWL_RULES)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of documents and of edited forms of them, with their likeness."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them.

    The rest, chosen by the checksum of their id, is held out to measure accuracy.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language_id.identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


#: The id that ends a document in the corpus's token files.
END_ID = 2


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as compressed token files, and what they say of each document when read back."""
    path = Workspace(spark, "token-files").path
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(_table(spark, folder, "documents"), tokenizer, END_ID, path)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
