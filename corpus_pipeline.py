"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that returns the documents
it keeps; ``run`` writes each result to shared storage and reads it back for
the next.  The last stage returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from learnpulse.llm import mixing, near_duplicates, packing, passages, quality
from learnpulse.llm.queries import default_tokenizer
from learnpulse.llm.staging import Workspace


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    good = quality.score_quality(docs).where("kept").select("doc_id")
    return docs.join(good, "doc_id", "left_semi").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    first = groups.where("doc_id = group_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages seen earlier; those of which nothing is left go."""
    cut = passages.remove_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it."""
    mixed = mixing.mix_sources(docs).where("mix_copies > 0")
    return mixed.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 2048."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = workspace.save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
