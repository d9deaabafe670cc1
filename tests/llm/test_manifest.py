"""The Merkle manifest against a tree built in plain Python, on made-up documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from learnpulse.llm import manifest
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, path string, size long"


def expected(rows):
    trees = {}
    for doc_id, text, lang, *_ in rows:
        trees.setdefault(lang, []).append((doc_id, plain.leaf(doc_id, text)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = [plain.climb([leaf for _, leaf in sorted(trees[lang])]) for lang in order]
    root, upper = plain.climb([subroot for subroot, _ in built])
    return sorted(
        (doc_id, leaf, subroot, root, plain.digest(*(h for before, after in path + above for h in before + after)), root)
        for lang, (subroot, paths), above in zip(order, built, upper)
        for (doc_id, leaf), path in zip(sorted(trees[lang]), paths)
    )


def found(docs):
    leaves = docs.withColumn("leaf", manifest.leaf_hash(F.col("doc_id"), F.col("text")))
    proven, root = manifest.prove(leaves, "lang", ["doc_id"], "leaf")
    assert proven.columns == ["doc_id", "text", "lang", "size", "leaf", "subroot", "path"]
    proof, folded = manifest.proof_hash(F.col("path")), manifest.fold(F.col("leaf"), F.col("path"))
    return sorted(map(tuple, proven.select("doc_id", "leaf", "subroot", F.lit(root).cast("string"), proof, folded).collect()))


@pytest.mark.parametrize("langs", [["en"], ["en", None, "ü", "", "z"], [f"l{i}" for i in range(10)]])
def test_manifest_matches_a_plain_tree(spark, langs):
    rows = [(i * 7 % 1000 - 20, None if i % 50 == 3 else f"Text Ü {i % 90}", langs[min(i % 40, len(langs) - 1)] if i % 3 else langs[0], "x", 1) for i in range(700)]
    rows += [(5000, "", "only one", "x", 1), (5001, "Twice", "en", "x", 1), (5001, "Twice", "en", "x", 1)]
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(4)) == expected(rows)


def test_manifest_of_few_documents(spark):
    rows = [(7, "A text", "en", "x", 1)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == expected(rows)
    assert found(spark.createDataFrame([], SCHEMA)) == []


def test_a_changed_leaf_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en") for i in range(20)], "doc_id long, text string, lang string")
    leaves = docs.withColumn("leaf", manifest.leaf_hash(F.col("text")))
    proven, root = manifest.prove(leaves, "lang", ["doc_id"], "leaf")
    assert proven.where(manifest.fold(manifest.leaf_hash(F.lit("forged")), F.col("path")) == root).count() == 0
