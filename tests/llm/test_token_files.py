"""Token ids and token files: exact round trips against the tokenizer itself, on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies as st

from learnpulse.llm import idcoder, token_files
from learnpulse.llm.tokens import WordEncoder, column_tokens

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD_TEXTS = [
    None, "", " ", "one", "The CAT, sat.  It's <|endoftext|>, x<|endoftext|>. Ünder  ÀÖ ªº µ ß ẞ. İ ŉ ĸ ", "a\n\nb c\r\n", "x　 \n  y",
    "we'll\tgo. A.B,c!d \"q\" (r)s 12,5", "é ́x ΑΣ ΣΑ a\x1c b", "word " * 3000,
]


def encoder(name):
    return WordEncoder.load(os.path.join(os.environ["TOKENIZER_DIR"], name))


def check_tokens(name, texts):
    one = encoder(name)
    ids, begins = column_tokens(one, pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[begins[i] : begins[i + 1]].tolist() == one.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
def test_column_tokens_are_those_of_the_tokenizer(name):
    check_tokens(name, ODD_TEXTS)
    check_tokens(name, ODD_TEXTS[3:])


@settings(max_examples=150, deadline=None)
@given(st.sampled_from(TOKENIZERS), st.lists(st.text(st.sampled_from("aBé'.,s \n\t  ́Σ7<|>-"), max_size=30), max_size=5))
def test_column_tokens_of_any_text(name, texts):
    check_tokens(name, texts)


def test_only_words_that_need_clean_up_get_it():
    """Words of letters, accented ones too, go to the vocabulary's model whatever mark follows them."""

    class Listening:
        def __init__(self, tokenizer):
            self.tokenizer, self.heard = tokenizer, []

        def encode_batch(self, words, **options):
            self.heard += words
            return self.tokenizer.encode_batch(words, **options)

        encode_batch_fast = encode_batch

    for name in TOKENIZERS:
        one = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        one.tokenizer = listening = Listening(one.tokenizer)
        text = "été, chat### thé. chat"
        ids, _ = column_tokens(one, pa.array([text]))
        assert ids.tolist() == listening.tokenizer.encode(text, add_special_tokens=False).ids
        assert sorted(listening.heard) == ["###", ",", "."]


@pytest.mark.parametrize("n", [0, 1, 2, 4096, 4097, 30_000])
def test_ids_survive_coding(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 1 << 16, n), np.minimum(rng.zipf(1.2, n), 60_000), np.zeros(n, int), np.tile([5, 6, 7], n)[:n]):
        payload = idcoder.encode_ids(ids.astype(np.uint32))
        assert (idcoder.decode_ids(payload) == ids).all()


def test_a_block_is_read_alone_and_damage_is_noticed():
    ids = np.random.default_rng(1).integers(0, 300, 50_000).astype(np.uint32)
    payload = idcoder.encode_ids(ids)
    assert len(payload) < 50_000 * 9 / 8
    blocks = -(-len(ids) // idcoder.BLOCK_IDS)
    length = -(-len(ids) // blocks)
    assert (idcoder.decode_ids(payload, [3]) == ids[3 * length : 4 * length]).all()
    damaged = payload[:-300] + bytes([payload[-300] ^ 1]) + payload[-299:]
    assert (idcoder.decode_ids(damaged, [0]) == ids[:length]).all()
    with pytest.raises(ValueError):
        idcoder.decode_ids(damaged)


def test_token_files_are_a_round_trip(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    texts = ODD_TEXTS + [" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(200))) for _ in range(300)]
    rows = [(3 * i - 40, text, "x") for i, text in enumerate(texts)] + [(-40, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sizes string").repartition(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZERS[0])
    token_files.write_token_files(docs, path, 2, str(tmp_path / "files"))
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda row: row["start"])
    assert [row["doc_id"] for row in found] == sorted(row[0] for row in rows)
    at, held = 0, {}
    for row in found:
        assert row["start"] == at and row["n_tokens"] == len(row["ids"]) // 4
        at += row["n_tokens"]
        held.setdefault(row["doc_id"], []).append(np.frombuffer(row["ids"], "<u4").tolist())
    tokenizer = encoder(TOKENIZERS[0]).tokenizer
    for doc_id, text, _ in rows:
        assert [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] in held[doc_id]


def test_empty_token_files(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZERS[0]), 2, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
