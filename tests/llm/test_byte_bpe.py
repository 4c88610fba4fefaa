"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken

from farebox.llm.byte_bpe import (
    PATTERN,
    decode_documents,
    encode_documents,
    rank_file,
    token_digests,
    vocabulary,
)

TEXTS = [None, "", " ", "It's  2024!\n\n\tDon't", "naïve 日本語 👩‍👩‍👧 ß", "<|endoftext|>", "a" * 5000, "\x00\x1c  x\r\n", "é"]


@pytest.fixture(scope="module")
def other():
    with open(rank_file(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("check", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_match_for_every_character_and_for_random_texts(other):
    bpe = vocabulary(rank_file())
    for code in range(0x110000):
        if not 0xD800 <= code < 0xE000 and (code < 0x3000 or code % 17 == 0):
            text = f"a{chr(code)}b 1{chr(code)}2 {chr(code)} {chr(code)}."
            assert bpe.encode(text).tolist() == other.encode_ordinary(text), hex(code)
    rng = random.Random(1)
    parts = ["a", "aba", "ha", "-", "--", " ", "  ", "\n", "é", "ab", "00", "the", "\r\n", "日", "'s", "!!", "_", "=="]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(15)))
        assert bpe.encode(text).tolist() == other.encode_ordinary(text), text


def test_documents_encode_and_decode_whole(spark, other):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    tokens = encode_documents(docs, rank_file(), spans=True)
    rows = {r.doc_id: r for r in tokens.collect()}
    for i, text in enumerate(TEXTS):
        text, ids = text or "", other.encode_ordinary(text or "")
        assert rows[i].ids == ids and rows[i].n_tokens == len(ids)
        for start, end, token in zip(rows[i].starts, rows[i].ends, ids, strict=True):
            assert other.decode_single_token_bytes(token) in text[start:end].encode()
    assert dict(decode_documents(tokens, rank_file()).collect()) == {i: t or "" for i, t in enumerate(TEXTS)}
    for row in token_digests(docs, rank_file()).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.ids_sha256 == hashlib.sha256(np.array(other.encode_ordinary(text), "<u4").tobytes()).hexdigest()


def test_an_empty_table_gives_no_rows(spark):
    assert token_digests(spark.createDataFrame([], "doc_id long, text string"), rank_file()).count() == 0
