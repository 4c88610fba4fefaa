"""Byte-level BPE: texts to token ids and back, with character spans.

A rank file lists each token's bytes with its id, which is also its merge priority. The
tokenizers library wants characters instead of bytes, so every byte stands for one
printable character. A text is first split by the vocabulary's pattern; each distinct
piece is then encoded once and kept, as words repeat. Decoding looks the bytes of every
id up again, so a character whose bytes lie in several tokens comes back whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers.models import BPE

from farebox.llm.word_arrays import row_parts

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded pieces that a Python worker keeps before it starts afresh, and the characters of the
# longest one kept; together they bound its memory to some 20 MB.
KEPT_PIECES, KEPT_CHARACTERS = 100_000, 40


def _characters() -> list[str]:
    """The character that stands for each byte: itself if printable Latin-1, else the next from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe:
    """The vocabulary of one rank file."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._split = regex.compile(pattern).findall
        self._to_characters = dict(enumerate(_characters()))
        self.tokens: list[bytes] = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        name = {token: token.decode("latin-1").translate(self._to_characters) for token in ranks}
        merges = [
            (name[token[:cut]], name[token[cut:]])
            for token in self.tokens
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        self._model = BPE(vocab={name[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
        self._kept: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        characters = piece.encode().decode("latin-1").translate(self._to_characters)
        ids = np.array([token.id for token in self._model.tokenize(characters)], dtype="<u4").tobytes()
        if len(piece) <= KEPT_CHARACTERS:
            if len(self._kept) >= KEPT_PIECES:
                self._kept.clear()
            self._kept[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a whole text, without special tokens."""
        kept = self._kept.get
        return np.frombuffer(b"".join([kept(piece) or self._piece(piece) for piece in self._split(text)]), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end character of each token; tokens that share a character all cover it."""
        leads = (np.frombuffer(text.encode(), dtype=np.uint8) & 0xC0) != 0x80
        before = np.concatenate([[0], np.cumsum(leads)])
        ends = np.cumsum([len(self.tokens[i]) for i in ids.tolist()], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ids)]
        return before[starts + 1] - 1, before[ends]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    """The rank file at ``path``, loaded once per Python worker."""
    return ByteBpe(path)


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> str:
    """A rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, path: str, spans: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids`` per document, with ``starts, ends`` in characters if ``spans``.

    Every whole text is encoded; NULL and empty texts have no tokens. Other columns are
    ignored. The rank file at ``path`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for part in row_parts(batches, 500):
            texts = [text or "" for text in part.column("text").to_pylist()]
            ids = [bpe.encode(text) for text in texts]
            columns = {"ids": ids}
            if spans:
                found = [bpe.spans(text, own) for text, own in zip(texts, ids, strict=True)]
                columns |= {"starts": [s for s, _ in found], "ends": [e for _, e in found]}
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = [
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts, dtype=np.int32, casting="unsafe")))
                for parts in columns.values()
            ]
            counts = pa.array([len(own) for own in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), counts, *lists], ["doc_id", "n_tokens", *columns])

    extra = ", starts array<int>, ends array<int>" if spans else ""
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id long, n_tokens long, ids array<int>{extra}")


def decode_documents(tokens: DataFrame, path: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; bytes that are no whole character become U+FFFD."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            texts = [
                bpe.decode(np.array(ids or [], dtype=np.int64)).decode(errors="replace")
                for ids in batch.column("ids").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: proof of a round trip without storing the ids.

    Ids are hashed as little-endian 32-bit integers, then decoded again, and the decoded
    bytes are hashed. NULL counts as an empty text.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(path)
        for batch in batches:
            counts, hashes, decoded = [], [], []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                hashes.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(hashes), pa.array(decoded)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
