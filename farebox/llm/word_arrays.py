"""Word and shingle hashes of many texts at once, computed on Arrow's byte buffers.

A text is its UTF-8 bytes. Words are runs of word bytes; each gets a 64-bit polynomial
hash taken from one running sum over the whole buffer, so no Python object is made per
word. Two different words share a hash with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Text bytes handled at once; bounds the memory of the 64-bit arrays derived from them.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C17  # odd, so that it has an inverse modulo 2^64
_RANDOM = np.random.default_rng(20240607)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE_FACTORS = _RANDOM.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)

_BYTES = np.arange(256)

# Words are what lies between ASCII white space; A-Z count as a-z.
SPACED_WORDS = ~np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
# Words are runs of letters and digits; every byte of a non-ASCII character belongs to one.
LETTER_WORDS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def row_parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is derived from a batch stays small too.

    Arrow keeps the memory of batches that are done. It is given back after each, as Spark
    reuses a Python worker for many tasks.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive rows holding about CHUNK_BYTES; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + CHUNK_BYTES, "right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word in order, and the byte after its last."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word never runs on into the next text
    starts[edges] = inside[edges + 1]
    ends[edges - 1] = inside[edges]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z and all others as they are."""
    return data | (((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) << 5)


def word_hashes(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the position of each text's first word (one more at the end)."""
    starts, ends = word_spans(data, offsets, word_bytes)
    values = _BYTE_VALUES[lower_case(data)]
    power, inverse = _powers(1 << (max(CHUNK_BYTES, len(data)) - 1).bit_length())
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of every text, in row order.

    A shingle is a run of ``words`` words. A text with fewer words has its whole sequence
    as the only shingle; a text without words has none.
    """
    for first, data, offsets in text_chunks(texts):
        hashes, begins = word_hashes(data, offsets, SPACED_WORDS)
        padded = np.concatenate([hashes, np.zeros(words, dtype=np.uint64)])
        full = np.zeros(len(hashes), dtype=np.uint64)
        for place in range(words):
            full += padded[place : place + len(hashes)] * _PLACE_FACTORS[place]
        full = mixed(full)
        for row, (begin, end) in enumerate(zip(begins[:-1], begins[1:], strict=True), first):
            if end - begin >= words:
                yield row, np.unique(full[begin : end - words + 1])
            else:
                short = (hashes[begin:end] * _PLACE_FACTORS[: end - begin]).sum(dtype=np.uint64)
                yield row, mixed(np.array([short]))[: end - begin]
