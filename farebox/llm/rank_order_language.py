"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language, most frequent first. A document
is compared with each profile by its own most frequent n-grams: every one adds the
distance between its two ranks, or the greatest distance if the profile lacks it. The
language with the smallest sum wins (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.word_arrays import text_chunks

UNDETERMINED = "und"
LONGEST_GRAM = 3
PROFILE_LENGTH = 600

_BITS = 18  # enough for the number of every letter


@lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    """For each code point the number of its letter, case ignored; 0 for anything else."""
    numbers = np.zeros(0x110000, dtype=np.int64)
    for code in range(0x110000):
        if (letter := chr(code)).isalpha():
            lower = letter.lower()
            numbers[code] = ord(lower) if len(lower) == 1 else code
    letters, places = np.unique(numbers, return_inverse=True)
    return places.astype(np.int64) if letters[0] == 0 else places + 1


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, every n-gram)`` per text, as integers; words are framed by a blank."""
    numbers = _letter_numbers()
    for first, data, offsets in text_chunks(texts):
        codes = numbers[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)]
        leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        bounds = leads[offsets]
        for row, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True), first):
            own = np.concatenate([[0], codes[begin:end], [0]])
            own = own[(own != 0) | np.concatenate([[True], own[:-1] != 0])]  # one blank between words
            found, gram = [], np.zeros(len(own), dtype=np.int64)
            for length in range(1, LONGEST_GRAM + 1):
                gram = (gram[: len(own) - length + 1] << _BITS) | own[length - 1 :]
                found.append(gram + (length << (_BITS * LONGEST_GRAM)))
            found[0] = own[own != 0] + (1 << (_BITS * LONGEST_GRAM))
            yield row, np.concatenate(found) if len(found[0]) else np.zeros(0, dtype=np.int64)


def _ranked(grams: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by number."""
    found, times = np.unique(grams, return_counts=True)
    return found[np.argsort(-times, kind="stable")[:length]]


@dataclass(frozen=True)
class RankProfiles:
    """Each language's n-grams in order of frequency."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray  # language by n-gram; PROFILE_LENGTH where a profile lacks it

    def distances(self, grams: np.ndarray) -> np.ndarray:
        """Mean out-of-place distance to each language, from 0 to 1."""
        own = _ranked(grams, PROFILE_LENGTH)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        apart = np.abs(self.ranks[:, at[known]] - np.flatnonzero(known)).sum(axis=1)
        return (apart + PROFILE_LENGTH * (~known).sum()) / (PROFILE_LENGTH * len(own))


def learn_profiles(docs: DataFrame, lang: str = "lang") -> RankProfiles:
    """Profiles from all documents with a non-null ``lang``; texts are read whole.

    Counts are summed per task before they are shuffled. Only PROFILE_LENGTH n-grams for
    each language come to the Spark driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            languages = batch.column("lang").to_pylist()
            for row, grams in _grams(batch.column("text")):
                own = by_language.setdefault(languages[row], [])
                own.append(grams)
                if sum(map(len, own)) > 1 << 21 or row == batch.num_rows - 1:
                    yield from counted(by_language)
                    by_language = {}
            yield from counted(by_language)

    def counted(by_language: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for language, grams in by_language.items():
            found, times = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(times)],
                ["lang", "gram", "times"],
            )

    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), "text")
    counts = known.mapInArrow(count, "lang string, gram long, times long").groupBy("lang", "gram").agg(
        F.sum("times").alias("times")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE_LENGTH).collect()
    languages = sorted({row.lang for row in top})
    grams = np.unique(np.array([row.gram for row in top], dtype=np.int64))
    ranks = np.full((len(languages), len(grams)), PROFILE_LENGTH, dtype=np.int64)
    for row in top:
        ranks[languages.index(row.lang), np.searchsorted(grams, row.gram)] = row.place - 1
    return RankProfiles(languages, grams, ranks)


def identify_language(docs: DataFrame, profiles: RankProfiles) -> DataFrame:
    """``doc_id, lang_pred, score`` per document, from its whole text alone.

    The score is how much nearer the best language is than the next, from 0 to 1. A text
    that is NULL or has no letter is 'und' with score 0, and so is every text when no
    language was learned. Ties go to the language first in the alphabet.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for _, grams in _grams(batch.column("text")):
                if not len(grams) or not profiles.languages:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                distance = profiles.distances(grams)
                best = int(distance.argmin())
                others = np.delete(distance, best)
                following = float(others.min()) if len(others) else 1.0
                names.append(profiles.languages[best])
                scores.append((following - float(distance[best])) / following if following else 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")


def held_out(parts: int, part: int, key: str = "doc_id") -> Column:
    """True for the rows whose key falls into ``part`` of ``parts`` by its CRC-32."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part


def language_with_held_out_part(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``: a third of the documents is never learned from."""
    apart = held_out(3, 1)
    profiles = learn_profiles(docs.where(~apart))
    return identify_language(docs, profiles).select("doc_id", apart.alias("held_out"), "lang_pred", "score")
