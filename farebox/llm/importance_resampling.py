"""Documents drawn so that they resemble a target collection.

Words and pairs of words are hashed into buckets. A bucket that the target texts fill more
often than the documents do counts for a document, the opposite counts against it; the mean
over a document's features is its weight (importance resampling on hashed n-grams, Xie et
al., 2023). A noise value that depends on the document's id alone turns the highest weights
into a random draw without replacement (the Gumbel top-k trick).

The draw never sorts all documents. Its last place is found by distributed quickselect:
random pivot keys split what remains, every task counts its rows between them, and only the
part that holds the wanted place remains. The drawn documents alone are then sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.word_arrays import LETTER_WORDS, lower_case, text_chunks, word_spans
from farebox.operators.keys import sequence_numbers
from farebox.workspace import Workspace, settled

BUCKETS = 10_000

# Pivot keys of one pass; what remains shrinks by about this factor each time.
PIVOTS = 48

# Longer words are hashed one by one beyond this many bytes.
_TOGETHER = 48


def _crc_steps() -> np.ndarray:
    """What each byte does to a CRC-32, from its reversed polynomial."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> 1)
    return table


_STEPS = _crc_steps()


def crc32_of_runs(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of many byte runs at once, each continuing the checksum ``before`` it."""
    order = np.argsort(starts - ends, kind="stable")  # longest first, so the unfinished ones lead
    state, at, sizes = ~before[order], starts[order], (ends - starts)[order]
    for place in range(min(int(sizes[0]), _TOGETHER) if len(sizes) else 0):
        left = int(np.searchsorted(-sizes, -place, "left"))
        state[:left] = _STEPS[(state[:left] ^ data[at[:left] + place]) & 0xFF] ^ (state[:left] >> 8)
    state = ~state
    for row in range(int(np.searchsorted(-sizes, -_TOGETHER, "left"))):
        rest = data[at[row] + _TOGETHER : at[row] + sizes[row]]
        state[row] = zlib.crc32(rest.tobytes(), int(state[row]))
    found = np.empty_like(state)
    found[order] = state
    return found


def feature_buckets(texts: pa.Array, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(words, pairs, begins)`` of consecutive texts: the bucket of every word and every pair.

    ``begins`` holds each text's first word and one more at the end. The pair of a word and the
    next one stands at the first; the last word of a text has -1 there. A pair is hashed as the
    two words with a space between them.
    """
    for _, data, offsets in text_chunks(texts):
        starts, ends = word_spans(data, offsets, LETTER_WORDS)
        data, begins = lower_case(data), np.searchsorted(starts, offsets)
        words = crc32_of_runs(np.zeros(len(starts), np.uint32), data, starts, ends)
        pairs = np.full(len(starts), -1, np.int64)
        if len(starts) > 1:
            spaced = ~(_STEPS[(~words[:-1] ^ np.uint32(0x20)) & 0xFF] ^ (~words[:-1] >> 8))
            pairs[:-1] = crc32_of_runs(spaced, data, starts[1:], ends[1:]) % buckets
        pairs[begins[1:][begins[1:] > begins[:-1]] - 1] = -1
        yield (words % buckets).astype(np.int64), pairs, begins


def bucket_counts(texts: DataFrame, column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket, repeats counted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for words, pairs, _ in feature_buckets(batch.column(0), buckets):
                total += np.bincount(words, minlength=buckets) + np.bincount(pairs[pairs >= 0], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "features"])

    counted = texts.select(column).mapInArrow(count, "bucket long, features long")
    found = np.zeros(buckets, dtype=np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        found[bucket] = features
    return found


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier the target fills each bucket than the source, in thousandths of a natural logarithm."""
    more, less = (target + 1.0) * (source.sum() + len(source)), (source + 1.0) * (target.sum() + len(target))
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of each document's features.

    NULL, empty and wordless texts have no features and weight 0.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after = np.append(gains, 0)  # place -1: the last word of a text starts no pair
        for batch in batches:
            counts, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for words, pairs, begins in feature_buckets(batch.column("text"), len(gains)):
                total = np.concatenate([[0], np.cumsum(gains[words] + after[pairs])])
                own = np.diff(begins)
                counts.append(own)
                weights.append((total[begins[1:]] - total[begins[:-1]]) // np.maximum(2 * own - 1, 1))
            words_of = np.concatenate(counts)
            columns = words_of, np.maximum(2 * words_of - 1, 0), np.concatenate(weights)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c) for c in columns)], ["doc_id", "n_words", "n_features", "weight"]
            )

    return docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def draw_noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of ``seed`` and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def _ahead(key: tuple[int, int]) -> Column:
    """True for rows ranked before ``key``: a higher score, or the same and a smaller doc_id."""
    score, doc_id = key
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") < doc_id))


def _same(key: tuple[int, int]) -> Column:
    return (F.col("score") == key[0]) & (F.col("doc_id") == key[1])


def key_at_place(rows: DataFrame, place: int) -> tuple[int, int]:
    """The ``(score, doc_id)`` at ``place`` (from 1) of all ``rows``, highest score first, ties by doc_id.

    Every pass reads the two key columns once for new pivots and once to count the rows at
    and between them, whatever a single score's share of all rows is.
    """
    remaining, skipped, turn = rows.select("score", "doc_id"), 0, 0
    while True:
        turn += 1
        drawn = remaining.orderBy(F.xxhash64("doc_id", "score", F.lit(turn))).limit(PIVOTS).collect()
        pivots = sorted({(row.score, row.doc_id) for row in drawn}, key=lambda key: (-key[0], key[1]))
        # Part 2i lies before pivot i, part 2i + 1 is the pivot itself.
        parts = reduce(
            lambda rest, at: F.when(_ahead(at[1]), 2 * at[0]).when(_same(at[1]), 2 * at[0] + 1).otherwise(rest),
            reversed(list(enumerate(pivots))),
            F.lit(2 * len(pivots)),
        )
        counts = dict(remaining.groupBy(parts.alias("part")).count().collect())
        for part in sorted(counts):
            if skipped + counts[part] >= place:
                break
            skipped += counts[part]
        at, exact = divmod(part, 2)
        if exact:
            return pivots[at]
        if at < len(pivots):
            remaining = remaining.where(_ahead(pivots[at]))
        if at:
            remaining = remaining.where(~_ahead(pivots[at - 1]) & ~_same(pivots[at - 1]))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Every document with ``doc_id, n_features, weight, score, rank``; ``rank`` is NULL if it is not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn:
    those with the highest ``score``, ties by smaller doc_id, ranked from 1. ``docs`` needs
    ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are ignored. Repeated rows
    take a place each. A row without a doc_id counts in the statistics, has no score and is
    never drawn. Without target texts every bucket is judged by the documents alone.
    """
    with Workspace(docs.sparkSession, "resample") as work:
        return settled(_drawn(docs, target, percent, least_words, seed, work), "drawn")


def _drawn(docs: DataFrame, target: DataFrame, percent: int, least_words: int, seed: int, work: Workspace) -> DataFrame:
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = work.save(weigh_documents(docs, gains).withColumn("score", F.col("weight") + draw_noise(seed)), "scored")
    eligible = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    candidates = scored.where(eligible)
    wanted = percent * candidates.count() // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    no_rank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, no_rank)
    last = key_at_place(candidates, wanted)
    reached = F.coalesce(eligible & (_ahead(last) | _same(last)), F.lit(False))
    ranked = sequence_numbers(scored.where(reached).select(*columns), [F.desc("score"), F.asc("doc_id")], "rank", work)
    # Copies of the last row may go beyond the wanted number; they are the last in order.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    return ranked.select(*columns, rank).unionByName(scored.where(~reached).select(*columns, no_rank))
