"""Ranked search for short texts in all documents, by the words they share.

A word counts more the rarer it is, and more the oftener a document repeats it for its length
(a whole-number form of BM25). The documents' index is cut into blocks, each with the posting
lists of the words that are asked for. A query is answered in two parts:

1. The lists of its rare words are short. They are summed term at a time into accumulators,
   which then act as one more list with a known highest value.
2. The lists of its frequent words are long. They are read document at a time, a range of
   documents after another. A range whose highest values together stay below the worst kept
   score is skipped whole, and so is, list by list, every document that can no longer reach it.

No document that could be among the best is left out, so the result equals full scoring.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from farebox.llm.word_arrays import LETTER_WORDS, text_chunks, word_hashes
from farebox.workspace import Workspace, settled

# A list is long if it holds more than one document in so many of its block.
LONG = 16

# Documents that long lists are read for at once.
RANGE = 512

# Queries answered in one pass over the documents; every task holds them.
BLOCK_QUERIES = 10_000

_FOUND = "place int, doc_id long, score long"


def _words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed words of each text."""
    for _, data, offsets in text_chunks(texts):
        hashes, begins = word_hashes(data, offsets, LETTER_WORDS)
        yield from (hashes[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True))


def _term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, length, terms, times``: a text's number of words, and how often it holds which term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, times = [], [], []
            for words in _words(batch.column("text")):
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                own, often = np.unique(at[vocabulary[at] == words], return_counts=True)
                lengths.append(len(words))
                terms.append(own.astype(np.uint32).tobytes())
                times.append(often.astype(np.uint32).tobytes())
            columns = [pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(times, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "length", "terms", "times"])

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return named.mapInArrow(count, "doc_id long, length long, terms binary, times binary")


def _document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` terms occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "docs"])

    rows = counted.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs"))
    frequencies = np.zeros(size, dtype=np.int64)
    for term, docs in rows.toLocalIterator():
        frequencies[term] = docs
    return frequencies


class IndexBlock:
    """The posting lists of some documents, with what each posting adds to a score."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray, terms: np.ndarray, times: np.ndarray, weights: np.ndarray):
        """``lengths`` are the documents' length factors, ``counts`` says how many terms each has."""
        self.doc_ids = doc_ids
        docs = np.repeat(np.arange(len(doc_ids)), counts)
        order = np.argsort(terms, kind="stable")
        self.docs, terms, times = docs[order], terms[order], times[order].astype(np.int64)
        self.parts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * lengths[self.docs]))
        self.starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.range_starts = np.arange(0, len(doc_ids), RANGE)
        self._highest: dict[int, np.ndarray] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold a term, in order, and what it adds to each."""
        own = slice(self.starts[term], self.starts[term + 1])
        return self.docs[own], self.parts[own]

    def highest(self, term: int) -> np.ndarray:
        """The most that a term adds to a document, for every range of documents."""
        if term not in self._highest:
            docs, parts = self.postings(term)
            most = np.zeros(len(self.range_starts), np.int64)
            np.maximum.at(most, docs // RANGE, parts)
            self._highest[term] = most
        return self._highest[term]


class Best:
    """The highest-scoring documents found so far for one query."""

    def __init__(self, count: int):
        self.count = count
        self.doc_ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def needed(self) -> int:
        """The least score that can still enter; an equal one can, with a smaller id."""
        return int(self.scores[-1]) if len(self.scores) == self.count else 1

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        enough = scores >= self.needed
        doc_ids, scores = np.append(self.doc_ids, doc_ids[enough]), np.append(self.scores, scores[enough])
        order = np.lexsort((doc_ids, -scores))[: self.count]
        self.doc_ids, self.scores = doc_ids[order], scores[order]


def search_block(block: IndexBlock, terms: Sequence[int], best: Best) -> None:
    """Add the block's documents that belong to the best of a query with these different ``terms``."""
    sums = np.zeros(len(block.doc_ids), np.int64)
    long_lists = []
    for term in terms:
        docs, parts = block.postings(term)
        if len(docs) * LONG > len(sums):
            long_lists.append((docs, parts, block.highest(term)))
        else:
            sums[docs] += parts
    if not long_lists:
        found = np.flatnonzero(sums)
        best.add(block.doc_ids[found], sums[found])
        return
    # Sums only grow, so the worst of enough accumulators is a score that the best will reach.
    enough = len(sums) - best.count
    needed = max(best.needed, int(np.partition(sums, enough)[enough]) if enough >= 0 else 1)
    long_lists.sort(key=lambda own: -int(own[2].max()))
    # What the lists from each one on can still add, by range.
    still = np.cumsum([own[2] for own in reversed(long_lists)], axis=0)[::-1]
    reachable = np.maximum.reduceat(sums, block.range_starts) + still[0]
    for number in np.flatnonzero(reachable >= needed).tolist():
        needed = max(needed, best.needed)
        if reachable[number] < needed:
            continue
        begin = number * RANGE
        scores = sums[begin : begin + RANGE]
        docs = np.flatnonzero(scores + still[0][number] >= needed)
        scores = scores[docs]
        for at, (own, parts, _) in enumerate(long_lists):
            if not len(docs):
                break
            place = np.minimum(np.searchsorted(own, docs + begin), len(own) - 1)
            scores = scores + np.where(own[place] == docs + begin, parts[place], 0)
            left = still[at + 1][number] if at + 1 < len(long_lists) else 0
            able = scores + left >= needed
            docs, scores = docs[able], scores[able]
        best.add(block.doc_ids[docs + begin], scores)


def ranked_documents(docs: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for each text of ``queries``.

    ``docs`` needs ``doc_id, text`` and ``queries`` needs ``item_id, text``; other columns are
    ignored, as are rows without an id. Words are runs of letters and digits, and every
    character beyond ASCII belongs to one; only A-Z are lower-cased. Documents without a word
    of the query have no rank, so NULL and empty texts on either side have none. Equal scores are
    ranked by doc_id. Repeated documents take a rank each; of repeated queries, only
    different texts with one item_id are told apart, and their words are joined.
    """
    spark = docs.sparkSession
    joined = queries.where("item_id is not null").groupBy("item_id").agg(
        F.concat_ws("\n", F.sort_array(F.collect_set("text"))).alias("text")
    )
    with Workspace(spark, "ranked") as work:
        found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
        for block in batched(joined.toLocalIterator(), BLOCK_QUERIES):
            with Workspace(spark, "ranked-block") as own:
                found = found.union(work.save(_ranked(docs, block, best, own), "found"))
        return settled(found, "ranked")


def _ranked(docs: DataFrame, queries: Sequence[Row], best: int, work: Workspace) -> DataFrame:
    spark = docs.sparkSession
    words = [np.unique(own) for own in _words(pa.array([query.text for query in queries], pa.string()))]
    vocabulary = np.unique(np.concatenate(words))
    ids = spark.createDataFrame([(place, query.item_id) for place, query in enumerate(queries)], "place int, item_id long")
    if not len(vocabulary):
        return ids.where("false").selectExpr("item_id", "0 as rank", "0L as doc_id", "0L as score")
    asked = [np.searchsorted(vocabulary, own).tolist() for own in words]

    counted = work.save(_term_counts(docs, vocabulary).where("length > 0"), "terms")
    total, length = counted.agg(F.count("length"), F.coalesce(F.sum("length"), F.lit(0))).first()
    frequencies = _document_frequencies(counted, len(vocabulary))
    weights = np.floor(1000 * np.log((2 * total + 2) / (2 * frequencies + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(best) for _ in asked]
        for batch in batches:
            own, terms, times = (batch.column(name).to_pylist() for name in ("length", "terms", "times"))
            block = IndexBlock(
                batch.column("doc_id").to_numpy(),
                np.array([10 + 90 * n * total // length for n in own], np.int64),
                np.array([len(t) // 4 for t in terms], np.int64),
                np.frombuffer(b"".join(terms), np.uint32),
                np.frombuffer(b"".join(times), np.uint32),
                weights,
            )
            if len(own):
                for kept, wanted in zip(found, asked, strict=True):
                    search_block(block, wanted, kept)
        columns = (
            np.repeat(np.arange(len(found), dtype=np.int32), [len(kept.scores) for kept in found]),
            np.concatenate([kept.doc_ids for kept in found]),
            np.concatenate([kept.scores for kept in found]),
        )
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "doc_id", "score"])

    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "doc_id"))
    ranked = counted.mapInArrow(search, _FOUND).withColumn("rank", rank).where(F.col("rank") <= best)
    return ranked.join(ids, "place").select("item_id", "rank", "doc_id", "score")
