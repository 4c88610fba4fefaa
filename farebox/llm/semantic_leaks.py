"""Benchmark items that leaked into documents, word for word or paraphrased.

Candidates come from latent semantic retrieval. Passages are TF-IDF vectors over the
benchmark's words, with document frequencies counted over the whole corpus. A distributed
randomised singular value decomposition of the benchmark's passages gives the latent space,
and document passages are folded into it. (Decomposing the corpus itself would fill the
space with frequent words and lose the rare ones by which an item is known.)

Passages are about as long as the item they are compared with, as the words around a copy
would hide it in a longer one. A copy of an item's rarest run of words is a candidate too,
whatever its cosine, so word-for-word copies do not depend on the latent space.

Every passage near an item is then checked on its words: the longest common subsequence must
hold most of the item, or half of it together with the answer, the item's rarest words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farebox.llm.word_arrays import LETTER_WORDS, row_parts, text_chunks, word_hashes
from farebox.workspace import Workspace, settled

# Words in a passage; an item's part is compared with the shortest passages that can hold it.
# They start a quarter of their length apart.
WINDOWS = np.array([8, 12, 16, 24, 32, 48, 64])
LONGEST = int(WINDOWS[-1])
RUN = 4  # words in a row that make a candidate if they are a part's rarest
PIECE = 3072  # words searched at once, a multiple of every distance between passages
LATENT_DIMENSIONS = 256
MARKS = 8  # 64-bit numbers that mark which words a stretch of text has
NEAR = 0.45  # cosine from which a passage is a candidate
COPIED, PARAPHRASED, ANSWERED = 0.8, 0.5, 0.4  # shares of the item's words, and of its answer
ANSWER_WORDS = 5

# Words in more than this share of documents tell nothing about an item ...
COMMON = 0.1
# ... unless the item would be left with fewer words than this.
LEAST_WORDS = 5

# Items searched for at once; every task holds them.
BLOCK_ITEMS = 10_000

_FOUND = "doc_id long, item_id long, cosine double, copied double, answered double"


def _item_words(items: list[str | None]) -> list[np.ndarray]:
    words = []
    for _, data, offsets in text_chunks(pa.array(items, pa.string())):
        hashes, begins = word_hashes(data, offsets, LETTER_WORDS)
        words += [hashes[a:b] for a, b in zip(begins[:-1], begins[1:], strict=True)]
    return words


def _term_type(vocabulary_size: int) -> type:
    return np.uint16 if vocabulary_size < 1 << 16 else np.uint32


def _as_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, terms``: for every word its number in the vocabulary from 1, or 0."""
    kind = _term_type(len(vocabulary))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches):
            terms = []
            for _, data, offsets in text_chunks(batch.column("text")):
                hashes, begins = word_hashes(data, offsets, LETTER_WORDS)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                own = np.where(vocabulary[at] == hashes, at + 1, 0).astype(kind)
                terms += [own[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(terms, pa.binary())], ["doc_id", "terms"])

    return docs.select("doc_id", "text").mapInArrow(number, "doc_id long, terms binary")


def _document_frequencies(terms: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` terms occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            for own in batch.column("terms"):
                total[np.unique(np.frombuffer(own.as_buffer(), _term_type(size)))] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "docs"])

    rows = terms.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    frequencies = np.zeros(size + 1, dtype=np.int64)
    for term, docs in rows.collect():
        frequencies[term] = docs
    return frequencies


def _passages(terms: np.ndarray) -> list[np.ndarray]:
    """An item's words in parts of about equal length that fit into the longest window."""
    return np.array_split(terms, -(-len(terms) // LONGEST))


def _runs(terms: np.ndarray) -> np.ndarray:
    """A hash of the ``RUN`` words from each place on; the last places have none."""
    count = max(len(terms) - RUN + 1, 0)
    hashes = np.zeros(count, dtype=np.uint64)
    for step in range(RUN):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + terms[step : step + count]
    return hashes


def latent_space(passages: DataFrame, weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Term by dimension: a basis of the passages' TF-IDF vectors by randomised SVD.

    ``passages`` holds ``terms``. Every task multiplies its own passages with the current
    basis and back; one power iteration sharpens the random start (Halko, Martinsson and
    Tropp, 2011).
    """

    kind = _term_type(len(weights) - 1)

    def multiplied(basis: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for own in batch.column("terms"):
                    terms, times = np.unique(np.frombuffer(own.as_buffer(), kind), return_counts=True)
                    values = times * weights[terms]
                    total[terms] += np.outer(values, values @ basis[terms])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["product"])

        products = passages.select("terms").mapInArrow(partial, "product binary").toLocalIterator()
        return sum((np.frombuffer(row.product).reshape(basis.shape) for row in products), np.zeros_like(basis))

    basis = np.random.default_rng(11).normal(size=(len(weights), dimensions))
    for _ in range(2):
        basis = np.linalg.qr(multiplied(basis))[0]
    left, strength, _ = np.linalg.svd(basis.T @ multiplied(basis))
    return (basis @ left)[:, strength > strength[:1] * 1e-9]


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, 64 and more item words at a step (Hyyrö, 2004)."""
    places: dict[int, int] = {}
    for place, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << place
    whole = (1 << len(item)) - 1
    row = whole
    for word in text:
        if match := row & places.get(word, 0):
            row = ((row + match) | (row - match)) & whole
    return len(item) - row.bit_count()


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, item_id, cosine, copied, answered``.

    ``copied`` is the share of the item's words that the document has in order, ``answered``
    the share of its rarest words. Documents without a leak have no row, and NULL, empty or
    wordless texts match nothing. A document given twice has its rows twice. Case and punctuation
    do not matter. The documents are read once for every ``BLOCK_ITEMS`` items.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator()
    with Workspace(spark, "leaks") as work:
        found = spark.createDataFrame([], _FOUND)
        for block in batched(items, BLOCK_ITEMS):
            with Workspace(spark, "leaks-block") as own:
                found = found.union(work.save(_found(docs, block, own), "found"))
        return settled(found, "leaks")


def _found(docs: DataFrame, items: Sequence[Row], work: Workspace) -> DataFrame:
    spark = docs.sparkSession
    words = _item_words([item.text for item in items])
    ids = [item.item_id for item, own in zip(items, words, strict=True) if len(own)]
    words = [own for own in words if len(own)]
    if not ids:
        return spark.createDataFrame([], _FOUND)
    vocabulary = np.unique(np.concatenate(words))
    kind = _term_type(len(vocabulary))
    words = [(np.searchsorted(vocabulary, own) + 1).astype(kind) for own in words]

    numbered = work.save(_as_terms(docs, vocabulary), "terms")
    frequencies, total = _document_frequencies(numbered, len(vocabulary)), numbered.count()
    rarity = np.log((total + 1) / (frequencies + 1)) + 1e-3
    rare = frequencies <= COMMON * total
    for own in words:
        if rare[own].sum() < LEAST_WORDS:
            rare[own] = True
    weights = np.where(rare, rarity, 0.0)
    weights[0] = 0.0

    passages = [(place, part) for place, own in enumerate(words) for part in _passages(own)]
    rows = spark.createDataFrame([(bytearray(part.tobytes()),) for _, part in passages], "terms binary")
    space = latent_space(rows, weights, min(LATENT_DIMENSIONS, len(passages) + 8))
    folded = (weights[:, None] * space).astype(np.float32)
    wanted = np.array([folded[part].sum(axis=0) for _, part in passages])
    wanted /= np.maximum(np.linalg.norm(wanted, axis=1, keepdims=True), 1e-9)
    owner = np.array([place for place, _ in passages])
    answers = [set(np.unique(own)[np.argsort(-rarity[np.unique(own)], kind="stable")[:ANSWER_WORDS]].tolist()) for own in words]
    different = [set(own.tolist()) for own in words]
    active = weights > 0

    # Every word has one bit; a bit that an item has and a text lacks is a missing word.
    terms = np.arange(len(weights))
    mark = np.zeros((len(weights), MARKS), dtype=np.uint64)
    mark[terms, terms // 64 % MARKS] = np.uint64(1) << (terms % 64).astype(np.uint64)
    mark[0] = 0
    item_marks = np.array([np.bitwise_or.reduce(mark[own]) for own in words])
    sizes = np.array([len(own) for own in words])

    windows = WINDOWS[np.searchsorted(WINDOWS, [len(part) for _, part in passages])]
    classes = [(int(w), np.flatnonzero(windows == w), wanted[windows == w]) for w in np.unique(windows)]

    rarest = []
    for number, (_, part) in enumerate(passages):
        if len(part) >= RUN:
            place = int(np.convolve(rarity[part], np.ones(RUN), mode="valid").argmax())
            rarest.append((int(_runs(part[place : place + RUN])[0]), number, place))
    rarest.sort()
    runs = np.array([run for run, _, _ in rarest], dtype=np.uint64)

    def near_passages(text: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Arrays of ``part, start, end, cosine`` where passages are near parts of items.

        Near passages that lie within ``LONGEST`` words are given as one.
        """
        places = np.flatnonzero(active[text])
        if not len(places):
            return
        sums = np.cumsum(folded[text[places]], axis=0, dtype=np.float64)
        sums = np.concatenate([np.zeros((1, sums.shape[1])), sums])
        for window, parts, vectors in classes:
            starts = np.arange(0, min(PIECE, len(text)), window // 4)
            first, last = np.searchsorted(places, starts), np.searchsorted(places, starts + window)
            filled = last > first
            starts, passage = starts[filled], (sums[last[filled]] - sums[first[filled]]).astype(np.float32)
            passage /= np.maximum(np.linalg.norm(passage, axis=1, keepdims=True), 1e-9)
            cosines = vectors @ passage.T
            part, at = np.nonzero(cosines >= NEAR)
            if len(part):
                group = part * PIECE + starts[at] // max(LONGEST - window, window // 4)
                begin = np.flatnonzero(np.diff(group, prepend=-1))
                end = np.append(begin[1:], len(group)) - 1
                best = np.maximum.reduceat(cosines[part, at], begin)
                yield parts[part[begin]], starts[at[begin]], starts[at[end]] + window, best

    def copied_runs(text: np.ndarray, begin: int) -> Iterator[tuple[int, int, int, float]]:
        """``part, start, end, cosine`` where a part's rarest run begins in the piece from ``begin`` on."""
        own = _runs(text[begin : begin + PIECE + RUN - 1])
        low, high = np.searchsorted(runs, own), np.searchsorted(runs, own, "right")
        for at in np.flatnonzero(high > low):
            for _, part, place in rarest[low[at] : high[at]]:
                start = begin + int(at) - place
                end = start + len(passages[part][1])
                passage = folded[text[start:end]].sum(axis=0)
                yield part, start, end, float(passage @ wanted[part] / max(np.linalg.norm(passage), 1e-9))

    def candidates(text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """``doc, item, from, to, cosine`` of all places that may hold an item.

        Most places near an item lack too many of its words. Their marks show that for a whole
        piece of text at once.
        """
        for begin in range(0, len(text), PIECE):
            found = [(p, s + begin, e + begin, c) for p, s, e, c in near_passages(text[begin : begin + PIECE + LONGEST])]
            if copies := list(copied_runs(text, begin)):
                found.append(tuple(map(np.array, zip(*copies, strict=True))))
            if not found:
                continue
            part, start, end, cosine = (np.concatenate(column) for column in zip(*found, strict=True))
            doc, item = np.searchsorted(ends, start, "right"), owner[part]
            low, high = np.maximum(begins[doc], start - sizes[item]), np.minimum(ends[doc], end + sizes[item])
            order = np.argsort(low, kind="stable")
            first, last = int(low.min()), int(high.max())
            marks = np.concatenate([mark[text[first:last]], mark[:1]])
            edges = np.column_stack([low[order], high[order]]).ravel() - first
            around = np.bitwise_or.reduceat(marks, edges)[::2]
            missing = np.bitwise_count(item_marks[item[order]] & ~around).sum(axis=1, dtype=np.int64)
            able = order[sizes[item[order]] - missing >= PARAPHRASED * sizes[item[order]]]
            columns = doc[able], item[able], low[able], high[able], cosine[able]
            yield from zip(*(column.tolist() for column in columns), strict=True)

    # Unknown words between the documents of a batch, so that no passage holds words of two.
    gap = bytes(LONGEST * np.dtype(kind).itemsize)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches, 4000):
            doc_ids, own = batch.column("doc_id").to_pylist(), [terms.as_py() for terms in batch.column("terms")]
            text = np.frombuffer(gap + gap.join(own), kind)
            ends = np.cumsum([(len(gap) + len(terms)) // np.dtype(kind).itemsize for terms in own])
            begins = np.concatenate([[0], ends[:-1]]) + LONGEST
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for doc, item, low, high, cosine in candidates(text, begins, ends):
                size = len(words[item])
                around = text[low:high].tolist()
                # Every different word that is missing shortens the common subsequence.
                missing = len(different[item]) - len(different[item].intersection(around))
                if size - missing < PARAPHRASED * size:
                    continue
                copied = common_subsequence(words[item].tolist(), around) / size
                answered = len(answers[item].intersection(around)) / len(answers[item])
                if copied >= COPIED or (copied >= PARAPHRASED and answered >= ANSWERED):
                    best[doc, item] = max(best.get((doc, item), (0.0, 0.0, 0.0)), (copied, answered, cosine))
            found = [(doc_ids[doc], ids[item], cosine, *shares) for (doc, item), (*shares, cosine) in best.items()]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)],
                ["doc_id", "item_id", "cosine", "copied", "answered"],
            )

    return numbered.mapInArrow(search, _FOUND)
