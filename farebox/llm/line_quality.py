"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The model sees measures of the line and of the lines before and
after it, and how often good and bad lines follow each other. Forward-backward gives each
line's probability of being good; their mean, weighted by line length, is the document's
quality, which a logistic curve turns into the probability of a good label.

Only documents are labelled. Training starts with each line taking its document's label;
then lines of bad documents that look good by themselves are relabelled, and the chain is
fitted to that.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.rank_order_language import held_out
from farebox.llm.word_arrays import SPACED_WORDS, mixed, row_parts, text_chunks, word_hashes

# At most so many labelled documents train the model (those with the smallest hashed ids).
TRAINING_DOCUMENTS = 4000

# A document is good from this score on.
GOOD_FROM = 0.7

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_SPACE = ~SPACED_WORDS
_WIDE = _BYTES >= 0x80
_STOP = np.isin(_BYTES, [ord(c) for c in ".,;:?'\"()-"])
_SYMBOL = ~(_UPPER | _LOWER | _DIGIT | _SPACE | _WIDE | _STOP)


def _line_measures(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Measures of all lines that hold words, their lengths, and each text's first line (one more at the end)."""
    breaks = np.flatnonzero(data == 0x0A) + 1
    starts = np.unique(np.concatenate([offsets[:-1], breaks]))
    starts = starts[starts < len(data)]
    if not len(starts):
        return np.zeros((0, 11)), np.zeros(0), np.zeros(len(offsets), dtype=np.int64)
    words, first_words = word_hashes(data, np.append(starts, len(data)), SPACED_WORDS)
    n_words = np.diff(first_words)
    length = np.diff(np.append(starts, len(data))).astype(float)

    def share(marks: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marks, starts, dtype=np.int64) / length

    def per_word(marks: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks)])
        return (total[first_words[1:]] - total[first_words[:-1]]) / np.maximum(n_words, 1)

    symbol = _SYMBOL[data]
    run = np.concatenate([[False], symbol[1:] & (data[1:] == data[:-1])])
    repeated = np.concatenate([[False], words[1:] == words[:-1]])[: len(words)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(words), dtype=np.uint64)])
    text_of = np.searchsorted(offsets, starts, "right").astype(np.uint64)
    line = mixed(sums[first_words[1:]] - sums[first_words[:-1]]) + text_of
    times = np.unique(line, return_inverse=True, return_counts=True)
    measures = np.column_stack(
        [
            np.log1p(length),
            share(_UPPER[data]),
            share(_DIGIT[data]),
            share(_STOP[data]),
            share(symbol),
            share(run),
            share(_SPACE[data]),
            share(_WIDE[data]),
            per_word(repeated),
            np.log1p(n_words),
            times[2][times[1]] > 1,
        ]
    )
    kept = n_words > 0
    return measures[kept], length[kept], np.searchsorted(starts[kept], offsets)


def _with_neighbours(measures: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Each line's measures next to those of the lines before and after it in its text."""
    before, after = np.roll(measures, 1, axis=0), np.roll(measures, -1, axis=0)
    filled = begins[:-1] < begins[1:]
    first, last = begins[:-1][filled], begins[1:][filled] - 1
    before[first], after[last] = measures[first], measures[last]
    return np.hstack([measures, before, after])


@dataclass(frozen=True)
class LineChain:
    """Fitted parameters: measures cut into steps, their weights, and the weights of transitions."""

    steps: np.ndarray  # thresholds by measure
    weights: np.ndarray
    transitions: np.ndarray  # [from, to], 0 bad and 1 good
    slope: float = 1.0
    level: float = 0.0

    def features(self, measures: np.ndarray) -> np.ndarray:
        above = (measures[:, :, None] > self.steps).reshape(len(measures), self.steps.size)
        return np.hstack([above, np.ones((len(measures), 1))]).astype(np.float32)

    def marginals(self, scores: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each line's probability of being good, and the expected transitions, by forward-backward."""
        emit = np.column_stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))])
        emit /= emit.sum(axis=1, keepdims=True)
        move = np.exp(self.transitions)
        lengths = np.diff(begins)
        order = np.argsort(-lengths, kind="stable")
        first, lengths = begins[:-1][order], lengths[order]
        active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), "right")
        forward, backward = emit.copy(), np.ones_like(emit)
        for step, n in enumerate(active):
            at = first[:n] + step
            if step:
                forward[at] *= forward[at - 1] @ move
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for step in range(len(active) - 1, 0, -1):
            at = first[: active[step]] + step
            ahead = emit[at] * backward[at]
            joint = forward[at - 1][:, :, None] * move * ahead[:, None, :]
            expected += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            backward[at - 1] = ahead @ move.T
            backward[at - 1] /= backward[at - 1].sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), expected

    def text_scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of a good label per text; a text without words gets that of an average line."""
        measures, length, begins = _line_measures(data, offsets)
        mean = np.full(len(offsets) - 1, 0.5)
        if len(measures):
            features = self.features(_with_neighbours(measures, begins))
            good, _ = self.marginals(features @ self.weights, begins)
            total = np.concatenate([[0], np.cumsum(good * length)])
            weight = np.concatenate([[0], np.cumsum(length)])
            filled = begins[:-1] < begins[1:]
            share = (total[begins[1:]] - total[begins[:-1]]) / np.maximum(weight[begins[1:]] - weight[begins[:-1]], 1)
            mean[filled] = share[filled]
        return 1 / (1 + np.exp(-(self.slope * mean + self.level)))


def _ascend(parameters: list[np.ndarray], gradient, rounds: int, rate: float = 0.1) -> None:
    """Adam steps, in place, up the gradient that ``gradient()`` returns for the parameters."""
    memory = [(np.zeros_like(p, dtype=float), np.zeros_like(p, dtype=float)) for p in parameters]
    for step in range(1, rounds + 1):
        for value, slope, (mean, square) in zip(parameters, gradient(), memory, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def fit_line_chain(texts: list[str | None], labels: list[int], penalty: float = 1e-5) -> LineChain:
    """Fit the chain and its logistic curve to labelled texts (1 good, 0 bad)."""
    pieces, begins = [], [0]
    for _, data, offsets in text_chunks(pa.array(texts, pa.string())):
        measures, _, own = _line_measures(data, offsets)
        pieces.append(_with_neighbours(measures, own))
        begins.extend((own[1:] + begins[-1]).tolist())
    measures, begins = np.vstack([np.zeros((0, 33)), *pieces]), np.array(begins)
    label = np.array(labels, dtype=float)
    steps = np.zeros((measures.shape[1], 8))
    if len(measures):
        steps[:, :7] = np.quantile(measures, [0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98], axis=0).T
        steps[:, 7] = (steps[:, 6] + measures.max(axis=0)) / 2
    chain = LineChain(steps, np.zeros(steps.size + 1), np.zeros((2, 2)))
    features, lines = chain.features(measures), max(len(measures), 1)
    text_of = np.repeat(np.arange(len(label)), np.diff(begins))
    wanted = label[text_of]

    def alone() -> list[np.ndarray]:
        good = 1 / (1 + np.exp(-np.clip(features @ chain.weights, -30, 30)))
        return [features.T @ (wanted - good) / lines - penalty * chain.weights]

    _ascend([chain.weights], alone, 100)
    looks_good = features @ chain.weights > 0
    all_good = np.bincount(text_of, ~looks_good, len(label))[text_of] == 0
    wanted = np.where((wanted == 0) & looks_good & ~all_good, 1.0, wanted)
    inner = np.ones(len(wanted), dtype=bool)
    inner[begins[:-1][begins[:-1] < len(wanted)]] = False
    follows = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (wanted[follows - 1].astype(int), wanted[follows].astype(int)), 1)

    def chained() -> list[np.ndarray]:
        good, expected = chain.marginals(features @ chain.weights, begins)
        return [
            features.T @ (wanted - good) / lines - penalty * chain.weights,
            (seen - expected) / lines - penalty * chain.transitions,
        ]

    _ascend([chain.weights, chain.transitions], chained, 30, rate=0.05)

    curve = np.array([1.0, 0.0])
    plain = np.concatenate([chain.text_scores(d, o) for _, d, o in text_chunks(pa.array(texts, pa.string()))] or [[]])
    mean = np.log(plain / (1 - plain))  # the curve was the identity so far

    def fitted() -> list[np.ndarray]:
        off = label - 1 / (1 + np.exp(-(curve[0] * mean + curve[1])))
        return [np.array([(off * mean).mean(), off.mean()]) - penalty * curve * [1, 0]]

    if len(label):
        _ascend([curve], fitted, 400)
    return LineChain(steps, chain.weights, chain.transitions, *curve.tolist())


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> LineChain:
    """A model from the labelled documents, or from ``most`` of them, chosen by hashed id.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; NULL is left out).
    """
    chosen = (
        labels.where("quality is not null")
        .select("doc_id", "quality")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            labels += batch.column("quality").to_pylist()
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit_line_chain(texts, labels))])], ["model"])

    # One task fits the model: the driver gets its parameters, never the texts.
    fitted = rows.repartition(1).sortWithinPartitions("doc_id").mapInArrow(fit, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else fit_line_chain([], [])


def score_quality(docs: DataFrame, model: LineChain) -> DataFrame:
    """``doc_id, score, predicted`` per document, from its whole text alone.

    NULL and empty texts get the score of a text that is half good.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches):
            found = [model.text_scores(data, offsets) for _, data, offsets in text_chunks(batch.column("text"))]
            scores = np.concatenate([np.zeros(0), *found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= GOOD_FROM).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")


def good_documents(docs: DataFrame, model: LineChain) -> DataFrame:
    """The rows of ``docs`` whose text is predicted good, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches):
            found = [model.text_scores(data, offsets) for _, data, offsets in text_chunks(batch.column("text"))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *found]) >= GOOD_FROM))

    return docs.mapInArrow(keep, docs.schema)


def quality_with_held_out_part(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted``: labels of a quarter of the documents are never learned from."""
    apart = held_out(4, 2)
    model = learn_quality(docs, labels.where(~apart))
    return score_quality(docs, model).select("doc_id", apart.alias("held_out"), "score", "predicted")
