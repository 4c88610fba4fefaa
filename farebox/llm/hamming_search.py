"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation is learned so that the signs of a vector's rotated coordinates say as much as
possible about its direction (iterative quantisation, Gong and Lazebnik, 2011). The signs
are the code. Codes are cut into substrings of eight bits, each with an index of its own.
If two codes differ in at most r bits, at least one of their m substrings differs in at
most r/m bits, so probing those entries finds every code within radius r (Norouzi,
Punjani and Fleet, 2012). Codes in the radius are then ranked by the vectors themselves.

Every vector is indexed, in blocks of bounded size. The queries meet every block, and each
block returns only its nearest few for each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors that the rotation and the radius are learned from (those with the smallest hashed ids).
SAMPLE = 4096

# Share of true neighbours in the sample that must lie within the radius.
COVERED = 0.98

INDEX_BLOCK, QUERY_BLOCK = 8192, 1024

_VALUES = np.arange(256)
_DISTANCE = np.array([bin(v).count("1") for v in range(256)], dtype=np.uint8)


@dataclass(frozen=True)
class BinaryCodes:
    """A learned rotation and the Hamming radius that holds near neighbours."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """The code of each vector as bytes, one for each substring."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((unit - self.mean) @ self.rotation > 0, axis=1)

    @cached_property
    def probes(self) -> list[np.ndarray]:
        """For each substring the changes to probe; together they reach every code in the radius."""
        parts = -(-self.rotation.shape[1] // 8)
        least, more = divmod(self.radius, parts)
        return [_VALUES[_DISTANCE <= least - (part > more)] if least >= (part > more) else _VALUES[:0] for part in range(parts)]


def fit_codes(vectors: np.ndarray, nearest: int, rounds: int = 40) -> BinaryCodes:
    """Learn the rotation by alternating signs and Procrustes steps, then measure the radius."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    mean = unit.mean(axis=0)
    centred = unit - mean
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = left @ right
    codes = np.packbits(centred @ rotation > 0, axis=1)
    apart = []
    for row in range(0, len(unit), max(1, len(unit) // 512)):
        likeness = unit @ unit[row]
        likeness[row] = -2
        near = np.argsort(-likeness)[:nearest]
        apart.extend(_DISTANCE[codes[near] ^ codes[row]].sum(axis=1, dtype=int))
    return BinaryCodes(mean, rotation, int(np.quantile(apart, COVERED, method="higher")))


class CodeIndex:
    """One block of vectors with an index for each substring of their codes."""

    def __init__(self, codes: BinaryCodes, ids: np.ndarray, vectors: np.ndarray):
        self.codes, self.ids, self.vectors = codes, ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.bytes = codes.encode(vectors)
        self.order = np.argsort(self.bytes, axis=0, kind="stable")
        self.starts = [np.searchsorted(column[o], np.arange(257)) for column, o in zip(self.bytes.T, self.order.T, strict=True)]

    def search(self, query_id: int, query: np.ndarray, code: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the nearest vectors in the radius, nearest first, ties by id.

        If the radius holds too few, the whole block is ranked instead.
        """
        hit = np.zeros(len(self.ids), dtype=bool)
        for part, changes in enumerate(self.codes.probes):
            starts, order = self.starts[part], self.order[:, part]
            for value in (changes ^ code[part]).tolist():
                hit[order[starts[value] : starts[value + 1]]] = True
        found = np.flatnonzero(hit)
        found = found[_DISTANCE[self.bytes[found] ^ code].sum(axis=1, dtype=int) <= self.codes.radius]
        found = found[self.ids[found] != query_id]
        if len(found) < nearest:
            found = np.flatnonzero(self.ids != query_id)
        cosines = (self.vectors[found] * query).sum(axis=1) / (self.norms[found] * np.sqrt((query * query).sum()))
        best = np.lexsort((self.ids[found], -cosines))[:nearest]
        return self.ids[found][best], cosines[best]


def usable_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``id, vector`` without vectors that are NULL, zero, or hold NULL, NaN or infinite values."""
    vector = F.col(column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(key).alias("id"), vector.alias("vector")).where(
        finite & F.exists("vector", lambda x: x != 0)
    )


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows gathered into blocks of at most ``size``: ``ids`` and ``vectors`` as bytes."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame({"id": [], "vector": []})
        for frame in frames:
            held = pd.concat([held, frame]) if len(held) else frame
            while len(held) >= size:
                yield block(held[:size])
                held = held[size:]
        if len(held):
            yield block(held)

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = rows["id"].to_numpy(np.int64), np.vstack(rows["vector"].to_list()).astype(np.float64)
        return pd.DataFrame({"ids": [ids.tobytes()], "vectors": [vectors.tobytes()]})

    return rows.mapInPandas(pack, "ids binary, vectors binary")


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, nearest: int = 5, slots: int | None = None, sample: int = SAMPLE
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest vectors found for each query.

    Both inputs hold ``id, vector`` as :func:`usable_vectors` returns them; a query's own id is
    no candidate. Ranks count from 1, nearest first by cosine, ties by smaller id. A query
    gets all candidates if there are fewer than ``nearest``. Vectors whose length differs from
    that of most vectors in the sample take no part.

    Index blocks are dealt to ``slots`` groups (by default the session's number of shuffle
    partitions), and the queries are copied to each group.
    """
    spark = vectors.sparkSession
    chosen = [row.vector for row in vectors.orderBy(F.xxhash64("id"), "id").limit(sample).collect()]
    lengths = [len(vector) for vector in chosen]
    width = max(sorted(set(lengths)), key=lengths.count) if lengths else 0
    schema = "query_id long, vec_id long, score double"
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = fit_codes(np.array([vector for vector in chosen if len(vector) == width]), nearest)
    slots = slots or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def search(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, index = None, None
        for frame in blocks:
            for row in frame.itertuples():
                if row.ids != seen:
                    ids = np.frombuffer(row.ids, np.int64)
                    seen, index = row.ids, CodeIndex(codes, ids, np.frombuffer(row.vectors).reshape(-1, width))
                query_ids = np.frombuffer(row.query_ids, np.int64)
                asked = np.frombuffer(row.query_vectors).reshape(-1, width)
                found = [index.search(*one, nearest) for one in zip(query_ids, asked, codes.encode(asked), strict=True)]
                yield pd.DataFrame(
                    {
                        "query_id": np.repeat(query_ids, [len(ids) for ids, _ in found]),
                        "vec_id": np.concatenate([ids for ids, _ in found]),
                        "score": np.concatenate([scores for _, scores in found]),
                    }
                )

    of_width = F.size("vector") == width
    index = _packed(vectors.where(of_width), INDEX_BLOCK).withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    asked = _packed(queries.where(of_width).coalesce(max(1, slots // 8)), QUERY_BLOCK).select(
        F.col("ids").alias("query_ids"),
        F.col("vectors").alias("query_vectors"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot"),
    )
    met = index.join(asked, "slot").select("ids", "vectors", "query_ids", "query_vectors").mapInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
