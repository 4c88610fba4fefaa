"""Exact nearest rows by inner product of sparse integer vectors, term at a time.

Rows are kept as postings: for every term, the rows that hold it and their weights. A block
of queries is answered by going through its terms. Each posting scatters its weight, times
the queries' own, into a dense array of scores; after the last term every score is final. The
best are then selected by partitioning, not sorting.

Nothing is skipped or estimated, so the work is queries times rows. Both sides are dealt to
a grid of cells, and the best of all cells are merged. With p cells, a row is copied to about
sqrt(p / 20) of them and a query to sqrt(20 p), when a twentieth of the rows are queries. A cell
holds a bounded number of terms, so larger inputs get more cells, not larger ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from farebox.workspace import Workspace, settled

# Rows and queries that meet at once; their scores are one dense array.
ROW_BLOCK, QUERY_BLOCK = 2048, 256

# A posting is long if it has one in so many of a block's rows; so many long ones are added at once.
LONG_POSTING, SIDE_BY_SIDE = 16, 64

# The most terms that a cell of the grid holds of either side; a row counts as some terms more.
CELL_SIZE, ROW_COST = 1 << 21, 64


def integer_rows(vectors: DataFrame, key: str, column: str, scale: int) -> DataFrame:
    """``id, terms, weights`` of dense vectors: ``floor(scale * x)`` of every component, without zeros.

    Vectors that are NULL or hold NULL, NaN or infinite components are left out, as are rows
    without a key. A vector of zeros stays, without terms.
    """
    exact = F.col(column).cast("array<double>")
    finite = F.forall(exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(exact, lambda x, at: F.struct(at.alias("term"), F.floor(scale * x).cast("long").alias("weight")))
    filled = vectors.where(finite & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.filter(scaled, lambda one: one.weight != 0).alias("filled")
    )
    return filled.select("id", F.col("filled.term").alias("terms"), F.col("filled.weight").alias("weights"))


class Postings:
    """One block of rows, turned from rows of terms into terms with their rows."""

    def __init__(self, block: pa.Table):
        ids, terms, weights = (block[name].combine_chunks() for name in ("id", "terms", "weights"))
        self.ids = ids.to_numpy()
        owner = np.repeat(np.arange(len(self.ids)), terms.value_lengths().to_numpy())
        own, weights = terms.flatten().to_numpy(), weights.flatten().to_numpy()
        order = np.argsort(own, kind="stable")
        self.terms, starts = np.unique(own[order], return_index=True)
        self.rows = np.split(owner[order], starts[1:])
        self.weights = np.split(weights[order], starts[1:])
        self.strongest = int(np.abs(weights).max(initial=0))


def _blocks(rows: pa.Table, size: int) -> Iterator[Postings]:
    return (Postings(rows.slice(start, size)) for start in range(0, rows.num_rows, size))


def accumulate(queries: Postings, rows: Postings) -> np.ndarray:
    """Row by query: the inner products, summed posting by posting into one dense array.

    Postings of many rows are laid side by side and added together, in floats that hold every
    partial sum exactly; the others, and all that could pass those floats, are added one by one.
    """
    most = queries.strongest * rows.strongest * len(rows.terms)
    kind = np.int32 if most < 1 << 31 else np.int64
    exact = np.float32 if most < 1 << 24 else np.float64
    scores = np.zeros((len(rows.ids), len(queries.ids)), kind)
    shared = list(zip(*np.intersect1d(rows.terms, queries.terms, return_indices=True)[1:], strict=True))
    long = [pair for pair in shared if most < 1 << 53 and LONG_POSTING * len(rows.rows[pair[0]]) >= len(rows.ids)]
    for start in range(0, len(long), SIDE_BY_SIDE):
        together = long[start : start + SIDE_BY_SIDE]
        held = np.zeros((len(together), len(rows.ids)), exact)
        asked = np.zeros((len(together), len(queries.ids)), exact)
        for line, (at, term) in enumerate(together):
            held[line, rows.rows[at]] = rows.weights[at]
            asked[line, queries.rows[term]] = queries.weights[term]
        scores += (held.T @ asked).astype(kind)
    for at, term in sorted(set(shared) - set(long)):
        asked = np.zeros(len(queries.ids), kind)
        asked[queries.rows[term]] = queries.weights[term]
        scores[rows.rows[at]] += rows.weights[at].astype(kind)[:, None] * asked
    return scores


def highest(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, in any order; among equal ones the first places."""
    if len(scores) <= count:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - count)[len(scores) - count]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: count - len(above)]])


def _search(nearest: int, row_block: int, query_block: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The function that finds the best of one cell's rows for each of its queries."""

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if rows.num_rows and queries.num_rows:
            blocks = list(_blocks(rows.sort_by("id"), row_block))  # among equal scores the smaller id stands first
            ids = np.concatenate([block.ids for block in blocks])
            for asked in _blocks(queries, query_block):
                met = np.concatenate([accumulate(asked, block).T for block in blocks], axis=1)
                for query, scores in zip(asked.ids, met, strict=True):
                    own = slice(*np.searchsorted(ids, [query, query + 1]))
                    others, scores = np.delete(ids, own), np.delete(scores, own)
                    best = highest(scores, nearest)
                    found.append((np.full(len(best), query), others[best], scores[best].astype(np.int64)))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return search


def highest_products(rows: DataFrame, queries: DataFrame, nearest: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the rows with the highest inner product.

    Both inputs hold ``id long, terms array<int>, weights array<long>``, a term at most once in a
    row, as :func:`integer_rows` returns them. Ranks count from 1, ties go to the smaller id, and
    a query gets every other row if there are fewer than ``nearest``. Rows with a query's own id
    are no candidates for it; other repeated rows each take a rank. Products must fit 64 bits.
    """
    with Workspace(rows.sparkSession, "products") as work:
        return settled(_ranked(rows, queries, nearest, work), "highest")


def _ranked(rows: DataFrame, queries: DataFrame, nearest: int, work: Workspace) -> DataFrame:
    cells = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, queries = (work.save(side.select("id", "terms", "weights"), "side") for side in (rows, queries))
    size = F.coalesce(F.sum(F.size("terms") + ROW_COST), F.lit(0))
    held, asked = (side.agg(size).first()[0] + 1 for side in (rows, queries))
    # Copies of both sides are fewest when the grid is as oblong as the sides are unlike in size.
    across = min(cells, max(1, round(math.sqrt(cells * held / asked))))
    down = max(cells // across, math.ceil(asked / CELL_SIZE))
    across = max(across, math.ceil(held / CELL_SIZE))

    def dealt(side: DataFrame, own: str, count: int, other: str, copies: int) -> GroupedData:
        place = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(count))
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return side.withColumn(own, place.cast("int")).withColumn(other, every).groupBy("across", "down")

    # Both sides are shuffled to the cells, however small one is: its copies together are not.
    found = (
        dealt(rows, "across", across, "down", down)
        .cogroup(dealt(queries, "down", down, "across", across))
        .applyInArrow(_search(nearest, ROW_BLOCK, QUERY_BLOCK), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")
