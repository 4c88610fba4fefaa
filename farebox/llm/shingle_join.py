"""Exact similarity join of documents on their word shingles, by vertical partitioning.

Two documents link when ``100 * |A and B| >= percent * |A or B|`` for their sets of word
shingles. The global order of shingles (by hash) is cut into fragments:

1. Linked sets differ in a bounded number of shingles, and each of those spoils at most one
   fragment. With more fragments than that, a certain number of them are the same in both.
   Only documents with as many fragments in common with others stay in the race, so shared
   passages alone do not make candidates.
2. Documents that share a fragment meet in the group of its centre, the least of its owners.
   There the shared shingles of all pairs are counted fragment by fragment, and the partial
   counts are summed per pair. That gives every link exactly.

Equal sets are one node from the start. A group beyond ``block_shingles`` is cut into blocks,
and every two blocks meet in a task of their own. Links leave a task as one row per document,
never as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.word_arrays import mixed, row_parts, shingle_sets
from farebox.workspace import Workspace, settled

# A set weighs as many shingles more in its block, which bounds the pairs counted in a task.
SET_COST = 2048

# One fragment in so many is spare: it raises the number that linked sets have in common.
SPARE = 8

# Sets that a task remembers, so that it does not cut equal ones again.
KNOWN_SETS = 50_000

# Columns of the shingle-by-document matrix that are counted at once.
FRAGMENT_COLUMNS = 2048


def _size_classes(limit: int = 1 << 40) -> np.ndarray:
    bounds = [1]
    while bounds[-1] < limit:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2))
    return np.array(bounds)


#: First set size of each class; a class's sets are cut into the same fragments.
SIZE_CLASSES = _size_classes()


def most_differences(sizes: int, percent: int) -> int:
    """The most shingles in which two linked sets with ``sizes`` shingles together can differ."""
    return sizes * (100 - percent) // (100 + percent)


@lru_cache(maxsize=4096)
def _cuts(fragments: int) -> np.ndarray:
    return np.array([(1 << 64) * k // fragments for k in range(1, fragments)], dtype=np.uint64)


def fragment_signatures(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each fragment of a sorted, non-empty set, and how many of its kind a link needs.

    A set also takes the fragments of every later size class that its larger partners can be
    in. The second array holds ``class * 2^32 + needed``: with fewer fragments of the class
    in common with others, the set cannot link there.
    """
    size = len(shingles)
    own = int(np.searchsorted(SIZE_CLASSES, size, "right")) - 1
    largest = size * 100 // percent
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)])
    signatures, needs = [], []
    for cls in range(own, int(np.searchsorted(SIZE_CLASSES, largest, "right"))):
        end = int(SIZE_CLASSES[cls + 1])
        fragments = most_differences(2 * (end - 1), percent) + 1
        fragments += fragments // SPARE
        at = np.concatenate([[0], np.searchsorted(shingles, _cuts(fragments)), [size]])
        salt = np.arange(fragments, dtype=np.uint64) + np.uint64(cls << 40)
        hashes = mixed(totals[at[1:]] - totals[at[:-1]] + mixed(salt))
        # Empty fragments match everywhere. They count only where no other is sure to match.
        filled = at[1:] > at[:-1]
        needed = int(filled.sum()) - most_differences(size + min(largest, end - 1), percent)
        signatures.append(hashes[filled] if needed > 0 else hashes)
        needs.append(np.full(len(signatures[-1]), (cls << 32) + max(needed, 1)))
    return np.concatenate(signatures), np.concatenate(needs)


def _set_key(shingles: np.ndarray) -> int:
    return int(mixed(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))])).view(np.int64)[0])


def shingle_profiles(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key)`` per document; equal sets share a key, an empty set has none."""

    named = docs.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("text")).alias("text"))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches):
            sizes, keys = [], []
            for _, shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                keys.append(_set_key(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())],
                ["doc_id", "n_shingles", "set_key"],
            )

    return named.mapInArrow(profile, "doc_id long, n_shingles long, set_key long")


def _candidates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``(node, centres)``: the groups in which a set meets all sets that it may link with."""

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in row_parts(batches):
            found, needs, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            if len(seen) > KNOWN_SETS:
                seen.clear()
            for _, shingles in shingle_sets(batch.column("text"), words):
                if len(shingles) and (key := _set_key(shingles)) not in seen:
                    seen.add(key)
                    own, needed = fragment_signatures(shingles, percent)
                    found.append(own)
                    needs.append(needed)
                    nodes.append(np.full(len(own), key))
            columns = [np.concatenate(found).view(np.int64), np.concatenate(nodes), np.concatenate(needs)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "node", "need"])

    rows = docs.where("doc_id is not null").select("text").mapInArrow(
        signatures, "signature long, node long, need long"
    )
    # Sorted by node, equal sets of several batches follow each other. The least and the
    # greatest node are running values, so a fragment with very many owners is no burden.
    owners = Window.partitionBy("signature")
    shared = rows.select(
        "node",
        "need",
        F.min("node").over(owners.orderBy("node")).alias("centre"),
        F.max("node").over(owners.orderBy(F.desc("node"))).alias("last"),
        "signature",
    ).where("centre != last")
    return (
        shared.groupBy("node", "need")
        .agg(F.count_distinct("signature").alias("common"), F.collect_set("centre").alias("centres"))
        .where(F.col("common") >= F.col("need").bitwiseAND(F.lit(0xFFFFFFFF)))
        .groupBy("node")
        .agg(F.array_distinct(F.flatten(F.collect_list("centres"))).alias("centres"))
    )


def _texts_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents in ``members`` and a few more.

    Most documents have no family, so their texts should not be shuffled to find that out.
    A bitmap of hashed ids, at most 16 MB whatever the input, lets nearly only members pass.
    """
    size = 1 << min(max((16 * members.count()).bit_length(), 16), 27)

    def places(ids: pa.Array) -> np.ndarray:
        return mixed(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)) & np.uint64(size - 1)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = places(batch.column("doc_id"))
            bits = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bits)], ["word", "bits"])

    marked = members.select("doc_id").mapInArrow(mark, "word long, bits long")
    bitmap = np.zeros(size // 64, dtype=np.uint64)
    for word, bits in marked.groupBy("word").agg(F.bit_or("bits")).toLocalIterator():
        bitmap[word] = np.int64(bits).view(np.uint64)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches):
            at = places(batch.column("doc_id"))
            yield batch.filter(pa.array(bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1))

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(keep, "doc_id long, text string")


def _family_links(percent: int):
    """The function that finds the links between the sets of one family, or of two of its blocks."""

    def links(rows: pa.Table) -> pa.Table:
        own_sets: dict[int, tuple[int, np.ndarray]] = {}
        for place, (node, shingles) in enumerate(zip(rows["node"].to_pylist(), rows["shingles"], strict=True)):
            shingles = np.frombuffer(shingles.as_buffer(), dtype=np.uint64)
            if node not in own_sets and _set_key(shingles) == node:  # a doc_id may have come with several texts
                own_sets[node] = place, shingles
        if not own_sets:
            return pa.table({name: pa.array([], pa.int64()) for name in ("node", "low", "links")})
        sets = [shingles for _, shingles in own_sets.values()]
        rows = rows.drop_columns("shingles").take([place for place, _ in own_sets.values()])
        sizes = np.array([len(s) for s in sets])
        count = len(sets)
        column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
        owner = np.repeat(np.arange(count), sizes)
        shared = times[column] > 1
        column, owner = column[shared], owner[shared]
        order = np.argsort(column, kind="stable")
        column, owner = np.unique(column[order], return_inverse=True)[1], owner[order]
        width = int(column[-1]) + 1 if len(column) else 0
        common = np.zeros((count, count), dtype=np.float32)
        for start in range(0, width, FRAGMENT_COLUMNS):
            begin, end = np.searchsorted(column, [start, start + FRAGMENT_COLUMNS])
            part = np.zeros((count, min(FRAGMENT_COLUMNS, width - start)), dtype=np.float32)
            part[owner[begin:end], column[begin:end] - start] = 1
            common += part @ part.T
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, False)
        centre, first, second = (rows[name][0].as_py() for name in ("centre", "first", "second"))
        if first != second:  # pairs inside a block are found where the block meets itself
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        # A pair with several centres in common is counted at the least of them.
        earlier = [[other for other in centres if other < centre] for centres in rows["centres"].to_pylist()]
        places = {other: place for place, other in enumerate(sorted({other for own in earlier for other in own}))}
        met = np.zeros((count, len(places)), dtype=np.float32)
        for row, own in enumerate(earlier):
            met[row, [places[other] for other in own]] = 1
        counted = linked & (met @ met.T == 0)
        label = np.arange(count)
        while True:
            lower = np.minimum(label, np.where(linked, label[None, :], count).min(axis=1))
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        return pa.table({"node": node, "low": node[label], "links": counted.astype(np.int64) @ copies})

    return links


def similar_documents(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, n_links``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A component
    holds all documents that links connect and is named by its smallest doc_id; ``n_links``
    counts the other documents a document links with, equal ones included. A document
    without words (NULL or white space) or without a doc_id has no shingles, links with
    nothing and is its own component. Repeated rows give a row each, as equal documents.
    """
    with Workspace(docs.sparkSession, "similar") as work:
        return settled(_classes(docs, words, percent, block_shingles, work), "classes")


def _classes(docs: DataFrame, words: int, percent: int, block_shingles: int, work: Workspace) -> DataFrame:
    profiles = work.save(shingle_profiles(docs, words), "profiles")
    sets = profiles.where("set_key is not null").groupBy(F.col("set_key").alias("node")).agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.count(F.lit(1)).alias("copies")
    )
    members = work.save(_candidates(docs, words, percent).join(sets, "node"), "members")
    weights = members.select(F.explode("centres").alias("centre"), (F.col("size") + SET_COST).alias("weight"))
    blocks = weights.groupBy("centre").agg(F.ceil(F.sum("weight") / block_shingles).alias("blocks"))
    blocks = work.save(blocks.where("blocks > 1"), "blocks")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in row_parts(batches):
            shingles = pa.array([s.tobytes() for _, s in shingle_sets(batch.column("text"), words)], pa.binary())
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), shingles], [*kept, "shingles"])

    texts = _texts_of(docs, members).join(members, "doc_id").select("node", "copies", "centres", "text")
    one = F.lit(1).cast("long")
    meetings = (
        texts.mapInArrow(sets_of, "node long, copies long, centres array<long>, shingles binary")
        .withColumn("centre", F.explode("centres"))
        .join(blocks, "centre", "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.coalesce("blocks", one)))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", one) - 1)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    )
    found = work.save(
        meetings.groupBy("centre", "first", "second").applyInArrow(
            _family_links(percent), "node long, low long, links long"
        ),
        "links",
    )
    classes = connected_components(found.select("node", "low"), work)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = sets.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    per_set = named.join(names, "component").join(links, "node", "left").select(
        F.col("node").alias("set_key"),
        "component_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )
    return profiles.join(per_set, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
