"""Ranked and exhaustive search against scoring every pair."""

from __future__ import annotations

import contextlib
import io
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import ranked_search, sparse_search
from farebox.llm.ranked_search import ranked_documents
from farebox.llm.sparse_search import highest_products, integer_rows
from farebox.workspace import settled


def explained(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def by_hand(docs: list[tuple], items: list[tuple], best: int) -> set[tuple]:
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs if words(text)]
    total, length = len(counts), sum(own.total() for _, own in counts)
    found = set()
    for item_id, text in items:
        scored = []
        for doc_id, own in counts:
            m, score = 10 + 90 * own.total() * total // length, 0
            for term in set(words(text)):
                df = sum(term in other for _, other in counts)
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:best], 1)}
    return found


@pytest.mark.parametrize("documents_at_once", [3, 512])
def test_no_document_is_skipped_that_belongs_to_the_best(spark, monkeypatch, documents_at_once):
    monkeypatch.setattr(ranked_search, "RANGE", documents_at_once)
    rng = random.Random(5)
    common, rare = ["the", "OF", "été", "x1"], [f"w{k}" for k in range(60)]

    def text(size: int) -> str:
        return " ".join(rng.choice(common if rng.random() < 0.6 else rare) for _ in range(size))

    docs = [(i, text(rng.choice([1, 5, 40]))) for i in range(160)]
    docs += [(200 + i, docs[7][1]) for i in range(15)]  # equal texts: ties go to smaller ids
    docs += [(300, None), (301, ""), (302, "?!"), (303, "the " * 50_000)]
    items = [(k, text(12)) for k in range(12)] + [(20, "the of"), (21, None), (22, "absent"), (23, docs[7][1]), (24, "w5 w5 w6")]
    table = spark.createDataFrame([(*row, 1, "x") for row in docs], "doc_id long, text string, rank int, item_id string")
    found = ranked_documents(table.repartition(3), spark.createDataFrame(items, "item_id long, text string"), best=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == by_hand(docs, items, 10)


def test_ranked_search_of_empty_and_repeated_rows(spark):
    schema = "{} long, text string"
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "c"), (None, "a")], schema.format("doc_id"))
    items = spark.createDataFrame([(9, "a"), (9, "a"), (None, "b")], schema.format("item_id"))
    assert [(r.item_id, r.rank, r.doc_id) for r in ranked_documents(docs, items).orderBy("rank").collect()] == [(9, 1, 1), (9, 2, 1)]
    for left, right in ((docs.where("false"), items), (docs, items.where("false")), (docs.where("false"), items.where("false"))):
        assert ranked_documents(left, right).count() == 0


def test_more_queries_than_one_pass_takes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 2)
    docs = spark.createDataFrame([(k, f"word{k} all") for k in range(5)], "doc_id long, text string")
    found = ranked_documents(docs, docs.withColumnRenamed("doc_id", "item_id"), best=1).collect()
    assert sorted((r.item_id, r.doc_id) for r in found) == [(k, k) for k in range(5)]


@pytest.mark.parametrize("size", [7, 8192])
def test_highest_products_equal_the_sorted_ones(spark, monkeypatch, size):
    monkeypatch.setattr(sparse_search, "ROW_BLOCK", size)
    monkeypatch.setattr(sparse_search, "QUERY_BLOCK", 3)
    vectors = np.random.default_rng(5).normal(size=(200, 9)).astype(np.float32) / 4
    vectors[60:110] = vectors[20]  # a common vector: ties go to smaller ids
    vectors[111] = 0.0
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(400, None, 0), (420, [float("nan")] * 9, 0), (440, [None] * 9, 0), (None, [1.0] * 9, 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id int").repartition(4)
    sparse = integer_rows(table, "vec_id", "embedding", 64)
    found = highest_products(sparse, sparse.where("id % 20 = 0"), nearest=20).collect()
    whole = np.floor(64 * vectors.astype(float)).astype(int)
    expected = set()
    for query in range(0, 200, 20):
        scores = sorted((-int(whole[i] @ whole[query]), i) for i in range(200) if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    assert {tuple(r) for r in found} == expected


def test_queries_copied_to_many_cells_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(sparse_search, "CELL_SIZE", 200)
    plans = []
    monkeypatch.setattr(sparse_search, "settled", lambda df, _: plans.append(explained(df)) or settled(df))
    rows = spark.range(60).selectExpr("id", "array(0, 1) terms", "array(id, 1L) weights")
    found = highest_products(rows, rows.where("id % 20 = 0"), nearest=2)
    assert "Broadcast" not in plans[0] and "CoGroups" in plans[0]
    assert {(r.query_id, r.rank, r.vec_id) for r in found.collect() if r.query_id} == {(20, 1, 59), (20, 2, 58), (40, 1, 59), (40, 2, 58)}


@pytest.mark.parametrize("largest", [30, 1 << 12, 1 << 22, 1 << 28])
def test_long_and_short_postings_add_up_exactly(largest):
    rng = np.random.default_rng(3)
    whole = rng.integers(-largest, largest, (90, 70)) * (rng.random((90, 70)) < np.linspace(0.01, 1, 70))
    terms = [np.flatnonzero(row).astype(np.int32) for row in whole]
    weights = [row[own] for row, own in zip(whole, terms, strict=True)]
    block = sparse_search.Postings(pa.table({"id": np.arange(90), "terms": pa.array(terms), "weights": pa.array(weights)}))
    assert (sparse_search.accumulate(block, block) == whole @ whole.T).all()


def test_products_of_few_large_or_no_rows(spark):
    schema = "id long, terms array<int>, weights array<long>"
    rows = spark.createDataFrame([(1, [0], [1 << 40]), (2, [0, 5], [3, 1]), (3, [], []), (4, [7], [1])], schema)
    found = highest_products(rows, rows.where("id in (1, 3)"), nearest=2).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 3 << 40), (1, 2, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0)]
    for left, right in ((rows.where("false"), rows), (rows, rows.where("false"))):
        assert highest_products(left, right).count() == 0
