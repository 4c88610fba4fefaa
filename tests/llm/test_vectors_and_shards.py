"""Vector search against brute force, and the laws that shards keep."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np

from farebox.llm.hamming_search import nearest_vectors, usable_vectors
from farebox.llm.hilbert_shards import hilbert_index, hilbert_shards, value_cuts
from farebox.workspace import Workspace

SCHEMA = "vec_id long, embedding array<float>, rank string"


def test_neighbours_are_nearly_all_found_with_exact_scores(spark):
    vectors = np.random.default_rng(5).normal(size=(600, 32)).astype(np.float32)
    vectors[100:140] = vectors[0]  # a common vector: ties go to smaller ids
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [0.0] * 32, "x"), (902, [float("nan")] * 32, "x"), (903, [None] * 32, "x"), (904, [1.0], "x")]
    table = usable_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3))
    found: dict[int, list] = {}
    for row in nearest_vectors(table, table.where("id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    assert set(found) == set(range(0, 600, 20))
    for query, near in found.items():
        cosines = unit @ unit[query]
        cosines[query] = -2
        order = np.lexsort((np.arange(600), -np.round(cosines, 12)))[:5]
        hits += len({i for i, _ in near} & set(order.tolist()))
        assert len(near) == 5 and all(abs(score - cosines[i]) < 1e-12 for i, score in near)
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[0]] == [100, 101, 102, 103, 104]


def test_few_or_no_vectors(spark):
    few = usable_vectors(spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [1.0, 1.0], ""), (3, [-1.0, 0.0], "")], SCHEMA))
    rows = nearest_vectors(few, few.where("id = 1")).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in rows] == [(1, 2), (2, 3)]
    assert nearest_vectors(few.where("id > 9"), few).count() == 0


def test_the_curve_visits_every_cell_and_moves_one_step_at_a_time():
    cells = {hilbert_index((a, b, c), 3): (a, b, c) for a in range(8) for b in range(8) for c in range(8)}
    assert sorted(cells) == list(range(512))
    assert all(sum(abs(p - q) for p, q in zip(cells[i], cells[i + 1], strict=True)) == 1 for i in range(511))


def test_shards_hold_equally_many_documents(spark):
    texts = [None, "", "same", "same", "é" * 9, "x" * 5000] * 9
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 7}", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, slot long")
    found = hilbert_shards(docs.repartition(4), 5).collect()
    counts = Counter(r.shard for r in found)
    assert sorted(counts) == [0, 1, 2, 3, 4] and max(counts.values()) - min(counts.values()) <= 1
    for shard, size in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    for row in found:
        data = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert hilbert_shards(docs.limit(3), 5).count() == 3
    assert hilbert_shards(docs.where("false"), 5).count() == 0


def test_sources_with_a_long_common_start_lie_in_few_shards(spark):
    rows = [(i, "word " * (i % 90), ["en", "de"][i % 2], f"https://site.example/part/{i % 16:02d}") for i in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    shards = {r.doc_id: r.shard for r in hilbert_shards(docs.repartition(4), 16).collect()}
    opened = [len({shards[i] for i, *_, source in rows if source == wanted}) for wanted in {row[3] for row in rows}]
    # A filter on one source opens under a third of the shards, not all sixteen.
    assert sum(opened) / len(opened) < 16 / 3 and len(shards) == 1600


def test_cuts_hold_equally_many_rows(spark):
    with Workspace(spark, "cuts") as work:
        values = [f"common {k:03d}" for k in range(100)] * 2 + ["common 050"] * 200 + [""]
        table = spark.createDataFrame([(v,) for v in values], "source string").repartition(3)
        assert value_cuts(table, "source", 4, work) == ["", "common 050", "common 051"]
        assert value_cuts(table.where("false"), "source", 4, work) == []
