"""Drawing documents that resemble a target, against a version that goes feature by feature."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm import importance_resampling
from farebox.llm.importance_resampling import crc32_of_runs, key_at_place, resample


def features(text: str | None) -> tuple[int, list[str]]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), words + [" ".join(pair) for pair in zip(words, words[1:])]


def by_hand(docs: list[tuple], target: list[str | None], percent: int) -> dict:
    """``(n_features, weight, score, rank)`` by position in ``docs``."""

    def bucket(feature: str) -> int:
        return zlib.crc32(feature.encode()) % 10_000

    s, t = ([0] * 10_000 for _ in range(2))
    for counts, texts in ((s, [text for _, text in docs]), (t, target)):
        for text in texts:
            for feature in features(text)[1]:
                counts[bucket(feature)] += 1

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10_000) / ((s[b] + 1) * (sum(t) + 10_000))))

    rows, able = [], []
    for place, (doc_id, text) in enumerate(docs):
        words, own = features(text)
        weight = sum(gain(bucket(f)) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([len(own), weight, score, None])
        if words >= 20:
            able.append((-score, doc_id, place))
    for rank, (_, _, place) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        rows[place][3] = rank
    return {place: tuple(row) for place, row in enumerate(rows)}


def made_up(rng: random.Random) -> str:
    words = ["Été", "the", "OF", "x1", "日本", "naïve", "a" * 60, "b" * 48, "end"]
    return "".join(rng.choice(words) + rng.choice([" ", ", ", "_", "\n", "-"]) for _ in range(rng.randint(0, 60)))


def test_the_draw_equals_the_one_made_feature_by_feature(spark):
    rng = random.Random(3)
    docs = [(i, made_up(rng)) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "!?"), (903, "long " * 30_000), (904, "é" * 50_000), (905, "same " * 20), (906, "same " * 20)]
    target = [made_up(rng) for _ in range(9)] + [None, ""]
    table = spark.createDataFrame([(*row, i, 0.5) for i, row in enumerate(docs)], "doc_id long, text string, rank int, score double")
    found = resample(table.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent=25).collect()
    expected = by_hand(docs, target, 25)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r.rank) for r in found} == {
        doc_id: expected[place] for place, (doc_id, _) in enumerate(docs)
    }
    assert len(found) == len(docs)


def test_repeated_rows_take_a_place_each_and_missing_ids_none(spark):
    table = spark.createDataFrame([(5, "w " * 20)] * 10 + [(None, "w " * 20)], "doc_id long, text string")
    found = resample(table, table.select("text"), percent=50).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4, 5]
    assert [r.score for r in found if r.doc_id is None] == [None]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(k, "w " * 20) for k in range(4)], "doc_id long, text string")
    assert resample(none, some).count() == 0
    assert sorted(r.rank or 0 for r in resample(some, none).collect()) == [0, 0, 0, 1]


@pytest.mark.parametrize("pivots", [1, 3, 48])
def test_every_place_is_found_among_ties(spark, monkeypatch, pivots):
    monkeypatch.setattr(importance_resampling, "PIVOTS", pivots)
    keys = [(score, doc_id) for doc_id, score in enumerate([7] * 8 + [3, 9, 9, -2])] + [(7, 1)]
    rows = spark.createDataFrame(keys, "score long, doc_id long").coalesce(2)
    ordered = sorted(keys, key=lambda key: (-key[0], key[1]))
    for place in (1, 2, 4, 5, 12, 13):
        assert key_at_place(rows, place) == ordered[place - 1]


def test_checksums_continue_what_stands_before():
    data = np.frombuffer(("ab" + "c" * 100).encode(), np.uint8)
    found = crc32_of_runs(np.array([0, zlib.crc32(b"x"), 0], np.uint32), data, np.array([0, 2, 5]), np.array([2, 102, 5]))
    assert found.tolist() == [zlib.crc32(b"ab"), zlib.crc32(b"x" + b"c" * 100), 0]
    assert [b.tolist() for b in next(importance_resampling.feature_buckets(pa.array(["A b", None])))[:2]] == [
        [zlib.crc32(b"a") % 10_000, zlib.crc32(b"b") % 10_000],
        [zlib.crc32(b"a b") % 10_000, -1],
    ]
