"""The similarity join against all pairs of Python sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from farebox.llm.shingle_join import similar_documents
from farebox.llm.word_arrays import SPACED_WORDS, shingle_sets, text_chunks, word_hashes

WORD = re.compile("[^\x20\x09-\x0d]+")


def shingles(text: str | None, words: int) -> set[tuple[str, ...]]:
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, min(len(found), 1)))}


def expected(rows, words: int, percent: int) -> dict:
    sets = {i: shingles(t, words) for i, t in rows}
    low = {i: i for i in sets}
    links = dict.fromkeys(sets, 0)
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    links[a] += 1
                    links[b] += 1
                    old, new = max(low[a], low[b]), min(low[a], low[b])
                    low = {i: new if v == old else v for i, v in low.items()}
    return {i: (len(sets[i]), low[i], links[i]) for i in ids}


def made_up_texts(seed: int = 3) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)] + ["É", "ß,", "日本"]
    texts: list[str | None] = [None, "", " \n\t", "one", "ONE", "one two", "Two words", "a b c", "a b c", "É", "é"]
    passage = " ".join(rng.choices(vocabulary, k=40))
    for length in [3, 5, 8, 12, 20, 31, 60, 150, 400]:
        base = rng.choices(vocabulary, k=length)
        for copies in range(9):
            words = list(base)
            for _ in range(rng.randrange(0, 1 + copies * length // 90 + copies // 4)):
                words[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n"]).join(words))
        texts.append(passage + " " + " ".join(rng.choices(vocabulary, k=length)))
    rng.shuffle(texts)
    return list(enumerate(texts, 5))


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 1 << 20), (5, 80, 1 << 13)])
def test_every_link_and_component_is_found(spark, words, percent, block):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component string")
    found = similar_documents(docs.repartition(5), words, percent, block).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(rows, words, percent)
    assert len(found) == len(rows)


def test_sets_of_very_different_sizes_link_at_a_low_percentage(spark):
    words = [f"w{k}" for k in range(16)]
    docs = spark.createDataFrame([(1, " ".join(words[:8])), (2, " ".join(words))], "doc_id long, text string")
    assert [r.n_links for r in similar_documents(docs, words=1, percent=50).collect()] == [1, 1]


def test_an_empty_table_gives_no_rows(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_word_hashes_follow_the_words_whatever_lies_around_them():
    texts = pa.array(["Ab  cd", None, "cd", "", "x\tAB\n"])
    ((_, data, offsets),) = list(text_chunks(texts))
    hashes, begins = word_hashes(data, offsets, SPACED_WORDS)
    assert begins.tolist() == [0, 2, 2, 3, 3, 5]
    assert hashes[0] == hashes[4] and hashes[1] == hashes[2] and len(np.unique(hashes)) == 3
    assert [len(s) for _, s in shingle_sets(texts.slice(1), 2)] == [0, 1, 0, 1]
