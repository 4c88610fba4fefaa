"""Each stage of the corpus pipeline on its own: what it keeps, what it removes, and odd rows.

All texts are made up for the tests; the card number is a public test number.
"""

from __future__ import annotations

import base64
import os
import random

import pytest

import corpus_pipeline as pipeline
from farebox.llm import line_quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CARD = "4111111111111111"

_RNG = random.Random(11)
WORDS = ["".join(_RNG.choices("ka ro mi ta ne so lu vi".split(), k=_RNG.randint(2, 4))) for _ in range(2000)]


def prose(seed: int, lines: int = 6) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(lines))


def documents(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, text, "xx", None, len(text or "")) for i, text in rows], SCHEMA)


def kept_ids(stage, spark, docs, folder: str) -> list:
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    return sorted((row.doc_id for row in kept.collect()), key=lambda i: (i is None, i))


@pytest.fixture()
def tables(spark, scratch_dir, monkeypatch) -> str:
    """A folder with labels, a benchmark, and a vocabulary that has one token for each byte."""
    labels = [(i, int(i % 3 != 0), 0) for i in range(90)] + [(None, 1, 0), (91, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    items = [(1, prose(1001, 2)), (2, prose(1002, 2)), (3, None), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    with open(f"{scratch_dir}/byte_bpe_multi_50k.tiktoken", "w") as ranks:
        ranks.writelines(f"{base64.b64encode(bytes([value])).decode()} {value}\n" for value in range(256))
    monkeypatch.setenv("TOKENIZER_DIR", scratch_dir)
    return scratch_dir


def test_bad_documents_go_and_good_ones_stay(spark, tables):
    rows = [(i, prose(i) if i % 3 else prose(i).upper().replace(" ", "!! ")) for i in range(150)]
    odd = [(None, prose(300)), (301, prose(301)), (301, prose(301)), (302, None), (303, "")]
    found = kept_ids(pipeline.keep_good, spark, documents(spark, rows + odd), tables)
    assert [i for i in found if i is not None and i < 150] == [i for i in range(150) if i % 3]
    assert found.count(301) == 2 and found.count(None) == 1


def test_the_driver_does_not_fit_the_quality_model(spark, monkeypatch):
    monkeypatch.setattr(line_quality, "fit_line_chain", lambda texts, labels: (os.getpid(), list(texts), list(labels)))
    labels = spark.createDataFrame([(2, 0), (1, 1), (3, None)], "doc_id long, quality int")
    process, *rest = line_quality.learn_quality(documents(spark, [(2, "b"), (1, "a"), (3, "c"), (4, "d")]), labels)
    assert process != os.getpid() and rest == [["a", "b"], [1, 0]]


def test_one_of_similar_documents_stays(spark, tables):
    near = prose(1).rsplit(" ", 1)[0] + " changed."
    rows = [(5, prose(1)), (3, near), (9, prose(1)), (4, prose(2)), (6, prose(3)), (6, prose(3))]
    odd = [(10, None), (11, None), (12, ""), (None, prose(1))]
    found = kept_ids(pipeline.keep_one_of_similar, spark, documents(spark, rows + odd), tables)
    assert found == [3, 4, 6, 10, 11, 12, None]


def test_documents_with_a_benchmark_item_go(spark, tables):
    leak = f"{prose(20)}\n{prose(1002, 2)}\n{prose(21)}"
    rows = [(1, prose(1)), (2, leak), (2, leak), (3, None), (4, ""), (5, prose(5)), (5, prose(5)), (None, prose(6))]
    assert kept_ids(pipeline.keep_unleaked, spark, documents(spark, rows), tables) == [1, 3, 4, 5, 5, None]


def test_private_values_are_replaced_in_every_row(spark, tables):
    rows = [(1, f"Card {CARD}."), (1, f"Card {CARD}."), (2, prose(2)), (3, None), (None, "")]
    docs = documents(spark, rows)
    new = pipeline.hide_private_values(spark, docs, tables)
    assert new.columns == docs.columns
    texts = [(row.doc_id, row.text) for row in new.collect()]
    assert texts[0] == texts[1] and texts[0][1] != rows[0][1] and len(texts[0][1]) == len(rows[0][1])
    assert texts[2:] == rows[2:]


def test_every_document_gets_its_tokens(spark, tables):
    rows = [(1, "né"), (1, "né"), (2, None), (3, ""), (None, "a b")]
    found = [tuple(row) for row in pipeline.encode(spark, documents(spark, rows), tables).collect()]
    assert found == [(i, len((text or "").encode()), list((text or "").encode())) for i, text in rows]


def test_stages_take_an_empty_table(spark, tables):
    for name, stage in pipeline.STAGES:
        assert stage(spark, documents(spark, []), tables).collect() == [], name
