"""Language, quality, pseudonyms and leaks, on texts made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re

from farebox.llm import semantic_leaks
from farebox.llm.line_quality import good_documents, learn_quality, score_quality
from farebox.llm.pseudonyms import FeistelCipher, check_digit, pseudonymise_documents, pseudonymise_text
from farebox.llm.rank_order_language import identify_language, learn_profiles
from farebox.llm.semantic_leaks import common_subsequence, leaked_items

SYLLABLES = {"xa": "ka ro mi ta ne so".split(), "yb": "schu ber ung ich zt el".split(), "zc": "oui eau è ç ment tion".split()}


def made_up(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_are_told_apart_on_documents_never_seen(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(4, 60)), lang) for i in range(300)]
    odd = [(900, None, None), (901, "", "xa"), (902, "12 !? 3", "xa"), (903, "KARO" * 40_000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(docs, learn_profiles(docs.where("doc_id % 2 = 0"))).collect()}
    held_out = [(found[i].lang_pred, lang) for i, _, lang in rows if i % 2]
    assert sum(a == b for a, b in held_out) >= 0.97 * len(held_out)
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "xa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_language(docs, learn_profiles(docs.where("false"))).collect()} == {"und"}


def test_bad_lines_make_bad_documents(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(240):
        lines = [made_up(rng, "xa", 12) + "." for _ in range(rng.randint(1, 8))]
        if i % 3 == 0:
            lines[1:] = [line.upper().replace(" ", "!! ") for line in [*lines[1:], made_up(rng, "xa", 40)]]
        rows.append((i, "\n".join(lines), i))
        labels.append((i, int(i % 3 != 0)))
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", 1)], "doc_id long, text string, score long")
    marks = spark.createDataFrame([*labels, (900, None)], "doc_id long, quality int")
    model = learn_quality(docs, marks.where("doc_id < 160"))
    found = {r.doc_id: r for r in score_quality(docs, model).collect()}
    assert sum(found[i].predicted == mark for i, mark in labels[160:]) >= 76
    assert all(0 <= r.score <= 1 for r in found.values())
    kept = good_documents(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted for r in found.values())
    assert score_quality(docs, learn_quality(docs, marks.where("false"))).count() == 242


def test_pseudonyms_keep_the_format_and_lead_back(spark):
    cipher = FeistelCipher(b"k")
    assert sorted(cipher.permute(i, 1000, "f") for i in range(1000)) == list(range(1000))
    text = "Card 4111 1111 1111 1111, 4111111111111111 or 4111111111111112; 31/12/1999 a.b7@x.org 10.0.0.1 +1 (168) 555-5254"
    new, counts = pseudonymise_text(text, b"k")
    assert counts == {"card": 2, "date": 1, "email": 1, "address": 1, "phone": 1}
    assert "4111111111111112" in new and re.sub(r"\d+", "", new).count("@x.org") == 1
    spaced, plain = re.findall(r"4\d{3} ?\d{4} ?\d{4} ?\d{4}", new)[:2]
    assert spaced.replace(" ", "") == plain != "4111111111111111" and check_digit(plain[:-1]) == plain[-1]
    assert pseudonymise_text(new, b"k", reverse=True)[0] == text
    docs = spark.createDataFrame([(1, None, "a"), (2, "", None), (3, "no 1 here", "b"), (3, text, "b")], "doc_id long, text string, pii_counts string")
    rows = pseudonymise_documents(docs, b"k").orderBy("doc_id", "text").collect()
    assert [r.text for r in rows] == [None, "", new, "no 1 here"] and rows[3].pii_counts == {}


def test_a_day_has_one_pseudonym_in_every_notation():
    for day in (dt.date(1980, 10, 28) + dt.timedelta(days=k) for k in range(0, 9000, 37)):
        notations = ["%Y-%m-%d", "%d/%m/%Y", "%d.%m.%Y"] + ["%m/%d/%Y"] * (day.day > 12)
        written = [f"{day:{notation}}" for notation in notations]
        new = [pseudonymise_text(text, b"k")[0] for text in written]
        assert len({dt.datetime.strptime(text, notation) for text, notation in zip(new, notations, strict=True)}) == 1
        assert [pseudonymise_text(text, b"k", reverse=True)[0] for text in new] == written


def test_card_numbers_beside_other_numbers_are_replaced():
    # Public test numbers of card makers; the lines around them are made up for the test.
    for text, cards in [
        ("4111111111111111 4012888888881881", 2),
        ("4111111111111111 12 items", 1),
        ("5 4111 1111 1111 1111 12 items", 1),
        ("3782 822463 10005 7", 1),
        ("4111111111111112 12 items", 0),
    ]:
        new, counts = pseudonymise_text(text, b"k")
        assert counts["card"] == cards and (new == text) == (not cards)
        assert pseudonymise_text(new, b"k", reverse=True)[0] == text


def test_phones_and_accounts_of_other_countries_are_replaced():
    # Phone numbers made up for the test, and the account numbers that banks print as examples.
    phones = ["+49 30 1234567", "+49 (0)30 1234567", "0033 6 12 34 56 78", "004930123456", "+1 212 555 0123", "06 12 34 56 78", "0612345678"]
    phones += ["030 1234567", "(030) 123 45 67", "0171/1234567", "612 34 56 78", "91 234 56 78", "Tel. 612 345 678"]
    accounts = ["DE89 3704 0044 0532 0130 00", "ES9121000418450200051332", "GB29 NWBK 6016 1331 9268 19"]
    accounts += ["FR14 2004 1010 0505 0001 3M02 606"]
    for value in phones + accounts:
        text = f"Call or pay {value} EUR, today."
        new, counts = pseudonymise_text(text, b"k")
        assert new != text and counts.total() == 1 and re.sub(r"[\dA-Z]", "", new) == re.sub(r"[\dA-Z]", "", text)
        assert pseudonymise_text(new, b"k", reverse=True)[0] == text
        assert counts["iban"] == (value in accounts)
    abroad, home = pseudonymise_text("+33 6 12 34 56 78, 06 12 34 56 78", b"k")[0].split(", ")
    assert abroad == "+33 " + home[1:]
    others = ["DE88 3704 0044 0532 0130 00", "680 000 000 euros", "0.0612345678", "4111 0612 3456 7812", "+12 345 678"]
    for text in [*others, "0054994038693466"]:
        assert pseudonymise_text(text, b"k")[0] == text


def test_copied_and_paraphrased_items_are_found(spark):
    rng = random.Random(6)
    items = [(k, made_up(rng, "yb", 30)) for k in range(12)] + [(50, None), (51, "")]
    docs = [(i, made_up(rng, "yb", rng.choice([5, 80, 900]))) for i in range(120)]
    changed = items[3][1].split()
    changed[::4] = ["neu"] * len(changed[::4])
    docs += [
        (500, made_up(rng, "yb", 70) + "\n" + items[1][1].upper().replace(" ", ", ") + "!\n" + made_up(rng, "yb", 50)),
        (501, made_up(rng, "yb", 200) + " " + " ".join(changed)),
        (502, " ".join(items[5][1].split()[:6]) + " " + made_up(rng, "yb", 60)),
        (503, None),
        (504, ""),
    ]
    table = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(table, bench).collect()} == {(500, 1), (501, 3)}
    assert leaked_items(table.where("false"), bench).count() == leaked_items(table, bench.where("false")).count() == 0
    assert common_subsequence([1, 2, 3, 2], [2, 9, 1, 3, 2]) == 3


def test_short_copies_are_found_in_a_large_benchmark(spark):
    rng = random.Random(8)
    words = [made_up(rng, "yb", 1) + made_up(rng, "zc", 1) for _ in range(3000)]
    items = [(k, " ".join(rng.choices(words, k=15 if k < 100 else 60))) for k in range(1000)]
    around = [" ".join(rng.choices(words, k=200)) for _ in range(100)]
    docs = spark.createDataFrame([(k, f"{text} {items[k][1]} {text}") for k, text in enumerate(around)], "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(100)}


def test_an_item_is_found_behind_its_shuffled_words(spark):
    rng = random.Random(9)
    items = [(k, made_up(rng, "yb", 30)) for k in range(12)]
    changed = items[3][1].split()
    changed[::4] = ["neu"] * len(changed[::4])
    text = " ".join([*reversed(items[3][1].split()), made_up(rng, "xa", 200), *changed])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 3)]


def test_a_benchmark_of_several_blocks_is_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(semantic_leaks, "BLOCK_ITEMS", 5)
    rng = random.Random(10)
    items = [(k, made_up(rng, "yb", 30)) for k in range(12)]
    docs = spark.createDataFrame([(k, f"{made_up(rng, 'xa', 50)} {text}") for k, text in items], "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(12)]
