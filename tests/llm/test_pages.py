"""Page texts and web archives, on pages made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import time

import pytest

from farebox.llm.content_regions import extract_pages, main_text
from farebox.llm.warc_captures import (
    assemble_captures,
    parse_archive,
    read_archives,
    repeated_payloads,
    write_archives,
)
from farebox.workspace import Workspace

PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A  title &amp more</h1><p>First <b>bo</b>ld line that is long enough to count,<br>broken.<p>Short.
<form><input><button>Send</button></form><p>Last caf&eacute; line, again with quite a few words in it.</p>
<div id=comments><p>A reader's long comment that must not be part of the text at all.</p></div></article>
<aside><p>A long related text that stands beside the article, with many words.</p></aside><footer>&copy; me</footer>"""


def test_the_article_is_kept_whole_and_alone():
    assert main_text(PAGE) == (
        "A title & more First bold line that is long enough to count, broken. Short. "
        "Last café line, again with quite a few words in it."
    )
    assert main_text("<p>One.</p><div>Two</div>") == "One. Two"
    assert [main_text(page) for page in ("", "   ", "<script>x", "<nav>a</nav>", "<p>a</p")] == ["", "", "", "", "a"]


@pytest.mark.parametrize(
    "around",
    [
        "<div class='content no-sidebar'>{}</div>",
        "<main class='has-sidebar'>{}</main>",
        "<main class='sidebar'>{}</main>",
        "<article class='post category-social'>{}</article>",
        "<div class='widget'><form><article>{}</article></form></div>",
        "<form id=page><div>{}</div></form>",
        "<div class='ads'><section class='widget'>Buy</div><div>{}</div>",
    ],
)
def test_names_and_forms_around_an_article_do_not_hide_it(around):
    text = "A line of the article that is long enough to count."
    outside = "<div class='site-footer'><p>About us and this site</p></div><form><p>Your name</p></form>"
    assert main_text(around.format(f"<p>{text}</p><p>{text}</p>") + outside) == f"{text} {text}"


def test_pages_without_html_have_empty_texts(spark):
    pages = spark.createDataFrame([(1, None, None, 5), (2, "u", PAGE, 5)], "page_id long, url string, html string, n_chars int")
    rows = {r.page_id: r for r in extract_pages(pages).collect()}
    assert (rows[1].text, rows[1].n_chars) == ("", 0) and rows[2].n_chars == len(rows[2].text) > 100
    assert extract_pages(pages.where("false")).count() == 0


def test_archives_give_back_every_capture(spark):
    html = ["a", None, "é\r\n\r\nWARC/1.1\r\n", "a", "", "x" * 100_000, "a"]
    pages = spark.createDataFrame([(i, f"http://h/{i}" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    with Workspace(spark, "test") as work:
        repeated = work.save(repeated_payloads(pages))
        write_archives(pages.repartition(2), repeated, folder := work.path("warc"))
        rows = assemble_captures(read_archives(spark, folder)).collect()
        light = assemble_captures(read_archives(spark, folder, payloads=False)).count()
    assert len(rows) == light == len(html)
    first = {"a": 0, "": 1}
    page_of = {r.response.record_id: int(r.metadata[0].fields["page-id"]) for r in rows}
    for row in rows:
        page = page_of[row.response.record_id]
        data = (html[page] or "").encode()
        original = first.get(html[page] or "", page)
        assert row.response.payload_bytes == len(data)
        assert row.response.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.response.record_type == ("response" if original == page else "revisit")
        assert page_of.get(row.response.refers_to) == (None if original == page else original)
        assert bytes(row.response.payload) == (data if original == page else b"")
        assert row.request.record_type == "request" and row.request.concurrent_to == row.capture_id
    assert repeated_payloads(pages, least_bytes=1).count() == 2


def test_a_cut_archive_is_an_error():
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: 9\r\n\r\nabc"
    with pytest.raises(ValueError, match="cut off"):
        list(parse_archive(gzip.compress(record)))
    with pytest.raises(ValueError, match="start of a WARC record"):
        list(parse_archive(b"plain text"))


def test_article_titles_and_formulas_stay():
    page = """<header>Site name</header><article><header class="post-header"><h1>Title</h1></header>
        <p>Some words where <math><mi>x</mi><mo>+</mo><mn>1</mn></math> is a sum.</p></article><footer>End</footer>"""
    assert main_text(page) == "Title Some words where x+1 is a sum."


def test_cells_without_end_tags_are_read_in_time():
    started = time.process_time()
    text = main_text("<table>" + "<tr><td>a cell with text<td>more" * 50_000)
    assert text == " ".join(["a cell with text more"] * 50_000)
    assert time.process_time() - started < 60  # seconds; cells inside cells would take hours


def test_the_region_is_found_without_an_article_element():
    words = "Many words stand here between two tags, as they do in an article. " * 3
    page = f"""<nav><a href=/>Home</a></nav><div class="ad">Buy</div><div><h1>Title</h1><p><b>{words}<p>{words}<p>Short.
        <table><tr><td>{words}</table><p>End.</div><ul><li><a href=/1>One</a><li><a href=/2>Two</a></ul>"""
    assert main_text(page) == " ".join(f"Title {words}{words}Short. {words}End.".split())
