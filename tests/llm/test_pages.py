"""Main text of web pages and the fixity audit; all pages and records are made up."""

from __future__ import annotations

import gzip

from billshift.llm import fixity, maintext

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
<header><div class="logo">My site</div><ul><li><a href=/>Home</a></li></ul></header><div class="cookie-notice">We use cookies.</div>
<{0}><h1>A title</h1><p>First words &amp; more
of <b>bo</b>ld text here.<form><input name=q><button>Go</button></form><p>Second part of it.</p>
<aside>Related: another story</aside><p>Third part ends the text.</p></{0}>
<section id="comments"><p>I think this reader's comment is much longer than it should be, really.</p></section><footer>(c) me</footer>"""
TEXT = "A title\nFirst words & more of bold text here.\nSecond part of it.\nThird part ends the text."


def test_main_text_with_and_without_labels(spark):
    rows = [(i, "u", PAGE.format("article" if i % 2 else "div")) for i in range(20)]
    pages = spark.createDataFrame([*rows, (50, None, None), (51, "u", ""), (52, "u", "just words"), (53, "u", "<p unclosed")], "page_id long, url string, html string")
    out = {r.page_id: (r.text, r.n_chars) for r in maintext.extract_main_text(pages).collect()}
    assert all(out[i] == (TEXT, len(TEXT)) for i in range(20))
    assert [out[i][0] for i in (50, 51, 52, 53)] == ["", "", "just words", ""]
    assert maintext.extract_main_text(pages.limit(0)).count() == 0


def test_wrappers_keep_their_article(spark):
    layouts = {
        "body class": PAGE.replace("<body>", '<body class="post has-sidebar sidebar-right">'),
        "form around all": PAGE.replace("<body>", "<body><form id=page>").replace("<footer>", "</form><footer>"),
        "wrapper": PAGE.replace("<body>", '<body><div class="content-sidebar-wrap">').replace("<footer>", "</div><footer>"),
        "article class": PAGE.replace("<{0}>", '<{0} class="with-comments social-post">'),
    }
    rows = [(10 * i + k, "u", layout.format(tag)) for i, layout in enumerate(layouts.values()) for k, tag in enumerate(("article", "main"))]
    known = [(1000 + i, "u", PAGE.format("article")) for i in range(30)]
    out = {r.page_id: r.text for r in maintext.extract_main_text(spark.createDataFrame(rows + known, "page_id long, url string, html string")).collect()}
    assert set(out.values()) == {TEXT}


def test_lists_and_tables_at_the_ends_of_an_article_stay(spark):
    menu = "<nav><ul>" + "<li><a href=/>Some page</a></li>" * 6 + "</ul></nav>"
    page = menu + "<{0}><h1>Title</h1><ul><li>First</li><li>Second point</li></ul><p>{1}</p>{2}</{0}>" + menu
    middle = "The words between the two lists. " * 5
    table = "<table><tr><td>Size</td><td>5</td></tr></table><ol><li>One</li><li>Two</li></ol>"
    links = "<ul><li><a href=/a>Source</a></li><li><a href=/b>Other source</a></li></ul>"
    known = [(i, "u", page.format("article", middle, "")) for i in range(30)]
    rows = [(100, "u", page.format("article", middle, table)), (101, "u", page.format("div", middle, table)), (102, "u", page.format("article", middle, "<aside>" + "More to read. " * 40 + "</aside>" + links))]
    schema = "page_id long, url string, html string"
    weights = maintext.learn_weights(spark.createDataFrame([(i, u, h.replace("<ul><li>First</li><li>Second point</li></ul>", "")) for i, u, h in known], schema))
    out = {r.page_id: r.text for r in maintext.extract_main_text(spark.createDataFrame(rows, schema), weights).collect()}
    start = f"Title\nFirst\nSecond point\n{middle.strip()}\n"
    assert out == {100: start + "Size\n5\nOne\nTwo", 101: start + "Size\n5\nOne\nTwo", 102: start + "Source\nOther source"}


def test_names_of_paragraphs_and_list_items_count(spark):
    page = """<div><p>The first part of the text.<p class="ad">Buy this now<p>The second part of it.</p><p class=notice>Read the terms</p>
<ul><li>One point<li class="comment">I agree<ul><li>So do I</li></ul>indeed<li>Another point</ul><li class="share">Send it</li><p id=ads>Buy more<div>The end of it, in a sentence that is long enough to outweigh the comments before it.</div></div>"""
    out = maintext.extract_main_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).first()
    assert out.text.split("\n") == ["The first part of the text.", "The second part of it.", "One point", "Another point", "The end of it, in a sentence that is long enough to outweigh the comments before it."]


def test_audit_finds_exactly_the_damage(spark):
    rows = [(f"a{i % 3}.warc", i * 9000, f"record {i}".encode()) for i in range(900)]
    damaged = [(a, o, b"x" if o == 90_000 else r) for a, o, r in rows if o != 45_000] + [("new.warc", 5, None)]
    schema = "archive string, offset long, record binary"
    one, two = (spark.createDataFrame(x, schema) for x in (rows, damaged))
    assert sorted((r.archive, r.offset, r.status) for r in fixity.audit(one, two).collect()) == [("a1.warc", 90_000, "changed"), ("a2.warc", 45_000, "missing_2"), ("new.warc", 5, "missing_1")]
    assert fixity.audit(one, one).count() == 0 == fixity.audit(one.limit(0), one.limit(0)).count()


def test_warc_files_are_split_at_records(spark, tmp_path):
    records = [f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {n}\r\n\r\n".encode() + b"b" * n for n in (0, 5, 700)]
    content = b"".join(r + b"\r\n\r\n" for r in records)
    (tmp_path / "one.warc").write_bytes(content)
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(content))
    out = fixity.read_warc(spark, str(tmp_path)).orderBy("archive", "offset").collect()
    assert [bytes(r.record) for r in out] == records * 2 and out[1].offset == len(records[0]) + 4
