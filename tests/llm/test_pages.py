import hashlib
import random
import time

from starmart.llm import html_text, warc

# A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><header class="top">Site name</header>
<ul class="main-menu"><li><a href="/">Home</a></li></ul><div id="cookie-notice">We use cookies, a lot of them, and this text is long enough to look like prose.</div>
<div class="post"><h1>Title &amp; more</h1><p>First <b>bo</b>ld &lt;p&gt; paragraph with enough words in it to begin the article, surely.</p><p>Short.</p>
<form><input name="q">Search here</form><p>Last<br>words&nbsp;here, also with enough text around them to be counted as prose.</p></div>
<script>var x = "<p>no</p>";</script><section class="comments"><p>A reader comments at length, which must not be in the text of the article.</p></section>
<footer>Imprint</footer><!-- <p>gone</p> --></body></html>"""


def test_article():
    assert html_text.main_text(PAGE) == (
        "Title & more First bold <p> paragraph with enough words in it to begin the article, surely. Short. "
        "Last words here, also with enough text around them to be counted as prose.")


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "plain text", 4: "<p>", 5: "<div class=ad>never closed<p>" + "words " * 50, 6: "<nav>a</nav>", 7: "<" * 3000, 8: "a < b <p>c"}
    table = spark.createDataFrame([(k, None, p, "x") for k, p in pages.items()], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_text(table).collect()}
    assert got[1] == got[2] == got[4] == got[6] == "" and got[3] == "plain text" and got[5].endswith("words words")
    assert html_text.extract_text(table.limit(0)).count() == 0


def test_wrappers_and_unclosed_elements_keep_the_article():
    text = "This paragraph belongs to the article and has enough words in it to be counted as prose, surely."
    for page in (
            f"<html><head><title>No</title><meta charset=utf-8><body><p>{text}</p></body></html>",
            f"<head><title>No</title><p>{text}</p>",
            *(f"<body><{name}><p>{text}</p></body>" for name in ("button", "select", "svg", "object")),
            f'<div class="content has-sidebar"><p>{text}</p><div class="sidebar">Other pages</div></div>',
            f'<div class="no-sidebar"><article><p>{text}</p></article></div><div class="comments"><article>{text * 3}</article></div>',
            f'<form id="page"><p>{text}</p></form>'):
        assert html_text.main_text(page) == text, page


def test_nested_blocks_are_one_break():
    text = "This paragraph belongs to the article and has enough words in it to be counted as prose, surely."
    page = f"<body><div><div><h1>Title</h1></div></div><div><div><p>{text}</p></div></div><div><div><div><p>Short.</p></div></div></div></body>"
    assert html_text.main_text(page) == f"Title {text} Short."


PROSE = "This paragraph belongs to the article and has enough words in it to be counted as prose, surely."


def test_nothing_of_the_article_is_dropped_or_added():
    link = '<p><a href="/more">The whole report</a></p>'
    for page in (f"<article><p>{PROSE}</p>{link}</article>", f"<div><p>{PROSE}</p>{link}</div>", f"<main>{link.join(['<p>' + PROSE + '</p>', ''])}</main>"):
        assert html_text.main_text(page) == PROSE + " The whole report", page
    assert html_text.main_text(f"<p title=it's>{PROSE}</p><p id='a>b' title=\"<\">Page 3<!-- 3 -->.</p>") == PROSE + " Page 3."
    menu = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(5))
    assert html_text.main_text(f"<div><p>{PROSE}</p></div><div></div><ul>{menu}</ul>") == PROSE


def test_window_sums_by_brute_force():
    rnd = random.Random(4)
    for _ in range(300):
        blocks = [" ".join(["word"] * rnd.choice([1, 3, 12, 40])) if rnd.random() < 0.7 else "" for _ in range(rnd.randrange(1, 15))]
        page = "".join(f"<p>{b}</p>" if b else "<nav>Menu</nav>" for b in blocks)
        lines = html_text.lines_of(page)
        sums = [sum(len(t) for t, _ in lines[k:k + html_text.WINDOW]) for k in range(len(lines))]
        surge, runs = min(html_text.SURGE_CHARS, html_text.SURGE_SHARE * max(sums)), [[]]
        for k, total in enumerate(sums):
            runs.append([]) if not total else runs[-1].append(k)
        want = [lines[k][0] for run in runs if any(sums[k] >= surge for k in run) for k in run]
        assert html_text.main_text(page) == " ".join(t for t in want if t)


def test_long_pages_take_one_pass():
    start = time.process_time()
    assert html_text.main_text("<li class=menu-item>x" * 50_000 + f"<article>{PROSE}</article>").endswith(PROSE)
    assert time.process_time() - start < 5


def test_archives_round_trip(spark, scratch):
    long, longer = "é" * 600, "same page " * 500
    rows = [(1, "http://a/\n é", long), (5, None, long), (3, "u", long), (4, "u", "short"), (6, "u", "short"), (7, "u", None), (None, "u", "")]
    rows += [(i, f"http://x/{i}", f"{longer} {i}") for i in range(10, 400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(pages, f"{scratch}/archives")
    got = {r.key: r for r in warc.read_archives(archives, f"{scratch}/archives").collect()}
    assert len(got) == len(rows) == sum(r.records for r in archives.collect())
    for key, _, page in rows:
        payload = (page or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {1: 5, 3: 5}
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"{scratch}/none"), f"{scratch}/none").count() == 0
