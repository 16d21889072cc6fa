"""Archives and page extraction on small made-up pages."""

import hashlib
import random
import time

import pytest

from sightline.llm import warc, web_pages
from sightline.session import run_folder


def test_archives_round_trip(spark):
    long = "<p>é" * 400
    pages = [(1, "http://a/ b", long), (5, None, long), (3, "http://c", long), (4, "http://d", "short"), (6, "http://e", "short"),
             (None, "http://f", long), (7, "http://g", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = run_folder(spark, "test-archives")
    warc.write_archives(spark, table, folder)
    found = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        content = (html or "").encode()
        assert found[page].payload_bytes == len(content) and found[page].payload_digest == hashlib.sha1(content).hexdigest()
        assert found[page].payload == (content if found[page].record_type == "response" else None)
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {1: 5, 3: 5, None: 5}
    assert found[1].url == "http://a/%20b" and found[5].url is None
    warc.write_archives(spark, table.limit(0), run_folder(spark, "test-archives"))


def test_damaged_records_are_refused():
    whole = warc.record("response", "urn:page:1", None, "0", b"text", 4, None)
    assert warc.parse_record(whole)[2] == b"text"
    for broken in (whole[:-1], whole.replace(b"text", b"tex"), whole.replace(b"WARC/1.1", b"WORC/1.1"), b""):
        with pytest.raises(warc.ArchiveError):
            warc.parse_record(broken)
    with pytest.raises(warc.ArchiveError):
        list(warc.read_archive(b"no archive at all"))


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><div id="main-menu">Home</div>
<div class="cookie-notice">We use cookies</div>%s<form>Name<input></form><div class="comments">Nice!</div>
<script>var a = "</p>";</script><footer>End</footer></body></html>"""


def texts(spark, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {r.page_id: r.text for r in web_pages.extract_main_text(table).collect()}


def test_article_without_its_frame(spark):
    inside = "<article><h1>Title</h1><p>One &amp; <b>t</b>wo<br>three<p>four\n  five</article>"
    assert texts(spark, [(1, "http://a.b/x", PAGE % inside), (2, None, None), (3, "u", " ")]) == {1: "Title One & two three four five", 2: "", 3: ""}


def test_neighbours_share_their_frame(spark):
    pages = [(k, f"http://a.b/news/{k}", PAGE % f"<div>Latest offers</div><div>Story number {k} tells its own tale</div><div>Call us</div>")
             for k in range(3)]
    assert texts(spark, pages) == {k: f"Story number {k} tells its own tale" for k in range(3)}
    copies = [(k, f"http://a.b/{k}", "<p>All the same text") for k in range(3)]
    assert texts(spark, copies) == dict.fromkeys(range(3), "All the same text")


def test_frames_go_from_runs_of_copies_and_short_pages(spark):
    menu = "<div>Products and services of the house</div><div>Call us on any day of the week</div>"
    stories = ["One", "Two", "Two", "Two", "Two", "Three", "Four"]
    pages = [(k, f"http://a.b/{k}", f"{menu}<div>{story}</div>") for k, story in enumerate(stories)]
    assert texts(spark, pages) == dict(enumerate(stories))


def test_shared_notices_inside_main_go_but_paragraphs_stay(spark):
    pages = [(k, f"http://a.b/{k}", f"<main><div>Send this to a friend</div><h2>Method</h2><div><p>Story number {k} tells its own tale</p>As of <b>today</b></div></main>")
             for k in range(3)]
    assert texts(spark, pages) == {k: f"Method Story number {k} tells its own tale" for k in range(3)}


def test_titles_stay_and_comments_go(spark):
    article = """<article><header class="entry-header"><h1>Title</h1></header><div class="section-header">Part</div><p>Now <span class="share-price">12</span>
    each<p hidden>Draft<p>More<div class="share-buttons">Tell a friend</div><ul class="related">Others</ul></article>
    <article class="comment">I agree</article><main id="comments">Me too</main>"""
    assert texts(spark, [(1, "u", PAGE % article)]) == {1: "Title Part Now 12 each More"}


@pytest.mark.parametrize("part", ["x<y ", "<a href='", "<a b='>\" ", "<b>", "</b>", "<div>", "</p>", "<!-- ", "<p hidden><i>", "<a \"x>\" "])
def test_broken_pages_take_time_by_their_length(part):
    for page in (part * (1_000_000 // len(part)), "<div><b>" * 60_000 + part * 100_000 + "'>", part * 100_000 + "<p>end</p>\"'>"):
        start = time.process_time()
        web_pages.page_blocks(page)
        assert time.process_time() - start < 10


def test_lone_signs_are_text():
    assert web_pages.page_blocks("<p>1 < 2 and x<y") == [("1 < 2 and x<y", False, True)]
    assert web_pages.page_blocks("<p>a<b title='x>c</b> d<p>e") == [("ac d", False, True), ("e", False, True)]


def test_common_lines_are_longest():
    def longest(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    draw = random.Random(1)
    for _ in range(200):
        left, right = ([draw.randrange(4) for _ in range(draw.randrange(12))] for _ in range(2))
        for align in (web_pages.common_lines, web_pages._align_matches, web_pages._align_halves):
            places, rest = align(left, right), iter(right)
            assert places == sorted(set(places)) and len(places) == longest(left, right) and all(left[k] in rest for k in places)
    start = time.process_time()
    assert len(web_pages.common_lines([1, *[0] * 5000, 2], [2, *[0] * 5000, 1])) == 5000 and time.process_time() - start < 5


def test_a_large_host_is_cut_into_ranges(spark, monkeypatch):
    monkeypatch.setattr(web_pages, "RANGE_PAGES", 3)
    pages = [(k, f"http://{host}/{k:03}", f"<div>Hello from {host}</div><div>Story {host} {k}</div>") for host in ("a.b", "c.d") for k in range(40)]
    pages = [(n, url, page) for n, (_, url, page) in enumerate(pages)] + [(99, "http://one.page/", "<div>Hello from a.b</div>")]
    found = texts(spark, pages)
    assert found.pop(99) == "Hello from a.b" and set(found.values()) == {f"Story {host} {k}" for host in ("a.b", "c.d") for k in range(40)}
