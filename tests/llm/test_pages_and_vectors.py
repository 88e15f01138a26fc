"""Page, archive and vector operators against plain versions, on small rows that the tests make up."""

import base64
import hashlib

import numpy as np
import pyarrow.fs
import pytest

from chatcost.llm import archives, pages, vector_search


def test_top_products_equal_a_full_scan(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 1, (5, 8))
    vectors = centres[rng.integers(0, 5, 400)] + rng.normal(0, 0.1, (400, 8))
    vectors[7] = vectors[40]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [None] * 8), (1040, [float("nan")] * 8), (1060, [float("inf")] * 8), (1080, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.top_inner_products(table, block_rows=32).toPandas().sort_values(["query_id", "rank"])
    ids = np.array([*range(400), 1080])
    ints = np.vstack([np.floor(vectors * 64), np.zeros(8)]).astype(int)
    for q in [*range(0, 400, 20), 1080]:
        scores = ints @ ints[ids == q][0]
        want = sorted((-int(s), int(i)) for s, i in zip(scores, ids) if i != q)[:20]
        own = got[got.query_id == q]
        assert [(-s, i) for s, i in zip(own.score, own.vec_id)] == want and own["rank"].tolist() == list(range(1, 21))
    assert set(got.query_id) == {*range(0, 400, 20), 1080}
    assert vector_search.top_inner_products(table.limit(0)).count() == 0


def test_vectors_too_large_for_exact_products_are_refused(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [20_000.0, 0.0])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="component over 16384"):
        vector_search.top_inner_products(table)


def test_shared_lines_go_where_no_article_is_marked(spark):
    page = lambda n: f"<body><div>Menu &amp; more</div><p>Text\n <b>{n}</b><br>here<p>Story {n}</p><div>All rights</div></body>"
    marked = "<nav>Menu</nav><article><h1>T</h1><p>Menu &amp; more</p></article><div class='comments'>me too</div>"
    rows = [(1, "http://h/a/1", page(1)), (2, "http://h/a/2", page(2)), (3, "http://g/a/3", page(3)), (4, None, None), (5, "http://h/a/3", marked), (6, "http://k", ""), (7, "http://z/1", page(9)), (8, "http://z/2", page(9))]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_main_text(table).collect()}
    assert got[1] == "Text 1 here\n\nStory 1" and got[2] == "Text 2 here\n\nStory 2"
    assert got[3] == "Menu & more\n\nText 3 here\n\nStory 3\n\nAll rights"
    assert (got[4], got[5], got[6]) == ("", "T\n\nMenu & more", "") and got[7] == got[8] != ""
    assert pages.extract_main_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("source, want", [
    ("<article class='post comments-open'><h2 id='related-work'>Related</h2><p>A</p><h2 id='notice'>Notice</h2></article><p>x</p>", "Related\n\nA\n\nNotice"),
    ("<article class='post widget'><p>A</p><div class='share'>x</div></article>", "A"),
    ("<div class='content has-sidebar'><p>A</p></div><div class='sidebar'>x</div>", "A"),
    ("<div class='menu'>x</div><div class='sidebar'><div id='notice'><article>A</article></div></div><div class='menu'>x</div>", "A"),
    ("<main><section class='widget'><h1>T</h1><article>A</article></section></main>", "T\n\nA"),
    ("<body><form id='aspnetForm'><nav>x</nav><article><p>A</p></article><div class='ad'>x</div></form></body>", "A"),
    ("<body><p>x</p><form><nav>y</nav><div>All of the page</div></form></body>", "x\n\nAll of the page"),
    ("<main><article>A</article><form>x</form><ol class='comment-list'><li class='comment'><article>me too</article></ol><aside><article>x</article></aside></main>", "A"),
    ("<div class='comments'><article>A</article></div><p>x</p>", "A"),
    ("<form>Search</form><p>Some text</p>", "Some text"),
])
def test_wrappers_keep_their_article(source, want):
    assert pages.main_text(pages.page_blocks(source), set()) == want


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(1, "http://a/é\n", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "u", "x" * 100_000), (9, "u", "<p>é</p>"), (9, "u", "<p>é</p>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = archives.read_archives(archives.write_archives(table, str(tmp_path / "archives"), archive_bytes=200)).collect()
    text = {i: (h or "").encode() for i, _, h in rows}
    assert sorted(r.page_id for r in found) == [1, 2, 3, 4, 5, 9, 9]
    for r in found:
        assert r.payload_bytes == len(text[r.page_id]) and r.payload_digest == base64.b32encode(hashlib.sha1(text[r.page_id]).digest()).decode()
        assert r.refers_to == {1: 9, 2: 9, 3: 4}.get(r.page_id) and r.record_type == ("revisit" if r.refers_to else "response")
        assert r.payload is None if r.refers_to else bytes(r.payload) == text[r.page_id]
    assert archives.archive_round_trip(table.limit(0)).count() == 0


def test_zip64_directories_are_read(tmp_path):
    import zipfile
    path = tmp_path / "a.zip"
    limit, zipfile.ZIP64_LIMIT = zipfile.ZIP64_LIMIT, 10
    try:
        with zipfile.ZipFile(path, "w") as z:
            z.writestr("one", b"a" * 50)
            z.writestr("two", b"b" * 60)
    finally:
        zipfile.ZIP64_LIMIT = limit
    files, inner = pyarrow.fs.FileSystem.from_uri(str(path))
    with files.open_input_file(inner) as file:
        assert {n: file.read_at(size, start) for n, (start, size) in archives.stored_members(file).items()} == {"one": b"a" * 50, "two": b"b" * 60}


@pytest.mark.parametrize("name", ["comments-section", "entry-comments", "advert-box", "cookie-consent-banner", "newsletter_form"])
def test_compound_names_of_boilerplate_go(name):
    assert pages.main_text(pages.page_blocks(f"<p>Text</p><div class='{name}'>x</div><p hidden>y</p><div style='color:red; display: none'>z</div>"), set()) == "Text"
    assert pages.main_text(pages.page_blocks("<div class='post comments-open has-sidebar hidden-xs'><p>Text</p></div>"), set()) == "Text"


@pytest.mark.parametrize("piece", ["<a ", "<a href='x", "<a title='>' ", "<script ", "</", "<!-", "<div class=\"a'>", "<p>x</", "</script "])
def test_broken_markup_takes_linear_time(piece):
    """Made-up pages of one broken piece, about a megabyte each."""
    import time
    source = "<p>Start</p>" + piece * (1_000_000 // len(piece))
    for end in ("", ">"):
        began = time.process_time()
        assert pages.page_blocks(source + end)[0].text == "Start"
        assert time.process_time() - began < 10
