"""Operators over web pages and embeddings, against brute force on small made-up rows."""

from __future__ import annotations

import glob
import gzip
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from siterank.llm.components import connected_components
from siterank.llm.embedding_dedup import group_embeddings, near_pairs
from siterank.llm.page_layouts import MAIN_MARK, labelled_pages
from siterank.llm.page_text import blocks, extract_text, fit_field, main_text
from siterank.llm.scratch import Scratch
from siterank.llm.vector_search import nearest_vectors
from siterank.llm.warc import coalesced, read_records, sha1_base32, write_archives

WORDS = ["Rivers carry sand to the sea and build new land.", "A mill stood here for two hundred years.", "Prices rose again, says the report."]


@pytest.fixture(scope="module")
def field():
    return fit_field(WORDS)


def test_main_text_without_clutter(field):
    page = """<html><head><title>T</title><style>p{}</style></head><body><!-- <p>gone</p> --><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <div class="cookie notice"><p>We use cookies.</p></div><main><h1>The &amp; mill</h1><p>A mill  stood<br>here for <b>two</b> hundred years.<p>Prices rose
      again.</p><script>var t = "</p>";</script><div class="ad">Buy now.</div><p>The end of it came late.</p></main>
      <section class="comments"><p>Great article, thanks for it.</p></section><footer>&copy; Mill</footer></body></html>"""
    assert main_text(page, field) == "The & mill\nA mill stood here for two hundred years.\nPrices rose again.\nThe end of it came late."


def test_held_out_layouts(field):
    right = total = 0
    for page in labelled_pages(WORDS[::-1], 150, seed=77):
        expected = [MAIN_MARK in b.text for b in blocks(page)]
        got = field.decode([b.features for b in blocks(page.replace(MAIN_MARK, ""))])
        right, total = right + sum(a == b for a, b in zip(got, expected, strict=True)), total + len(expected)
    assert right / total > 0.97


def test_odd_pages(spark, field):
    pages = [(1, "u", None, 0), (2, None, "", 0), (3, "u", "<div" * 2000, 0), (4, "u", "<p>" * 5000 + "x", 0), (None, "u", "no markup at all", 0)]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string, text int"), field).collect()
    assert len(got) == 5 and all(r.n_chars == len(r.text) for r in got)
    assert {r.text for r in got if r.page_id in (1, 2)} == {""}


@pytest.mark.parametrize("clutter", ['<svg class=i />', '<svg class="i"/>', "<svg><title>icon words</title><path d='m'/></svg>"])
def test_images_hide_no_text(field, clutter):
    # A made-up article with an icon.
    page = f"<html><body><nav><a href=/>Home</a></nav><article><h1>A title of words</h1><p>{clutter}The first sentence has some words.</p><p>And so has the second one.</p></article></body></html>"
    assert main_text(page, field) == "A title of words\nThe first sentence has some words.\nAnd so has the second one."


@pytest.mark.parametrize("name", ["reviews", "comment", "reader-responses", "discussions"])
def test_reader_comments_of_any_common_name_go(field, name):
    # A made-up article with a comment inside.
    article = "".join(f"<p>Sentence {i} of the article has a few more words in it.</p>" for i in range(5))
    page = f'<html><body><article><h1>A title of words</h1>{article}<div class="{name}"><p>I liked this a lot, thank you.</p></div></article><footer>&copy; us</footer></body></html>'
    text = main_text(page, field)
    assert "liked" not in text and text.count("Sentence") == 5


def test_records_have_dates_and_ids_of_their_own(spark):
    scratch = Scratch(spark, "test-headers")
    folder = scratch.path("archives")
    pages = spark.createDataFrame([(1, "http://a", "x"), (2, "http://b", "x"), (2, "http://b", "x"), (None, None, "y")], "page_id long, url string, html string")
    scratch.save(write_archives(pages, folder), "index")
    heads = [gzip.decompress(Path(f).read_bytes()).decode() for f in glob.glob(f"{folder.removeprefix('file:')}/*")]
    ids = re.findall(r"WARC-Record-ID: <urn:uuid:([\w-]{36})>", "".join(heads))
    assert len(set(ids)) == 4 and len(re.findall(r"WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r", "".join(heads))) == 4


def test_archives_return_what_was_written(spark):
    pages = [(1, "http://a", "same"), (7, "http://b\n", "same"), (3, None, None), (4, "http://d", ""), (5, "http://e", "é" * 100000), (6, "u", "\r\n\r\n")]
    scratch = Scratch(spark, "test-warc")
    folder = scratch.path("archives")
    index = scratch.save(write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder), "index")
    got = {r.page_id: r for r in read_records(index, folder).collect()}
    for page_id, _, text in pages:
        payload = (text or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), sha1_base32(payload))
        assert got[page_id].payload in (None, payload)
    assert (got[1].record_type, got[1].refers_to, got[7].record_type, got[7].refers_to) == ("revisit", 7, "response", None)
    assert (got[3].refers_to, got[4].record_type) == (4, "response")
    assert [r.page_id for r in read_records(index.where("page_id = 5"), folder).collect()] == [5]


def test_ranges_close_together_are_read_at_once():
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 10_000_000, 5), ("b", 0, 3)]
    assert list(coalesced(iter(rows))) == [("a", [(0, 10), (10, 5)]), ("a", [(10_000_000, 5)]), ("b", [(0, 3)])]


VECTORS = "vec_id long, embedding array<float>, label int, score string, cell int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: random ones of unequal length, groups of near-copies, and unusable ones."""
    random = np.random.default_rng(2)
    some = random.standard_normal((600, 12)) * random.uniform(0.5, 2, (600, 1))
    some[100:200] = some[100] + 0.05 * random.standard_normal((100, 12))
    rows = [(i, v.tolist(), i % 3 if i < 100 else 1, "x", 0) for i, v in enumerate(some.astype(np.float32))]
    return [*rows, rows[5], (700, None, 1, "x", 0), (701, [0.0] * 12, 1, "x", 0), (702, [float("nan")] * 12, 1, "x", 0), (703, [None] * 12, 1, "x", 0),
            (704, rows[100][1], None, "x", 0), (720, rows[7][1], 2, "x", 0)]


def _usable(rows):
    return {r[0]: np.array(r[1], dtype=float) for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])}


def test_search_finds_the_nearest(spark, vectors):
    got = nearest_vectors(spark.createDataFrame(vectors, VECTORS), F.col("vec_id") % 20 == 0, k=10).collect()
    own = _usable(vectors)
    hits = 0
    for q in (i for i in own if i % 20 == 0):
        best = sorted((-float(own[q] @ v), i) for i, v in own.items() if i != q)[:10]
        found = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, 11))
        assert all(r.score == pytest.approx(float(own[q] @ own[r.vec_id])) for r in found)
        hits += len({i for _, i in best} & {r.vec_id for r in found})
    assert hits / len({r.query_id for r in got}) / 10 >= 0.9


def test_groups_equal_brute_force(spark, vectors):
    label, own = {r[0]: r[2] for r in vectors}, {i: v / np.linalg.norm(v) for i, v in _usable(vectors).items()}
    links = {i: {j for j, w in own.items() if j != i and label[i] == label[j] is not None and v @ w >= 0.93} for i, v in own.items()}
    got = {r.vec_id: r for r in group_embeddings(spark.createDataFrame(vectors, VECTORS)).collect()}
    assert set(got) == set(label)
    for i, row in got.items():
        assert row.n_links == len(links.get(i, ()))
        assert row.component_id <= i and row.kept == (row.component_id == i)
        assert all(got[j].component_id == row.component_id for j in links.get(i, ()))


def test_beams_find_links_in_a_large_shard():
    random = np.random.default_rng(5)
    centres = random.standard_normal((900, 24))
    some = np.repeat(centres, 3, axis=0) + 0.1 * random.standard_normal((2700, 24))
    some /= np.linalg.norm(some, axis=1, keepdims=True)
    true = (some @ some.T >= 0.93).sum()
    assert len(near_pairs(some, some, 0.93)[0]) >= 0.99 * true


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 300).selectExpr("id as a", "id + 1 as b").unionByName(spark.createDataFrame([(900, 901), (901, 900), (5, 5)], "a long, b long"))
    got = dict(connected_components(chain, Scratch(spark, "test-chain")).collect())
    assert got == {**dict.fromkeys(range(1, 301), 1), 900: 900, 901: 900}


@pytest.mark.parametrize("job", [group_embeddings, lambda t: nearest_vectors(t, t.vec_id % 20 == 0)])
def test_empty_table_gives_no_rows(spark, job):
    assert job(spark.createDataFrame([], VECTORS)).count() == 0
