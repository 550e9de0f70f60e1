"""Operators on pages, vectors and token files, and the pipeline, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postwise.llm import html_text, token_counts, vector_search

PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class=top>Site <a href=/>home</a></header><nav><ul><li>Menu<li>More</ul></nav><div class="cookie-notice">Agree?</div>
<article><h1>Fish &amp; chips</h1><p>One <b>bo</b>ld<br>word.<p>Two&nbsp;&#233;
 lines<ul><li>a<li>b</ul><form><input>Sign up</form><div class="ad">Buy</div></article>
<section id="comments"><article>Nice!</article></section><aside>Also</aside><footer>(c)</footer>"""


def test_article_text_without_its_surroundings():
    assert html_text.Page(PAGE).main_text() == "Fish & chips One bold word. Two é lines a b"


@pytest.mark.parametrize("html, text", [
    ("<div class='layout with-sidebar'><article><p>Story.</article><div class=sidebar>More</div></div>", "Story."),
    ("<div class=has-sidebar><main>Story.</main></div>", "Story."),
    ("<form action=/><header>Top</header><article>Story.</article><button>Go</button></form>", "Story."),
    ("<nav><a href=/>Home</a><main>Story.</main>", "Story."),
    ("<article><p>On search.<section id=search><h2 id=market-share>Share</h2><p>Much.</section></article>", "On search. Share Much."),
    ("<article><h2 id=related-work>Related work</h2><code>x <span class=hljs-comment># why</span></code></article>", "Related work x # why"),
    ("<article>Story.</article><article class=teaser>Another one</article>", "Story."),
    ("<article>Story.</article><div class=sidebar><article>Another one</article></div>", "Story."),
    ("<p>Story.</p><div id=comments><article>Nice!</article></div>", "Story."),
    ("<article>Story.<div class='share-buttons'>Send</div><div class=market-share>Half.</div></article>", "Story. Half."),
])
def test_common_layouts(html, text):
    assert html_text.Page(f"<html><body>{html}</body></html>").main_text() == text


def test_template_branches_are_found_by_repetition(spark):
    """Pages without an article element: the same box on each page of a made-up site goes."""
    page = lambda i: f"<body><div class=x1><p>Best offers of the week</div><div class=x2><p>Story {i} begins.<p>It ends at {i * i}."
    rows = [(i, f"https://Site.example/{i}", page(i)) for i in range(12)]
    rows += [(50, "https://other.example/", page(3)), (51, None, None), (52, "odd", ""), (53, "https://site.example/p", PAGE)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("x"))
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(frame).collect()}
    assert found[4] == ("Story 4 begins. It ends at 16.", 30)
    assert found[50][0].startswith("Best offers")
    assert found[51] == found[52] == ("", 0) and found[53][0].startswith("Fish & chips")
    assert html_text.extract_text(frame.limit(0)).count() == 0


def page_texts(spark, pages: list[str]) -> list[str]:
    """Texts of made-up pages of one site."""
    rows = [(i, f"https://site.example/{i}", html) for i, html in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    return [r["text"] for r in html_text.extract_text(frame).orderBy("page_id").collect()]


def test_comments_marked_as_articles_are_no_article_text(spark):
    page = ("<body><!-- <article> --><div class=x1>Best offers of the week</div><div class=x2>Story {0} begins.</div>"
            "<article class=comment>Nice {0}!</article><script>var t = '<main>';</script>")
    assert page_texts(spark, [page.format(i) for i in range(8)]) == [f"Story {i} begins." for i in range(8)]


def test_copied_pages_keep_their_text(spark):
    page = "<body><div class=x1>Best offers of the week</div><div class=x2>Story {} begins.</div>"
    assert page_texts(spark, [page.format(1)] * 8) == ["Best offers of the week Story 1 begins."] * 8
    mostly = [1] * 40 + [2, 3, 4, 5, 6]
    assert page_texts(spark, [page.format(i) for i in mostly]) == [f"Story {i} begins." for i in mostly]


@pytest.mark.parametrize("box", ["<div class=x1>{}</div>", "<div>{}</div>", "<section><p>{}</p></section>"])
def test_repeated_boxes_inside_articles_go(spark, box):
    page = ("<body class=page-{0}><main><article id=post-{0} class='post topic-{0}'>" + box.replace("{}", "Best offers of the week")
            + "<div><p>Story {0} begins.<p>It goes on.</div></article></main>")
    assert page_texts(spark, [page.format(i) for i in range(8)]) == [f"Story {i} begins. It goes on." for i in range(8)]


def test_text_of_one_page_stays_where_others_repeat(spark):
    page = "<main><div class=x1>{}</div><p>Story {} begins.</main>"
    pages = [page.format("None yet" if i else "An answer", i) for i in range(30)]
    assert page_texts(spark, pages) == ["An answer Story 0 begins.", *(f"Story {i} begins." for i in range(1, 30))]


def test_nearest_vectors_equal_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-1.0, 0.25, 0.5, 1.0]) for _ in range(6)]) for i in range(300)]
    rows += [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (450, [1e9] * 6), (451, [-1e9] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = frame.select("vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    found = vector_search.top_neighbours(vectors, F.col("vec_id") % 50 == 0, shard_rows=20, tile_rows=3, fan_in=2)
    whole = {i: [int(np.floor(x * 256)) for x in v] for i, v in rows if i < 400 or i > 449}
    expected = set()
    for i in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i)[:5]
        expected |= {(i, k + 1, j, -s) for k, (s, j) in enumerate(scores) if -2**63 <= -s < 2**63}
    assert {tuple(r) for r in found.collect()} == expected
    assert vector_search.top_neighbours(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("width", [2, 6, 64])
def test_documents_across_blocks_of_a_token_file(spark, width):
    rng = np.random.default_rng(width)
    files = {f: (rng.random(200) < 0.2).astype("<u2") * 9 for f in "ab"} | {"none": np.zeros(5, "<u2"), "ends": np.array([1, 9], "<u2")}
    rows = [(f, i // width, ids.tobytes()[i:i + width]) for f, ids in files.items() for i in range(0, 2 * len(ids), width)]
    rows.append(("void", 0, None))
    blocks = spark.createDataFrame([(f, b, d and bytearray(d)) for f, b, d in rows], "file string, block long, data binary")
    expected = set()
    for f, ids in files.items():
        ends = [*np.flatnonzero(ids == 9), len(ids)]
        starts = [0, *(e + 1 for e in ends[:-1])]
        expected |= {(f, k, s, e - s) for k, (s, e) in enumerate(zip(starts, ends)) if e < len(ids) or e > s}
    assert {tuple(r) for r in token_counts.count_tokens(blocks, 9).collect()} == expected


def test_token_files_are_read_in_ranges(spark, tmp_path):
    ids = (np.random.default_rng(1).random(500) < 0.1).astype("<u2") * 9
    (tmp_path / "with space").mkdir()
    for name, part in {"a": ids, "b": ids[:7], "void": ids[:0]}.items():
        (tmp_path / "with space" / f"{name}.bin").write_bytes(part.tobytes())
    # Spark would refuse to load any content itself.
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", 1)
    try:
        found = [{tuple(r) for r in token_counts.count_tokens(
            token_counts.read_token_files(spark, f"{tmp_path}/with space", width, 5 * width), 9).collect()} for width in (2, 6, 64, 4096)]
        longest = token_counts.read_token_files(spark, f"{tmp_path}/with space", 64).selectExpr("max(length(data))").first()[0]
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert found[0] == found[1] == found[2] == found[3] and longest == 64
    assert sum(n for file, _, _, n in found[0] if file == "a.bin") == (ids != 9).sum()


def test_pipeline_stages_with_missing_and_repeated_ids(spark):
    import corpus_pipeline

    story = "{0} one day the {0} river rose over the {0} bridge and took the {0} boats along"
    rows = [(None, story.format("a")), (None, story.format("b")), (None, story.format("b")), (1, story.format("c")),
            (1, story.format("c")), (1, story.format("d")), (2, story.format("d")), (3, story.format("a")), (0, story.format("d"))]
    docs = spark.createDataFrame([(i, "en", text, len(text)) for i, text in rows], "doc_id long, lang string, text string, n_chars long")
    lines = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert lines.columns == docs.columns
    assert sorted(map(str, lines.collect())) == sorted(map(str, docs.collect()))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {
        (3, story.format("a")), (None, story.format("b")), (1, story.format("c")), (0, story.format("d"))}
    assert kept.count() == 4


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, data_root):
    import corpus_pipeline
    from postwise.llm.common import store

    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, folder), "stage")
        assert docs.columns == columns and 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_every_stage_takes_odd_rows_and_empty_tables(spark, data_root):
    """Missing ids beside very large ones, and columns that are named like those of the stages."""
    import corpus_pipeline
    from postwise.llm.common import store

    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("key", F.concat(F.lit("k"), "doc_id"))
    docs = docs.withColumns({"component_id": F.lit("c"), "score": F.lit(None).cast("double")})
    labelled = docs.limit(60)
    large = F.when(F.col("doc_id") % 2 == 0, F.col("doc_id") + (1 << 60) + 1)
    odd = store(labelled.unionByName(docs.withColumn("doc_id", large)), "odd-documents")
    texts = {r["key"]: r["text"] for r in odd.collect()}
    for rows in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = store(stage(spark, rows, folder), "stage")
            assert kept.columns == docs.columns
            found = kept.collect()
            assert {r["key"] for r in found} <= texts.keys() and bool(found) == (rows is odd)
            assert all(r["doc_id"] is None or r["doc_id"] % (1 << 60) - (r["doc_id"] > 1 << 60) == int(r["key"][1:]) for r in found)
        packed = {r["doc_id"] for r in corpus_pipeline.STAGES[-1][1](spark, rows, folder).collect()}
        assert packed == {r["doc_id"] for r in rows.select("doc_id").distinct().collect()}
