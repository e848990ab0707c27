"""Archives, article extraction and piece encoding, on pages and texts made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from quantfold.llm.article import extract_articles
from quantfold.llm.pieces import with_pieces
from quantfold.llm.warc import read_archives, write_archives


def test_archives_give_all_pages_back(spark, scratch):
    rows = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "http://a/4", ""),
            (5, "http://a/5", "x" * 600_000), (6, "http://a/6", "\r\n\r\nWARC/1.1")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    bundles = write_archives(pages, f"{scratch}/archives", frame_bytes=100)
    got = {r.page_id: r for r in read_archives(bundles).collect()}
    stored = {r.page_id: bytes(r.payload).decode() for r in got.values()}
    for page_id, _, html in rows:
        r = got[page_id]
        assert r.payload_bytes == len((html or "").encode())
        assert stored[r.refers_to or page_id] == (html or "")
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {1: 2, 3: 4}
    assert read_archives(write_archives(pages.where("false"), f"{scratch}/none")).count() == 0


def test_articles(spark):
    frame = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div>"
             "%s<section id=comments><p>First!</p></section><footer>&copy; us</footer></body></html>")
    story = "<p>Fish &amp;\n  <b>chi</b>ps<br>now</p><script>var a='</p>'</script>"
    rows = [(k, f"http://h.example/{k}", frame % f"<article><h1>Title {k}</h1>{story if k == 3 else f'<p>Dish {k}</p>'}</article>")
            for k in range(6)]
    rows += [(10 + k, f"http://plain.example/{k}", frame % f"<div><p>Welcome to our site</p><p>Story {k} goes on</p></div>") for k in range(6)]
    rows += [(20, None, None), (21, "", "no markup &lt;here&gt;")]
    got = {r.page_id: r for r in extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == len(rows)
    assert got[3].text == "Title 3 Fish & chips now" and got[3].n_chars == 24
    assert got[12].text == "Story 2 goes on"
    assert got[20].text == "" and got[21].text == "no markup <here>"


def texts_of(spark, pages, partitions=2):
    rows = [(k, f"http://h.example/{k}", page) for k, page in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(partitions)
    return [r.text for r in extract_articles(frame).orderBy("page_id").collect()]


def test_template_texts_inside_articles(spark):
    page = "<body><article><h1>Title {0}</h1>{1}<p>Story {0} goes on.</p>{2}<p>Read our other stories</p></article></body>"
    pages = [page.format(k, "<h2>Introduction</h2>" if k else "<h2>Start</h2><h2>More</h2>",
                         "<p>Join the club today</p>" if k < 9 else "") for k in range(10)]
    # a heading that most pages happen to share is a class of one word and stays
    assert texts_of(spark, pages)[4] == "Title 4 Introduction Story 4 goes on."


def test_copies_of_an_article_keep_their_text(spark):
    menu, footer = "<ul class='top'><li><a href=/>Home</a></li></ul>", "<p>All rights reserved by us</p>"
    story = "<p>The same long story.</p><p>It has two paragraphs.</p>"
    marked = [f"<body>{menu}<article>{story}</article>{footer}</body>"] * 6
    assert texts_of(spark, marked) == ["The same long story. It has two paragraphs."] * 6
    # near copies differ in their titles, and one page in all
    near = [f"<body>{menu}<article><h1>Title {k}</h1>{story}</article>{footer}</body>" for k in range(8)]
    near.append(f"<body>{menu}<article><h1>Other</h1><p>Another text.</p></article>{footer}</body>")
    assert texts_of(spark, near) == [f"Title {k} The same long story. It has two paragraphs." for k in range(8)] + ["Other Another text."]
    # without a marked article, copies are told from the template by the other pages of the host
    plain = [f"<body>{menu}<div>{story if k < 6 else f'<p>Text {k} is new.</p>'}</div>{footer}</body>" for k in range(8)]
    assert texts_of(spark, plain) == ["The same long story. It has two paragraphs."] * 6 + ["Text 6 is new.", "Text 7 is new."]


def test_blocks_are_judged_whole(spark):
    pages = [f"<article><h1>Title {k}</h1><p>Story {k} told by <b>Author {k}</b>.</p></article>" for k in range(8)]
    assert texts_of(spark, pages) == [f"Title {k} Story {k} told by Author {k}." for k in range(8)]


def test_pages_without_rows_and_with_other_columns(spark):
    frame = spark.createDataFrame([(1, "http://a/1", "<p>x</p>", "y")] * 2, "page_id long, url string, html string, host string").withColumn("fixed", F.lit(1))
    assert [r.text for r in extract_articles(frame).collect()] == ["x", "x"]
    assert extract_articles(frame.where("false")).count() == 0


def test_names_of_elements_around_the_article(spark):
    pages = ["<body class='has-sidebar'><div class='content-with-sidebar'><article class='post comments-open'>"
             "<div class='entry-header'><h1>One</h1></div><p>Text.</p><div class='share-buttons'>Tweet</div></article></div></body>",
             "<div class='modal'><article class='notice'><p>Two</p></article><div class='site-footer'>Us</div></div>",
             "<main><article class='notice'>Three</article><p>End</p><article class='comment'>First!</article></main>",
             "<div class='with-menu'><p>Four</p><div class='cookie-notice'>Cookies</div></div>"]
    assert texts_of(spark, pages) == ["One Text.", "Two", "Three End", "Four"]


def test_template_of_pages_in_many_tasks(spark):
    pages = [f"<div><p>Welcome to our site</p><p>Story {k} goes on</p></div>" for k in range(8)]
    assert texts_of(spark, pages, 8) == texts_of(spark, pages, 1) == [f"Story {k} goes on" for k in range(8)]


def test_pieces_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    model = os.path.join(folder, "piece_bpe_32k.model")
    texts = ["", None, " ", "\n", "Hello  world\n  x\t é　Ａﬁ a 𝒳 ", "antidisestablishmentarianism of   unbelievable things",
             "x" * 2000 + "he" * 300, "f(x) = x**2; 12,345 dogs!", "Schöne Grüße aus Köln, señor"]
    rows = with_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert {r.doc_id: list(r.pieces) for r in rows} == {k: library.encode(t or "") for k, t in enumerate(texts)}
    assert all(r.round_trip for r in rows)
