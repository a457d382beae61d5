"""Main text of the sample pages and of made-up layouts."""

from __future__ import annotations

import html
import re
import time

import numpy as np

from tests.conftest import data_dir
from tests.llm.helpers import saved
from tremor.llm.pages import blocks, fit, main_text, named_labels, page_texts


def test_articles_of_the_sample_pages(spark):
    folder = data_dir("sf0.01")
    raw = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = page_texts(spark, folder).collect()
    assert len(got) == len(raw)
    for r in got:
        article = re.search(r"<article>(.*)</article>", raw[r.page_id], re.S)[1]
        parts = re.split(r"</?(?:p|h1)>", article)
        parts = [" ".join(html.unescape(re.sub("<[^>]*>", " ", p)).split()) for p in parts]
        assert r.text == "\n\n".join(p for p in parts if p)
        assert r.n_chars == len(r.text)


def test_unwanted_parts_inside_an_article(spark, scratch_dir):
    page = """<body><header><p>Site name</p></header><article><h1>A&nbsp;title</h1>
      <p>First <i>part</i> of
      the text.<p>Second &lt;part&gt; of the text, long enough to read.</p>
      <div class="comments"><p>I liked reading this.</p></div><aside>More of this</aside>
      <form><label>Your mail</label></form><script>var x = "<p>no</p>"</script></article>
      <div id="cookie-notice">We use cookies.</div><footer>Imprint</footer></body>"""
    train = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    rows = [(1, "u", page), (2, None, None), (None, "v", ""), (4, "w", "<" * 50_000)]
    odd = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text(odd, fit(train)).collect()}
    assert got[1] == ("A title\n\nFirst part of the text.\n\n"
                      "Second <part> of the text, long enough to read.")
    assert got[2] == got[None] == ""
    assert page_texts(spark, saved(odd.limit(0), scratch_dir, "pages")).count() == 0


def test_blocks_keep_order_and_links():
    texts, paths, links = blocks("<ul><li><a href='x'>one</a><li>two<br>three</ul><p class='a-b'>four")
    assert texts == ["one", "two three", "four"]
    assert paths[2] == ["p", "a", "b"] and np.allclose(links, [1, 0, 0])


def test_only_whole_hidden_elements_are_dropped():
    hidden = "<svg class='a/b'><text>no</text></svg><template>no</template><title>no</title>"
    for tag in ("<svg/>", "<svg viewBox='0 > 1' />", "<svg-icon></svg-icon>", "<title-bar></title-bar>",
                "<template-x>", "<svg>", "<noscript>", "<SVG width=1>"):
        texts = blocks(f"{hidden}<p>One</p>{tag}<p>Two</p><p>Three</p>")[0]
        assert texts == ["One", "Two", "Three"], tag
    assert blocks("<p>One <svg/>two<svg><text>no</text></svg> three</p>")[0] == ["One two three"]


def test_names_around_the_whole_text_do_not_count(spark):
    story = ("<h1>A title</h1><p>First part of the text, long enough to read.</p>"
             "<p class='share-price'>Second part of the text, long enough to read.</p>")
    want = ["A title", "First part of the text, long enough to read.",
            "Second part of the text, long enough to read."]
    comments = "<div class='comments'><article class='comment'><p>I liked it.</p></article></div>"
    nav = "<nav><a href='/'>Home</a></nav>"
    pages = [f"<body class='has-sidebar'>{nav}<article>{story}</article>{comments}</body>",
             f"<body class='sidebar'><main class='no-header'>{nav}<article>{story}</article>{comments}</main></body>",
             f"<body><form>{nav}<article class='widget'>{story}</article>{comments}</form></body>",
             f"<body class='social'><form>{nav}<div>{story}</div><div class='comments'>Good.</div></form></body>"]
    for page in pages:
        texts, paths, _ = blocks(page)
        assert [t for t, y in zip(texts, named_labels(paths)) if y] == want, page
    train = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet")
    odd = spark.createDataFrame([(i, "u", page) for i, page in enumerate(pages[:3])],
                                "page_id long, url string, html string")
    for r in main_text(odd, fit(train)).collect():
        assert r.text == "\n\n".join(want), pages[r.page_id]


def test_long_comments_and_teasers_are_not_the_article(spark):
    post = "<article><h1>A title</h1><p>The post, which is short.</p></article>"
    long = "<p>" + "Something else, and much longer than the post. " * 9 + "</p>"
    for beside in (f"<section class='comments'><article>{long}</article></section>",
                   f"<article class='comment'>{long}</article>", f"<aside><article>{long}</article></aside>"):
        for page in (f"<body>{post}{beside}</body>", f"<body>{beside}{post}</body>",
                     f"<body class='has-sidebar sidebar'>{post}{beside}</body>"):
            texts, paths, _ = blocks(page)
            found = [t for t, y in zip(texts, named_labels(paths)) if y]
            assert found == ["A title", "The post, which is short."], page


def test_stray_quotes_end_with_their_tag():
    assert blocks("<a title='it's'>link</a><p>Two don't lose me.</p><p>Three</p>")[0] == [
        "link", "Two don't lose me.", "Three"]
    assert blocks("<p class=\"a>b\" id = 'c>d'>One</p><p \">Two</p>")[0] == ["One", "Two"]


def test_unclosed_elements_take_linear_time():
    for tag in ("<div>", "<b>", "<div><b>"):
        start = time.process_time()
        assert len(blocks((tag + "x ") * 40_000)[0]) >= 1
        assert time.process_time() - start < 20, tag
