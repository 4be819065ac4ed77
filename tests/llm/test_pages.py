"""Main texts of small made-up web pages."""

import pytest

from modulake.llm.page_blocks import page_blocks
from modulake.llm.page_text import main_texts

SHELL = """<!DOCTYPE html><html><head><title>No &amp; text</title><style>p{}</style><script>var t="</p><article>";</script></head>
<body class="menu-open"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li>More</ul></nav><div class="cookie-notice">We use cookies</div>%s
<aside>Beside</aside><form>Search <input></form><footer>&copy; Us</footer></body></html>"""


@pytest.mark.parametrize(("html", "text"), [
    ("<article><h1>A  title</h1><p>One &lt;b&gt;\n two<br>three<p><b>four</b>s &amp five</article>", ["A title", "One <b> two three", "fours & five"]),
    ("<article><header><h2>Top</h2></header>Bare <i>text</i><div class='share-buttons'>Share</div><ul><li>x<li>y</ul><table><tr><td>1<td>2</table></article>", ["Top", "Bare text", "x", "y", "1", "2"]),
    ("<main><article>Own text<section id=comments><p>First!</p></section><article>A reader's view</article></article><p>Not this</p></main>", ["Own text"]),
    ("<main><p>In main</p></main><p>Not in main</p>", ["In main"]),
    ("<div><p>Free text, with <a href=x>one link</a>.</p><p><a href=y>Only a link</a></p></div>", ["Free text, with one link."]),
    ("<article><!-- <p>hidden</p> --><p title='a > b'>1 < 2 <script>if (a < b) x('<p>')</script> and 3 &gt; 2</p><p hidden>Unseen</p></article>", ["1 < 2 and 3 > 2"]),
    ("<article><p>No end", ["No end"]),
    ("<nav><ul><li>never closed<article><p>Text</article>", ["Text"]),
    ("", []),
])
def test_blocks_of_one_page(html, text):
    assert [b.text for b in page_blocks(html)[0]] == text
    if text and html.endswith(("article>", "main>", "div>")) and not html.startswith("<nav>"):
        assert [b.text for b in page_blocks(SHELL % html)[0]] == text


def test_broken_markup_takes_linear_time():
    for piece in ("<a '", "<div>", "</div>", "<!--", "<svg>", "<p", "&amp", "<article>", '<x "<'):
        page_blocks(piece * 50_000)


def test_templates_of_sites(spark):
    """A site's fixed texts go from its articles; texts that are only often repeated stay, and so do sites with few pages or one page many times."""
    article = lambda i: f"<article><p>Story {i} of this site.</p>{'<p>Under a free license.</p>' if i % 2 else ''}<p>Read on in our app!</p><div class=x><a href=1>Older</a> <a href=2>Newer {i}</a></div></article>"
    rows = [(i, f"https://News.example.com/{i}?q=1", article(i)) for i in range(30)]
    rows += [(100 + i, "http://small.example.com/", article(i)) for i in range(5)] + [(200, "http://copies.example.com/", article(1))] * 20
    rows += [(300, None, None), (301, "http://news.example.com/x", ""), (None, "http://news.example.com/y", "<p>Without id</p>")]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS site", "2 AS text", "3 AS fixed")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and found[0].url is not None
    assert all(texts[i] == f"Story {i} of this site." + "\nUnder a free license." * (i % 2) for i in range(30))
    assert all("Read on in our app!" in texts[i] for i in (100, 104, 200))
    assert texts[300] == texts[301] == "" and texts[None] == "Without id"
