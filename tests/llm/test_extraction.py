"""Main texts of small made-up pages."""

import pytest

from linemill.llm import extraction

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style><script>if (a<b) x="</p>";</script></head>
<body class="no-sidebar"><div id="menu"><a href="/">Home page of the site</a></div><div class="notice">We use cookies here</div>
<div class="col-{n} story"><h1>Title {n}</h1><p>First &amp;   <b>bold</b>
text</p><p>Second<br>line<ul><li>one<li>two</ul><div class="comments"><p>Nice post by a reader</p></div></div>
<form>Sign up <input></form><aside>See also</aside><!-- <p>old</p> --><footer>&copy; me</footer>"""


def text_of(page):
    found = extraction.blocks(page)
    scores = extraction.container_scores(found)
    return extraction.text_at(found, max(scores, key=scores.get) if scores else None)


@pytest.mark.parametrize("page, text", [
    (PAGE.format(n=7), "Title 7\nFirst & bold text\nSecond line\none\ntwo"),
    ("", ""), ("no markup &lt;b&gt;", "no markup <b>"), ("<div", ""), ("<p>a<p>b", "a\nb"), ("a < b and c > d", "a < b and c > d"),
    ("<article><p title='a > b'>x</p><nav>menu</nav>y</article>", "x\ny"), ("<p hidden>no</p><p>yes", "yes"),
    ('<article class="post category-social tag-search"><p>x</p></article><p class="alert">no</p>', "x"),
    ('<div class="search-results"><article><p>x</p></article></div>', "x"), ('<div id="comments"><article class="comment">no</article></div><article>x</article>', "x"),
    ("<p>a<svg/>b</p><p>c<svg><text>no</text></svg>d", "ab\ncd"), ("<p>a<noscript>b", "ab"), ("<p>a<script>b", "a"),
    ('<p title="The hidden valley">x</p><div aria-hidden="false">y</div>', "x\ny"),
    ('<p>a <button>Buy</button><select><option>1<option>2</select><span class="share">Tweet <b>it</b></span>b</p>', "a b"),
    ("<p>a</p><dialog>Wait</dialog><menu><li>Cut</menu><p>b", "a\nb"), ('<p>a <span class="tag search-term">b</span></p>', "a b"),
    ("<script>var x = '<p>'", ""), ("<p>it's <i>fine</i></p>" * 2, "it's fine\nit's fine"),
])
def test_page_text(page, text):
    assert text_of(page) == text


def test_deep_and_long_pages_take_linear_time():
    assert text_of("<div>" * 3000 + "deep") == "deep"
    assert len(text_of("<p>word " * 100_000)) == 100_000 * 5 - 1
    assert text_of("<a href='" * 20_000 + "x") == ""


def test_hosts_agree_on_a_path(spark):
    """A page with little text of its own follows the other pages of its host."""
    short = PAGE.format(n=9).replace("First", "1").replace('class="notice"', 'class="x"').replace("cookies here", "long text here " * 20)
    rows = [(n, "https://A.example/x", PAGE.format(n=n).replace("First", "First " * 40)) for n in range(6)]
    rows += [(9, "http://a.example:80/y", short), (10, None, None), (10, None, None), (11, "https://b.example", ""), (12, "bad url", "<p>z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS paths", "3 AS text")
    got = {r.page_id: r.text for r in extraction.main_texts(pages).collect()}
    assert got[9].startswith("Title 9\n1 & bold text")
    assert "long text here" not in got[9]
    assert (got[10], got[11], got[12]) == ("", "", "z")
    assert extraction.main_texts(pages).count() == len(rows)
    assert extraction.main_texts(pages.limit(0)).count() == 0


def test_host_with_several_templates(spark):
    """Most articles stand directly in body; the other templates still keep to their container."""
    text, legal = "<p>" + "Article text " * 40 + "</p>", '<div class="legal">All rights reserved</div>'
    made = [f"<body>{text}" for _ in range(40)]
    made += [f'<body><div class="{kind}">{text}</div>{legal}' for kind in ("story", "post", "entry", "recipe", "review", "guide") for _ in range(3)]
    pages = spark.createDataFrame([(n, "https://a.example/", page) for n, page in enumerate(made)], "page_id long, url string, html string")
    assert {r.text for r in extraction.main_texts(pages).collect()} == {("Article text " * 40).strip()}
