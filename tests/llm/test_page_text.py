"""Main text of made-up pages: templates found from the pages of a host, and markup of all kinds."""

from __future__ import annotations

from orderlake.llm.page_text import main_text, page_texts

PAGES = "page_id long, url string, html string"


def text_of(html):
    return main_text(html, set(), set())


def test_markup():
    cases = {
        "": "",
        "plain &amp; simple": "plain & simple",
        "a<b>b</b>c <br>d<p>e<p>f": "abc d e f",
        "<p>x&nbsp;&lt;b&gt;\n\t y</p>": "x <b> y",
        '<script>var t="</p><p>no";</script><p>yes</p><style>p{}</style><!-- <p>no</p> -->': "yes",
        "<p>a<script>never closed": "a",
        '<p title="a > b">kept</p><p title="open>kept too</p>': "kept kept too",
        "<p>1 < 2 and a<3</p>": "1 < 2 and a<3",
        "<article><header><h1>Head</h1></header><p>Body</p><footer>no</footer></article><div>no</div>": "Head Body",
        "<header>no</header><div class='cookie-notice'>no</div><div id=comments><article>no</article></div><p>text</p>": "text",
        "<form><input value=no><label>no</label></form><main><h1>T</h1><article>A</article></main><aside>no</aside>": "T A",
        "<body class='with-sidebar'><form action=x><article>inside a form</article></form>": "inside a form",
        "<div class=adventure>kept</div><ul><li>one<li>two</ul>": "kept one two",
        "<nav>only a menu</nav>": "",
        "</p></div><p>stray ends</p></article>": "stray ends",
    }
    for html, expected in cases.items():
        assert text_of(html) == expected, html
    assert text_of("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"
    assert text_of("<p " + "a='" * 20000) == ""


def page(i, host="news.example.org"):
    """A page of one template without any telling element or class name."""
    story = "".join(f"<p>Story {i} has <a href=x>part</a> {k} of many words.</p>" for k in range(i % 4 + 1))
    menu = "".join(f"<a href=/{k}>Topic {i + k}</a> " for k in range(5))
    html = f"<html><body><div class=x1>Daily paper</div><div class=x2>{menu}</div><div class=x3><h2>Title {i}</h2>{story}" \
           f"<p>All rights reserved.</p></div><div class=x4>Printed in <b>Town</b></div></body></html>"
    parts = " ".join(f"Story {i} has part {k} of many words." for k in range(i % 4 + 1))
    return (f"https://{host}/{i}", html), f"Title {i} {parts} All rights reserved."


def test_template_of_a_host(spark):
    made = [page(i) for i in range(12)]
    rows = [(i, *row) for i, (row, _) in enumerate(made)]
    found = {r.page_id: r for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()}
    for i, (row, text) in enumerate(made):
        assert (found[i].url, found[i].text, found[i].n_chars) == (row[0], text, len(text))


def test_copies_are_no_template(spark):
    (url, html), text = page(3, "copies.example.org")
    html = html.replace("<div class=x3>", "<article>").replace("</div><div class=x4>", "</article><div class=x4>")
    rows = [(i, url, html) for i in range(50)]
    assert {r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()} == {text}


def test_odd_rows(spark):
    rows = [(1, None, "<p>no address</p>"), (2, "not a url", "<p>odd</p>"), (3, "http://a.example/", None), (3, "http://a.example/", None),
            (4, "http://a.example/%%", ""), (5, "http://[", "<p>x</p>")]
    docs = spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as host", "2 as text", "3 as fixed")
    assert sorted((r.page_id, r.text) for r in page_texts(docs).collect()) == [(1, "no address"), (2, "odd"), (3, ""), (3, ""), (4, ""), (5, "x")]
    assert page_texts(spark.createDataFrame([], PAGES)).count() == 0
