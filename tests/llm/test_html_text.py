import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coffer.llm import html_text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("a < b &amp; c", "a < b & c"),
        ("<p>one<p>two <b>th</b>ree\n\tfour", "one\n\ntwo three four"),
        ("<div>a<div>b</div>c</div>d", "a\nb\nc\nd"),
        ("a<br>b<br><br>c", "a\nb\n\nc"),
        ("<ul><li>a<li>b<ol start=9><li>x<li>y</ol></ul>z", "- a\n- b\n\n  9. x\n  10. y\n\nz"),
        ("<table><tr><th>Name<th>Qty<tr><td>kiwi fruit<td>1</table>after", "Name        Qty\nkiwi fruit  1\n\nafter"),
        ("<table><tr><td colspan=2>wide heading<tr><td>a<td>b</table>", "wide heading\na  b"),
        ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e<tr><td>f</table>", "a  b  c\n   d  e\nf"),
        ("<table><tbody><tr><td rowspan=0 colspan=2>a<td>b<tr><td>c<tbody><tr><td>d</table>", "a    b\n     c\nd"),
        ("<table><tr><td>a<table><tr><td>in</table><td>b</table>", "a   b\n\nin"),
        ("<pre>\n a\n  b\n</pre>c", " a\n  b\n\nc"),
        ("x<script>var t='</p>'</script><style>p{}</style><!-- no --><template>no</template>y", "xy"),
        ("<p hidden>no<p style='color:red; display : none'>no<p style='visibility:hidden'>no<p>yes", "yes"),
        ("a<dialog>no</dialog><dialog open>b</dialog>", "a\nb"),
        ("<details>no<summary>more</summary><p>no</details><details open><summary>c</summary>d</details>", "more\nc\nd"),
        ("<ruby>k<rp>(</rp><rt>r</rt><rp>)</rp></ruby><noframes>no</noframes>", "kr"),
        ("<div style='visibility:hidden'>no<b>no</b><p style='visibility: visible'>yes<i>!</i></p>no</div>", "yes!"),
        ("<table><tr><td style='visibility:hidden'>aa<td>b<tr><td>c<td>d</table>", "   b\nc  d"),
        ("</p></div>stray<td>cell</li>", "straycell"),
    ],
)
def test_layout(html, text):
    assert html_text.render(html)[1] == text


def test_title():
    assert html_text.render("<head><title> A &amp;\n B </title></head><body>x")[0] == "A & B"
    assert html_text.render("<body>x")[0] is None


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<head><title>T</title><a href=/>Home</a> page", "Home page"),
        ("<head><title>T</title><font><p>one<div>two</div></font>", "one\n\ntwo"),
        ("<head><meta><link><style>s</style><script>t</script><noscript>n</noscript><li>item", "- item"),
    ],
)
def test_content_ends_an_open_head(html, text):
    assert html_text.render(html)[1] == text


def test_hidden_text_and_structure_below_many_open_elements():
    page = "<div>a<script>var x</script><style>p{}</style><p hidden>no <b>no</b></p><b>b</b>c</div><ul><li>d</ul>"
    assert html_text.render("<font>" * 3_000 + page)[1] == html_text.render(page)[1] == "abc\n\n- d"


def test_deep_and_long_pages_keep_their_text():
    assert html_text.render("<div>" * 20_000 + "deep")[1] == "deep"
    assert html_text.render("<ul><li>" * 3_000 + "deep")[1].endswith("deep")
    assert len(html_text.render("<p>word " * 50_000)[1].split()) == 50_000


tags = st.sampled_from(["p", "div", "b", "li", "ul", "ol", "table", "tr", "td", "th", "pre", "h1", "br", "span", "dl", "dt", "dd", "tbody", "caption", "select", "option"])
piece = st.builds("<{}>".format, tags) | st.builds("</{}>".format, tags) | st.from_regex(r"[a-z]{1,5}", fullmatch=True)


@settings(max_examples=400, deadline=None)
@given(st.lists(piece, max_size=40))
def test_no_visible_text_is_lost(pieces):
    html = "".join(pieces)
    shown = re.sub(r"\s", "", html_text.render(html)[1])
    shown = re.sub(r"\d+\.|-", "", shown)
    assert sorted(shown) == sorted(re.sub(r"<[^>]*>", "", html))


def test_as_a_column(spark):
    rows = spark.createDataFrame([(None, 1), ("<p>x", 2)], "html string, text int").select(html_text.visible_text("html").alias("f"))
    assert [tuple(r) for r in rows.select("f.*").collect()] == [(None, ""), (None, "x")]
    assert rows.limit(0).count() == 0
