"""Main texts of made-up web pages, with and without names that tell furniture from text."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.site_text import _Page, main_texts

SCHEMA = "page_id long, url string, html string, host string, codes string, text string"


def text_of(html: str) -> str:
    return _Page(html).main_text(frozenset())


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("plain  words\n here", "plain words here"),
        ("<p>one<p>two <b>bold<br>three<p>four</b>", "one\ntwo bold three\nfour"),
        ("<p>a &lt;b&gt; &amp;amp; caf&eacute;&nbsp;&#8211; x</p>", "a <b> &amp; café – x"),
        ("<script>var t='</p>'; if (a<b) x()</script><style>p{}</style><p>kept", "kept"),
        ("<title>T</title><nav><ul><li>Home<li>News</ul></nav><article><h1>Head</h1>body</article><footer>f", "Head\nbody"),
        ("<article><header><h1>Head</h1></header><p>body<div class='share-bar'>share</div>more</article>", "Head\nbody\nmore"),
        ("<div id='comments'><article>first!</article></div>", "first!"),
        ("<article>story</article><div id='comments'><article>first!</article></div>", "story"),
        ("<form class='page menu'><article>story</article><input value='q'></form>", "story"),
        ("<div class='cookieNotice'>We use cookies</div><div>story</div>", "story"),
        ("<div hidden>x</div><p style='display: none'>y</p><p>z", "z"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "ab\nc"),
        ("<![if IE]>a<![endif]><![CDATA[x]]>b<!-- c --><?php d ?>e</nothing></p>", "abe"),
        ("<head><meta charset=utf-8><p>head without an end", "head without an end"),
        ("<p>cut off in a tag <a href='", "cut off in a tag"),
    ],
)
def test_text_of_one_page(html, text):
    assert text_of(html) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "<p>", "</p>", "<!", "<![", "<!--", "-->", "&", "&#", "x", " ", "<b", "'", '"', "</", "<li>", "<ul>", "</ul>", "<?", "<script>"]), max_size=30))
def test_broken_markup_has_a_text(parts):
    assert text_of("".join(parts)) == text_of("".join(parts))


def unnamed_page(dice: random.Random, links: str, story: list[str]) -> str:
    paragraphs = "".join(f"<p>{s}</p>" for s in story)
    return f"<body><div><ul><li><a href='/'>{links}</a><li>News</ul></div><div>{paragraphs}</div><div>All rights reserved {dice.choice('ab')}</div>"


def test_branches_that_pages_share_are_cut(spark):
    dice = random.Random(8)
    rows, want = [], {}
    for i in range(60):
        story = [f"Story {i} " + " ".join(dice.choices(["red", "green", "blue"], k=9)) for _ in range(dice.randint(1, 9))]
        rows.append((i, f"https://News.example.com/{i}", unnamed_page(dice, "Home", story), "x", "x", "x"))
        want[i] = "\n".join(story)
    # Too few pages to tell, pages all alike, and an article that comes again and again.
    rows += [(100, "http://small.example.com", unnamed_page(dice, "Home", ["one"])[:-1] + "a", "x", "x", "x")]
    rows += [(200 + i, "http://same.example.com/", "<div>same words</div>", "x", "x", "x") for i in range(9)]
    rows += [(300 + i, "http://copy.example.com/", "<div>top</div><article>same story</article>", "x", "x", "x") for i in range(9)]
    rows += [(None, None, None, None, None, None), (400, None, "<p>no host", None, None, None), (400, None, "<p>no host", None, None, None)]
    found = main_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    texts = {r.page_id: r.text for r in found}
    assert {i: texts[i] for i in want} == want
    assert texts[100].startswith("Home\nNews\none\nAll rights")
    assert {texts[200 + i] for i in range(9)} == {"same words"}
    assert {texts[300 + i] for i in range(9)} == {"same story"}
    assert texts[None] == "" and texts[400] == "no host"


def test_no_pages_and_long_pages(spark):
    table = spark.createDataFrame([(1, "http://a", "<article>" + "<p><b>word &amp; " * 50_000, "", "", "")], SCHEMA)
    assert main_texts(table).first().text == "\n".join(["word &"] * 50_000)
    assert main_texts(table.limit(0)).collect() == []
