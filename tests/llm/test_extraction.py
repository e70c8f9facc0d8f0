import html
import math
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dialweave.llm import queries
from dialweave.llm.extraction import regions
from dialweave.llm.extraction.lines import parse
from dialweave.llm.extraction.pages import extract_main_text, main_text
from dialweave.llm.extraction.regions import smoothed, two_means_threshold
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tests.support import sort_rows, collect_sorted, tables_folder

# The pages and reader comments in this file are synthetic test data.
BLOCKS = ["A title", generate_text(1, 60), "Short.", generate_text(2, 90), "The end."]
# Only the text-to-tag ratio marks these divs as boilerplate: they have no links or descriptive class names.
NOISE_MARKUP = "".join(
    f'<div class="x{i}"><span><i></i><b>{i}</b></span><img><em>k</em></div>'
    for i in range(4)
)
ARTICLE = (
    f"<h1>{BLOCKS[0]}</h1>"
    + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
    + NOISE_MARKUP
)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{generate_text(i, 3)}</a></li>' for i in range(8))
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>Reader {i}</b><p>{generate_text(i + 10, 70)}</p></div>" for i in range(6)
)
NOTICE = generate_text(3, 30)

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<aside><p>{NOTICE}</p></aside></main><footer>{NOTICE}</footer>",
    "named boxes": f'<div id="cookie-bar">{NOTICE}</div><div class="post">{ARTICLE}</div>'
    f'<div class="userComments">{COMMENTS}</div>',
    "nameless boxes": f'<div class="a">{LINKS}</div><div class="b">{ARTICLE}</div><div class="c">{LINKS}</div>'
    f'<div class="d">{COMMENTS}</div><div class="e">{NOTICE}</div>',
    "boxes without attributes": f"<div>{NOTICE}</div><div>{LINKS}</div><div>{ARTICLE}</div><div>{LINKS}</div>"
    f"<div>{COMMENTS}</div><div>{NOTICE}</div>",
    "no boxes": f'{LINKS}{ARTICLE}{LINKS}<div class="z">2024 Example</div>',
    "a table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<tr><td>2024 Example</table>",
    "paragraphs as boxes": f"<div>{LINKS}</div><div>{ARTICLE.replace('p>', 'div>')}</div><div>{LINKS}</div>",
    "paragraphs by line breaks": f"<div>{LINKS}</div><div>{'<br> <br/>'.join(BLOCKS)}</div>",
    "sections": f"<div>{LINKS}</div><div><h1>{BLOCKS[0]}</h1><section><p>{BLOCKS[1]}<p>{BLOCKS[2]}</section>"
    f'<div class="ad">{NOTICE}</div><section><p>{BLOCKS[3]}<p>{BLOCKS[4]}</section></div>',
    "a form around the page": f"<form><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "misleading names": f'<body class="sidebar"><div class="content-sidebar"><div class="tag-ads">{ARTICLE}</div>'
    f'<div class="sidebar">{NOTICE}</div></div>',
    "furniture in the article": f"<article><header><h1>{BLOCKS[0]}</h1><p>By someone</p></header><p>{BLOCKS[1]}"
    f"<aside>{NOTICE}</aside><p>{BLOCKS[2]}<script>var p = '<p>x</p>'</script><div hidden><p>{NOTICE}</div>"
    f"<p>{BLOCKS[3]}</p>{LINKS}<form><label>{NOTICE}</label></form><p>{BLOCKS[4]}</p>"
    f'<section id="comments">{COMMENTS}</section></article>',
    "comments as articles": f'<article>{ARTICLE}</article><article class="comment"><p>{generate_text(4, 900)}</p></article>',
    "teasers as articles": f'<div>{ARTICLE}</div><div class="q"><article><p>{generate_text(5, 12)}</p></article></div>',
}


def test_query_extracts_article_from_each_sample_page(spark):
    expected = []
    for page in corpus.read_sample_rows("pages", "sf0.01"):
        text_nodes = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted(
        queries.page_texts(spark, tables_folder("sf0.01"))
    ) == sort_rows(expected)


def test_extracts_sample_pages_without_article_element():
    pages = [page["html"] for page in corpus.read_sample_rows("pages", "sf0.1")]
    assert [main_text(page.replace("article>", "div>")) for page in pages] == list(
        map(main_text, pages)
    )


def test_most_layouts_fail_without_smoothed_ratios(monkeypatch):
    monkeypatch.setattr(regions, "smoothed", lambda values, sigma: np.ones(len(values)))
    assert (
        sum(main_text(page).split("\n\n") != BLOCKS for page in LAYOUTS.values())
        >= len(LAYOUTS) - 2
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Tab</title><style>p {{}}</style></head>{LAYOUTS[layout]}</html>"
    assert main_text(page).split("\n\n") == BLOCKS
    assert main_text(page.replace("><", ">\n  <")).split("\n\n") == BLOCKS


ONE, TWO, THREE = (generate_text(seed, 40) for seed in (20, 21, 22))
EDGE_CASE_PAGES = {
    "a class that tells of comments": (
        f'<article class="post comments-open"><p>{ONE}<p>{TWO}</article>',
        [ONE, TWO],
    ),
    "an id that tells the topic": (
        f'<article id="post-social-security"><p>{ONE}<p>{TWO}</article>',
        [ONE, TWO],
    ),
    "a form and no title": (
        f"<form>{LINKS}<article><p>{ONE}<p>{TWO}<p>{THREE}</form>",
        [ONE, TWO, THREE],
    ),
    "sections named for their topics": (
        f'<article><h1>T</h1><section id="discussion"><p>{ONE}</section><section id="side-effects"><p>{TWO}</section>'
        '<section id="related-work"><h2>Related work</h2><p>None.</section></article>',
        ["T", ONE, TWO, "Related work", "None."],
    ),
    "a short intro and the rest": (
        f"<h1>T</h1><div class=intro><p>{ONE}</div><div class=rest><p>{TWO}<p>{THREE}</div>",
        ["T", ONE, TWO, THREE],
    ),
    "a long intro and the rest": (
        f"<div><h1>T</h1><div class=intro><p>{ONE}<p>{TWO}</div><div class=rest><p>{THREE}<p>End.</div></div>",
        ["T", ONE, TWO, THREE, "End."],
    ),
    "an intro that holds the title": (
        f"<div><div class=intro><h1>T</h1><p>{ONE}<p>{TWO}</div><div class=rest><h2>U</h2><p>{THREE}</div></div>",
        ["T", ONE, TWO, "U", THREE],
    ),
    "a table of contents after the intro": (
        f"<div><h1>T</h1><div class=intro><p>{ONE}</div>{LINKS}<div class=rest><p>{TWO}<p>{THREE}</div></div>",
        ["T", ONE, TWO, THREE],
    ),
    "furniture between the parts": (
        f"<div><h1>T</h1><div class=share>{LINKS}</div><div class=a><p>{ONE}<p>{TWO}</div><aside>{COMMENTS}</aside>"
        f'<div class=b><p>{THREE}<div id="div-gpt-ad-1">Advert</div></div></div>',
        ["T", ONE, TWO, THREE],
    ),
    "a nameless sidebar and thread": (
        f"<div class=a><h2>T</h2><p>{ONE}<p>{TWO}</div><div class=b>{COMMENTS}</div><div class=c><p>{NOTICE}{LINKS}",
        ["T", ONE, TWO],
    ),
    "code in boxes": (
        f"<article><p>{ONE}<pre>{'<div><b>x</b> <i>=</i></div>' * 5}</pre><div class=css-1ad3f><p>{TWO}",
        [ONE, *["x ="] * 5, TWO],
    ),
    "a lead in the header": (
        f'<article class="post"><header><h1>T</h1><p>By A. Name<p>{ONE}</header><p>{TWO}<p>{THREE}</article>',
        ["T", ONE, TWO, THREE],
    ),
    "an item that is a link": (
        f'<article><p>{ONE}<ul><li>plain<li><a href="/x">linked</a></ul></article>',
        [ONE, "plain", "linked"],
    ),
    "a lone link amid text": (
        f'<article><p>{ONE}<ul><li><a href="/x">linked</a></ul><p>{TWO}',
        [ONE, "linked", TWO],
    ),
    "a comment in code": (
        f'<article><p>{ONE}<pre><span class="hljs-comment"># a long note</span> <span class="comment">#</span> x</pre>',
        [ONE, "# a long note # x"],
    ),
    "an advert in a paragraph": (
        f'<article><p>{ONE} <span class="ad">BUY NOW</span> {TWO}',
        [f"{ONE} {TWO}"],
    ),
    "a thread with a doubtful name": (
        f'<article><p>{ONE}<p>{TWO}<div id="discussion">{COMMENTS}</div>',
        [ONE, TWO],
    ),
}


@pytest.mark.parametrize("trap", EDGE_CASE_PAGES)
@pytest.mark.parametrize("element", ["article", "div"])
def test_class_and_id_names_alone_do_not_drop_article_text(trap, element):
    body, expected = EDGE_CASE_PAGES[trap]
    for page in (
        body,
        f"<body><nav>{LINKS}</nav><div>{body}</div></div><footer>{NOTICE}</footer>",
    ):
        assert main_text(page.replace("article", element)).split("\n\n") == expected


def test_normalizes_html_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b &lt;i&gt;\n\t&#233;&#x1F600;&nbsp;un<b>bro</b>ken<br>line <a href=x>link</a><!-- no --> </p>"
    assert main_text(page) == "a&b <i> é😀 unbroken line link"


def test_preserves_article_lists_tables_quotes_and_linked_headings():
    page = (
        f'<article><h2><a href="#a">Part</a></h2><p>{BLOCKS[1]}</p><ul><li>one<li>two</ul>'
        "<table><tr><th>a<td>1</table><blockquote>said</blockquote><pre>x  =\n 1</pre></article>"
    )
    assert main_text(page).split("\n\n") == [
        "Part",
        BLOCKS[1],
        "one",
        "two",
        "a",
        "1",
        "said",
        "x = 1",
    ]


@pytest.mark.parametrize(
    "page",
    ["", " ", "<body></body>", LINKS, f"<nav>{LINKS}</nav><footer>{NOTICE}</footer>"],
)
def test_page_without_article_returns_empty_text(page):
    assert main_text(page) == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><b>" * 20_000 + "deep") == "deep"
    assert main_text("<div>line of text" * 5000).count("line") == 5000
    assert main_text(f"<p>{BLOCKS[1]}" * 20_000).count("\n\n") == 19_999


FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <h1> </h2> <article> <nav> <svg> <title> <script> <a\thref> <br> <![x"


@given(
    st.lists(
        st.sampled_from(
            [
                *FRAGMENTS.split(),
                "<!--",
                "<",
                "&#",
                "&#" + "9" * 5000,
                "<b hidden>",
                "x ",
                "</>",
            ]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


def test_parse_counts_tags_and_non_link_characters_per_line():
    lines, _ = parse('<div><p>ab <a href="x">cd</a></p><p>efg</p></div>')
    assert [(line.text, line.tags, line.plain) for line in lines] == [
        ("ab cd", 5, 3),
        ("efg", 2, 3),
    ]


def test_smoothing_keeps_low_density_line_between_dense_lines():
    density = smoothed(
        np.array([0, 0, 0, 0, 0, 5, 5, 5, 1, 5, 5, 5, 0, 0, 0, 1, 0, 0]), 1.0
    )
    assert np.flatnonzero(density >= two_means_threshold(density)).tolist() == list(
        range(5, 12)
    )


@given(st.lists(st.floats(0, 9), min_size=1, max_size=30))
def test_smoothing_and_threshold_match_reference(values):
    def sum_squared_errors(cluster):
        return sum((value - sum(cluster) / len(cluster)) ** 2 for value in cluster)

    gaussian_kernel = {
        offset: math.exp(-offset * offset / 2) for offset in range(-3, 4)
    }
    indices = range(len(values))
    expected = [
        sum(values[j] * gaussian_kernel.get(j - i, 0) for j in indices)
        / sum(gaussian_kernel.values())
        for i in indices
    ]
    assert smoothed(np.array(values), 1.0).tolist() == pytest.approx(expected)
    ordered = sorted([*values, 0])
    threshold = two_means_threshold(np.array(values))
    costs = [
        (
            sum_squared_errors(ordered[:split]) + sum_squared_errors(ordered[split:]),
            ordered[split],
        )
        for split in range(1, len(ordered))
    ]
    assert min(
        cost for cost, candidate in costs if candidate == threshold
    ) == pytest.approx(min(costs)[0], abs=1e-9)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (None, "plain words", "old"),
        (3, ARTICLE, "old"),
        (3, ARTICLE, "old"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    result_rows = extract_main_text(corpus.with_colliding_columns(pages_df)).collect()
    article_text = "\n\n".join(BLOCKS)
    expected = [
        (None, "plain words"),
        (1, ""),
        (2, ""),
        (3, article_text),
        (3, article_text),
    ]
    assert sort_rows((row.page_id, row.text) for row in result_rows) == expected
    corpus.assert_colliding_columns_preserved(result_rows)
    assert extract_main_text(pages_df.limit(0)).collect() == []
