"""Tests for main text extraction from HTML. All pages and their user comments are synthetic."""

import html
import re

import numpy as np
import pytest

from daybook.llm.extraction import extract_main_text, train_labeller
from daybook.llm.html_blocks import extract_text_blocks
from daybook.llm.lstm import SequenceLabeller
from daybook.llm.queries import page_main_texts
from tests.llm.corpora import (
    generate_text,
    read_parquet_rows,
    table,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id bigint, html string"
MENU = "<ul>" + '<li><a href="/x">Section</a>' * 5 + "</ul>"

# Layouts absent from the training data. Each takes a title, an article and three boilerplate texts.
LAYOUTS = {
    "semantic": f"""<header><h1>The Site</h1><nav>{MENU}</nav></header>
        <div id="cookie-banner"><p>{{2}}</p><button>OK</button></div>
        <main><article><header><h1>{{0}}</h1></header>{{1}}
        <div class="ad-slot">{{3}}</div></article>
        <section id="comments"><h2>2 comments</h2><article><p>{{3}}</p></article>
        <article><p>{{4}}</p></article></section></main><aside><p>{{4}}</p></aside>
        <form><p>{{2}}</p><input></form><footer><p>{{2}}</p></footer>""",
    "named": f"""<body class="has-sidebar"><div id="page"><div class="topNav">{MENU}</div>
        <div class="row"><div class="col sidebar"><h3>More</h3><p>{{2}}</p>{MENU}</div>
        <div class="col"><div class="post"><h1>{{0}}</h1><div class="post-body">{{1}}</div></div>
        <div class="comment-list"><div class="item"><b>Reader</b><p>{{3}}</p></div></div>
        </div></div><div class="site-footer">{{4}}</div></div>""",
    "bare": f"""<div class="x1">{MENU}</div><div class="x2">
        <div class="x3"><h1>{{0}}</h1>{{1}}</div>
        <div class="x4"><h3>More</h3>{MENU}</div></div><div class="x5">&copy; {{2}}</div>""",
}


@pytest.fixture(scope="module")
def labeller(spark, small):
    return train_labeller(spark.read.parquet(f"{small}/pages.parquet"))


def extract_article_text(page):
    parts = re.split("</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1])
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
    )
    return "\n".join(filter(None, texts))


def collect_extracted_texts(spark, labeller, pages):
    result = extract_main_text(table(spark, enumerate(pages), PAGES_SCHEMA), labeller)
    return [row.text for row in sorted(result.select("page_id", "text").collect())]


def test_query_extracts_every_article(spark, medium):
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in read_parquet_rows(medium, "pages")
    ]
    assert sorted(page_main_texts(spark, medium).collect()) == sorted(expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalises_to_unseen_layouts(spark, labeller, layout):
    pages, expected = [], []
    for n in range(40):
        title, *boilerplate = generate_text(n, 6), *(
            generate_text(f"{n} {k}", 12 * k) for k in (1, 2, 3)
        )
        body = [
            generate_text(f"{n}/{k}", 5 + (60 + 37 * k) % 90) + "."
            for k in range(2 + n % 9)
        ]
        pages.append(
            LAYOUTS[layout].format(title, "<p>" + "<p>".join(body), *boilerplate)
        )
        expected.append("\n".join([title, *body]))
    assert (
        np.mean(np.equal(collect_extracted_texts(spark, labeller, pages), expected))
        >= 0.95
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<P>a<b>b</B> \n c&nbsp;&amp;lt;&#x41;&#0066;<p>d<br>e",
            ["ab c &lt;AB", "d", "e"],
        ),
        ('<script>"</p><p>"</script><!-- <p>x --><title>t</title>1 < 2', ["1 < 2"]),
        ('<p title="a>b" data-x=it\'s>c</div></p></p>d<style>e', ["c", "d"]),
        ("<ul><li>a<li>b</ul><table><td>c<td>d<tr><td>e", list("abcde")),
        ("&#" + "9" * 5000 + "; <p", ["�"]),
    ],
)
def test_extracts_leaf_text_blocks(page, blocks):
    assert [block.text for block in extract_text_blocks(page)] == blocks


def test_edge_case_pages(spark, labeller):
    paragraphs = [generate_text(n, 30) for n in range(5000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>End</footer>"
    nested_page = "<div>" * 20_000 + f"<article><p>{paragraphs[0]}"
    pages = [
        None,
        "",
        "<html></html>",
        "<a " * 50_000,
        "<!--" * 50_000,
        long_page,
        nested_page,
        nested_page,
    ]
    expected = [""] * 5 + ["\n".join(paragraphs), paragraphs[0], paragraphs[0]]
    assert collect_extracted_texts(spark, labeller, pages) == expected
    extra_columns_df = with_clashing_columns(
        table(spark, [(None, None)], PAGES_SCHEMA)
    ).selectExpr("*", "1 as text")
    assert extract_main_text(extra_columns_df, labeller).collect() == [
        (*extra_columns_df.first()[:-1], "")
    ]


def test_empty_table(spark):
    pages = table(spark, [], PAGES_SCHEMA)
    assert extract_main_text(pages, train_labeller(pages, layouts=20)).count() == 0


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = SequenceLabeller(5, width=4, memory=3)
    model.weights = {
        name: rng.normal(size=param.shape) for name, param in model.weights.items()
    }
    batch = (
        rng.normal(size=(6, 2, 5)),
        np.arange(6)[:, None] < [6, 4],
        rng.random((6, 2)) < 0.5,
    )
    loss, gradients = model.loss(*batch)
    for name, weights in model.weights.items():
        delta = 1e-7 * rng.normal(size=weights.shape)
        weights += delta
        assert model.loss(*batch)[0] - loss == pytest.approx(
            (gradients[name] * delta).sum(), 1e-3
        )
        weights -= delta


def test_labeller_uses_bidirectional_context():
    """Only elements between two markers are positive, and their own features do not identify them."""
    rng = np.random.default_rng(0)
    positions = np.arange(16)
    starts = rng.integers(0, 8, (1500, 1))
    ends = rng.integers(8, 16, (1500, 1))
    features = np.stack(
        [positions == starts, positions == ends, starts + positions >= 0], -1
    ).reshape(-1, 3)
    labels = ((starts < positions) & (positions < ends)).ravel()
    features = features.astype(np.float32)
    n_train = 1200 * 16
    model = SequenceLabeller(3).fit(
        features[:n_train], np.full(1200, 16), labels[:n_train]
    )
    assert (model.label(features[n_train:], np.full(300, 16)) == labels[n_train:]).all()
