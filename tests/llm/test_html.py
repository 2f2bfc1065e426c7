"""Tests for main-text extraction, using synthetic pages with layouts the decision tree was not trained on."""

import random
import re

import numpy as np
import pytest

from barflow.llm.__main__ import main
from barflow.llm.decision_tree import Tree, grow_tree
from barflow.llm.html_blocks import FEATURES, text_blocks
from barflow.llm.html_extraction import fit_block_tree, layout_examples, main_text
from barflow.sources.tables import read_output
from tests.comparing import as_pandas, as_tuples
from tests.llm.corpus import generate_prose, table

PAGES_SCHEMA = "page_id long, html string"
# Placeholders: {+n} expands to n words of article text, and {-n} to n words of boilerplate.
PAGE_TEMPLATES = (
    """<!DOCTYPE html><head><title>{-5}</title><style>p{margin:0}</style><script>var t="</p>"</script></head>
    <nav><ul><li><a href=/>{-1}<li><a href=/>{-1}</ul></nav><!-- {-3} --><div class="ad">{-40}</div>
    <article><h1>{+4}</h1><p><b>{+30}<br><p>{+1}</p><p>{+12}</article><footer>&copy; {-50}""",
    """<body class="has-sidebar"><div id="siteHeader"><h1>{-2}</h1></div><div class="wrap"><div class="story-body">
    <h1>{+7}</h1><p>{+44}</p><div class="advert"><p>{-30}</p></div><p>{+9} <a href=/>{+4}</a> {+8}</p></div>
    <ol class="commentlist"><li><article><p>{-120}</p></article></ol></div>""",
    """<form id="page"><div><a href=/>{-1}</a> | <a href=/>{-2}</a></div><div><h1>{+6}</h1><p>{+80}</p><h3>{+2}</h3>
    <p>{+60}</p></div><div><a href=/>{-2}</a> {-3}</div></form>""",
    """<div role="dialog"><p>{-30}</p><button>{-1}</button></div><main><article><header><h1>{+5}</h1></header>
    <p>{+25}</p><p hidden>{-20}</p><ul><li>{+3}<li>{+2}</ul><form><p>{-15}</p><textarea>{-4}</textarea></form>
    <footer>{-8}</footer></article><aside><article><p>{-60}</p></article></aside></main>""",
    """<div class="c1"><a href=/>{-1}</a> <a href=/>{-1}</a> <a href=/>{-1}</a></div><div class="c2">{-14}</div>
    <div class="c3"><h1>{+8}</h1><p>{+55}</p><p>{+4}</p><p>{+70}</p></div>
    <div class="c4"><div><p>{-22}</p></div><div><p>{-35}</p></div></div><div class="c5">{-9}</div>""",
    """<main><article><div class="post-header"><h1>{+6}</h1></div><div>{+50}</div><div>{+7}</div></article>
    <section><article><b>{-1}</b><p>{-25}</p></article><article><b>{-1}</b><p>{-18}</p></article></section></main>""",
)


@pytest.fixture(scope="module")
def tree(spark) -> Tree:
    return fit_block_tree(layout_examples(spark))


def extract_page_texts(spark, tree: Tree, pages: list[str | None]) -> list[str]:
    texts_df = table(spark, enumerate(pages), PAGES_SCHEMA).select(
        "page_id", main_text(tree).alias("text")
    )
    return as_pandas(texts_df, "page_id")["text"].tolist()


def test_extracts_only_article_text(spark, tree):
    rng, pages, articles = random.Random(1), [], []

    def fill_placeholder(match: re.Match) -> str:
        text = generate_prose(rng, int(match[2]))
        articles[-1] += text.split() * (match[1] == "+")
        return text

    for template in PAGE_TEMPLATES:
        articles.append([])
        pages.append(re.sub(r"\{([+-])(\d+)}", fill_placeholder, template))
    assert extract_page_texts(spark, tree, pages) == list(map(" ".join, articles))


def test_handles_edge_case_pages(spark, tree):
    expected = {
        None: "",
        "": "",
        "<nav>Home</nav><footer>Imprint</footer>": "",
        "<article><p>a&amp;b &lt;i&gt;\n\t&#233;&#x1F600;</p></article>": "a&b <i> é😀",
        "<article><p>un<em>broken</em> 1 < 2</p></article>": "unbroken 1 < 2",
        "</div></p><article><p>cut off<a href='": "cut off",
        "<article><p>odd<![bogus[ x ]]> <?pi?>marks</p><script>never closed": "odd marks",
        "<article>" + "<div>" * 20_000 + "<p>deep down": "deep down",
        "<article>" + "<p>on and on</p>" * 20_000: " ".join(["on and on"] * 20_000),
    }
    assert extract_page_texts(spark, tree, list(expected)) == list(expected.values())
    assert extract_page_texts(spark, tree, []) == []


def test_block_features_include_adjacent_blocks():
    blocks, features = text_blocks(
        '<div><a href="/">home</a></div><p>one two <a href="/">ab</a></p><p>x y</p>'
    )
    assert blocks == ["home", "one two ab", "x y"]
    expected = {
        "words": 3,
        "link_density": 0.25,
        "previous_words": 1,
        "previous_link_density": 1,
        "next_words": 2,
    }
    assert dict(zip(FEATURES, features[1])).items() >= expected.items()


def test_tree_learns_from_custom_labels(spark):
    pages = [
        (f'<p>plain {n}</p><p><a href="/">link {n}</a></p>', f"link {n}")
        for n in range(30)
    ]
    links_only_tree = fit_block_tree(
        table(spark, [*pages, (None, None)], "html string, main_text string")
    )
    assert extract_page_texts(
        spark, links_only_tree, ['<p>some words</p><p><a href="/">more</a></p>']
    ) == ["more"]


def test_tree_learns_axis_aligned_region_despite_label_noise():
    points = np.random.default_rng(2).random((2_000, 3))
    labels = (points[:, 0] > 0.3) & (points[:, 2] < 0.6)
    tree = grow_tree(
        points[:1_000],
        labels[:1_000] ^ (np.arange(1_000) % 50 == 0),
        max_depth=8,
        min_leaf=4,
    )
    assert np.mean(tree.predict(points[1_000:]) == labels[1_000:]) > 0.99


def test_preserves_all_rows_and_reports_length_in_code_points(spark, tmp_path):
    rows = [(1, None, "<article><p>é😀</p></article>")] * 2 + [(None, "u", None)]
    table(spark, rows, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    main(["page_main_texts", str(tmp_path), str(tmp_path / "out")])
    actual = as_tuples(read_output(spark, str(tmp_path / "out")).orderBy("page_id"))
    assert actual == [(None, "u", "", 0), (1, None, "é😀", 2), (1, None, "é😀", 2)]
