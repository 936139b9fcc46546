"""Main text extraction tests. All pages, including comments and malformed markup, are synthetic."""

import html
import re

import numpy as np
import pytest

from tests.llm.support import sort_rows, pages, prose
from tillhouse.llm import queries
from tillhouse.llm.extraction.blocks import parse_leaf_blocks
from tillhouse.llm.extraction.labeller import (
    BlockLabeller,
    build_block_features,
    build_labelled_example,
)
from tillhouse.llm.extraction.layouts import LayoutGenerator
from tillhouse.llm.extraction.lstm import BiLSTM

ARTICLE = [
    "The harbour reopens",
    *(f"{prose(seed, 20 + 9 * seed)}." for seed in range(5)),
    "Short.",
]
BODY = f"<h1>{ARTICLE[0]}</h1>" + "".join(f"<p>{text}</p>" for text in ARTICLE[1:])
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in prose(9, 5).split())
    + "</ul>"
)
READER_COMMENTS = "".join(
    f"<div><div><b>Reader {i}</b></div><p>{prose(20 + i, 30)}.</p></div>"
    for i in range(3)
)
SAMPLE_PAGES = {
    "semantic": f"""<header><h1>Daily News</h1><nav>{LINKS}</nav></header><main><article>
        {BODY.replace("</p>", "</p><div class='adSlot'>Buy boats today</div>", 1)}
        <section id=comments>{READER_COMMENTS}</section></article>
        <aside><p>{prose(7, 60)}.</p></aside></main>
        <form><p>Get our letter every week.</p><input><button>Go</button></form>
        <footer>Ours</footer>""",
    "classes": f"""<div class=cookie-bar><p>This site keeps cookies to work well.</p></div>
        <div id=menu>{LINKS}</div><div class='wrap has-sidebar'><div class=story>{BODY}</div>
        <div class=comment-list>{READER_COMMENTS}</div>
        <div class=related><h2>More</h2>{LINKS}</div></div>""",
    "unmarked": f"""<div class=x1>{LINKS}</div><div class=x2><div class=x3>{BODY}</div>
        <div class=x4><h3>Comments</h3>{READER_COMMENTS}</div></div>
        <div class=x5>&copy; 2025 Example</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>All rights reserved.</table>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return BlockLabeller.fit(queries.read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>a <b>bo</b>ld\n\t one&nbsp;&amp;lt; &#233;<BR>two<p>3 < 4",
            ["a bold one &lt; é", "two", "3 < 4"],
        ),
        (
            "<title>t</title>a<script>'</p><p>x'</SCRIPT >b<style>p{}</style><!-- <p>c -->",
            ["ab"],
        ),
        (
            "<a title='>' href=x>a</a></div></p><![if x]><![odd[b]]><?php ?>c",
            ["a", "c"],
        ),
        (
            "<p hidden>a<p style='display: none'>b<p class=hidden-xs>c<svg/><p>d<svg><g>e</svg>",
            ["c", "d"],
        ),
        ("a<script>never closed<p>b", ["a"]),
        ("a<b " + "<b " * 100_000, ["a"]),
        ("<div><i>" * 50_000 + "deep" + "</b>" * 50_000, ["deep"]),
        (f"&#{'9' * 5000}; &#{'0' * 5000}65;", ["� A"]),
    ],
    ids=range(8),
)
def test_parses_blocks_from_edge_case_markup(page, expected):
    assert [block.text for block in parse_leaf_blocks(page)] == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BiLSTM(5, width=4, hidden=3)
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    features = rng.normal(size=(9, 5))
    lengths = np.array([2, 0, 4, 3])
    labels = rng.random(9)

    def compute_loss(name, step):
        network.weights[name] += step
        scores = network.scores(features, lengths)
        network.weights[name] -= step
        return (np.logaddexp(0, scores) - labels * scores).mean()

    for name, gradient in network.gradients(features, lengths, labels).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), 1e-4
        )


def test_context_is_bidirectional_and_does_not_leak_across_sequences():
    network, lengths = BiLSTM(5), np.array([3, 4])
    features = np.random.default_rng(0).normal(size=(7, 5)).astype(np.float32)
    for position in (0, 2):
        perturbed = features + (np.arange(7) == position)[:, None].astype(np.float32)
        score_changed = network.scores(perturbed, lengths) != network.scores(
            features, lengths
        )
        assert score_changed.tolist() == [True] * 3 + [False] * 4


@pytest.mark.parametrize("layout", SAMPLE_PAGES)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert (
        labeller.extract([f"<html><body>{SAMPLE_PAGES[layout]}"])[0].split("\n")
        == ARTICLE
    )


def test_block_accuracy_on_held_out_layouts(labeller):
    generator = LayoutGenerator(
        [f"{prose(seed, 3 + seed % 70)}." for seed in range(300)], seed=77
    )
    blocks, labels = zip(
        *(build_labelled_example(generator.page()) for _ in range(300))
    )
    scores = labeller.network.scores(
        build_block_features(blocks), np.array([len(page) for page in blocks])
    )
    assert ((scores > 0) == np.concatenate(labels)).mean() > 0.98


@pytest.mark.parametrize("count", [8, 0], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_tables(spark, tmp_path, count):
    long_article = [f"{prose(seed, 30)}." for seed in range(5000)]
    cases = [(None, ""), ("", ""), ("<p> </p>", ""), (f"<nav>{LINKS}</nav>", "")]
    cases += [(SAMPLE_PAGES["semantic"], "\n".join(ARTICLE))] * 3
    cases += [
        (
            f"<nav>{LINKS}</nav><article><p>{'<p>'.join(long_article)}</article>",
            "\n".join(long_article),
        )
    ]
    keys = [
        (1, None),
        (2, ""),
        (None, "u"),
        (3, "u"),
        (4, "u"),
        (4, "u"),
        (None, None),
        (4, "v"),
    ][:count]
    rows = [(*key, page) for key, (page, _) in zip(keys, cases)]
    pages(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [(*key, text, len(text)) for key, (_, text) in zip(keys, cases)]
    assert sort_rows(
        queries.main_text_extraction(spark, str(tmp_path)).collect()
    ) == sort_rows(expected)


def test_query_extracts_articles_from_sample_data(spark, large_sample_dir):
    text_by_page_id = {
        row.page_id: row.text
        for row in queries.main_text_extraction(spark, large_sample_dir).collect()
    }
    num_correct = 0
    for page in queries.read_table(spark, large_sample_dir, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        lines = (
            " ".join(html.unescape(line).split())
            for line in re.split("<[^>]*>", article)
        )
        num_correct += text_by_page_id[page.page_id] == "\n".join(filter(None, lines))
    assert num_correct >= 0.999 * len(text_by_page_id)
