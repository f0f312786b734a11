import itertools
import os
import re

import numpy as np

from tripcast.llm.page_text import Page, Trees, main_text, marginals, page_texts

PROSE = "The ferry left late. Nobody on the quay minded, and the gulls kept their places until noon."


def test_marginals_match_all_assignments():
    rng = np.random.default_rng(3)
    parent = np.array([-1, 0, 0, 1, 1, 2, -1])
    depth = np.array([0, 1, 1, 2, 2, 2, 0])
    weights, pair = rng.normal(size=7), rng.normal(size=(2, 2, 2))
    region = np.array([1, 0, 1, 0, 1, 0, 1])
    total, sums, pairs = 0.0, np.zeros(7), np.zeros((2, 2, 2))
    for states in itertools.product((0, 1), repeat=7):
        weight = np.exp(sum(weights[i] for i, s in enumerate(states) if s) + sum(pair[region[i], states[p], states[i]] for i, p in enumerate(parent) if p >= 0))
        total += weight
        sums += weight * np.array(states)
        for i, p in enumerate(parent):
            if p >= 0:
                pairs[region[i], states[p], states[i]] += weight
    p, together = marginals(Trees(parent, depth, region, np.arange(7), np.arange(7)), weights, pair)
    np.testing.assert_allclose(p, sums / total)
    np.testing.assert_allclose(together, pairs / total)


def test_blocks_of_untidy_pages():
    page = Page("<head><title>t</title><script>var a = '<p>no';</script><p>one&amp;two <b>x<br>y<p> three\n\n four<ul><li>a<li>b</ul>tail<!-- no --></div>&copy; end")
    assert [t for _, t in page.runs()] == ["one&two x y", "three four", "a", "b", "tail© end"]
    deep = Page("<div>" * 20_000 + "x")
    assert len(deep.kind) == 20_001 and deep.runs() == [(20_000, "x")]


def article_of(source):
    """The given pages hold flat paragraphs in one article element."""
    inner = re.search("<article>(.*)</article>", source, re.S)
    return "\n".join(t for _, t in Page(inner.group(1)).runs()) if inner else ""


def test_pages_of_the_tables(spark, tables_mid):
    pages = {r.page_id: r for r in spark.read.parquet(os.path.join(tables_mid, "pages.parquet")).collect()}
    got = page_texts(spark, tables_mid).collect()
    assert len(got) == len(pages)
    for r in got:
        assert r.url == pages[r.page_id].url and r.n_chars == len(r.text)
        assert r.text == article_of(pages[r.page_id].html or "")


def test_pages_in_other_layouts(spark, tables_mid):
    """Made-up pages in layouts that the table lacks."""
    around = (f'<header><a href="/">Home</a></header><div class="cookie-banner"><p>{PROSE}</p></div>', "<aside><h3>More</h3><ul><li><a>One</a></li></ul></aside>",
              f'<section id="comments"><h2>Replies</h2><div class="comment"><p>{PROSE}</p></div></section><form><label>Mail</label><button>Go</button></form>',
              '<footer>All rights reserved.</footer>')
    content = f"<h1>Late ferry</h1><p>{PROSE}</p><p>A second &lt;day&gt;.</p>"
    want = f"Late ferry\n{PROSE}\nA second <day>."
    made = [(f"{around[0]}<{tag}>{content}</{tag.split()[0]}>{''.join(around[1:])}", want) for tag in ("article", "main", 'div class="post-content"')]
    made += [(f"<article>{content}<div class='ad'>Buy now!</div></article>{around[3]}", want), (None, ""), ("", ""), ("<nav><a>x</a></nav>", "")]
    table = spark.read.parquet(os.path.join(tables_mid, "pages.parquet")).select("page_id", "url", "html")
    rows = spark.createDataFrame([(-i - 1, None, h, "x") for i, (h, _) in enumerate(made)], "page_id bigint, url string, html string, text string")
    got = {r.page_id: r.text for r in main_text(table.unionByName(rows, allowMissingColumns=True)).where("page_id < 0").collect()}
    assert [got[-i - 1] for i in range(len(made))] == [t for _, t in made]


def test_without_labelled_pages(spark):
    rows = spark.createDataFrame([(1, "u", "<p>a <p>b")], "page_id bigint, url string, html string")
    assert [r.text for r in main_text(rows).collect()] == ["a\nb"]
    assert main_text(rows.limit(0)).collect() == []
