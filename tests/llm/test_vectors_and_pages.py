"""Vector search against brute force, and main text of made-up pages."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.llm import blocks, main_text, nearest, topk
from callscope.llm.html_blocks import page_blocks


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(4)
    found = random.standard_normal((400, 8)).round(2)
    found[50:120] = found[50]  # many ties
    return found


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    odd = [(None, [1.0] * 8), (1000, None), (1001, [float("nan")] * 8), (1002, [None] + [1.0] * 7), (1003, [float("inf")] * 8), (3, vectors[3].tolist())]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    return spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, score int")


def test_top_inner_products_are_exact(embeddings, vectors, monkeypatch):
    found = topk.top_inner_products(embeddings, F.col("vec_id") % 20 == 0, k=7).collect()
    whole = np.floor(64 * vectors).astype(int)
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((np.arange(400), -scores)) if k != q][:7]
        assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == [(k, scores[k]) for k in order]


def test_scores_beyond_double_precision_are_exact():
    big = np.array([[2.0**40, 3.0], [2.0**20, 1.0], [1.0, 2.0**30]])
    _, ids, scores = topk.ImpactIndex(np.array([1, 2, 3]), big, 2, 1.0)(np.array([1]), big[:1])
    assert ids.tolist() == [2, 3] and scores.tolist() == [2**60 + 3, 2**40 + 3 * 2**30]


def test_nearest_neighbours_recall(embeddings, vectors):
    found = nearest.nearest_neighbours(embeddings, F.col("vec_id") % 10 == 0, k=5).collect()
    hits = 0
    for q in range(0, 400, 10):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((np.arange(400), distance)) if k != q][:5]
        own = [r for r in sorted(found, key=lambda r: r.rank) if r.query_id == q]
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and all(r.score == pytest.approx(distance[r.vec_id]) for r in own)
        hits += len({r.vec_id for r in own} & set(order))
    assert hits / 200 > 0.95


def test_empty_search(embeddings):
    assert nearest.nearest_neighbours(embeddings.limit(0), F.lit(True)).count() == 0
    assert topk.top_inner_products(embeddings.filter("vec_id = 5"), F.lit(True)).count() == 0
    assert blocks.usable_vectors(embeddings, zero=True).count() == 400


PAGE = """<html><head><title>T</title><script>x="</p>"</script></head><body><nav><ul><li><a href=/>Home</a><li><a href=/a>News</a></ul></nav>
<article><h1>Cats &amp; dogs</h1><p>First <b>bold</b>
 line<br>goes&nbsp;on<p>Second</article><div class="comments"><p>Nice post</div><footer>&copy; us</footer>"""


def test_blocks_of_a_page():
    found = page_blocks(PAGE)
    assert [b.text for b in found] == ["T", "Home", "News", "Cats & dogs", "First bold line goes on", "Second", "Nice post", "© us"]
    assert found[1].linked == 1 and found[5].path == ("html", "body", "article", "p") and page_blocks(None) == page_blocks("") == []


@pytest.mark.parametrize("left_open", ["<button>", "<svg><path>", "<video src=v>", "<span><canvas></span>", "<select><option>"])
def test_an_unclosed_element_ends_with_its_parent(left_open):
    """Made-up pages with an element that is never closed in their menu."""
    for menu in (f"<nav>{left_open}</nav>", f"<ul><li>{left_open}<li>News</ul>"):
        assert page_blocks(f"{menu}<article><p>The story</article>")[-1].text == "The story"


def test_formulas_and_buttons_stand_in_their_sentence():
    page = "<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds; press <button>OK</button> or <svg><title>Icon</title><path/></svg>stop.<noscript><p>No</p></noscript>"
    assert [b.text for b in page_blocks(page)] == ["So x=2 holds; press OK or stop."]


def test_all_words_of_a_block_count():
    one, other = (main_text.Block(("p",), " ".join(["same"] * 64 + [end] * 64), 0.0) for end in ("story", "advert"))
    vectors = main_text.block_vectors([one, other])
    assert (vectors[0] != vectors[1]).any()


def test_main_text_of_marked_and_other_layouts(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    model = main_text.train_labeller(pages)
    made_up = spark.createDataFrame([(1, "u", PAGE, "x"), (2, "u", None, "x"), (3, None, "", "x")], "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(made_up, model).collect()}
    assert found == {1: "Cats & dogs\nFirst bold line goes on\nSecond", 2: "", 3: ""}
    wrong = total = 0
    random = np.random.default_rng(9)
    for _ in range(60):
        blocks_, labels = main_text.laid_out(["A title", "Some text here.", "And more of it."], ["Other words", "Click here now"], random)
        wrong += (model.label([blocks_])[0] != (labels > 0)).sum()
        total += len(labels)
    assert wrong / total < 0.02
