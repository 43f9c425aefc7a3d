import itertools
import time

import numpy as np
import pytest

from clicktrail.llm.html_text import Block, BlockModel, blocks, labelled_layouts, main_text_of, train


@pytest.fixture(scope="module")
def model():
    return train(labelled_layouts())


def test_blocks_of_broken_markup():
    page = """<!DOCTYPE html><title>no</title><body><!-- > no --><script>var t="</p><p>no";</script>
    <p class='a>b'>One &amp;&nbsp;<b>two<br>three<p>Four &lt;b&gt; 5 < 6<ul><li>a<li>b</ul>tail<style>no"""
    assert [b.text for b in blocks(page)] == ["One & two three", "Four <b> 5 < 6", "a", "b", "tail"]
    assert blocks("") == blocks("<p> </p>") == []


@pytest.mark.parametrize("tag", ["<svg/>", "<svg class='a>b' width=1 />", "<SVG\nid=x/>", "<template-card>", "<object-viewer id=x>", "<select-menu>", "<title-bar/>"])
def test_text_after_tags_that_only_look_skipped(tag):
    assert [b.text for b in blocks(f"<p>One</p>{tag}<p>Two</p><svg><text>no</text></svg><p>Three</p>")] == ["One", "Two", "Three"]


@pytest.mark.parametrize("element", ["<svg><path d='x'/>no</svg>", "<svg viewBox='0 0 1 1'>no</svg >", "<script src=x/>no</script>", "<template>no</template>", "<select\nid=x>no</select>"])
def test_skipped_elements(element):
    assert [b.text for b in blocks(f"<p>One</p>{element}<p>Two</p>")] == ["One", "Two"]


def test_decoding_finds_the_best_labels():
    rng = np.random.default_rng(0)
    names = list("abcdef")
    model = BlockModel({"always": 0.1} | dict(zip(names, rng.normal(0, 1, 6).tolist(), strict=True)), rng.normal(0, 1, (2, 2)))
    for _ in range(30):
        page = [Block("x", [str(f) for f in rng.choice(names, 2, replace=False)]) for _ in range(rng.integers(1, 8))]
        score = lambda labels: sum(y * (0.1 + sum(model.weights[f] for f in b.features)) for b, y in zip(page, labels, strict=True)) + sum(
            model.follows[a, b] for a, b in itertools.pairwise(labels))
        assert model.decode(page) == [bool(y) for y in max(itertools.product((0, 1), repeat=len(page)), key=score)]
    assert model.decode([]) == []


def test_held_out_layouts(model):
    wrong = total = 0
    for features, labels in labelled_layouts(200, seed=77):
        found = model.decode([Block("", f) for f in features])
        wrong += sum(a != b for a, b in zip(found, labels, strict=True))
        total += len(labels)
    assert wrong < 0.01 * total


def test_pages_of_all_kinds(spark, model):
    page = """<html><body><header><p>Site name</p></header><nav><ul><li><a href=/>Home</a></li></ul></nav>
      <div class="cookie-banner"><p>We use cookies, as everyone does.</p></div>
      <article><h1>The title</h1><p>First   paragraph, with a <a href=x>link</a>.</p><div class="ad"><p>Buy this now.</p></div><p>Last one.</p></article>
      <section class="comments"><p>I liked this article, thank you.</p></section><footer>&copy; 2020</footer>"""
    rows = [(1, page), (2, None), (3, ""), (4, "<nav><a href=x>Home</a></nav>"), (5, "<article><h1>T</h1>" + "<p>Long text, really.</p>" * 20000)]
    texts = dict(spark.createDataFrame(rows, "page_id int, text string").select("page_id", main_text_of(model, "text")).collect())
    assert texts[1] == "The title\nFirst paragraph, with a link.\nLast one."
    assert texts[2] == texts[3] == texts[4] == ""
    assert texts[5].count("\n") == 20000


@pytest.mark.parametrize("make", [
    lambda n: "<p>text</p>" + "<a " * n, lambda n: "<svg " * n, lambda n: "<!" * n, lambda n: "<div>x" * n, lambda n: "<b>" * n + "<p>x</p></i></q>" * n,
    lambda n: "".join(f"<x-{i}>y" for i in range(n)), lambda n: '<a class="' * n + ">", lambda n: "<a href=x>y" * n + "</i>" * n, lambda n: "<!-- " * n])
def test_time_grows_with_the_length_of_malformed_pages(model, make):
    page = make(100_000)
    start = time.perf_counter()
    model.main_text(page)
    assert time.perf_counter() - start < 15  # square growth would take minutes


@pytest.mark.parametrize(("page", "texts"), [("<p>a</p>b<!-- c", ["a", "b"]), ("<p>a<!-- b <p>c</p> d", ["a"]), ("<p>a</p><script>b <i>c</i> d", ["a"]), ("<p>a</p>b <i c", ["a", "b <i c"])])
def test_unfinished_ends(page, texts):
    assert [b.text for b in blocks(page)] == texts
