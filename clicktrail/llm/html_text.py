"""Extract the main text of web pages with a linear-chain conditional random field.

A page is cut into its leaf blocks of text. Each block is described by the tags
and class names around it and by the text itself; the chain model decides for
all blocks of a page together which belong to the article.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
_SKIPPED = "script|style|noscript|template|title|svg|iframe|object|select|textarea"
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|(?P<open>\Z))|<svg(?=[\s/])(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?<=/)>"""  # a self-closed drawing is empty
    rf"|<(?P<raw>{_SKIPPED})(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|(?P<unclosed>\Z))|<[!?][^>]*>"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.I | re.S)
# Elements that run on within a block.
_INLINE = frozenset("""
a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small
span strike strong sub sup time tt u var wbr br
""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a following one of the same group closes.
_CLOSED_BY = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# What words in class names, ids and roles say about a part of a page.
_HINTS = {
    "comments": "comment comments reply replies disqus discussion respond reader",
    "advert": "ad ads advert adverts advertisement banner sponsor sponsored promo promotion",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager tabs toolbar",
    "side": "sidebar side aside widget related recommended popular trending more",
    "foot": "footer foot bottom copyright legal",
    "head": "header masthead top logo branding",
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay banner-message subscribe newsletter signup",
    "form": "form search login register contact",
    "share": "share sharing social follow tags meta byline",
    "article": "article content post entry story main body text blog page-content",
}
_HINT_OF = {word: hint for hint, words in _HINTS.items() for word in words.split()}


@dataclass
class Block:
    """Text of one leaf block, with the features of where it stands and how it reads."""

    text: str
    features: list[str]


def _place(tag: str, more: str) -> list[str]:
    """Features that an element gives to all blocks inside it."""
    found = [f"in {tag}"]
    for match in _NAMES.finditer(more):
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", match[1] or match[2] or match[3] or "").lower())
        found += [f"hint {_HINT_OF[w]}" for w in words if w in _HINT_OF]
    return found


def _reading(text: str, linked: int) -> list[str]:
    words = text.count(" ") + 1
    found = [f"words {min(words, 63).bit_length()}", f"linked {4 * linked // max(len(text), 1)}"]
    if text[-1] in ".!?:;…。！？\"”»":
        found.append("ends")
    if "," in text:
        found.append("comma")
    if text[0] in "©®" or "©" in text[:20]:
        found.append("copyright")
    return found


@dataclass
class _Open:
    """An open element, with what holds for all text inside it."""

    tag: str
    around: frozenset[str]  # features of this element and those around it
    own: str  # the innermost element that is not inline
    links: int


def blocks(page: str, known: Container[str] | None = None) -> list[Block]:
    """The leaf blocks of a page in order; character references are decoded and white space reduced.

    With ``known``, other features of surrounding elements are left out. The
    work grows with the length of the page, however its elements are nested.
    """
    found: list[Block] = []
    stack = [_Open("", frozenset(), "body", 0)]
    open_tags: Counter[str] = Counter()
    pieces: list[str] = []
    linked = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append(Block(text, [*sorted(stack[-1].around), f"tag {stack[-1].own}", *_reading(text, linked)]))
        pieces.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        linked += len(text) * (stack[-1].links > 0)

    def leave() -> str:
        left = stack.pop().tag
        open_tags[left] -= 1
        return left

    # No tag ends after the last ">", so nothing is searched there but the start of a comment.
    last = page.rfind(">") + 1
    for token in _TOKEN.finditer(page, 0, last):
        take(page[at:token.start()])
        at = token.end() if token["open"] is None and token["unclosed"] is None else len(page)
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in _INLINE:
            close()
        elif tag == "br":
            pieces.append(" ")
        if token["end"]:
            if open_tags[tag] > 0:
                while leave() != tag:
                    pass
        elif tag not in _VOID and not token["more"].endswith("/"):
            closed = _CLOSED_BY.get(tag, "").split()
            if tag not in _INLINE:  # formatting that was left open ends with its block
                while stack[-1].tag in _INLINE or stack[-1].tag in closed:
                    if leave() in closed and tag != "tr":
                        break
            outer, new = stack[-1], {f for f in _place(tag, token["more"]) if known is None or f in known}
            stack.append(_Open(tag, outer.around if new <= outer.around else outer.around | new,
                               outer.own if tag in _INLINE else tag, outer.links + (tag == "a")))
            open_tags[tag] += 1
    take(page[at:].partition("<!--")[0])
    close()
    return found


@dataclass
class BlockModel:
    """Weights that speak for the article, by feature, and how labels follow each other."""

    weights: dict[str, float]
    follows: np.ndarray  # score of label b after label a

    def decode(self, page: list[Block]) -> list[bool]:
        """The most likely labels of all blocks together (Viterbi)."""
        best, back = (0.0, 0.0), []
        (oo, oi), (io, ii) = self.follows.tolist()
        for n, block in enumerate(page):
            score = sum(self.weights.get(f, 0.0) for f in block.features) + self.weights["always"]
            if n:
                out_from, in_from = best[1] + io > best[0] + oo, best[1] + ii > best[0] + oi
                back.append((out_from, in_from))
                best = (best[1] + io if out_from else best[0] + oo, (best[1] + ii if in_from else best[0] + oi) + score)
            else:
                best = (0.0, score)
        label, labels = best[1] > best[0], []
        for choice in reversed(back):
            labels.append(label)
            label = choice[label]
        return [*([label] if page else []), *reversed(labels)]

    def main_text(self, page: str | None) -> str:
        """The article's blocks, joined by line feeds; empty for null and for pages without any."""
        found = blocks(page or "", self.weights)
        return "\n".join(b.text for b, inside in zip(found, self.decode(found), strict=True) if inside)


def train(pages: list[tuple[list[list[str]], list[bool]]], steps: int = 150, ridge: float = 0.002) -> BlockModel:
    """Fit the chain to labelled pages, each the features and labels of its blocks, by gradient ascent on the likelihood."""
    pages = [p for p in pages if p[0]]
    names = ["always", *sorted({f for features, _ in pages for block in features for f in block})]
    index = {f: i for i, f in enumerate(names)}
    longest = max(len(labels) for _, labels in pages)
    x = np.zeros((len(pages), longest, len(names)), np.float32)
    y, real = np.zeros((len(pages), longest), np.int64), np.zeros((len(pages), longest), bool)
    for n, (features, labels) in enumerate(pages):
        for t, block in enumerate(features):
            x[n, t, [0, *[index[f] for f in block]]] = 1
        y[n, :len(labels)], real[n, :len(labels)] = labels, True
    weight, follows = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros_like(v) for v in (weight, weight, follows, follows)]
    pairs = real[:, 1:]
    seen = np.array([[(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, steps + 1):
        emit = np.stack([np.zeros(real.shape), x @ weight], 2)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for t in range(1, longest):
            ahead[:, t] += np.where(pairs[:, t - 1, None], np.logaddexp(*(ahead[:, t - 1, a, None] + follows[a] for a in (0, 1))), 0)
        for t in range(longest - 2, -1, -1):
            onward = emit[:, t + 1] + behind[:, t + 1]
            behind[:, t] = np.where(pairs[:, t, None], np.logaddexp(*(onward[:, b, None] + follows[:, b] for b in (0, 1))), 0)
        total = np.logaddexp(ahead[..., 0] + behind[..., 0], ahead[..., 1] + behind[..., 1])
        chance = np.where(real, np.exp(ahead[..., 1] + behind[..., 1] - total), 0)
        joint = np.exp(ahead[:, :-1, :, None] + follows + (emit + behind)[:, 1:, None] - total[:, 1:, None, None]) * pairs[..., None, None]
        slopes = (np.tensordot((y * real - chance), x, 2) / len(pages) - ridge * weight, (seen - joint.sum((0, 1))) / len(pages) - ridge * follows)
        for k, (value, slope) in enumerate(zip((weight, follows), slopes, strict=True)):
            moments[2 * k] += 0.1 * (slope - moments[2 * k])
            moments[2 * k + 1] += 0.01 * (slope ** 2 - moments[2 * k + 1])
            value += 0.1 * (moments[2 * k] / (1 - 0.9 ** step)) / (np.sqrt(moments[2 * k + 1] / (1 - 0.99 ** step)) + 1e-8)
    return BlockModel(dict(zip(names, weight.tolist(), strict=True)), follows)


def labelled_layouts(count: int = 500, seed: int = 1) -> list[tuple[list[list[str]], list[bool]]]:
    """Labelled pages in many layouts, built by rule from filler words.

    Text of an article starts with a mark that tells the label; no feature
    depends on words. Use pages labelled by hand instead where there are any.
    """
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 10)))
    phrase = lambda low, high: " ".join(word() for _ in range(rng.randrange(low, high)))
    sentence = lambda: phrase(1, 18) + rng.choice([",", ""]) + " " + phrase(1, 12) + "."
    prose = lambda: " ".join(sentence() for _ in range(rng.choice([1, 1, 2, 4, 9])))
    wrap = lambda names, inner: (lambda n: f"<{n}>{inner}</{n.split()[0]}>")(rng.choice(names))
    links = lambda: "<ul>" + "".join(f'<li><a href="/x">{phrase(1, 4)}</a></li>' for _ in range(rng.randrange(2, 9))) + "</ul>"
    paragraphs = lambda: "".join(f"<p>{prose()}</p>" for _ in range(rng.randrange(1, 5)))
    any_text = lambda: rng.choice([prose, paragraphs, links, lambda: phrase(1, 8)])()
    parts = {
        "before": [lambda: wrap(["nav", 'div class="menu"', 'div id="navigation"', 'ul class="breadcrumb"'], links()),
                   lambda: wrap(["header", 'div class="header"', 'div id="masthead"'], any_text()),
                   lambda: wrap(['div class="cookie-notice"', 'div id="consent"', 'div role="alert"', 'section class="notice"'], any_text())],
        "within": [lambda: wrap(['div class="ad"', 'aside class="advert"', 'div class="sponsored"', 'div id="banner"'], any_text()),
                   lambda: wrap(['div class="share"', 'div class="newsletter"', "form", 'aside class="related"', "aside"], any_text())],
        "after": [lambda: wrap(['div class="comments"', 'section id="comments"', 'ol class="comment-list"'], any_text() + paragraphs()),
                  lambda: wrap(["aside", 'div class="sidebar"', 'div class="related"', 'div id="widget"'], any_text()),
                  lambda: wrap(["form", 'form class="search"', 'div class="login"'], f"<label>{phrase(1, 4)}</label> <button>{word()}</button>")],
        "end": [lambda: wrap(["footer", 'div class="footer"', 'div id="copyright"'], rng.choice(["&copy; ", ""]) + any_text())],
    }
    some = lambda kind, chance: "".join(make() for make in rng.sample(parts[kind], len(parts[kind])) if rng.random() < chance)
    pages = []
    for _ in range(count):
        body = [f"<{h}>\1{phrase(1, 12)}</{h}>" for h in [rng.choice(["h1", "h1", "h2"])] if rng.random() < 0.9]
        for _ in range(rng.randrange(1, 12)):
            body.append(rng.choice([lambda: f"<p>\1{prose()}</p>"] * 6 + [
                lambda: f"<h2>\1{phrase(1, 7)}</h2>", lambda: f"<blockquote>\1{prose()}</blockquote>", lambda: f"<p>\1{phrase(1, 4)} <a href='/y'>{phrase(1, 4)}</a>.</p>",
                lambda: "<ul>" + "".join(f"<li>\1{phrase(1, 12)}</li>" for _ in range(3)) + "</ul>", lambda: f"<pre>\1{phrase(3, 20)}</pre>",
                lambda: f"<table><tr><td>\1{phrase(1, 4)}</td><td>\1{phrase(1, 4)}</td></tr></table>"])())
            body.append(some("within", 0.08))
        article = wrap(["article", "article", "main", 'div class="content"', 'div class="post-body"', 'div id="story"', "div", "section"], "".join(body) + (some("after", 0.15)))
        page = blocks(some("before", 0.6) + some("within", 0.3) + article + some("after", 0.5) + some("end", 0.8))
        pages.append(([b.features for b in page], ["\1" in b.text for b in page]))
    return pages


def main_text_of(model: BlockModel, page: Column | str) -> Column:
    """The main text of a column of pages; empty for null, blank and article-less ones."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(model.main_text, na_action=None).astype(object)

    return extract(page)
