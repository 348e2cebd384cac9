"""Main text of web pages: a recurrent labeller decides for every block of a page."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from html import escape, unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netpulse.llm.recurrent import SequenceLabeller
from netpulse.llm.text import hash_words

# HTML elements that stand within a line of text, that never have content, and whose content is not text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("template noscript svg iframe object head title".split())
PATH_INPUTS, WORD_INPUTS = 160, 32
TRAINING_PAGES = 300
TRAINING_PAGE_CHARS = 20_000


# A comment, or a tag with its attributes; a quote that is never closed ends with the tag.
MARKUP = re.compile(
    r"""<(?:!--(?:.*?-->|.*)|([/!?]?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z)))""", re.S)
NAMING = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
RAW_END = {tag: re.compile(f"</{tag}", re.I) for tag in ("script", "style")}
Block = tuple[str, str, int]


@lru_cache(50_000)
def _path_names(tag: str, attributes: str) -> str:
    words = [w.lower() for value in NAMING.findall(attributes) for w in re.findall("[A-Za-z]+", value)]
    return " ".join([tag, *[f"{tag}.{w}" for w in words], *[f".{w}" for w in words]])


def _enter(tag: str, stack: list[tuple[str, str]]) -> None:
    """Close what a new block element ends by itself: an open paragraph, or the item before it."""
    for i in range(len(stack) - 1, -1, -1):
        name = stack[i][0]
        if name == "p" or name == tag and tag in ("li", "dt", "dd", "option", "tr", "td", "th") or name == "head" and tag == "body":
            del stack[i:]
            return
        if name not in INLINE:
            return


def _leave(tag: str, stack: list[tuple[str, str]]) -> None:
    for i in range(len(stack) - 1, -1, -1):
        if stack[i][0] == tag:
            del stack[i:]
            return


def read_blocks(html: str) -> list[Block]:
    """(tag path, text, characters inside links) of every leaf block of a page, in page order.

    A block is the text between two block-level tags. Unclosed, crossed and cut-off tags are
    accepted; white space within a block becomes one space.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked = hidden = at = 0

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                blocks.append((" ".join([names for tag, names in stack if tag not in INLINE]), text, linked))
            parts.clear()
        linked = 0

    while at < len(html):
        found = MARKUP.search(html, at)
        end = found.start() if found else len(html)
        if end > at and not hidden:
            parts.append(html[at:end])
            if stack and any(tag == "a" for tag, _ in stack):
                linked += end - at
        if not found:
            break
        at = found.end()
        kind, tag, attributes = found.groups()
        if not tag or kind in ("!", "?"):
            continue
        tag = tag.lower()
        if tag not in INLINE:
            end_block()
        if kind:
            _leave(tag, stack)
        elif tag in RAW_END:
            closing = RAW_END[tag].search(html, at)
            at = closing.start() if closing else len(html)
        elif tag not in VOID:
            if tag not in INLINE:
                _enter(tag, stack)
            stack.append((tag, _path_names(tag, attributes)))
        if hidden or tag in HIDDEN:
            hidden = any(name in HIDDEN for name, _ in stack)
    end_block()
    return blocks


_paths: dict[str, np.ndarray] = {}


def _path_inputs(path: str) -> np.ndarray:
    if path not in _paths:
        if len(_paths) > 50_000:
            _paths.clear()
        row = np.zeros(PATH_INPUTS, np.float32)
        names = path.split()
        row[[crc32(n.encode()) % PATH_INPUTS for n in names]] = 1
        row[crc32(b"last " + names[-1].encode()) % PATH_INPUTS if names else 0] += 1
        _paths[path] = row
    return _paths[path]


def block_inputs(blocks: list[Block]) -> np.ndarray:
    """What the labeller sees of each block: hashed tag path, hashed words, length, links and punctuation."""
    words = hash_words(pa.array([text for _, text, _ in blocks], pa.string()), plain=True)
    bags = np.bincount(words.rows * WORD_INPUTS + (words.hashes % np.uint64(WORD_INPUTS)).astype(np.int64),
                       minlength=len(blocks) * WORD_INPUTS).reshape(len(blocks), WORD_INPUTS)
    sizes = np.diff(words.starts)[:, None]
    chars = np.array([len(text) for _, text, _ in blocks], np.float64)[:, None]
    linked = np.array([n for _, _, n in blocks])[:, None]
    stops = np.array([text.count(".") + text.count(",") for _, text, _ in blocks])[:, None]
    return np.concatenate([np.stack([_path_inputs(path) for path, _, _ in blocks]), bags / np.maximum(sizes, 1),
                           np.log1p(sizes) / 4, linked / np.maximum(chars, 1), np.minimum(stops / np.maximum(sizes, 1), 1)],
                          axis=1).astype(np.float32)


# Wrappers and stock phrases of made-up training pages: page parts that are the article, and parts that are not.
ARTICLES = ("article", "main", 'main role="main"', 'div class="content"', 'div id="content"', 'div class="post-body"',
            'div class="entry-content"', 'div class="article-body"', 'section class="story"', 'div itemprop="articleBody"',
            'div class="text"', 'article class="post"', 'div id="main"', "div", "section")
OTHERS = {
    "menu": ("nav", 'div class="menu"', 'ul class="nav"', 'div id="navigation"', 'div class="breadcrumbs"', 'nav class="navbar"'),
    "header": ("header", 'div class="header"', 'div id="header"', 'header class="site-header"', 'div class="banner"', 'div class="topbar"'),
    "footer": ("footer", 'div class="footer"', 'div id="footer"', 'footer class="site-footer"', 'div class="copyright"'),
    "sidebar": ("aside", 'div class="sidebar"', 'aside class="related"', 'div class="widget"', 'div id="sidebar"', 'section class="related"'),
    "notice": ('div class="cookie-notice"', 'div class="notice"', 'div id="cookies"', 'div role="alert"', 'div class="popup"',
               'div class="consent"', 'div class="newsletter"', 'div class="alert"'),
    "advert": ('div class="ad"', 'div class="advert"', 'div class="ads"', 'div class="sponsored"', 'aside class="promo"',
               'div class="advertisement"', 'div id="ad"'),
    "form": ("form", 'form class="search"', 'div class="form"', 'form id="login"', 'form class="subscribe"'),
    "comments": ('section class="comments"', 'div class="comments"', 'div id="comments"', 'ol class="comment-list"',
                 'div class="comment"', 'div class="replies"', 'section id="comments"', 'div class="discussion"'),
}
PHRASES = ("Home", "About us", "Contact", "Log in", "Sign up", "Subscribe", "Accept cookies", "Read more", "Reply", "Share",
           "Advertisement", "Related articles", "Privacy policy", "All rights reserved", "Search", "Comments")


def made_up_page(rng: random.Random, texts: list[str]) -> tuple[str, list[int]]:
    """A page of random layout filled with ``texts``, and for each of its blocks whether it is article text."""
    labels: list[int] = []

    def leaf(tag: str, label: int, most: int = 400, link: bool = False) -> str:
        text = rng.choice(texts)
        if not label and rng.random() < 0.3:
            text = rng.choice(PHRASES)
        cut = rng.randrange(max(1, len(text) // 2))
        text = " ".join(text[cut: cut + rng.randrange(1, most)].split()) or "a"
        labels.append(label)
        inner = f'<a href="/x">{escape(text)}</a>' if link else escape(text)
        return f"<{tag}>{inner}</{tag}>"

    def part(kind: str) -> str:
        wrapper = rng.choice(OTHERS[kind])
        links = kind in ("menu", "header", "sidebar", "footer") and rng.random() < 0.7
        tag = rng.choice(("li", "div", "p")) if links else rng.choice(("p", "div", "h3", "p"))
        many = rng.randrange(1, 7 if kind in ("menu", "comments", "sidebar") else 3)
        body = "".join(leaf(tag, 0, 40 if links else 400, links) for _ in range(many))
        if rng.random() < 0.3:
            labels.append(0)
            body += "Plain words " + rng.choice(PHRASES)
        return f"<{wrapper}>{body}</{wrapper.split()[0]}>"

    def article() -> str:
        wrapper = rng.choice(ARTICLES)
        body = leaf(rng.choice(("h1", "h2")), 1, 120) if rng.random() < 0.8 else ""
        for _ in range(rng.choice((1, 2, 3, 5, 8, 12, 20))):
            if rng.random() < 0.04:
                body += part(rng.choice(("advert", "sidebar", "form", "notice")))
            body += leaf(rng.choice(("p", "p", "p", "p", "p", "h2", "h3", "li", "blockquote", "div", "pre", "td")), 1,
                         rng.choice((10, 100, 1000)), rng.random() < 0.05)
        if rng.random() < 0.15:
            body += part("comments")
        return f"<{wrapper}>{body}</{wrapper.split()[0]}>"

    before = [part(k) for k in rng.choices(("menu", "header", "notice", "advert", "form", "sidebar"), k=rng.randrange(4))]
    middle = article()
    after = [part(k) for k in rng.choices(("comments", "footer", "sidebar", "advert", "notice", "form"), k=rng.randrange(4))]
    inside = "".join([*before, middle, *after])
    if rng.random() < 0.3:
        inside = f'<div class="{rng.choice(("wrapper", "page", "container"))}">{inside}</div>'
    return f"<html><head><title>t</title></head><body>{inside}</body></html>", labels


def train_labeller(pages: list[str], made_up: int = 1500, epochs: int = 6, seed: int = 11) -> SequenceLabeller:
    """Learn from made-up layouts around the blocks of a few real pages."""
    texts = [text for html in pages for _, text, _ in read_blocks(html)] or list(PHRASES)
    rng = random.Random(seed)
    inputs, labels, starts = [], [], [0]
    for _ in range(made_up):
        html, wanted = made_up_page(rng, texts)
        blocks = read_blocks(html)
        if len(blocks) == len(wanted):
            inputs.append(block_inputs(blocks))
            labels += wanted
            starts.append(len(labels))
    model = SequenceLabeller(inputs[0].shape[1])
    model.fit(np.concatenate(inputs), np.array(starts), np.array(labels, np.float64), epochs)
    return model


def main_texts(pages: list[str], model: SequenceLabeller) -> list[str]:
    """The article text of each page: its blocks that the labeller accepts, joined by spaces."""
    blocks = [read_blocks(html) for html in pages]
    flat = [b for own in blocks for b in own]
    if not flat:
        return [""] * len(pages)
    starts = np.concatenate([[0], np.cumsum([len(own) for own in blocks])])
    good = model.scores(block_inputs(flat), starts) > 0.5
    return [" ".join(flat[i][1] for i in range(a, b) if good[i]) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and drop the page source.

    Menus, headers, footers, sidebars, notices, adverts, forms, reader comments, scripts and styles
    are left out. Each block is judged from the whole page by a labeller trained here, on the
    text of at most ``TRAINING_PAGES`` pages of moderate size chosen by hash; every page is read to its end. A null or
    empty page gives an empty text; a column ``text`` of the input is replaced, all others are kept.
    """
    some = pages.select(F.col(html_column).alias("html")).where(F.length("html").between(1, TRAINING_PAGE_CHARS))
    sample = [r["html"] for r in some.orderBy(F.xxhash64("html"), "html").limit(TRAINING_PAGES).collect()]
    model = pages.sparkSession.sparkContext.broadcast(train_labeller(sample))
    kept = pages.select(*[F.col(c) for c in pages.columns if c not in ("text", html_column)], F.col(html_column).alias("text"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1024):
                some = batch.slice(first, 1024)
                texts = main_texts([t or "" for t in some.column(some.num_columns - 1).to_pylist()], model.value)
                yield pa.record_batch([*some.columns[:-1], pa.array(texts, pa.string())], some.schema.names)

    return kept.mapInArrow(extracted, kept.schema)
