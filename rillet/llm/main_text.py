"""Main text of web pages by boosted trees over the nodes of the element tree."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass
from functools import cache
from math import log

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.boosting import BoostedTrees, boost
from rillet.llm.dom import Page, blocks, features, parse
from rillet.llm.tables import map_rows, read_table

#: Pages that are composed to train on.
TRAINING_PAGES = 1000

#: Parts that training pages are composed from: element and attribute, by role.
ARTICLES = ("<article>", "<main>", '<div class="post-content">', '<div id="content">', '<div class="entry-content article-body">',
            '<section class="story">', '<div itemprop="articleBody">', '<div class="main text">', '<td class="content">', "<div>", "<section>")
WRAPPERS = ("<div>", '<div class="container">', '<div id="page">', '<div class="wrapper row">', "<main>", '<div class="layout">')
MENUS = ("<nav>", '<ul class="menu">', '<div class="nav navbar">', '<div class="breadcrumb">', '<div role="navigation">', '<ul class="tabs">')
HEADS = ("<header>", '<div class="header">', '<div id="masthead">', '<div class="site-header top-bar">')
FEET = ("<footer>", '<div class="footer">', '<div id="site-footer">', '<div class="copyright">')
SIDES = ("<aside>", '<div class="sidebar">', '<div id="secondary" class="widget">', '<div class="related">', '<section class="recommended more">')
NOTICES = ('<div class="cookie-banner">', '<div class="notice consent">', '<div class="alert">', '<div id="gdpr">', '<div class="newsletter subscribe">',
           '<div class="popup modal">')
ADVERTS = ('<div class="ad">', '<div class="ads banner">', '<div class="sponsored">', '<div id="advert">', '<div class="promo">',
           '<aside class="advertisement">')
COMMENTS = ('<div class="comments">', '<section id="comments">', '<div class="comment-list">', '<ol class="replies discussion">', '<div id="disqus">')
FORMS = ("<form>", '<form class="search">', '<form class="login">')
SHARES = ('<div class="share social">', '<ul class="share-buttons">', '<div class="tags">', '<p class="byline meta">')


def _close(start: str) -> str:
    return f"</{start[1:-1].split()[0]}>"


class PageMaker:
    """Composes pages whose main text is known, from the parts above and random words."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        r = self.random
        out = ["".join(r.choice("aeioubcdlmnrst") for _ in range(r.randint(2, 9))) for _ in range(r.randint(least, most))]
        return " ".join(w + (r.choice(".,") if r.random() < 0.12 else "") for w in out).capitalize() + r.choice(["", "."])

    def links(self, n: int) -> str:
        item = self.random.choice(("<li><a href='/{0}'>{0}</a></li>", "<a href='/x'>{0}</a> ", "<div><a href='#'>{0}</a></div>"))
        return "".join(item.format(self.words(1, 4)) for _ in range(n))

    def prose(self, n: int) -> str:
        r, out = self.random, []
        for _ in range(n):
            kind = r.random()
            text = self.words(*((3, 15) if r.random() < 0.3 else (15, 120)))
            if kind < 0.75:
                out.append(f"<p>{text}</p>" if r.random() < 0.8 else f"<p><b>{text}<br>")
            elif kind < 0.82:
                out.append(f"<ul>{''.join(f'<li>{self.words(2, 20)}</li>' for _ in range(r.randint(2, 6)))}</ul>")
            elif kind < 0.88:
                out.append(f"<blockquote><p>{text}</p></blockquote>")
            elif kind < 0.93:
                out.append(f"<h2>{self.words(2, 8)}</h2>")
            elif kind < 0.96:
                out.append(f"<table><tr><td>{self.words(1, 4)}</td><td>{self.words(1, 4)}</td></tr></table>")
            else:
                out.append(f"<figure><img src='x'><figcaption>{self.words(3, 12)}</figcaption></figure>")
        return "".join(out)

    def aside(self) -> str:
        """Some part that is not main text."""
        r = self.random
        parts = r.choice((MENUS, HEADS, FEET, SIDES, NOTICES, ADVERTS, COMMENTS, FORMS, SHARES))
        start = r.choice(parts)
        if parts is COMMENTS:
            body = "".join(f"<div class='comment'><p>{self.words(3, 60)}</p></div>" for _ in range(r.randint(1, 8)))
        elif parts is FORMS:
            body = f"<label>{self.words(1, 4)}</label><input name='q'><button>{self.words(1, 2)}</button>"
        elif parts in (MENUS, SHARES):
            body = self.links(r.randint(2, 10))
        elif parts in (SIDES, HEADS, FEET):
            body = r.choice((self.links(r.randint(2, 8)), f"<p>{self.words(3, 30)}</p>", self.words(2, 15), f"<h3>{self.words(1, 4)}</h3>" + self.links(4)))
        else:
            body = r.choice((self.words(3, 40), f"<p>{self.words(3, 40)}</p>"))
        return f"<div data-part='aside'>{start}{body}{_close(start)}</div>" if r.random() < 0.1 else f"{start[:-1]} data-part='aside'>{body}{_close(start)}"

    def page(self) -> str:
        r = self.random
        start = r.choice(ARTICLES)
        inner = [f"<h1>{self.words(2, 12)}</h1>"] * (r.random() < 0.85) + [self.prose(r.choice((0, 1, 2, 4, 8, 15)))]
        if r.random() < 0.35:
            inner.insert(r.randint(1, len(inner)), self.aside())
        body = f"{start[:-1]} data-part='main'>{''.join(inner)}{_close(start)}"
        if start.startswith("<td"):
            body = f"<table><tr><td>{self.links(3)}</td>{body}</tr></table>"
        for _ in range(r.randint(0, 3)):
            around = r.choice(WRAPPERS)
            body = "".join((around, *(self.aside() for _ in range(r.choice((0, 0, 1, 2)))), body, *(self.aside() for _ in range(r.choice((0, 0, 1, 2)))), _close(around)))
        before, after = ("".join(self.aside() for _ in range(r.randint(0, 4))) for _ in range(2))
        return f"<html><head><title>x</title></head><body>{before}{body}{after}</body></html>"


def _node_labels(page: Page, roles: list[str]) -> np.ndarray:
    """1 for elements that hold main text or lie in it, 0 for all others, by the parts' roles."""
    label = np.zeros(len(page.nodes))
    for i, node in enumerate(page.nodes):
        label[i] = 1 if roles[i] == "main" else 0 if roles[i] == "aside" else label[node.parent] if i else 0
    for i in range(len(page.nodes) - 1, 0, -1):
        if label[i]:
            label[page.nodes[i].parent] = 1
    return label


@dataclass
class MainTextModel:
    """Trees over node features, with log-odds of tags and attribute tokens."""

    trees: BoostedTrees
    tag_odds: dict[str, float]
    token_odds: dict[str, float]

    def extract(self, pages: list[str | None]) -> list[str]:
        """The main text of every page, its blocks joined by line ends."""
        parsed = [parse(html or "") for html in pages]
        found = [blocks(p) for p in parsed]
        if not parsed:
            return []
        rows = [features(p, f, self.tag_odds, self.token_odds) for p, f in zip(parsed, found)]
        odds = np.clip(self.trees.predict(np.concatenate(rows)), -6, 6)
        out, at = [], 0
        for page, found_here in zip(parsed, found):
            keep = decode(page, found_here, odds[at:at + len(page.nodes)])
            at += len(page.nodes)
            out.append("\n".join(t for i, t in found_here if keep[i]))
        return out


def decode(page: Page, found: list[tuple[int, str]], odds: np.ndarray) -> list[bool]:
    """The likeliest choice of elements in which all that lies above a kept one is kept.

    An element's text is main text only if it and every element above it are kept.
    Elements without text in or below them have no say.
    """
    n = len(page.nodes)
    has_text = [False] * n
    for i, _ in found:
        has_text[i] = True
    gain = [0.0] * n
    for i in range(n - 1, -1, -1):
        if has_text[i]:
            # What keeping the element brings over dropping it with all below it.
            gain[i] += float(odds[i])
            if i:
                above = page.nodes[i].parent
                has_text[above] = True
                gain[above] += max(gain[i], 0.0)
    keep = [False] * n
    keep[0] = True
    for i in range(1, n):
        keep[i] = keep[page.nodes[i].parent] and gain[i] > 0
    return keep


@cache
def train_main_text(pages: int = TRAINING_PAGES, seed: int = 1) -> MainTextModel:
    """Trains on composed pages; the same model for the same arguments."""
    maker = PageMaker(seed)
    parsed, labels = [], []
    tags, tokens = (Counter(), Counter()), (Counter(), Counter())
    for _ in range(pages):
        html = maker.page()
        page = parse(html)
        roles = [""] * len(page.nodes)
        marks = parse_roles(html)
        for i, role in enumerate(marks[:len(roles)]):
            roles[i] = role
        label = _node_labels(page, roles)
        parsed.append(page)
        labels.append(label)
        for node, y in zip(page.nodes, label):
            tags[int(y)][node.tag] += 1
            tokens[int(y)].update(set(node.tokens))
    odds = lambda by, least: {k: log((by[1][k] + 1) / (by[0][k] + 1)) for k in by[0] | by[1] if by[0][k] + by[1][k] >= least}
    tag_odds, token_odds = odds(tags, 5), odds(tokens, 5)
    rows = [features(p, blocks(p), tag_odds, token_odds) for p in parsed]
    weight = np.concatenate([np.full(len(r), 30 / (len(r) + 10)) for r in rows])
    return MainTextModel(boost(np.concatenate(rows), np.concatenate(labels), weight), tag_odds, token_odds)


def parse_roles(html: str) -> list[str]:
    """The role that a composed page gives each element, in page order; "" where it gives none."""
    page = parse(html.replace("data-part='", "id='part"))
    return ["", *("main" if "partmain" in "".join(n.tokens) else "aside" if "partaside" in "".join(n.tokens) else "" for n in page.nodes[1:])]


def extract_main_text(pages: DataFrame, model: MainTextModel) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    ``text`` is the article of the whole ``html`` without menus, notices, comments and
    the like; empty for null, for an empty page and where nothing looks like an
    article.  Other columns are ignored.
    """
    def extract(rows: dict) -> list:
        return [rows["page_id"], rows["url"], model.extract(rows["html"])]

    return (map_rows(pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                                  F.col("html").cast("string").alias("html")), extract, "page_id long, url string, text string", 128)
            .withColumn("n_chars", F.length("text").cast("long")))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(read_table(spark, sf_dir, "pages"), train_main_text())
