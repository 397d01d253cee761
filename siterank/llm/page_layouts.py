"""Compose labelled web pages in common layouts, to train the extraction of main text.

Every page is put together from sections of known kind. Blocks of main text start with
``MAIN_MARK``, which a trainer reads as their label and takes out.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MAIN_MARK = "\ue000"

# How sites name the element around the main text, and those around everything else.
MAIN = ('<article>', '<main>', '<main role="main">', '<div class="content">', '<div id="article-body">', '<div class="post entry">', '<section class="story">', '<div>')
LINKS = ('<nav>', '<ul class="menu">', '<div id="navigation">', '<div class="breadcrumb">', '<div role="navigation">', '<div class="related links">', '<div class="tags">', '<div class="share social">')
HEAD = ('<header>', '<div class="header">', '<div id="masthead">', '<div class="banner">', '<div role="banner">')
FOOT = ('<footer>', '<div class="footer">', '<div id="footer">', '<div class="copyright">', '<div role="contentinfo">')
SIDE = ('<aside>', '<div class="sidebar">', '<div id="sidebar" class="widget">', '<div role="complementary">')
NOTE = ('<div class="cookie notice">', '<div id="cookie-banner">', '<div class="consent popup">', '<div class="alert notice">', '<div role="alert">', '<div class="newsletter subscribe">', '<div role="dialog" class="modal">')
ADVERT = ('<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div id="sponsored">', '<aside class="promo ad">', '<ins class="adslot">')
COMMENTS = ('<section class="comments">', '<div id="comments">', '<div class="comment">', '<ol class="comment-list">', '<div id="disqus_thread" class="replies discussion">',
            '<div class="reviews">', '<ul class="responses">', '<div class="feedback">', '<div id="talkback">', '<section class="reader opinions">', '<div class="user thread">', '<div class="discussion">', '<ul class="replies">')
FORM = ('<form>', '<form class="search">', '<form id="login">')


def labelled_pages(texts: list[str], count: int, seed: int = 5) -> Iterator[str]:
    """``count`` pages whose words come from ``texts``; the same for the same arguments."""
    words = [w for t in texts for w in t.replace("<", " ").replace("&", " ").split()] or ["word"]
    rng = random.Random(seed)

    def phrase(low: int, high: int) -> str:
        start, size = rng.randrange(len(words)), rng.randint(low, high)
        return " ".join(words[start : start + size])

    def sentence() -> str:
        return phrase(*rng.choice(((1, 4), (5, 25), (20, 90)))) + rng.choice((".", ".", ".", "", "!"))

    def closed(opening: str, inside: str) -> str:
        return f"{opening}{inside}</{opening[1:].split()[0].rstrip('>')}>"

    def links() -> str:
        items = [f'<a href="/{i}">{phrase(1, 3)}</a>' for i in range(rng.randint(2, 8))]
        return "<ul>" + "".join(f"<li>{a}</li>" for a in items) + "</ul>" if rng.random() < 0.6 else " ".join(items)

    def prose() -> str:
        return "".join(f"<p>{sentence()}</p>" for _ in range(rng.randint(1, 3))) if rng.random() < 0.6 else sentence()

    def clutter(kinds: tuple[tuple[str, ...], ...]) -> str:
        kind = rng.choice(kinds)
        if kind is FORM:
            inside = f'<label>{phrase(1, 3)}</label><input name="q"><button>{phrase(1, 2)}</button>' + rng.choice(("", f"<p>{sentence()}</p>"))
        elif kind is FOOT:
            inside = f"&copy; {phrase(1, 4)} &middot; {sentence()}" if rng.random() < 0.6 else links() + prose()
        else:
            inside = links() if kind is LINKS or rng.random() < 0.3 else rng.choice(("", f"<h3>{phrase(1, 4)}</h3>")) + prose()
        return closed(rng.choice(kind), inside)

    def main_block() -> str:
        text = MAIN_MARK + sentence()
        if rng.random() < 0.2:
            text += f' <a href="/x">{phrase(1, 3)}</a> {phrase(1, 9)}.'
        kind = rng.random()
        if kind < 0.75:
            return rng.choice((f"<p>{text}</p>", f"<p>{text}", f"<p><b>{text}<br></p>"))
        if kind < 0.85:
            return "<ul>" + "".join(f"<li>{MAIN_MARK}{sentence()}</li>" for _ in range(rng.randint(1, 4))) + "</ul>"
        return rng.choice((f"<blockquote>{text}</blockquote>", f"<h2>{MAIN_MARK}{phrase(1, 8)}</h2>", f"<pre>{text}</pre>", f"<table><tr><td>{text}</td></tr></table>"))

    for _ in range(count):
        title = f"<h1>{MAIN_MARK}{phrase(1, 12)}</h1>" if rng.random() < 0.8 else ""
        if title and rng.random() < 0.2:
            title = f"<header>{title}</header>"
        body = [main_block() for _ in range(rng.choice((1, 3, 8, 20)))]
        for _ in range(rng.choice((0, 0, 1, 2))):  # clutter within the article
            body.insert(rng.randint(0, len(body)), clutter((ADVERT, NOTE, LINKS, FORM, SIDE)))
        article = closed(rng.choice(MAIN), title + "".join(body) + (clutter((COMMENTS,)) if rng.random() < 0.5 else ""))
        before = [clutter((HEAD, LINKS, ADVERT, NOTE, FORM, SIDE)) for _ in range(rng.randint(0, 4))]
        after = [clutter((COMMENTS, SIDE, LINKS, ADVERT, NOTE, FORM)) for _ in range(rng.randint(0, 3))]
        last = [clutter((FOOT,))] if rng.random() < 0.8 else []
        yield "<html><body>" + "".join([*before, article, *after, *last]) + "</body></html>"
