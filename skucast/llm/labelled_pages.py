"""Pages with labelled elements, made up to train the content model.

An element with ``data-main="1"`` belongs to the main text and one with
``data-main="0"`` does not; other elements are as their parent is.
"""

from __future__ import annotations

import random
import re

#: Parts that surround an article.
AROUND = """
<nav><ul><li><a href="/a">{w}</a></li><li><a href="/b">{w}</a></li><li><a href="/c">{w}</a></li></ul></nav>
<div class="menu" id="top-menu"><a href="/">{w}</a> <a href="/x">{w}</a> <a href="/y">{w}</a></div>
<header class="site-header"><a href="/">{w}</a><p>{s}</p></header>
<div class="breadcrumbs"><a href="/">{w}</a> <a href="/n">{w}</a> {w}</div>
<div class="ad">{s}</div>
<div class="advert banner"><p>{s}</p><a href="/buy">{w}</a></div>
<div class="sponsored promo">{s} {s}</div>
<div class="cookie-notice"><p>{s}</p><button>{w}</button></div>
<div role="alert" class="notice">{s}</div>
<div id="consent-popup" role="dialog"><p>{s} {s}</p><a href="/p">{w}</a></div>
<aside><h3>{w}</h3><p>{s}</p><ul><li><a href="/r">{s}</a></li></ul></aside>
<div class="sidebar widget"><h4>{w}</h4><p>{s} {s}</p></div>
<div class="related"><h3>{w}</h3><ul><li><a href="/r">{s}</a></li><li><a href="/q">{s}</a></li></ul></div>
<form action="/s"><label>{w}</label><input name="q"><p>{s}</p><button>{w}</button></form>
<div class="newsletter subscribe"><p>{s}</p><form><input><button>{w}</button></form></div>
<div class="social share-buttons"><a href="/f">{w}</a><a href="/t">{w}</a></div>
<section class="comments" id="comments"><h2>{w}</h2><div class="comment"><b>{w}</b><p>{s} {s}</p></div><div class="comment"><p>{s}</p></div></section>
<ol class="comment-list"><li><p>{s} {s}</p></li><li><p>{s}</p></li></ol>
<div id="replies" class="reader-comments"><p>{s} {s} {s}</p></div>
<footer>&copy; {w} &middot; {s}</footer>
<footer class="site-footer"><p>{s}</p><a href="/i">{w}</a></footer>
<div class="copyright footer-links"><a href="/i">{w}</a> {s}</div>
""".strip().split("\n")
#: Names that such parts go by; any of them may hold plain text alone.
NAMES = """menu nav navbar header footer sidebar widget ad ads advert advertisement banner sponsor sponsored promo notice
alert cookie cookies consent popup comment comments replies share social related newsletter signup login search breadcrumb
copyright""".split()
AROUND += [f'<div {kind}="{name}">{text}</div>' for name in NAMES
           for kind, text in (("class", "<p>{s}</p><p>{s} {s} {s}</p>"), ("id", "{s} {s}"))]
#: Parts of an article's body.
INSIDE = """
<p>{s}</p>
<p>{s} {s} {s}</p>
<p>{s} {s} {s} {s} {s} {s}</p>
<p>{w}</p>
<p><b>{w}.</b> {s} <a href="/l">{w}</a> {s}</p>
<p><b>{s}<br><p>{s} {s}</p>
<h2>{w} {w}</h2><p>{s} {s}</p>
<ul><li>{s}</li><li>{s}</li></ul>
<ol><li>{w}</li><li>{s}</li></ol>
<blockquote><p>{s}</p></blockquote>
<table><tr><th>{w}</th><td>{w}</td></tr><tr><td>{s}</td><td>{w}</td></tr></table>
<pre>{s}</pre>
<figure><img src="i.png"><figcaption>{s}</figcaption></figure>
<div><p>{s} {s}</p></div>
<div>{s} {s}</div>
<div>{s} {s} {s} {s}</div>
{s}<br><br>{s} {s}
<ul><li><a href="/l">{w}</a></li><li><a href="/m">{s}</a></li></ul>
<ul><li><a href="/l">{s}</a> {s}</li><li><a href="/m">{s}</a></li><li><a href="/n">{w} {w}</a></li></ul>
<section><h3>{w}</h3><p>{s} {s}</p></section>
""".strip().split("\n")
#: What holds an article; the first mark stands for its body.
HOLDERS = """
<article data-main="1"><h1>{w} {w}</h1>BODY</article>
<article data-main="1" class="post"><h1>{s}</h1>BODY</article>
<article data-main="1"><header><h1>{w} {w}</h1></header>BODY</article>
<main><article data-main="1"><h1>{w}</h1>BODY</article></main>
<main data-main="1"><h1>{w} {w}</h1>BODY</main>
<main data-main="1">BODY</main>
<main data-main="1" id="main">BODY</main>
<div data-main="1" id="content"><h1>{s}</h1>BODY</div>
<div class="container"><div data-main="1" class="entry-content article-body"><h2>{w}</h2>BODY</div></div>
<div class="page wrapper"><div data-main="1" role="main" class="story text"><h1>{w}</h1>BODY</div></div>
<div data-main="1" class="post-content"><p>{s} {s}</p>BODY</div>
<section data-main="1" class="content"><h1>{w}</h1>BODY</section>
""".strip().split("\n")
#: The share of pages whose text stands in the page's body itself, between the parts around it.
BARE = 0.25
#: The share of pages without a heading over the text.
UNTITLED = 0.3
#: The share of pages with nothing around the text.
ALONE = 0.2


def labelled_pages(count: int = 400, seed: int = 5) -> list[str]:
    """``count`` pages put together from the parts above, with invented words."""
    rng = random.Random(seed)

    def word() -> str:
        return "".join(rng.choice(("ba", "ce", "di", "lo", "mu", "ran", "ter", "vel")) for _ in range(rng.randint(1, 4)))

    def fill(part: str) -> str:
        while "{w}" in part or "{s}" in part:
            part = part.replace("{w}", word().capitalize(), 1)
            part = part.replace("{s}", " ".join(word() for _ in range(rng.randint(3, 22))).capitalize() + ".", 1)
        return part

    pages = []
    for _ in range(count):
        body = [rng.choice(INSIDE) for _ in range(rng.randint(1, 9))]
        if rng.random() < 0.4:
            body.insert(rng.randint(1, len(body)), _apart(rng.choice(AROUND)))
        most = 0 if rng.random() < ALONE else 4
        before, after = (rng.sample(AROUND, rng.randint(min(most, 1), most)) for _ in range(2))
        if rng.random() < BARE:
            start, parts = '<body data-main="1">', [*map(_apart, before), "<h1>{w} {w}</h1>", *body, *map(_apart, after)]
        else:
            start, parts = "<body>", [*before, rng.choice(HOLDERS).replace("BODY", "".join(body)), *after]
        html = "".join(parts)
        if rng.random() < UNTITLED:
            html = re.sub("<h1>.*?</h1>", "", html)
        pages.append(f"<html><head><title>x</title></head>{start}{fill(html)}</body></html>")
    return pages


def _apart(part: str) -> str:
    """The part with its outer element marked as not belonging to the text around it."""
    end = min(part.index(c) for c in " >" if c in part)
    return f'{part[:end]} data-main="0"{part[end:]}'
