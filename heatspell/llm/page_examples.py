"""Labelled example pages for training the main-text model.

Pages are put together from pieces of markup as sites commonly use them:
some hold main text, the others menus, notices, adverts, forms and comments.
All texts are made up from a short word list.
"""

from __future__ import annotations

import random

_WORDS = (
    "the river was high after days of rain and people in town watched it rise while boats lay tied along old stone "
    "walls that had seen many winters before this one"
).split()

#: Around the main text.
_FRAMES = [
    "<article>{}</article>",
    "<main>{}</main>",
    "<main><article>{}</article></main>",
    '<div class="content">{}</div>',
    '<div id="main-content"><div class="post entry">{}</div></div>',
    '<div class="article-body text">{}</div>',
    '<div class="wrapper"><div class="story">{}</div></div>',
    "<section>{}</section>",
    "<table><tr><td>{}</td></tr></table>",
    "<div>{}</div>",
    "{}",
]
#: Main text: $ stands for a sentence or two, ~ for a few words.
_MAIN = [
    "<p>$</p>", "<p>$ $</p>", "<p>$ <b>~</b> $</p>", '<p>$ <a href="/x">~</a> $</p>', "<h2>~</h2>", "<h3>~</h3>",
    "<ul><li>~</li><li>$</li></ul>", "<ol><li>$</li><li>$</li></ol>", "<blockquote>$</blockquote>", "<pre>~</pre>",
    "<blockquote><p>$</p></blockquote>", "<p>~.</p>", "<figure><figcaption>~</figcaption></figure>", "<div>$</div>",
    "<table><tr><th>~</th><td>~</td></tr></table>", "<dl><dt>~</dt><dd>$</dd></dl>",
]
#: Menus, site headers, notices and adverts that stand before or inside the main text.
_BEFORE = [
    '<nav><ul><li><a href="/a">~</a></li><li><a href="/b">~</a></li><li><a href="/c">~</a></li></ul></nav>',
    '<ul class="menu"><li><a href="/a">~</a></li><li><a href="/b">~</a></li></ul>',
    '<div id="navigation"><a href="/a">~</a> <a href="/b">~</a></div>',
    '<header><h1><a href="/">~</a></h1><p>~</p></header>',
    '<div class="header top"><a href="/">~</a><p>~</p></div>',
    '<div class="ad">$</div>', '<div class="ads advert banner">$</div>', '<div class="advertisement sponsored promo">$ $</div>',
    '<div class="cookie notice consent">$ <button>~</button></div>', '<div class="notice alert warning"><p>$</p></div>',
    '<div class="breadcrumbs breadcrumb"><a href="/">~</a> / <a href="/a">~</a></div>',
    '<form><label>~</label><p>$</p><button>~</button></form>', '<div class="search"><form>~</form></div>',
    '<div role="banner"><p>$</p></div>', '<div class="popup modal overlay"><p>$</p></div>',
]
#: What stands after or beside the main text.
_AFTER = [
    "<aside><h3>~</h3><p>$</p></aside>", '<div class="sidebar widget"><h3>~</h3><p>$ $</p><ul><li><a href="/a">~</a></li></ul></div>',
    '<section class="comments"><h2>~</h2><div class="comment"><p>$ $</p></div><div class="comment"><p>$</p></div></section>',
    '<div id="comments"><h3>~</h3><ul><li><p>$</p></li><li><p>$ $</p></li></ul></div>',
    '<div id="disqus" class="discussion replies responses"><p>$</p><p>$ $</p></div>',
    "<footer>&copy; ~ &middot; $</footer>", '<div class="footer"><p>&copy; $</p><a href="/p">~</a></div>', "<footer><p>$ $</p></footer>",
    '<div class="related recommended more"><h3>~</h3><ul><li><a href="/a">~</a></li><li><a href="/b">~</a></li></ul></div>',
    '<div class="share social"><a href="/f">~</a> <a href="/t">~</a></div>', '<div class="newsletter subscribe signup"><p>$</p><form>~</form></div>',
    '<div class="copyright legal disclaimer"><p>$</p></div>', '<div class="tags meta"><a href="/a">~</a> <a href="/b">~</a></div>',
]


def _filled(markup: str, pick: random.Random) -> str:
    def some(fewest: int, most: int) -> str:
        return " ".join(pick.choice(_WORDS) for _ in range(pick.randint(fewest, most))).capitalize()

    return "".join({"$": f"{some(5, 40)}.", "~": some(1, 6)}.get(c, c) for c in markup)


def labelled_pages(count: int = 250, seed: int = 0) -> list[list[tuple[str, bool]]]:
    """Pages as lists of (markup, is main text), in page order; frames are split around what stands inside them."""
    pick = random.Random(seed)
    pages = []
    for _ in range(count):
        before = [(m, False) for m in pick.sample(_BEFORE, pick.randint(1, 4))]
        after = [(m, False) for m in pick.sample(_AFTER, pick.randint(1, 5))]
        main = [("<h1>~</h1>", True)] + [(pick.choice(_MAIN[:4] * 3 + _MAIN), True) for _ in range(pick.randint(1, 9))]
        if pick.random() < 0.4:
            main.insert(pick.randint(1, len(main)), (pick.choice(_BEFORE[5:] + _AFTER[:5] + _AFTER[8:]), False))
        opening, closing = pick.choice(_FRAMES).split("{}")
        pages.append(
            [(_filled(m, pick), kind) for m, kind in before]
            + [(opening, False)]
            + [(_filled(m, pick), kind) for m, kind in main]
            + [(closing, False)]
            + [(_filled(m, pick), kind) for m, kind in after]
        )
    return pages
