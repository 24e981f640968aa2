"""Pages laid out at random, with known main text, to train the block labeller on.

A page has an article and, in any order around and inside it, other parts: menus, notices,
adverts, comments and more. Each part is marked up in one of the ways that sites use, and
some without telling names, so that only the surroundings give it away.
"""

from __future__ import annotations

from random import Random

from stratum.llm.page_blocks import Block, blocks

#: Tags and class names of the parts of a page.
PARTS = {
    "article": "article main article.post article.entry div.content div.article-body div.post-content div.entry-content div.story div.main-content section.article div#content main.content",
    "menu": "nav nav nav.main ul.menu div.navbar div.navigation div.menu nav.breadcrumb div.breadcrumbs div.pagination div.tabs",
    "header": "header header header.site div.header div.masthead div.top-bar div.site-header div.branding",
    "footer": "footer footer footer.site div.footer div.site-footer div.copyright div.bottom div.legal",
    "sidebar": "aside aside aside.sidebar div.sidebar div.widget div.related section.recommended div.trending div.share-links",
    "notice": "div.cookie-notice div.notice div.banner div.consent div.alert section.notice div.newsletter div.popup div.subscribe",
    "advert": "div.ad div.ad div.ads div.advert div.advertisement div.sponsored div.promo aside.ad ins.adsbygoogle section.promoted",
    "form": "form form form.search div.login-form div.search form.contact",
    "comments": "div.comments section.comments div.comment-list ol.comments div.discussion section.replies div#comments div.responses",
}
#: What stands in each part: the mark-up of one item, with ``*`` for its text, and the most words in it.
ITEMS = {
    "menu": [("<li><a href=/x>*</a>", 2), ("<li><a href=/x>*</a></li>", 3), ("<a href=/x>*</a><br>", 2), ("<div><a href=/x>*</a></div>", 3)],
    "header": [("<h1>*</h1>", 4), ("<div><a href=/>*</a></div>", 3), ("<p>*</p>", 9), ("<div class=logo>*</div>", 3), ("<div class=title>*</div>", 5)],
    "footer": [("*", 14), ("<p>*</p>", 25), ("<div><small>*</small></div>", 20), ("<li><a href=/x>*</a>", 2)],
    "sidebar": [("<h3>*</h3>", 4), ("<li><a href=/x>*</a>", 9), ("<p>*</p>", 25), ("<div><a href=/x>*</a></div>", 9)],
    "notice": [("*", 25), ("<p>*</p>", 30), ("<button>*</button>", 2), ("<div><a href=/x>*</a></div>", 3)],
    "advert": [("*", 15), ("*", 30), ("<p>*</p>", 20), ("<a href=/x>*</a>", 8), ("<div>*</div>", 10)],
    "form": [("<label>*</label><input><br>", 2), ("<div>*</div>", 3), ("<select><option>*</option></select>", 2), ("<button>*</button>", 2), ("<p>*</p>", 12)],
    "comments": [("<p>*</p>", 60), ("<div class=comment>*</div>", 60), ("<li>*", 40), ("<div class=author>*</div>", 2), ("<h3>*</h3>", 3), ("<article><p>*</p></article>", 50)],
    "article": [("<p>*</p>", 150), ("<p>*</p>", 60), ("<p>*", 80), ("<p>*</p>", 5), ("<p><b>*<br>", 30), ("<h2>*</h2>", 6), ("<li>*</li>", 15), ("<blockquote>*</blockquote>", 40), ("<pre>*</pre>", 30), ("<table><tr><td>*</td></table>", 6), ("<p>* <a href=/x>*</a> *</p>", 20), ("<figcaption>*</figcaption>", 10), ("<div>*</div>", 60)],
}
#: Words that parts other than the article often hold, in the languages of the pages.
TELLING = {
    "menu": "home about contact news login inicio contacto accueil startseite kontakt",
    "header": "welcome blog home",
    "footer": "copyright © rights reserved privacy terms imprint impressum derechos reservados mentions légales datenschutz",
    "sidebar": "related popular latest share follow more más plus mehr",
    "notice": "cookies accept consent subscribe newsletter privacy aceptar accepter akzeptieren",
    "advert": "advertisement sponsored buy offer anzeige publicidad publicité",
    "form": "search email name password send submit suchen buscar rechercher",
    "comments": "reply says wrote comment antworten responder répondre",
}
#: What made-up words are made of.
LETTERS = "aaabcdeeeefghiiiklmnnoooprrssttuuvwzéüñ"
#: Starts the texts that belong to the article.
MARK = "\x02"


def _text(draw: Random, part: str, most: int) -> str:
    """Made-up words, with telling ones among them in some parts."""
    words = ["".join(draw.choices(LETTERS, k=draw.randint(2, 9))) for _ in range(int(most * draw.random()) + 1)]
    if part in TELLING and draw.random() < 0.5:
        words[draw.randrange(len(words))] = draw.choice(TELLING[part].split())
    if draw.random() < 0.1:
        words = [word + draw.choice("&%$*!") * 3 for word in words]
    if draw.random() < 0.05:
        words = [word.upper() for word in words]
    return " ".join(words).capitalize() + ("." if most > 9 and draw.random() < 0.8 else "")


def _element(name: str, inside: str) -> str:
    tag = name.split(".")[0].split("#")[0]
    kind = "id" if "#" in name else "class"
    return f'<{tag} {kind}="{name[len(tag) + 1 :]}">{inside}</{tag}>' if name != tag else f"<{tag}>{inside}</{tag}>"


def _part(draw: Random, part: str) -> str:
    """One part of a page, other than the article."""
    own = draw.choices(ITEMS[part], k=2)
    count = draw.randint(1, 2 if part in ("advert", "footer", "notice") else 8)
    items = "".join(own[i % 2][0].replace("*", _text(draw, part, own[i % 2][1])) for i in range(count))
    items = f"<ul>{items}</ul>" if "<li>" in items else items
    return _element(draw.choice(PARTS[part].split()) if draw.random() < 0.9 else f"div.c{draw.randrange(99)}", items)


def page(draw: Random) -> str:
    """A page as HTML, in which every text of the article starts with ``MARK``."""
    inside = []
    if draw.random() < 0.8:
        inside.append(f"<h1>{MARK}{_text(draw, 'article', 12)}</h1>")
    for _ in range(draw.randint(1, 15)):
        shape, most = draw.choice(ITEMS["article"]) if draw.random() < 0.5 else ("<p>*</p>", draw.choice((1, 3, 20, 90)))
        inside.append(shape.replace("*", MARK + _text(draw, "article", most)))
        if draw.random() < 0.04:
            inside.append(_part(draw, draw.choice(("advert", "notice", "sidebar", "form"))))
    if draw.random() < 0.1:
        inside.append(_part(draw, "comments"))
    named, article = draw.random(), "".join(inside)
    if named < 0.9:
        article = _element(draw.choice(PARTS["article"].split()) if named < 0.75 else f"div.c{draw.randrange(99)}", article)
    before = [part for part in ("header", "menu", "menu", "notice", "advert", "sidebar", "form") if draw.random() < 0.35]
    after = [part for part in ("comments", "sidebar", "form", "menu", "advert", "footer", "footer", "notice") if draw.random() < 0.35]
    if draw.random() < 0.05:
        before, after = [], []
    draw.shuffle(before)
    parts = [*(_part(draw, part) for part in before), article, *(_part(draw, part) for part in after)]
    whole = "".join(parts)
    if draw.random() < 0.3:
        whole = _element(draw.choice(("div.page", "div.wrapper", "div.container", "div")), whole)
    return f"<html><body>{whole}" + "</body></html>" * draw.randrange(2)


def labelled_blocks(draw: Random) -> tuple[list[Block], list[bool]]:
    """The blocks of a new page, and for each whether it is main text."""
    found = blocks(page(draw))
    main = [MARK in block.text for block in found]
    return [Block(b.path, b.text.replace(MARK, ""), b.linked) for b in found], main
