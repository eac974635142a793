"""Web pages put together for training, on which every block is known to be main text or not.

Layouts and the names of their elements vary as they do between sites; the
sentences come from the corpus, the same for all kinds of blocks, so that a
labeller learns from where and how a text stands and not from what it says.
"""

from __future__ import annotations

import html

import numpy as np

#: Element names, with class words, that sites commonly give each part of a page.
NAMES = {
    "main": "article main div.content div.post section.story div.entry.content div.article.body div.main div.text div.page "
            "article.post div.single div div section",
    "menu": "nav ul.menu div.nav div.navigation div.breadcrumb ul.links div.toolbar nav.top div.tabs ul.nav",
    "header": "header div.header div.masthead div.logo header.site div.top",
    "footer": "footer div.footer div.copyright footer.site div.bottom div.legal",
    "sidebar": "aside div.sidebar div.widget div.related aside.secondary div.recent div.popular div.tags div.share",
    "notice": "div.cookie div.notice div.consent div.banner div.popup div.alert section.gdpr div.modal div.warning",
    "advert": "div.ad div.ads div.advert aside.ad div.sponsored div.promo div.advertisement div.promotion ins.adsbygoogle",
    "form": "form div.newsletter form.search div.login form.contact div.subscribe div.signup",
    "comments": "section.comments div.comments ol.comment.list div.replies div.comment ul.responses div.discussion div.reviews",
}
WRAPPERS = "div.wrapper div.container div.page div.site div section div.row div.col body.home".split()
#: Marks the texts that belong to the main text.
MARK = "\x01"


def _inside(name: str, content: str) -> str:
    tag, *words = name.split(".")
    if tag == "ins":
        tag = "div"
    return f'<{tag} class="{" ".join(words)}">{content}</{tag}>' if words else f"<{tag}>{content}</{tag}>"


def made_page(rng: np.random.Generator, sentences: list[str]) -> str:
    """One page; texts of its main part begin with ``MARK``."""
    pick = lambda options: options[rng.integers(len(options))]
    some = lambda n: " ".join(pick(sentences) for _ in range(n))
    words = lambda n: " ".join(pick(sentences).split()[:n]) or "-"
    texts = lambda n, mark="": "".join(f"<p>{mark}{html.escape(some(int(rng.integers(1, 7))))}</p>" for _ in range(n))
    links = lambda n: "".join(f'<li><a href="#">{html.escape(words(int(rng.integers(1, 5))))}</a></li>' for _ in range(n))

    def main() -> str:
        out = [f"<h1>{MARK}{html.escape(words(12))}</h1>"] if rng.random() < 0.8 else []
        for _ in range(int(rng.geometric(0.15))):
            kind = rng.random()
            if kind < 0.75:
                out.append(texts(1, MARK))
            elif kind < 0.82:
                out.append(f"<p>{MARK}{html.escape(words(int(rng.integers(1, 6))))}</p>")
            elif kind < 0.90:
                out.append(f"<h2>{MARK}{html.escape(words(6))}</h2>")
            elif kind < 0.95:
                out.append("<ul>" + "".join(f"<li>{MARK}{html.escape(words(9))}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.965:
                out.append(f"<blockquote>{MARK}{html.escape(some(2))}</blockquote>")
            elif kind < 0.98:
                cells = "".join(f"<td>{MARK}{html.escape(words(int(rng.integers(1, 4))))}</td>" for _ in range(3))
                out.append(f"<table><tr>{cells}</tr></table>")
            else:
                out.append(part(pick(["advert", "sidebar", "form"])))
        return "".join(out)

    def part(kind: str) -> str:
        if kind == "main":
            inner = main()
        elif kind == "menu":
            inner = f"<ul>{links(int(rng.integers(2, 9)))}</ul>" if rng.random() < 0.8 else links(4)
        elif kind == "header":
            inner = f"<h1>{html.escape(words(4))}</h1><p>{html.escape(words(8))}</p>"
        elif kind == "footer":
            inner = pick([f"&copy; {html.escape(some(1))}", texts(1), f"<ul>{links(4)}</ul><p>&copy; {html.escape(words(5))}</p>"])
        elif kind == "sidebar":
            inner = f"<h3>{html.escape(words(3))}</h3>" + pick([f"<ul>{links(4)}</ul>", texts(2)])
        elif kind == "form":
            inner = f"<p>{html.escape(words(9))}</p><label>{html.escape(words(2))}</label><input><button>{html.escape(words(2))}</button>"
        elif kind == "comments":
            inner = f"<h3>{html.escape(words(2))}</h3>" + "".join(
                pick(["<div>{}</div>", "<li>{}</li>", "<div class=\"comment\">{}</div>"]).format(
                    f"<b>{html.escape(words(2))}</b>" + texts(int(rng.integers(1, 3)))) for _ in range(int(rng.integers(1, 6))))
        else:
            inner = pick([html.escape(some(1)), html.escape(some(3)), texts(1), texts(1) + f"<button>{html.escape(words(1))}</button>"])
        return _inside(pick(NAMES[kind].split()), inner)

    if rng.random() < 0.03:  # nothing but text
        return f"{MARK}{html.escape(some(int(rng.integers(1, 9))))}" if rng.random() < 0.3 else main()
    chance = lambda kind, p: part(kind) if rng.random() < p else ""
    middle = chance("sidebar", 0.25) + part("main") + chance("comments", 0.4) + chance("sidebar", 0.25)
    for _ in range(int(rng.integers(0, 3))):
        middle = _inside(pick(WRAPPERS[:-1]), middle)
    before = [chance("notice", 0.3), chance("header", 0.5), chance("menu", 0.7), chance("advert", 0.4), chance("form", 0.2)]
    rng.shuffle(before)
    after = chance("comments", 0.1) + chance("advert", 0.2) + chance("form", 0.15) + chance("footer", 0.8) + chance("notice", 0.15)
    return f"<html><head><title>{html.escape(words(9))}</title></head><body>{''.join(before)}{middle}{after}</body></html>"
