"""Synthetic page layouts built from given paragraphs, with labels known by construction.

A page section may be marked by a semantic tag, by a class name hint, or not at all. Comments and
ads use the same paragraphs as the article, so a classifier must also learn structure and context.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from random import Random

from tillhouse.llm.extraction.blocks import HINTS

# An HTML fragment and its label: whether its text belongs to the article.
Part = tuple[str, bool]

SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "article": "article",
}
# How a page may mark its sections. Boilerplate inside an article is always marked.
MARKED = ("tag", "class")
MARKINGS = (MARKED, ("tag",), ("class",), ("none",), ("none",), ("class", "none"))
# Sections that are distinguishable from their neighbours even without a wrapper element.
UNWRAPPED = ("article", "menu")
# Common boilerplate phrases in English, German, French and Spanish.
PHRASES = {
    "notice": "We use cookies.|Accept all|Wir verwenden Cookies.|Tout accepter|Aceptar",
    "advert": "Advertisement|Sponsored|Buy now!|Anzeige|Publicité|Publicidad",
    "footer": "&copy; 2024|All rights reserved.|Privacy|Impressum|Mentions légales|Contacto",
    "comments": "Comments|3 comments|Leave a reply|Kommentare|Commentaires|Comentarios",
    "sidebar": "Related|Most read|Share this|Mehr zum Thema|À lire aussi|Compartir",
    "form": "Subscribe to our newsletter|Search|Sign in|Anmelden|Rechercher|Suscríbete",
}


class LayoutGenerator:
    """Generates random labelled pages. Uses random words if ``paragraphs`` is empty."""

    def __init__(self, paragraphs: Sequence[str], seed: int = 0):
        self._chance = Random(seed)
        self._paragraphs = paragraphs or [self._invented() for _ in range(500)]
        self._markings = MARKED

    def page(self) -> list[Part]:
        self._markings = self._pick(*MARKINGS)
        column = [
            *self._part("article"),
            *self._some("sidebar", "advert", "comments", "form"),
        ]
        columns = [self._wrapped(column), self._some("menu", "sidebar", "advert")]
        self._chance.shuffle(columns)
        top = self._some("notice", "header", "menu", "menu", "advert", "form")
        bottom = self._some("menu", "footer", "footer", "notice")
        if self._happens(0.15):
            top, bottom = self._pick(
                (top, bottom), (self._bare("header"), self._bare("footer"))
            )
            rows = (
                _wrap("tr", _wrap_each("td", row)) for row in ([top], columns, [bottom])
            )
            body = _wrap("table", chain.from_iterable(rows))
        else:
            body = self._wrapped([*top, *self._wrapped(chain(*columns)), *bottom])
        return _wrap("html", _wrap("body", body)) if self._happens(0.9) else body

    def _bare(self, kind: str) -> list[Part]:
        return [(self._furniture(kind, marked=False), False)]

    def _some(self, *kinds: str) -> list[Part]:
        return [
            part for kind in kinds if self._happens(0.45) for part in self._part(kind)
        ]

    def _wrapped(self, parts: Iterable[Part]) -> list[Part]:
        """Optionally wrap the parts in a random container that may mix article and boilerplate."""
        tags = (
            "main",
            "div",
            "section",
            "div id=content",
            "div class=with-sidebar",
            "form id=page",
        )
        tag = self._chance.choices(
            (None, self._unmarked(), *tags), (12, 4, 3, 2, 1, 2, 1, 0.5)
        )[0]
        return _wrap(tag, parts)

    def _part(self, kind: str, markings: Sequence[str] = ()) -> list[Part]:
        match marking := self._pick(*(markings or self._markings)):
            case "none":
                tag = (
                    None
                    if kind in UNWRAPPED and self._happens(0.3)
                    else self._unmarked()
                )
            case "tag" if kind in SEMANTIC_TAGS:
                tag = (
                    "main"
                    if kind == "article" and self._happens(0.3)
                    else SEMANTIC_TAGS[kind]
                )
            case _:
                hint = self._pick(*HINTS[kind].split())
                suffix = self._pick(
                    "", "", f"-{self._name()}", f" {self._name()}", "-content"
                )
                tag = f"{self._pick('div', 'div', 'section')} class='{hint}{suffix}'"
        if kind == "article":
            return _wrap(tag, self._article())
        return _wrap(tag, [(self._furniture(kind, marking in MARKED), False)])

    def _article(self) -> Iterator[Part]:
        title = _wrap(self._pick("h1", "h1", "h2"), [(self._words(12), True)])
        byline = f"<p class=byline>{self._words(3)} 2024-05-06</p>", False
        headers = title, [], _wrap("header", [*title, byline])
        yield from self._chance.choices(headers, (7, 2, 1))[0]
        wrapper = self._pick("section", "div class=entry-content", self._unmarked())
        class_template = f"<p class={self._name()}>{{}}</p>"
        templates = "<p>{}</p>", "<p>{}", "<div>{}</div>", "{}<br>", class_template
        wrapper = self._pick(None, wrapper)
        template = self._chance.choices(templates, (5, 1, 2, 2, 1))[0]
        for _ in range(self._pick(1, 1, 2)):
            yield from _wrap(wrapper, self._body(template))
            yield from self._interruption()
        for kind in ("footer", "menu", "comments"):
            if self._happens(0.1):
                yield from self._part(kind, MARKED)

    def _body(self, template: str) -> Iterator[Part]:
        for _ in range(self._pick(1, 1, 2, 3, 5, 8, 16)):
            yield template.format(self._paragraph()), True
            if self._happens(0.12):
                yield self._insert(), True
            yield from self._interruption()

    def _interruption(self) -> list[Part]:
        kind = self._pick("advert", "sidebar", "notice", "form")
        return self._part(kind, MARKED) if self._happens(0.08) else []

    def _insert(self) -> str:
        """Generate non-paragraph article content, such as a heading, list or table."""
        match tag := self._pick("h2", "h3", "ul", "ol", "table", "blockquote", "pre"):
            case "ul" | "ol":
                content = self._repeated(lambda: f"<li>{self._words(20)}</li>")
            case "table":
                content = self._repeated(
                    lambda: f"<tr><td>{self._words(3)}<td>{self._words(6)}"
                )
            case "blockquote":
                content = self._pick("", "<p>") + self._paragraph()
            case _:
                content = self._words(8)
        return f"<{tag}>{content}</{tag}>"

    def _furniture(self, kind: str, marked: bool) -> str:
        """Generate the inner HTML of a boilerplate section."""
        pick = self._pick
        phrase = pick(self._words(4), pick(*PHRASES.get(kind, "Home").split("|")))
        line = pick(phrase, self._words(25), f"{phrase} {self._words(25)}")
        text = pick(line, f"<p>{line}</p>")
        button = f"<button>{self._words(2)}</button>"
        match kind:
            case "menu":
                return self._links(2)
            case "header":
                return pick(f"<h1>{phrase}</h1>", self._link(3), phrase) + pick(
                    "", f"<p>{line}"
                )
            case "sidebar":
                teasers = self._repeated(lambda: f"<div>{self._link(7)}<p>{line}</div>")
                about = f"<p>{self._paragraph()}</p>"
                content = pick(self._links(9), teasers, about, about + self._links(5))
                return pick(f"<h3>{phrase}</h3>", f"<h2>{phrase}</h2>", "") + content
            case "comments":
                plain = self._repeated(lambda: f"<p>{self._paragraph()}</p>")
                with_authors = pick(f"<h3>{phrase}</h3>", "") + self._comments()
                return pick(plain, with_authors) if marked else with_authors
            case "form":
                return f"{pick('', text)}<label>{phrase}</label><input>{button}"
            case "notice":
                return text + pick("", button)
            case "advert":
                return pick(text, text, f"<a href=/>{line}</a>", self._paragraph())
            case _:
                return text + pick("", self._links(2))

    def _comments(self) -> str:
        tag = self._pick("li", "article", self._unmarked(), self._unmarked())
        meta, reply = self._pick("says:", "12.03.2024", ""), self._pick(
            "", "<a href=#>Reply</a>"
        )

        def generate_comment() -> str:
            author = f"<div><b>{self._words(2)}</b> {meta}</div>"
            return (
                f"<{tag}>{author}<p>{self._paragraph()}</p>{reply}</{tag.split()[0]}>"
            )

        return self._repeated(generate_comment)

    def _links(self, max_words: int) -> str:
        tag, prefix = self._pick(
            ("ul", "<li>"), ("div", self._pick(" | ", " ", "<p>", "<br>"))
        )
        return (
            f"<{tag}>{self._repeated(lambda: prefix + self._link(max_words))}</{tag}>"
        )

    def _link(self, max_words: int) -> str:
        return f"<a href=/>{self._words(max_words)}</a>"

    def _paragraph(self) -> str:
        text = self._chance.choice(self._paragraphs)
        return f"{text} {self._link(3)}." if self._happens(0.15) else text

    def _words(self, max_words: int) -> str:
        count = self._chance.randint(1, max_words)
        return " ".join(self._chance.choice(self._paragraphs).split(" ", count)[:count])

    def _unmarked(self) -> str:
        return self._pick("div", f"div class={self._name()}", f"div id={self._name()}")

    def _name(self) -> str:
        return "".join(
            self._chance.choices("aeioubcdfgklmnprst", k=self._chance.randint(4, 7))
        )

    def _invented(self) -> str:
        return " ".join(self._name() for _ in range(self._chance.randint(2, 80))) + "."

    def _repeated(self, generate: Callable[[], str]) -> str:
        return "".join(generate() for _ in range(self._chance.randint(2, 5)))

    def _pick[T](self, *options: T) -> T:
        return self._chance.choice(options)

    def _happens(self, probability: float) -> bool:
        return self._chance.random() < probability


def _wrap(tag: str | None, parts: Iterable[Part]) -> list[Part]:
    """Wrap the parts in an element, or in line breaks if no tag is given."""
    start, end = (f"<{tag}>", f"</{tag.split()[0]}>") if tag else ("<br>", "<br>")
    return [(start, False), *parts, (end, False)]


def _wrap_each(tag: str, contents: Iterable[list[Part]]) -> list[Part]:
    return [part for content in contents for part in _wrap(tag, content)]
