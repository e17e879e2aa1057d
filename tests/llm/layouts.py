"""Generate synthetic web pages with varied layouts and known main text."""

import random
from typing import NamedTuple

from tests.llm.corpus import random_text

# How a site marks up page sections: with HTML5 tags, descriptive class names, or no hints at all.
STYLES = ("semantic", "named", "obscure", "bare", "table")
_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside"}


class Page(NamedTuple):
    html: str
    blocks: list[str]


def random_page(style: str, seed: int) -> Page:
    builder = _SiteBuilder(style, seed)
    return Page(builder.page(), builder.blocks)


class _SiteBuilder:
    def __init__(self, style: str, seed: int):
        self.style = style
        self.rng = random.Random(f"{style} {seed}")
        self.blocks = []
        self._classes: dict[str, str] = {}
        self._paragraph = self.rng.choice(["p", "p", "p", "div"])

    def page(self) -> str:
        header = (
            self.part("header", f"<a href=/>{self.words(2)}</a> {self.words(5)}")
            + self.menu()
        )
        header += self.perhaps(
            self.part("notice", f"<p>{self.text(12, 30)}</p><button>OK</button>")
        )
        content = (
            self.article() + self.perhaps(self.comments()) + self.perhaps(self.form())
        )
        sidebar = self.part(
            "sidebar", self.perhaps(f"<p>{self.text(10, 30)}</p>") + self.teasers()
        )
        footer = self.part(
            "footer", f"<p>{self.text(8, 25)}</p>{self.perhaps(self.menu())}"
        )
        columns = self.rng.sample([content, sidebar], 2)
        if self.style == "table":
            rows = [
                f"<td>{header}",
                "".join(f"<td>{x}</td>" for x in columns),
                f"<td>{footer}",
            ]
            return "<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>"
        if self.rng.random() < 0.5:
            columns = [
                self.part("row", "".join(self.part("column", x) for x in columns))
            ]
        return f"<html><body>{header}{''.join(columns)}{footer}</body></html>"

    def article(self) -> str:
        title = self.kept("h1", self.words(self.rng.randint(3, 9)))
        sections = [self.paragraphs() for _ in range(self.rng.randint(1, 4))]
        if self.rng.random() < 0.4:
            sections = [self.part("part", section) for section in sections]
        body = "".join(section + self.perhaps(self.advert()) for section in sections)
        inner_html = title + (
            self.part("body", body) if self.rng.random() < 0.4 else body
        )
        return self.part("article", inner_html)

    def paragraphs(self) -> str:
        rng = self.rng
        parts = [self.kept("h2", self.words(4))] if rng.random() < 0.4 else []
        parts += [
            self.kept(self._paragraph, self.text(25, 90))
            for _ in range(rng.randint(1, 4))
        ]
        if rng.random() < 0.3:
            parts += [self.kept(self._paragraph, self.text(2, 6))]
        if rng.random() < 0.3:
            parts += [
                "<ul>",
                *(self.kept("li", self.text(3, 12)) for _ in range(3)),
                "</ul>",
            ]
        if rng.random() < 0.2:
            parts += [f"<blockquote>{self.kept('p', self.text(10, 30))}</blockquote>"]
        if rng.random() < 0.1:
            rows = (f"<tr>{self.kept('td', self.words(2))}" for _ in range(2))
            parts += ["<table>", *rows, "</table>"]
        return "".join(parts)

    def comments(self) -> str:
        def render_comment() -> str:
            author = self.part("author", f"<a href=/u>{self.words(1)}</a> 2 May")
            return self.part("comment", f"{author}<p>{self.text(8, 70)}</p>")

        return self.part(
            "comments",
            "".join(render_comment() for _ in range(self.rng.randint(1, 14))),
        )

    def teasers(self) -> str:
        items = (
            f"<li><a href=/t>{self.words(7)}</a>" for _ in range(self.rng.randint(3, 8))
        )
        return f"<h3>{self.words(2)}</h3><ul>{''.join(items)}</ul>"

    def menu(self) -> str:
        return self.part(
            "menu", " | ".join(f"<a href=/m>{self.words(1)}</a>" for _ in range(6))
        )

    def advert(self) -> str:
        return self.part("advert", f"<a href=/buy>{self.text(6, 14)}</a>")

    def form(self) -> str:
        return (
            f"<form><p>{self.text(10, 25)}</p><input name=q><button>Go</button></form>"
        )

    def part(self, name: str, inner_html: str) -> str:
        if self.style == "semantic" and (
            tag := {**_TAGS, "article": "article"}.get(name)
        ):
            return f"<{tag}>{inner_html}</{tag}>"
        if self.style == "obscure":
            name = self._classes.setdefault(name, f"c{self.rng.randrange(1000)}")
        has_class = self.style not in ("bare", "table")
        return (
            f"<div class={name}>{inner_html}</div>"
            if has_class
            else f"<div>{inner_html}</div>"
        )

    def kept(self, tag: str, text: str) -> str:
        """Record an expected main-text block and render it, possibly linking or emphasising one word."""
        self.blocks.append(text)
        words = text.split()
        index = self.rng.randrange(len(words))
        templates = [
            "{}",
            "<em>{}</em>",
            *(["<a href=/x>{}</a>"] if len(words) > 8 else []),
        ]
        words[index] = self.rng.choice(templates).format(words[index])
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def text(self, min_words: int, max_words: int) -> str:
        words = self.words(self.rng.randint(min_words, max_words)).split()
        return " ".join(word + "," * (self.rng.random() < 0.06) for word in words) + "."

    def words(self, count: int) -> str:
        return random_text(count, self.rng.random())

    def perhaps(self, html: str) -> str:
        return html if self.rng.random() < 0.6 else ""
