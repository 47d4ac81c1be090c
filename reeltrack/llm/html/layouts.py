"""Generate synthetic labelled HTML pages from common layouts and placeholder text to bootstrap a model.

Each page uses one of three markup styles: semantic tags, descriptive class names, or neither. Hand-labelled pages can
supplement or replace the synthetic ones.
"""

import random
import re
import string

from reeltrack.llm.html.dom import HINT_WORDS, LABEL_ATTRIBUTE

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def generate_labelled_layouts(count: int, seed: int = 0) -> list[str]:
    chance = random.Random(seed)
    return [_PageGenerator(chance).whole() for _ in range(count)]


class _PageGenerator:
    def __init__(self, chance: random.Random):
        self._chance = chance
        self._style = chance.choices(["semantic", "named", "bare"], [4, 4, 2])[0]
        self._names_content = self._often(0.7)
        self._longest_link = chance.choice([2, 8, 8])

    def whole(self) -> str:
        if self._often(0.07):
            return self._as_table()
        column = self._some(0.2, self._menu, self._advert) + self._article()
        column += self._some(
            0.3, self._related, self._advert, self._comments, self._form
        )
        if self._often(0.5):
            column = self._element(
                "main" if self._style == "semantic" else "div", "content", column
            )
        middle = (
            self._some(0.15, self._sidebar) + column + self._some(0.4, self._sidebar)
        )
        if self._often(0.4):
            middle = f"<div>{middle}</div>"
        if self._often(0.25):
            self._style = "bare"
        top = self._some(0.25, self._notice) + self._some(0.6, self._header, self._menu)
        top += self._some(0.4, self._advert)
        bottom = self._some(
            0.12, self._comments, self._advert, self._notice
        ) + self._some(0.85, self._footer)
        wrappers = [
            "{}",
            "<div>{}</div>",
            "<form>{}</form>",
            '<div class="page sidebar-left">{}</div>',
        ]
        return f"<body>{self._chance.choices(wrappers, [12, 6, 1, 1])[0].format(top + middle + bottom)}</body>"

    def _as_table(self) -> str:
        content_td, other_td = (
            f'<td {LABEL_ATTRIBUTE}="{label}">' for label in ("content", "boilerplate")
        )
        title = self._chance.choice(["<h1>{}</h1>", "<b>{}</b><br>"]).format(
            self._words(1, 14)
        )
        middle = (
            other_td
            + self._links()
            + content_td
            + title
            + self._body()
            + self._some(0.3, lambda: other_td + self._links())
        )
        return f"<table><tr>{other_td}{self._links()}<tr>{middle}<tr>{other_td}{self._words(3, 25)}</table>"

    def _often(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._often(probability))

    def _repeat(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._chance.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return "lorem " * round(
            min_words * (max_words / min_words) ** self._chance.random()
        )

    def _element(
        self, tag: str, role: str, inner_html: str, label: str | None = None
    ) -> str:
        class_name = ""
        if self._style == "bare" or (role == "content" and not self._names_content):
            class_name = "".join(self._chance.choices(string.digits, k=4))
        elif tag in ("div", "section", "p") or self._often(0.3):
            class_name = self._chance.choice(HINT_WORDS[role].split()) + (
                "-content" if self._often(0.15) else ""
            )
        label_attr = f' {LABEL_ATTRIBUTE}="{label}"' if label else ""
        return f'<{tag} class="{class_name}"{label_attr}>{inner_html}</{tag}>'

    def _furniture(self, role: str, inner_html: str) -> str:
        tag = _SEMANTIC_TAGS.get(role) if self._style == "semantic" else None
        fallbacks = (
            ["div", "div", "section"]
            + ["aside"] * (self._style == "semantic")
            + ["p"] * ("<" not in inner_html)
        )
        return self._element(
            tag or self._chance.choice(fallbacks), role, inner_html, "boilerplate"
        )

    def _link(self) -> str:
        return f'<a href="/">{self._words(1, self._longest_link)}</a> '

    def _links(self) -> str:
        if self._often(0.3):
            return self._repeat(self._link, 2, 8).replace(
                "</a>", self._chance.choice(["</a>", "</a> | "])
            )
        return f"<ul>{self._repeat(lambda: f'<li>{self._link()}</li>', 1, 7)}</ul>"

    def _blurb(self) -> str:
        text = self._words(3, 60) + self._some(0.3, self._link)
        return f"<p>{text}</p>" if self._often(0.5) else text

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 7)}</h3>"

    def _button(self) -> str:
        return f'<button {LABEL_ATTRIBUTE}="boilerplate">{self._words(1, 3)}</button>'

    def _menu(self) -> str:
        return self._furniture("menu", self._links())

    def _header(self) -> str:
        title = (
            self._link()
            if self._style == "bare" or self._often(0.5)
            else self._words(1, 4)
        )
        title = f"<h1>{title}</h1>" if self._often(0.6) else title
        return self._furniture(
            "header",
            title + self._some(0.4, lambda: f"<p>{self._words(3, 40)}</p>", self._menu),
        )

    def _footer(self) -> str:
        return self._furniture(
            "footer", self._some(0.4, self._links) + self._repeat(self._blurb, 1, 2)
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            return f"<div>{self._some(0.6, self._heading)}{self._chance.choice([self._links, self._blurb])()}</div>"

        return self._furniture(
            "sidebar",
            (
                self._repeat(build_widget, 1, 3)
                if self._often(0.6)
                else self._paragraphs()
            ),
        )

    def _notice(self) -> str:
        return self._furniture("notice", self._blurb() + self._some(0.5, self._button))

    def _advert(self) -> str:
        return self._furniture(
            "advert", self._link() if self._style == "bare" else self._blurb()
        )

    def _related(self) -> str:
        def build_teaser() -> str:
            return (
                f"<article><h3>{self._link()}</h3><p>{self._words(5, 30)}</p></article>"
            )

        items_html = (
            self._repeat(build_teaser, 2, 4) if self._often(0.3) else self._links()
        )
        return self._furniture("related", self._some(0.5, self._heading) + items_html)

    def _form(self) -> str:
        fields = (
            self._some(
                0.5,
                self._blurb,
                lambda: f"<label>{self._words(1, 6)}</label>",
                self._button,
            )
            + "<input>"
        )
        return self._element("form", "form", fields, "boilerplate")

    def _hidden(self) -> str:
        tag = self._chance.choice(["div", "p", "span"])
        return f'<{tag} hidden {LABEL_ATTRIBUTE}="boilerplate">{self._words(1, 80)}</{tag}>'

    def _comments(self) -> str:
        tag = self._chance.choice(
            ["div", "div", "li"] + ["article"] * (self._style == "semantic")
        )
        build_author = self._chance.choice(
            [self._link, self._heading, lambda: self._words(1, 3), str]
        )

        def build_comment() -> str:
            inner_html = build_author() + self._repeat(self._paragraph, 1, 2)
            return (
                self._element(tag, "comments", inner_html)
                if self._often(0.6)
                else f"<{tag}>{inner_html}</{tag}>"
            )

        return self._furniture(
            "comments",
            self._some(0.6, self._heading) + self._repeat(build_comment, 1, 5),
        )

    def _paragraph(self) -> str:
        return f"<p>{self._words(1 if self._often(0.3) else 15, 150)}{self._some(0.15, self._link)}</p>"

    def _paragraphs(self) -> str:
        return self._repeat(self._paragraph, 1, 3)

    def _table_row(self) -> str:
        return f"<tr><td>{self._words(1, 4)}<td>{self._words(1, 9)}"

    def _insert(self) -> str:
        """Return a random content or boilerplate element to insert between an article's paragraphs."""
        content_builders = [
            self._heading,
            lambda: f"<ul>{self._repeat(lambda: f'<li>{self._words(1, 25)}</li>', 2, 5)}</ul>",
            lambda: f"<table>{self._repeat(self._table_row, 1, 4)}</table>",
            lambda: f"<blockquote>{self._paragraph()}</blockquote>",
            lambda: f"<figure><img><figcaption>{self._words(3, 20)}</figcaption></figure>",
            lambda: f"<section>{self._some(0.7, self._heading)}{self._paragraphs()}</section>",
            lambda: f"<div>{self._words(2, 120)}</div>",
            lambda: f"<p>{self._words(1, 8)}{self._link()}{self._words(1, 3)}</p>",
            lambda: f"<p>{self._link()}</p>",
            lambda: f'<p>{self._words(2, 40)}<span class="ad" {LABEL_ATTRIBUTE}="boilerplate">lorem</span></p>',
        ]
        boilerplate_builders = [
            self._advert,
            self._related,
            self._form,
            self._hidden,
            self._button,
        ]
        if self._style != "bare":
            boilerplate_builders += [
                self._advert,
                self._sidebar,
                self._notice,
                self._menu,
            ]
        return self._chance.choice(
            content_builders if self._often(0.55) else boilerplate_builders
        )()

    def _article(self) -> str:
        if self._often(0.12):
            unwrapped_html = f"<h1>{self._words(1, 14)}</h1>" * self._often(
                0.7
            ) + self._repeat(self._paragraph, 1, 8)
            return re.sub(
                "<(h1|p)>", rf'<\1 {LABEL_ATTRIBUTE}="content">', unwrapped_html
            )
        body = self._body()
        if self._often(0.3):
            body = self._element("div", "content", body)
        title = self._chance.choices(["<h1>{}</h1>", "<h2>{}</h2>", ""], [8, 1, 1])[
            0
        ].format(self._words(1, 14))
        if title.startswith("<h1") and self._often(0.1):
            title = title.replace("<h1", f'<h1 {LABEL_ATTRIBUTE}="content"')
            return (
                f"<div>{title}{self._element('div', 'content', body, 'content')}</div>"
            )
        if title.startswith("<h1") and self._often(0.25):
            title = self._element(
                "header" if self._style == "semantic" else "div", "header", title
            )
        tail = (
            ""
            if self._style == "bare"
            else self._some(0.12, self._footer, self._related, self._comments)
        )
        tag = (
            self._chance.choice(["article", "article", "article", "main"])
            if self._style == "semantic"
            else "div"
        )
        return self._element(tag, "content", title + body + tail, "content")

    def _body(self) -> str:
        """Return text blocks that share one template, as a flat sequence or split across several containers."""
        template = self._chance.choices(
            [None, "<div>{}</div>", "<div><div>{}</div></div>", "{}<br>"], [14, 2, 2, 2]
        )[0]
        block_limit = 2 if self._often(0.25) else 10

        def build_block() -> str:
            return (
                template.format(self._words(5, 150)) if template else self._paragraph()
            )

        def build_section(limit: int) -> str:
            return build_block() + self._repeat(
                lambda: build_block() + self._some(0.3, self._insert), limit // 5, limit
            )

        if self._often(0.8):
            return build_section(block_limit)
        tag = self._chance.choice(["div", "section"])
        return self._repeat(
            lambda: f"<{tag}>{build_section(4)}</{tag}>{self._some(0.3, self._advert)}",
            2,
            4,
        )
