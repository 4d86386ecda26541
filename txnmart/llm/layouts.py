"""Generate synthetic training pages for the main-text extractor: labelled filler text in common web layouts.

Crawls are rarely labelled, and their pages may all share one template. These examples cover menus, notices, sidebars
and comments marked up with semantic tags, with semantic class names, and with neither.
"""

import random
import string
from collections.abc import Callable

# Maps each section type to its HTML tags and commonly used class names.
SECTION_MARKUP = {
    "main": (
        "article main",
        "article article-body content entry-content main main-content post post-body story",
    ),
    "wrapper": (
        "div section",
        "container content-wrap layout page row site with-sidebar wrapper",
    ),
    "header": ("header", "banner header masthead site-header top topbar"),
    "menu": ("nav", "breadcrumbs main-menu menu nav navbar navigation pagination"),
    "sidebar": (
        "aside",
        "popular rail recommended related related-posts side sidebar widget",
    ),
    "footer": ("footer", "bottom colophon copyright foot footer legal site-footer"),
    "notice": ("div dialog", "alert consent cookie cookie-banner modal notice popup"),
    "advert": ("div aside", "ad ad-slot ads advert advertisement promo sponsored"),
    "sharing": ("div footer", "share share-bar social tags tools"),
    "form": ("form", "login newsletter search signup subscribe"),
    "comments": ("section div", "comment-list comments discussion replies responses"),
    "comment": ("article div li", "comment comment-body item post reply"),
    "teaser": ("article div", "card content entry teaser"),
    "section": ("div section", "block part section text"),
}
# Cue phrases that identify a section type from its text. Not every type has them.
SECTION_CUES = {
    "footer": ("©", "Copyright", "All rights reserved."),
    "notice": ("We use cookies.", "Privacy"),
    "advert": ("Advertisement", "Sponsored"),
    "form": ("Subscribe", "Newsletter"),
    "sidebar": ("Related", "Read more"),
    "comments": ("Comments", "Reply", "wrote:"),
}


def generate_layout_examples(num_examples: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate synthetic pages as ``(html, main_text)`` pairs."""
    return [
        _PageGenerator(random.Random(f"{seed}/{i}")).compose()
        for i in range(num_examples)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._dice = rng
        self._telling_tags = rng.random() < 0.45
        self._telling_names = rng.random() < 0.6
        self._paragraph_tag = rng.choice(["p", "p", "p", "p", "div"])
        self._main_text: list[str] = []

    def compose(self) -> tuple[str, str]:
        main_column = (
            self._maybe(self._advert, 0.3)
            + self._article()
            + self._maybe(self._comments, 0.45)
        )
        columns = [
            self._wrapped(main_column + self._maybe(self._form, 0.2)),
            self._maybe(self._sidebar, 0.55),
        ]
        self._dice.shuffle(columns)
        if not self._telling_tags and self._dice.random() < 0.2:
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        top = [
            self._maybe(self._notice, 0.3),
            self._maybe(self._header, 0.6),
            self._maybe(self._menu, 0.8),
        ]
        bottom = [
            self._maybe(self._advert, 0.2),
            self._maybe(self._footer, 0.9),
            self._maybe(self._notice, 0.2),
        ]
        body = (
            main_column
            if self._dice.random() < 0.1
            else "".join([*top, self._wrapped("".join(columns)), *bottom])
        )
        return f"<html><body>{self._wrapped(body)}</body></html>", "\n".join(
            self._main_text
        )

    def _article(self) -> str:
        headline = self._maybe(
            lambda: self._kept(self._dice.choice(["h1", "h1", "h1", "h2"]), 1, 14), 0.85
        )
        if self._telling_tags and self._dice.random() < 0.15:
            headline = f"<header>{headline}</header>"
        max_words = self._dice.choice([6, 25, 60, 150])
        num_paragraphs = self._dice.choice([1, 1, 2, 3, 4, 6, 10, 16])
        per_section = (
            self._dice.choice([1, 3, num_paragraphs // 2 + 1])
            if self._dice.random() < 0.25
            else None
        )

        def render_paragraphs(indices: range) -> str:
            return "".join(
                self._maybe(self._insert, 0.25 * (i > 0)) + self._paragraph(max_words)
                for i in indices
            )

        if per_section:
            sections = (
                range(num_paragraphs)[start : start + per_section]
                for start in range(0, num_paragraphs, per_section)
            )
            body = "".join(
                self._part("section", render_paragraphs(section))
                + self._maybe(self._advert, 0.2)
                for section in sections
            )
        else:
            body = render_paragraphs(range(num_paragraphs))
        tail = self._maybe(self._sharing, 0.25) + self._maybe(
            lambda: self._comments(marked=True), 0.12
        )
        content = headline + self._wrapped(body) + tail
        has_semantic_markup = self._telling_names or self._telling_tags
        return (
            self._part("main", content)
            if has_semantic_markup or self._dice.random() < 0.8
            else content
        )

    def _paragraph(self, max_words: int) -> str:
        return self._kept(
            self._paragraph_tag,
            1,
            self._dice.choice([10, max_words, max_words, max_words]),
        )

    def _insert(self) -> str:
        """Generate a random element to insert between two paragraphs of an article."""
        rows = range(self._dice.randint(2, 4))
        choices = [
            lambda: self._kept(self._dice.choice(["h2", "h3"]), 1, 8),
            lambda: f"<ul>{''.join(self._kept('li', 1, 20) for _ in rows)}</ul>",
            lambda: f"<blockquote>{self._kept('p', 3, 40)}</blockquote>",
            lambda: self._kept(self._dice.choice(["blockquote", "pre"]), 3, 40),
            lambda: f"<table>{''.join('<tr>' + self._kept('td', 1, 4) + self._kept('td', 1, 9) for _ in rows)}</table>",
            self._advert,
            self._dice.choice(
                [self._sharing, self._form, lambda: self._sidebar(marked=True)]
            ),
        ]
        return self._dice.choice(choices)()

    def _header(self) -> str:
        tag = self._dice.choice(["div", "div", "h1", "p"])
        site_name = self._dice.choice([self._link, self._words])(1, 4)
        tagline = self._maybe(lambda: f"<p>{self._words(3, 12)}</p>", 0.4)
        return self._part(
            "header",
            f"<{tag}>{site_name}</{tag}>{tagline}{self._maybe(self._menu, 0.4)}",
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _sharing(self) -> str:
        return self._part(
            "sharing", self._maybe(lambda: self._words(1, 2), 0.4) + self._links(2)
        )

    def _sidebar(self, marked: bool = False) -> str:
        def render_widget() -> str:
            text = f"<p>{self._words(8, 70)}</p>"
            links = self._links(8)
            teaser = self._part("teaser", f"<h3>{self._link(2, 8)}</h3>{text}")
            content = self._dice.choice(
                [links, links, text, text + links, teaser * self._dice.randint(1, 4)]
            )
            return self._wrapped(
                self._maybe(lambda: self._heading("sidebar"), 0.6) + content
            )

        return self._part(
            "sidebar",
            "".join(render_widget() for _ in range(self._dice.randint(1, 3))),
            marked,
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._maybe(lambda: self._links(2), 0.4) + self._blurb("footer", 45),
        )

    def _notice(self) -> str:
        button = self._dice.choice(
            ["", f"<button>{self._words(1, 2)}</button>", self._link(1, 2)]
        )
        return self._part("notice", self._blurb("notice", 40) + button)

    def _advert(self) -> str:
        if self._telling_names or self._telling_tags:
            return self._part(
                "advert",
                self._blurb("advert", 25) + self._maybe(lambda: self._link(1, 4), 0.4),
                marked=True,
            )
        return self._part("advert", self._link(2, 15))

    def _form(self) -> str:
        controls = f"<label>{self._words(1, 4)}</label><input><button>{self._words(1, 2)}</button>"
        return self._part(
            "form",
            f"<form>{self._maybe(lambda: self._blurb("form", 25), 0.6)}{controls}</form>",
        )

    def _comments(self, marked: bool = False) -> str:
        max_words = self._dice.choice([15, 40, 90])
        name = self._words(1, 3) + self._cue("comments")
        author = self._dice.choice(
            ["", name, f"<div>{name}</div>", f"<h4>{name}</h4>", self._link(1, 2)]
        )
        reply_link = self._maybe(lambda: self._link(1, 1), 0.4)
        has_container = self._dice.random() < 0.8

        def render_comment() -> str:
            text = f"<p>{self._words(2, max_words)}</p>"
            return (
                self._part("comment", author + text + reply_link)
                if has_container
                else text
            )

        heading = self._maybe(lambda: self._heading("comments"), 0.65)
        return self._part(
            "comments",
            heading
            + "".join(render_comment() for _ in range(self._dice.randint(1, 6))),
            marked,
        )

    def _part(self, section_type: str, content: str, marked: bool = False) -> str:
        """Wrap content in an element. ``marked`` forces a semantic tag or class, the only signal inside an article."""
        tags, class_names = (
            choices.split() for choices in SECTION_MARKUP[section_type]
        )
        tag = (
            self._dice.choice(tags)
            if self._telling_tags and self._dice.random() < 0.85
            else "div"
        )
        if (
            marked
            and tag in ("div", "section")
            or self._telling_names
            and self._dice.random() < 0.9
        ):
            distractor_class = (
                " has-comments"
                if section_type == "main" and self._dice.random() < 0.1
                else ""
            )
            return f'<{tag} class="{self._dice.choice(class_names)}{distractor_class}">{content}</{tag}>'
        return f"<{tag}>{content}</{tag}>"

    def _wrapped(self, content: str) -> str:
        while self._dice.random() < 0.3:
            content = self._part("wrapper", content)
        return content

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        distractor_cue = self._maybe(
            lambda: self._cue(self._dice.choice(list(SECTION_CUES))), 0.05
        )
        words = (self._words(min_words, max_words) + distractor_cue).split()
        self._main_text.append(" ".join(words))
        if len(words) > 5 and self._dice.random() < 0.25:
            words[2] = f'<a href="/">{words[2]}</a>'
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _blurb(self, section_type: str, max_words: int) -> str:
        return self._dice.choice(["{}", "<p>{}</p>"]).format(
            self._words(2, max_words) + self._cue(section_type)
        )

    def _heading(self, section_type: str) -> str:
        return f"<h3>{self._cue(section_type) or self._words(1, 3)}</h3>"

    def _cue(self, section_type: str) -> str:
        return self._maybe(
            lambda: f" {self._dice.choice(SECTION_CUES[section_type])}", 0.4
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(1, max_words) for _ in range(self._dice.randint(1, 7))]
        return (
            " | ".join(links)
            if self._dice.random() < 0.35
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        lengths = self._dice.choices(
            range(3, 9), k=self._dice.randint(min_words, max_words)
        )
        return " ".join(
            "".join(self._dice.choices(string.ascii_lowercase, k=length))
            for length in lengths
        )

    def _maybe(self, render: Callable[[], str], probability: float) -> str:
        return render() if self._dice.random() < probability else ""
