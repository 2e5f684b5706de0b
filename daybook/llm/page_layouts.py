"""Generate training examples for the block labeller without manual annotation.

Pages with semantic article markup are labelled from that markup. These examples generalise poorly
to pages without it, so their words are also used to fill synthetic layouts, whose sections are
identified by semantic tags, by class names or not at all.
"""

import html
import random
from collections.abc import Sequence
from itertools import compress

from daybook.llm.html_blocks import (
    HINT_BITS,
    HINTS,
    TAG_BITS,
    Block,
    Element,
    extract_text_blocks,
)

Example = tuple[list[Block], list[bool]]

# Common boilerplate phrases by section type.
_PHRASES = {
    "header": ["Skip to content", "News and opinion, every day", "Sign in"],
    "menu": ["Home", "About us", "Contact", "Archive", "Next page"],
    "footer": ["© All rights reserved.", "Privacy policy and terms of use"],
    "sidebar": ["Related articles", "Most popular", "About the author", "Read more"],
    "notice": [
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
        "Accept",
    ],
    "advert": ["Advertisement", "Sponsored", "Buy now and save"],
    "form": ["Subscribe to our newsletter", "Your email address", "Search", "Send"],
    "share": ["Share this", "Print", "Posted in"],
    "comments": ["Comments", "Leave a reply", "Reply", "says:", "wrote two days ago"],
}
# Semantic HTML tags for the section types that have them.
_ELEMENTS = {
    "content": ["article", "article", "main"],
    "header": ["header"],
    "menu": ["nav"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "form": ["form"],
}
_MIN_ARTICLE_SHARE = 0.3
# Private-use sentinel character that identifies article text after parsing.
_ARTICLE_MARK = "\ue000"


def labelled_by_markup(page: str) -> Example | None:
    """Return the page's blocks with labels inferred from an ``article`` or ``main`` element.

    Return None if neither holds enough of the page's text, as a small element is likely a teaser.
    """
    blocks = extract_text_blocks(page)
    non_link_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
    for tag in ("article", "main"):
        labels = [_is_content_within_tag(block.element, tag) for block in blocks]
        if sum(compress(non_link_lengths, labels)) > _MIN_ARTICLE_SHARE * sum(
            non_link_lengths
        ):
            return blocks, labels
    return None


def _is_content_within_tag(element: Element, tag: str) -> bool:
    allowed_hints = HINT_BITS["content"] | (
        HINT_BITS["header"] if element.tag == "h1" else 0
    )
    return bool(element.tags & TAG_BITS[tag]) and not element.hints & ~allowed_hints


class LayoutGenerator:
    """A seeded generator of synthetic labelled pages whose text is sampled from ``words``."""

    def __init__(self, words: Sequence[str], seed: int = 0):
        self._random = random.Random(seed)
        self._words = [html.escape(word) for word in words]
        self._words += [self._nonsense() for _ in range(500 - len(words))]
        self._marking = "semantic"

    def example(self) -> Example:
        """Generate a page and return its blocks and labels."""
        self._marking = self._random.choice(
            ["semantic", "semantic", "named", "mixed", "bare"]
        )
        blocks = extract_text_blocks(self._page())
        labels = [_ARTICLE_MARK in block.text for block in blocks]
        for block in blocks:
            block.text = block.text.replace(_ARTICLE_MARK, "") or "."
        return blocks, labels

    def _page(self) -> str:
        main_column = self._some(0.15, "menu", "advert", "notice") + self._maybe(
            0.95, self._article()
        )
        main_column += self._some(
            0.35, "share", "advert", "sidebar", "comments", "form"
        )
        if self._marking == "semantic" and self._random.random() < 0.4:
            main_column = f"<main>{main_column}</main>"
        middle = [self._wrapped(main_column), self._some(0.5, "sidebar")]
        self._random.shuffle(middle)
        top = self._some(0.7, "header", "menu") + self._some(
            0.3, "notice", "advert", "form"
        )
        bottom = self._some(0.85, "footer") + self._some(0.2, "notice")
        body = self._wrapped(top + self._wrapped("".join(middle)) + bottom)
        # Some sites wrap the entire page in a single form.
        return f"<html><body>{self._maybe(0.03, '<form>')}{body}"

    def _article(self) -> str:
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>"]
        )
        passages = [self._passage(paragraph_template) for _ in range(self._count(20))]
        title = self._maybe(0.85, f"<h1>{_ARTICLE_MARK}{self._text(12)}</h1>")
        if self._random.random() < 0.15:
            title = title.replace("h1>", "h2>")
        if self._marking in ("semantic", "named"):
            title += self._some(0.15, "share")
            title = self._box("header", title) if self._random.random() < 0.2 else title
            boilerplate = self._some(
                0.12, "advert", "sidebar", "form", "notice", "menu"
            )
            passages.insert(self._random.randrange(len(passages) + 1), boilerplate)
            passages.append(self._some(0.12, "share", "footer", "comments"))
        return self._box("content", title + self._wrapped("".join(passages)))

    def _passage(self, paragraph_template: str) -> str:
        def make_content(max_words: int) -> str:
            return _ARTICLE_MARK + self._text(max_words)

        def make_elements(tag: str, max_words: int) -> str:
            return "".join(
                f"<{tag}>{make_content(max_words)}</{tag}>"
                for _ in range(self._count(5))
            )

        match self._random.randrange(24):
            case 0 | 1:
                return self._heading(make_content(8))
            case 2:
                return self._random.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format(
                    make_elements("li", 40)
                )
            case 3:
                quotation = self._random.choice(
                    [make_content(80), make_elements("p", 60)]
                )
                return f"<blockquote>{quotation}</blockquote>"
            case 4:
                return f"<table><tr>{make_elements(self._random.choice(['td', 'td', 'th']), 20)}</table>"
            case 5:
                return f"<section>{make_elements('p', 120)}</section>"
            case 6:
                templates = ["<pre>{}</pre>", "<figure><figcaption>{}</figure>"]
                return self._random.choice(
                    [*templates, "<dl><dt>{0}<dd>{0}</dl>"]
                ).format(make_content(40))
        link = self._maybe(0.2, f' <a href="/">{self._text(5)}</a> {self._text(40)}')
        return paragraph_template.format(
            make_content(150) + self._maybe(0.6, f" {self._text(90)}") + link
        )

    def _furniture(self, section_type: str) -> str:
        def make_phrase(max_words: int) -> str:
            return self._random.choice(
                [*_PHRASES[section_type], *[self._text(max_words)] * 3]
            )

        def make_line(max_words: int) -> str:
            templates = ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}"]
            return self._random.choice(templates).format(make_phrase(max_words))

        def make_links(max_words: int) -> str:
            anchors = [
                f'<a href="/">{make_phrase(max_words)}</a>'
                for _ in range(self._count(7))
            ]
            list_html = f"<ul><li>{'<li>'.join(anchors)}</ul>"
            return self._random.choice([list_html, list_html, " | ".join(anchors)])

        def make_entries() -> str:
            """Generate comments or teasers, which may have their own ``article`` tags."""
            tag = self._random.choice(
                ["div", "li", "article", "blockquote", None, None]
            )
            byline = self._maybe(0.7, f"<div>{self._text(2)} {make_phrase(3)}</div>")
            link = self._maybe(0.3, f'<div><a href="/">{make_phrase(2)}</a></div>')
            texts = [f"<p>{self._text(90)}</p>" for _ in range(self._count(6))]
            texts = [byline + self._wrapped(text) + link for text in texts]
            return "".join(
                f"<{tag}>{t}</{tag}>" if tag else self._box(section_type, t)
                for t in texts
            )

        heading = self._maybe(0.6, self._heading(make_phrase(4)))
        match section_type:
            case "header":
                inner_html = self._maybe(0.4, f"<h1>{make_phrase(4)}</h1>") + make_line(
                    10
                )
                inner_html += self._some(0.4, "menu")
            case "menu":
                inner_html = make_links(3)
            case "sidebar":
                inner_html = (
                    heading
                    + self._maybe(0.5, make_line(80))
                    + self._maybe(0.8, make_links(10))
                )
                inner_html += self._maybe(0.2, make_entries())
            case "comments":
                inner_html = heading + make_entries()
            case "form":
                inner_html = f"{heading}{make_line(20)}<label>{make_phrase(3)}</label><button>{make_phrase(2)}</button>"
            case _:
                inner_html = (
                    make_line(50)
                    + self._maybe(0.3, make_line(30))
                    + self._maybe(0.4, make_links(4))
                )
        return self._box(section_type, self._wrapped(inner_html))

    def _box(self, section_type: str, inner_html: str) -> str:
        """Wrap ``inner_html`` in a container for ``section_type``, in the page's markup style."""
        markup_style = self._marking
        if markup_style == "mixed":
            markup_style = self._random.choice(["semantic", "named", "bare"])
        tag = self._random.choice(["div", "div", "div", "section", "td"])
        class_name = ""
        if markup_style == "semantic" and section_type in _ELEMENTS:
            tag = self._random.choice(_ELEMENTS[section_type])
        elif markup_style != "bare":
            class_name = self._maybe(0.15, "post-") + self._random.choice(
                HINTS[section_type]
            )
        container = f'<{tag} class="{class_name} {self._maybe(0.5, self._nonsense())}">{inner_html}</{tag}>'
        return f"<table><tr>{container}</table>" if tag == "td" else container

    def _wrapped(self, inner_html: str) -> str:
        """Randomly wrap ``inner_html`` in an extra ``div`` whose class name may be misleading."""
        if self._random.random() < 0.65:
            return inner_html
        class_names = [self._nonsense()] * 5
        if self._marking != "bare":
            class_names += ["content", "content", "main", "content-sidebar-wrap"]
        return f'<div class="{self._random.choice(class_names)}">{inner_html}</div>'

    def _heading(self, text: str) -> str:
        level = self._random.randint(2, 4)
        return f"<h{level}>{text}</h{level}>"

    def _some(self, probability: float, *section_types: str) -> str:
        selected = [
            section_type
            for section_type in section_types
            if self._random.random() < probability
        ]
        return "".join(
            map(self._furniture, self._random.sample(selected, len(selected)))
        )

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._random.random() < probability else ""

    def _count(self, max_count: int) -> int:
        return round(max_count ** self._random.random() ** 0.7)

    def _text(self, max_words: int) -> str:
        start = self._random.randrange(len(self._words) - max_words)
        words = self._words[start : start + self._count(max_words)]
        return " ".join(words) + self._maybe(0.5, ".")

    def _nonsense(self) -> str:
        return "".join(self._random.choices("bcdfghjklmnpqrstvwxz", k=5))
