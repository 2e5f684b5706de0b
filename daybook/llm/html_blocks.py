"""Parse HTML into a sequence of leaf blocks and build a feature vector for each block.

A block is the text between two non-inline tags. Parsing is linear in the page size and tolerates
malformed markup: unmatched end tags are ignored, and missing ones are inferred.
"""

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from daybook.llm.arrays import normalized_histograms
from daybook.llm.words import SPLIT_ON_PUNCTUATION, WordBatch

# HTML elements grouped by parsing behaviour.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset("area base br col embed hr input link meta param track".split())
_UNRENDERED_TAGS = "iframe noscript script select style template textarea title".split()
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags with a dedicated feature in the tag path vector.
_PATH_TAGS = (
    "article aside blockquote body button dd div dt figcaption figure footer form h1 h2 h3 h4 "
    "header label li main nav ol p pre section table td th ul".split()
)
# Tags, and words in class, id and role attributes, that hint at the purpose of an element.
HINTS = {
    "content": "article content entry main post story".split(),
    "header": "banner brand header logo masthead topbar".split(),
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination".split(),
    "footer": "colophon contentinfo copyright foot footer legal".split(),
    "sidebar": "aside complementary popular rail related side sidebar teaser widget".split(),
    "notice": "alert consent cookie cookies dialog hidden modal notice popup".split(),
    "advert": "ad ads advert advertisement promo sponsor sponsored".split(),
    "form": "button form label login newsletter search signup subscribe svg".split(),
    "share": "byline meta share sharing social tags".split(),
    "comments": "comment comments discussion replies reply respond".split(),
}
HINT_BITS = {purpose: 1 << i for i, purpose in enumerate(HINTS)}
TAG_BITS = {tag: 1 << i for i, tag in enumerate(_PATH_TAGS)}
_HINT_BIT_BY_WORD = {
    word: HINT_BITS[purpose] for purpose, words in HINTS.items() for word in words
}

_NAME_BUCKETS = 16
_WORD_BUCKETS = 64
_MEASURES = 13
_PATH_WIDTHS = [len(TAG_BITS), len(TAG_BITS), len(HINTS), len(HINTS), _NAME_BUCKETS]
NUM_FEATURES = sum(_PATH_WIDTHS) + _MEASURES + _WORD_BUCKETS

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(_UNRENDERED_TAGS)})(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*|'[^']*|\S*)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE_RE = re.compile(r"\shidden(?![\w-])|display:\s*none", re.IGNORECASE)
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_RE = re.compile(r"&#0*+([0-9]{8})[0-9]*|&#0+([0-9])")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with bitmasks of its own and its ancestors' tags, names and hints."""

    tag: str = ""
    parent: "Element | None" = None
    depth: int = 0
    tags: int = 0
    names: int = 0
    own_hints: int = 0
    hints: int = 0
    innermost_hints: int = 0

    def child(self, tag: str, attributes: str) -> "Element":
        """Create a child element from a start tag and its attributes."""
        hints = _HINT_BIT_BY_WORD.get(tag, 0)
        names = self.names
        # Classes on html and body describe the page layout rather than the purpose of a section.
        if attributes and tag not in ("html", "body"):
            for word in _NAME_WORD_RE.findall(
                " ".join(_NAME_ATTRIBUTE_RE.findall(attributes))
            ):
                hints |= _HINT_BIT_BY_WORD.get(word.lower(), 0)
                names |= 1 << zlib.crc32(word.lower().encode()) % _NAME_BUCKETS
            if _HIDDEN_ATTRIBUTE_RE.search(attributes):
                hints |= HINT_BITS["notice"]
        return Element(
            tag, self, self.depth + 1, self.tags | TAG_BITS.get(tag, 0), names, hints
        )


@dataclass(slots=True)
class Block:
    """A text block. ``shared_depth`` is the depth of its lowest common ancestor with the previous one."""

    text: str
    element: Element
    link_share: float
    shared_depth: int


def extract_text_blocks(page: str) -> list[Block]:
    """Return the non-empty blocks, with character references decoded and whitespace collapsed."""
    blocks = []
    fragments = []
    link_chars = 0
    in_link = False
    element = Element()
    elements = []
    open_tags = Counter()
    shared_depth = 0
    parts = _MARKUP_RE.split(page) + [None, "", "hr", ""]
    for text, is_end, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            fragments.append(_unescape_html(text))
            link_chars += in_link * len(fragments[-1].strip())
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _INLINE_TAGS:
            in_link = (
                not is_end and "href" in attributes.lower() if tag == "a" else in_link
            )
            continue
        if fragments and (text := " ".join("".join(fragments).split())):
            blocks.append(
                Block(text, element, min(1, link_chars / len(text)), shared_depth)
            )
            shared_depth = element.depth
        fragments, link_chars = [], 0
        if tag in _VOID_TAGS or is_end and not open_tags[tag]:
            continue
        while (
            is_end
            or element.tag == "p"
            or tag in _IMPLICITLY_CLOSED_BY.get(element.tag, ())
        ):
            open_tags[element.tag] -= 1
            closed_tag, element = element.tag, element.parent
            if is_end and closed_tag == tag:
                break
        shared_depth = min(shared_depth, element.depth)
        if not is_end and not attributes.endswith("/"):
            element = element.child(tag, attributes)
            elements.append(element)
            open_tags[tag] += 1
    _propagate_hints(
        elements, min((block.shared_depth for block in blocks[1:]), default=0)
    )
    return blocks


def extract_block_features(pages: list[list[Block]]) -> np.ndarray:
    """Return tag path, layout and hashed word features, with one row per block across all pages."""
    blocks = [block for page in pages for block in page]
    paths = [
        (e.tags, TAG_BITS.get(e.tag, 0), e.hints, e.innermost_hints, e.names)
        for e in (block.element for block in blocks)
    ]
    bitmasks = np.array(paths, np.int32).reshape(-1, len(_PATH_WIDTHS)).T
    layout_features = np.reshape(
        [row for page in pages for row in _layout_features(page)], (-1, _MEASURES)
    )
    words = WordBatch(
        pa.array([block.text for block in blocks], pa.large_string()),
        SPLIT_ON_PUNCTUATION,
    )
    buckets = (words.hashes % _WORD_BUCKETS).view(np.int64)
    columns = [
        *(
            bits[:, None] >> np.int8(range(n)) & 1
            for bits, n in zip(bitmasks, _PATH_WIDTHS)
        ),
        layout_features,
        normalized_histograms(buckets, words.counts, _WORD_BUCKETS),
    ]
    return np.concatenate(columns, axis=1, dtype=np.float32)


def _propagate_hints(elements: list[Element], wrapper_depth: int) -> None:
    """Propagate hints to descendants, ignoring boilerplate hints on wrappers around all page text."""
    for element in elements:
        own_hints = element.own_hints & (
            HINT_BITS["content"] if element.depth <= wrapper_depth else -1
        )
        element.hints = own_hints | element.parent.hints
        element.innermost_hints = own_hints or element.parent.innermost_hints


def _unescape_html(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate numeric references: int() rejects thousands of digits, and eight exceed any code point.
    return html.unescape(_OVERLONG_CHARREF_RE.sub(r"&#\1\2", text))


def _layout_features(page: list[Block]) -> list[tuple[float, ...]]:
    """Compute each block's length, link density and structural features relative to its neighbours."""
    non_link_chars, page_tags = Counter(), 0
    for block in page:
        page_tags |= block.element.tags
        for container in (block.element, block.element.parent):
            non_link_chars[container] += len(block.text) * (1 - block.link_share)
    max_chars = max([1, *non_link_chars.values()])
    has_content_tag = bool(page_tags & (TAG_BITS["article"] | TAG_BITS["main"]))
    rows = []
    for block, next_depth in zip(
        page, [*(block.shared_depth for block in page[1:]), 0]
    ):
        element = block.element
        parent = block.element.parent or block.element
        num_opened = element.depth - block.shared_depth
        num_closed = element.depth - next_depth
        rows.append(
            (
                1,
                has_content_tag,
                min(len(block.text), 400) ** 0.5 / 20,
                block.link_share,
                block.text[-1] in ".!?",
                "©" in block.text,
                num_opened > 1,
                num_opened > 2,
                num_closed > 1,
                num_closed > 2,
                non_link_chars[element] / max_chars,
                non_link_chars[parent] / max_chars,
                non_link_chars[parent.parent] / max_chars,
            )
        )
    return rows
