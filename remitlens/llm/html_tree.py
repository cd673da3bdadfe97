"""Lenient single-pass HTML parser that extracts visible text runs and their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import batched
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes. Block tags also close an open <p>.
_IMPLICIT_CLOSE_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Every branch can terminate at end of input, so matching stays linear on malformed pages.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Invalid numeric character references that may exceed Python's digit limit for int conversion.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class TextRun(NamedTuple):
    """Decoded, non-blank text between two tags, with its block index."""

    text: str
    block: int
    in_link: bool


@dataclass(slots=True)
class Element:
    """An HTML element spanning the text runs in the index range [`start`, `stop`).

    `digest` is a hash of its tags and words, ignoring attributes and whitespace.
    """

    tag: str
    attributes: str
    start: int
    stop: int = 0
    digest: int = 0


class Page:
    """A parsed page: its text `runs` and non-empty `elements`, both in document order.

    Identical subtrees have the same digest across pages parsed with the same `seed`.
    """

    def __init__(self, html: str, seed: int = 0):
        self.runs: list[TextRun] = []
        self.elements: list[Element] = []
        self._seed = seed
        self._block, self._space = 0, ""
        self._open: list[tuple[Element, list[str]]] = []
        self._open_blocks: list[str] = []
        self._open_tags: Counter[str] = Counter()
        self._push("", "")
        parts = _MARKUP_PATTERN.split(
            _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
        )
        self._text(parts[0])
        for _, is_end_tag, tag, attributes, text in batched(
            parts[1:], _MARKUP_PATTERN.groups + 1
        ):
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        self._end("")
        self.elements = [
            element for element in self.elements if element.stop > element.start
        ]

    def _text(self, text: str) -> None:
        text = unescape(text)
        if words := text.split():
            self.runs.append(
                TextRun(self._space + text, self._block, self._open_tags["a"] > 0)
            )
            self._open[-1][1].extend(words)
        self._space = "" if words else " "

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._block += 1
            tags_to_close = _IMPLICIT_CLOSE_TAGS.get(tag, ())
            while tag != "br" and self._open_blocks:
                innermost = self._open_blocks[-1]
                if innermost != "p" and innermost not in tags_to_close:
                    break
                self._end(innermost)
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._push(tag, attributes)

    def _push(self, tag: str, attributes: str) -> None:
        element = Element(tag, attributes, len(self.runs))
        self.elements.append(element)
        self._open.append((element, [tag]))
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(tag)

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag` and its descendants. Unmatched end tags are ignored."""
        while self._open_tags[tag]:
            element, tokens = self._open.pop()
            element.stop = len(self.runs)
            element.digest = (
                xxh3_64_intdigest(" ".join(tokens).encode(), self._seed) >> 1
            )
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self._block += 1
            if self._open and element.stop > element.start:
                self._open[-1][1].append(f"<{element.digest}>")
            if element.tag == tag:
                break
