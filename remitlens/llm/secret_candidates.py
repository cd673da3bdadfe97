"""Find candidate secrets in text and extract the features used to classify them."""

import math
import re
import string
from collections import Counter
from collections.abc import Container, Iterator
from itertools import pairwise
from typing import NamedTuple

CONTEXT_CHARS = 60
SHORTEST_WORD, LONGEST_WORD = 3, 12

# These patterns favor recall. When matches overlap, the pattern listed first takes precedence.
_PATTERN_STRINGS = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([\w+/=\s]{31,}[\w+/=])",
    "url_password": r"://[^\s/:@]{1,100}:([^\s/@]{4,})@",
    "assignment": r"""[:=][ \t]*["']?(?!//)([^\s"',;]{8,})""",
    "long_token": r"(?<![\w+/-])([A-Za-z0-9_+/-]{20,}+(?:\.[A-Za-z0-9_-]{10,}+)*+={0,2})",
}
_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in _PATTERN_STRINGS.items()
}

# Keywords typically found near credentials, harmless identifiers and placeholders, respectively.
_CONTEXT_KEYWORDS = [
    frozenset(words.split())
    for words in (
        "api apikey auth authorization bearer credential credentials key passwd password private"
        " pwd secret token",
        "build checksum commit digest etag hash id integrity md name public request revision sha"
        " trace url uuid version",
        "dummy example fake placeholder replace sample test your",
    )
]
# Path patterns for tests and documentation, config files, and checksum manifests, respectively.
_PATH_PATTERNS = [
    re.compile(pattern, re.IGNORECASE)
    for pattern in (
        r"test|fixture|example|sample|docs?/|readme|\.md$",
        r"\.env|config|settings|secret|credential|deploy|\.(?:ya?ml|ini|properties|pem|tf)$",
        r"lock|\.sum$|checksum|manifest",
    )
]
_CHAR_TO_CLASS = {
    **dict.fromkeys(string.ascii_lowercase, 0),
    **dict.fromkeys(string.ascii_uppercase, 1),
    **dict.fromkeys(string.digits, 2),
}
_NUM_CHAR_CLASSES = 4
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_ASSIGNMENT_PATTERN = re.compile(r"""[:=]\s*["']?$""")


class Candidate(NamedTuple):
    """A possible secret `value` at code point offset `start`, with context `before` and `after`."""

    start: int
    kind: str
    before: str
    value: str
    after: str


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the non-overlapping candidate secrets in `text`, ordered by offset."""
    matched_mask, spans = bytearray(len(text)), []
    for kind, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, stop = match.span(1)
            if matched_mask.find(1, start, stop) < 0:
                matched_mask[start:stop] = b"\1" * (stop - start)
                spans.append((start, stop, kind))
    for start, stop, kind in sorted(spans):
        before = text[max(start - CONTEXT_CHARS, 0) : start]
        yield Candidate(
            start, kind, before, text[start:stop], text[stop : stop + CONTEXT_CHARS]
        )


def features(
    before: str, value: str, after: str, path: str, dictionary: Container[str]
) -> list[float]:
    """Build the feature vector for a candidate.

    Features cover length, entropy, character class transitions, dictionary coverage, file path and
    surrounding context.
    """
    char_classes = [
        _CHAR_TO_CLASS.get(character, _NUM_CHAR_CLASSES - 1) for character in value
    ]
    transitions = [0.0] * _NUM_CHAR_CLASSES**2
    for from_class, to_class in pairwise(char_classes):
        transitions[from_class * _NUM_CHAR_CLASSES + to_class] += 1 / (len(value) - 1)
    char_frequencies = (count / len(value) for count in Counter(value).values())
    words_before = [
        word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(before)[-4:]
    ]
    words_after = [word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(after)[:3]]
    return [
        len(value),
        -sum(frequency * math.log2(frequency) for frequency in char_frequencies),
        1 - sum(transitions[:: _NUM_CHAR_CLASSES + 1]),
        *transitions,
        _compute_dictionary_coverage(value.lower(), dictionary),
        *(pattern.search(path) is not None for pattern in _PATH_PATTERNS),
        _ASSIGNMENT_PATTERN.search(before) is not None,
        after.startswith("@"),
        *(
            not keywords.isdisjoint(context_words)
            for context_words in (words_before[-1:], words_before, words_after)
            for keywords in _CONTEXT_KEYWORDS
        ),
    ]


def _compute_dictionary_coverage(value: str, dictionary: Container[str]) -> float:
    """Return the fraction of `value` covered by dictionary words, using greedy longest match."""
    covered = offset = 0
    while offset <= len(value) - SHORTEST_WORD:
        for length in range(
            min(LONGEST_WORD, len(value) - offset), SHORTEST_WORD - 1, -1
        ):
            if value[offset : offset + length] in dictionary:
                covered = covered + length
                offset = offset + length
                break
        else:
            offset += 1
    return covered / max(len(value), 1)
