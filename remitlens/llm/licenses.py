"""Recognise licences sentence by sentence, with built-in functions and no shuffle.

A text is cut into sentences, which are normalised and mapped to the identifiers of known licence
sentences. Ordered rules then match the sequence of identifiers. So licences that share most of
their wording are told apart by which clauses follow which.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    concat_ws,
    exists,
    flatten,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from remitlens.llm import documents, license_rules
from remitlens.llm.documents import let

_SENTENCE_END_PATTERN = r"(?<![ (][vV]\.)(?<=[.!?])\s|\n[ \t\r/*#;%-]*\n"
_SPDX_TAG_PATTERN = r"(?i)SPDX-License-Identifier:[ \t(]*([\w.+-]*[\w+](?:[ ()]+(?:AND|OR)[ (]+[\w.+-]*[\w+])*+)"
_NORMALIZATION_RULES = {
    "©": " copyright ",
    r"(?<!\d)\.|\.(?!\d)": " ",
    r"[^\p{L}\p{N}.]+": " ",
    "licenc": "licens",
}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per input row: `doc_id`, `text_hash`, and what its text says about its licence.

    `sentence_ids` are the known sentences in order. `licenses` are the sorted identifiers that
    rules or SPDX tags give; a licence that a sentence denies isn't among them. `category` is the
    most restrictive kind among them, `unknown` if one is of no known kind, and `none` without any.

    A null or empty text has no licence. Repeated rows and null ids are reported like any others.
    Long texts are read whole, other columns are ignored, and an empty table gives no rows.
    """
    text = documents.text_or_empty()
    legal_text = when(_has_legal_keywords(text), text).otherwise("")
    found = inline(transform(array(legal_text), _extract_license_findings))
    return docs.select("doc_id", documents.text_hash(), found).withColumn(
        "category", _license_category()
    )


def _has_legal_keywords(text: Column) -> Column:
    return text.rlike(
        "(?i)" + license_rules.LEGAL_KEYWORDS_PATTERN.replace(" ", r"\W+")
    )


def _extract_license_findings(text: Column) -> Column:
    tags = regexp_extract_all(text, lit(_SPDX_TAG_PATTERN), 1)
    tagged = flatten(
        transform(tags, lambda tag: split(tag, r"(?i)[ ()]+(?:AND|OR)[ (]+"))
    )
    sentences = split(
        regexp_replace(text, _SPDX_TAG_PATTERN, ""), _SENTENCE_END_PATTERN
    )

    def of_sentences(sentence_ids: Column) -> Column:
        ruled = _match_patterns(concat_ws(" ", sentence_ids), license_rules.RULES)
        licenses = let(
            sort_array(array_union(ruled, tagged)),
            partial(_default_to_all_rights_reserved, sentence_ids),
        )
        return struct(licenses.alias("licenses"), sentence_ids.alias("sentence_ids"))

    known = transform(F.filter(sentences, _has_legal_keywords), _match_sentence_ids)
    return let(flatten(known), of_sentences)


def _default_to_all_rights_reserved(sentence_ids: Column, granted: Column) -> Column:
    only_reserves = (size(granted) == 0) & array_contains(
        sentence_ids, "RIGHTS-RESERVED"
    )
    return when(only_reserves, lit([license_rules.ALL_RIGHTS_RESERVED])).otherwise(
        granted
    )


def _match_sentence_ids(sentence: Column) -> Column:
    normal = lower(sentence)
    for pattern, replacement in _NORMALIZATION_RULES.items():
        normal = regexp_replace(normal, pattern, replacement)
    return _match_patterns(normal, license_rules.SENTENCE_PATTERNS)


def _match_patterns(words: Column, table: Iterable[tuple[str, str]]) -> Column:
    """The names in `table` whose patterns match whole words, in the order in which those stand."""
    for name, pattern in table:
        words = regexp_replace(words, rf"(?<!\S)(?:{pattern})(?!\S)", f"<{name}>")
    return regexp_extract_all(words, lit("<([^<>]+)>"), 1)


def _license_category() -> Column:
    def has(pattern: str) -> Column:
        return exists("licenses", lambda name: name.rlike(f"(?i)^(?:{pattern})"))

    category = when(
        has(f"(?!{'|'.join(license_rules.CATEGORIES.values())})"), "unknown"
    )
    for name, pattern in license_rules.CATEGORIES.items():
        category = category.when(has(pattern), name)
    return category.otherwise("none")
