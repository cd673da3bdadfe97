"""Patterns for known license sentences, and rules that map sentence sequences to licenses.

Patterns are Java regular expressions, applied in order; each match consumes its input. Sentence
patterns run on normalized text: lowercase words and version numbers separated by single spaces,
with `licence` rewritten as `license`.
"""

# Prefilter: text without any of these keywords contains no license sentence.
LEGAL_KEYWORDS_PATTERN = (
    "licen[cs]|copyright|©|rights reserved|public domain|permission|redistribut|warrant"
    "|free software|creative commons|cc by|cc0|gpl|endorse|advertising material|later version"
    "|(?:under|by) (?:the terms of )?(?:the |an? )?(?:mit|apache|[me]pl)|bsd"
)

_LICENSED_UNDER_PATTERN = (
    "(?:licensed|released|distributed|available|published|provided|covered|governed|shared)"
    " (?:to you )?(?:under|by) (?:the terms of )?(?:the |an? )?"
)
_VERSION_PATTERN = r" ?(?:version |v ?)?"
_PUBLISHER_PATTERN = "(?: as published by the free software foundation)?(?: either)?"
_GNU_PATTERNS = {
    "AGPL": "(?:gnu affero general public license|agpl)",
    "LGPL": "(?:gnu (?:lesser|library) general public license|lgpl)",
    "GPL": "(?:gnu general public license|gpl)",
}
_CC_ATTRIBUTION_PATTERN = "(?:cc by|creative commons attribution)"
_CREATIVE_COMMONS_PATTERNS = {
    "CC-BY-NC-ND": " (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s)",
    "CC-BY-NC-SA": " (?:nc|non ?commercial) (?:sa|share ?alike)",
    "CC-BY-NC": " (?:nc|non ?commercial)",
    "CC-BY-ND": " (?:nd|no ?deriv(?:ative)?s)",
    "CC-BY-SA": " (?:sa|share ?alike)",
    "CC-BY": "",
}

# (sentence id, pattern) pairs. `$1` is replaced with the captured version.
SENTENCE_PATTERNS: list[tuple[str, str]] = [
    ("DENIAL", f"(?:not|never|no longer|isn t) (?={_LICENSED_UNDER_PATTERN})\\w+"),
    (
        "MIT-GRANT",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "MIT-NOTICE",
        "the above copyright notice and this permission notice.{0,30} shall be included",
    ),
    (
        "ISC-GRANT",
        "permission to use copy modify and (?:or )?distribute this software "
        "for any purpose with or without fee",
    ),
    (
        "ISC-NOTICE",
        "provided that the above copyright notice and this permission notice appear",
    ),
    (
        "BSD-GRANT",
        "redistribution and use in source and binary forms.{0,40} are permitted",
    ),
    (
        "BSD-SOURCE",
        "redistributions of source code must retain the (?:above )?copyright notice",
    ),
    (
        "BSD-BINARY",
        "redistributions in binary form must reproduce the (?:above )?copyright notice",
    ),
    (
        "BSD-ADVERTISING",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "BSD-ENDORSEMENT",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "ZLIB-GRANT",
        "permission is granted to anyone to use this software for any purpose including commercial",
    ),
    (
        "UNLICENSE-GRANT",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "APACHE-COMPLIANCE",
        "you may not use this file except in compliance with the license",
    ),
    (
        "APACHE-$1.0",
        f"apache(?: software)?(?: license)?{_VERSION_PATTERN}([12])(?:\\.0)?(?: license)?",
    ),
    ("APACHE", "apache (?:software )?license"),
    ("MPL-$1", f"(?:mozilla public license|mpl){_VERSION_PATTERN}([12]\\.[01])"),
    ("EPL-$1", f"(?:eclipse public license|epl){_VERSION_PATTERN}([12]\\.0)"),
    ("BSL-1.0", f"boost software license(?:{_VERSION_PATTERN}1\\.0)?"),
    ("BSD-$1$2", "(?:bsd ([234]) clause|([234]) clause bsd)(?: license)?"),
    ("BSD", "bsd (?:style )?license"),
    (
        "MIT",
        f"mit licensed?|(?:{_LICENSED_UNDER_PATTERN}|license )(?<!by |by the )mit(?: license)?",
    ),
    *(
        (f"{name}-2.1", rf"{title}{_PUBLISHER_PATTERN}{_VERSION_PATTERN}2\.1")
        for name, title in _GNU_PATTERNS.items()
    ),
    *(
        (
            f"{name}-$1.0",
            rf"{title}{_PUBLISHER_PATTERN}{_VERSION_PATTERN}([123])(?:\.0)?",
        )
        for name, title in _GNU_PATTERNS.items()
    ),
    *_GNU_PATTERNS.items(),
    ("LATER-VERSION", "or (?:at your option )?(?:any later version|later)"),
    *(
        (
            f"{name}-$1",
            rf"{_CC_ATTRIBUTION_PATTERN}{terms}(?: license)?{_VERSION_PATTERN}([1-4]\.[05])",
        )
        for name, terms in _CREATIVE_COMMONS_PATTERNS.items()
    ),
    *(
        (name, _CC_ATTRIBUTION_PATTERN + terms)
        for name, terms in _CREATIVE_COMMONS_PATTERNS.items()
    ),
    ("CC0", "cc0|creative commons zero"),
    ("PUBLIC-DOMAIN", "(?:in|into|to) the public domain"),
    (
        "NO-WARRANTY",
        "without (?:any )?warrant(?:y|ies)|as is and any express or implied warranties",
    ),
    ("RIGHTS-RESERVED", "all rights reserved"),
    ("COPYRIGHT", r"(?:copyright ){1,2}(?:c )?\d{4}"),
]

# (license id, sentence sequence pattern) pairs, using SPDX identifiers where available.
# A rule with an empty license id consumes sentences without emitting a license.
RULES: list[tuple[str, str]] = [
    ("", r"DENIAL \S+"),
    ("MIT", "MIT-GRANT MIT-NOTICE"),
    ("MIT-0", "MIT-GRANT NO-WARRANTY"),
    ("MIT", "MIT-GRANT|MIT"),
    ("ISC", "ISC-GRANT ISC-NOTICE"),
    ("0BSD", "ISC-GRANT"),
    ("BSD-4-Clause", "BSD-GRANT BSD-SOURCE BSD-BINARY BSD-ADVERTISING BSD-ENDORSEMENT"),
    ("BSD-3-Clause", "BSD-GRANT BSD-SOURCE BSD-BINARY BSD-ENDORSEMENT"),
    ("BSD-2-Clause", "BSD-GRANT BSD-SOURCE BSD-BINARY"),
    ("BSD-$1-Clause", "BSD-([234])"),
    ("BSD", "BSD-GRANT|BSD"),
    ("Zlib", "ZLIB-GRANT"),
    ("Unlicense", "UNLICENSE-GRANT(?: PUBLIC-DOMAIN)?"),
    ("Apache-$1", r"(?:APACHE )?APACHE-(\d\.0)(?: APACHE-COMPLIANCE)?"),
    ("Apache", "APACHE"),
    # GNU notices repeat the license name, without the version, in later sentences.
    ("$1-$2-or-later", r"([AL]?GPL)-(\S+) LATER-VERSION(?: NO-WARRANTY| \1(?!\S))*+"),
    ("$1-$2-only", r"([AL]?GPL)-(\S+)(?: NO-WARRANTY| \1(?!\S))*+"),
    ("$1", r"([AL]?GPL|(?:MPL|EPL|BSL|CC)-\S+)"),
    ("CC0-1.0", "(?:PUBLIC-DOMAIN )?CC0(?: PUBLIC-DOMAIN)?"),
    ("Public-Domain", "PUBLIC-DOMAIN"),
]

# Fallback identifier for text that reserves all rights and grants no license.
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# License categories and their identifier patterns, from most to least restrictive.
CATEGORIES = {
    "proprietary": ALL_RIGHTS_RESERVED,
    "restricted": "CC-BY-N[CD]",
    "copyleft": "[AL]?GPL|MPL|EPL|EUPL|CDDL|CC-BY-SA",
    "permissive": "MIT|ISC|0?BSD|Zlib|Apache|BSL|CC-BY",
    "public_domain": "CC0|Unlicense|Public-Domain",
}
