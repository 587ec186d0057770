"""Sentence patterns for licence detection, and rules that map sentence sequences to licences."""

from __future__ import annotations

from typing import NamedTuple

UNKNOWN = "unknown"

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Keyword prefilter: a lowercased sentence is treated as legal text if it contains one of these
# terms. Every known licence sentence contains at least one.
LEGAL_TERMS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "liable",
    "public domain",
    "creative commons",
    "advertising",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

# The patterns below match normalised sentences: lowercase words and numbers, single-spaced.
_LICENSED_UNDER_PATTERN = (
    "(?<!not )(?<!no longer )"
    "(?:(?:licensed|released|distributed|published|available|provided|shared|modify it) under"
    "|subject to|governed by|license identifier|^license)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)
_GNU_FAMILIES = {
    "AGPL": "(?:gnu )?(?:affero general public license|agpl)",
    "LGPL": "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "GPL": "(?:gnu )?(?:general public license|gpl)",
}
_GNU_VERSIONS = {"AGPL": ("3.0",), "LGPL": ("3.0", "2.1", "2.0"), "GPL": ("3.0", "2.0")}
_GNU_PUBLISHER = (
    "(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
)
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv[a-z]*)",
}
_CC_CATEGORIES = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("4.0", "3.0", "2.0")


class SentencePattern(NamedTuple):
    """A named sentence regex. If two match at the same position, the first listed has priority."""

    name: str
    pattern: str


class Rule(NamedTuple):
    """Maps consecutive sentence names to a licence. Names ending in ``?`` are optional."""

    license: str
    category: str
    sentences: tuple[str, ...]


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f" ?(?:version |v ?)?{major}" + (
        r"(?: 0|(?! \d\b))" if minor == "0" else f" {minor}"
    )


def _build_notice_patterns() -> list[tuple[str, str, str]]:
    """Build ``(licence, category, name regex)`` tuples for single-sentence licence notices."""
    notices = [
        ("MIT", "permissive", "(?:mit|expat)"),
        ("ISC", "permissive", "isc"),
        (
            "Apache-2.0",
            "permissive",
            f"apache(?: software)?(?: license)?{_version_pattern('2.0')}",
        ),
        (
            "BSD-3-Clause",
            "permissive",
            "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
        ),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
        ("BSD", "permissive", "bsd"),
        (
            "MPL-2.0",
            "copyleft",
            f"(?:mozilla public license|mpl){_version_pattern('2.0')}",
        ),
        (
            "EPL-2.0",
            "copyleft",
            f"(?:eclipse public license|epl){_version_pattern('2.0')}",
        ),
        ("CC0-1.0", "public_domain", "(?:creative commons )?(?:cc0|zero)"),
        ("Unlicense", "public_domain", "unlicense"),
    ]
    for family, name in _GNU_FAMILIES.items():
        for version in _GNU_VERSIONS[family]:
            pattern = name + _GNU_PUBLISHER + _version_pattern(version)
            or_later_suffix = (
                "(?: of the license)? or(?: at your option)?(?: any)? later"
            )
            notices.append(
                (f"{family}-{version}-or-later", "copyleft", pattern + or_later_suffix)
            )
            notices.append((f"{family}-{version}-only", "copyleft", pattern))
        notices.append((family, "copyleft", name))
    for terms, category in _CC_CATEGORIES.items():
        name = " ".join(
            ["(?:cc|creative commons)", *map(_CC_TERMS.get, terms.split("-"))]
        )
        notices += [
            (f"CC-{terms}-{v}", category, name + _version_pattern(v))
            for v in _CC_VERSIONS
        ]
        notices.append((f"CC-{terms}", category, name))
    return notices


SENTENCES = (
    *(
        SentencePattern(f"under_{name}", f"{_LICENSED_UNDER_PATTERN} {pattern}")
        for name, _, pattern in _build_notice_patterns()
    ),
    # Distinctive phrases from the full text of common short licences.
    SentencePattern(
        "mit_grant",
        "permission is hereby granted free of charge to any person obtaining",
    ),
    SentencePattern(
        "mit_notice",
        "copyright notice and this permission notice shall be included in all",
    ),
    SentencePattern(
        "isc_grant",
        "permission to use copy modify and(?: or)? distribute this software for any",
    ),
    SentencePattern(
        "bsd_grant", "redistribution and use in source and binary forms with or without"
    ),
    SentencePattern("bsd_source", "redistributions of source code must retain"),
    SentencePattern("bsd_binary", "redistributions in binary form must reproduce"),
    SentencePattern(
        "bsd_advertising", "all advertising materials mentioning features or use"
    ),
    SentencePattern(
        "bsd_endorsement",
        "be used to endorse or promote products derived from this software",
    ),
    SentencePattern(
        "zlib_grant",
        "permission is granted to anyone to use this software for any purpose",
    ),
    SentencePattern(
        "boost_grant",
        "permission is hereby granted free of charge to any person or organization",
    ),
    SentencePattern(
        "unlicense_grant",
        "free and unencumbered software released into the public domain",
    ),
    SentencePattern(
        "dedication", "(?:dedicated to|placed in(?:to)?|work is in) the public domain"
    ),
    SentencePattern("as_is", "software is provided(?: by [a-z ]{1,80})? as is"),
    SentencePattern("no_liability", "in no event (?:shall|will) [a-z ]{1,80} liable"),
    SentencePattern("copyright", r"copyright(?: c)? \d{4}"),
    SentencePattern("rights_reserved", "all rights reserved"),
)

# Rules are applied in order, and each sentence is consumed by the first rule that matches it.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"),
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    Rule(
        "BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary", "as_is")
    ),
    Rule("MIT", "permissive", ("mit_grant", "mit_notice", "as_is?", "no_liability?")),
    Rule("MIT-0", "permissive", ("mit_grant", "as_is", "no_liability?")),
    Rule("ISC", "permissive", ("isc_grant", "as_is", "no_liability?")),
    Rule("Zlib", "permissive", ("as_is", "no_liability", "zlib_grant")),
    Rule("BSL-1.0", "permissive", ("boost_grant",)),
    Rule("Unlicense", "public_domain", ("unlicense_grant",)),
    Rule("Public-Domain", "public_domain", ("dedication",)),
    *(
        Rule(name, category, (f"under_{name}",))
        for name, category, _ in _build_notice_patterns()
    ),
    Rule("All-Rights-Reserved", "proprietary", ("rights_reserved",)),
)

# Boilerplate at the start of many licence headers, where it does not restrict the licence grant.
PREAMBLE = ("copyright", "rights_reserved")
