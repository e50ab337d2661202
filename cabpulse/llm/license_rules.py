"""Sentence patterns for the license scanner, and the ordered rules that map them to licenses.

Patterns are regexes over normalized text: lowercased, with "licence" replaced by "license" and each run of
non-alphanumeric characters collapsed to one space. The wording comes from the public licenses and their standard
notices, and licenses are named by their SPDX identifiers.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

# Ordered from most to least restrictive.
LICENSE_CATEGORIES = (
    "proprietary",
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)


class LicenseRule(NamedTuple):
    """A sequence of sentence IDs that identifies a license. An ID with a trailing ``?`` is optional."""

    license: str
    category: str
    sentences: str


# Matches the words before a license name that distinguish a grant from a mere mention or a negation.
GRANT_PATTERN = (
    r"(?:(?<!not )(?<!never )(?<!no longer )"
    r"(?:(?:(?:re)?licensed|released|distributed|published|provided|available|offered|shared|modify it)"
    r"(?: [a-z]+){0,2}? under|(?:governed|covered) by)(?: [a-z0-9]+){0,9}?"
    r"|license(?: identifier(?: [a-z0-9]+){0,6}?)?) (?<!not )"
)

GNU_LICENSES = {
    "AGPL": ("copyleft", "affero general public license|agpl", ("3.0",)),
    "LGPL": (
        "weak_copyleft",
        "(?:lesser|library) general public license|lgpl",
        ("2.1", "2.0", "3.0"),
    ),
    "GPL": (
        "copyleft",
        "(?<!affero |lesser |library )general public license|gpl",
        ("1.0", "2.0", "3.0"),
    ),
}

CREATIVE_COMMONS_TERMS = {
    "NC": "nc|non ?commercial",
    "SA": "sa|share ?alike",
    "ND": "nd|no ?deriv[a-z]*(?: works)?",
}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
CREATIVE_COMMONS_CATEGORIES = {
    "CC-BY-NC-SA": "noncommercial",
    "CC-BY-NC-ND": "noncommercial",
    "CC-BY-NC": "noncommercial",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}

# Licenses that can be granted by name in a single sentence.
NAMED_LICENSES = {
    "Apache-2.0": (
        "permissive",
        r"apache (?:software )?(?:license )?(?:version |v ?)?2",
    ),
    "MIT": ("permissive", r"mit(?= license| or | and |$)|(?<=identifier )mit"),
    "BSD-3-Clause": (
        "permissive",
        r"bsd 3 clause|(?:3 clause|new|modified|revised) bsd",
    ),
    "BSD-2-Clause": ("permissive", r"bsd 2 clause|(?:2 clause|simplified) bsd"),
    "ISC": ("permissive", r"isc(?= license|$)|(?<=identifier )isc"),
    "MPL-2.0": ("weak_copyleft", r"(?:mozilla public license|mpl) (?:version |v ?)?2"),
    "EPL-2.0": ("weak_copyleft", r"(?:eclipse public license|epl) (?:version |v ?)?2"),
    "CC0-1.0": ("public_domain", r"cc0|creative commons zero"),
    "Unlicense": ("public_domain", r"unlicense"),
}

# Clauses from full license texts and notices.
CLAUSE_PATTERNS = {
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"copyright notice and this permission notice shall be included in all copies",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc_condition": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "mpl_notice": r"subject to the terms of the mozilla public license v 2 0",
    "unlicense_grant": r"this is free and unencumbered software",
    "public_domain": r"(?<!not )(?:released into|dedicated to|placed in|placed into|is in) the public domain",
    "later_version": r"any later version|(?<=[0-9] )or later",
    "rights_reserved": r"all rights reserved",
}

# Prefilter: a sentence with none of these keywords cannot match any pattern, so it is skipped.
KEYWORD_PATTERN = (
    r"\b(?:(?:re)?licen[cs]e|copyright|reserved|redistribut|permission|endorse|advertising|unencumbered|domain"
    r"|under\b|governed|covered|later)"
)


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?: 0|(?! [1-9]\b))" if minor == "0" else f"{major} {minor}"


def _build_creative_commons_pattern(variant: str) -> str:
    terms = "".join(
        f" (?:{CREATIVE_COMMONS_TERMS[term]})" for term in variant.split("-")[2:]
    )
    no_trailing_term = rf"\b(?! (?:{'|'.join(CREATIVE_COMMONS_TERMS.values())})\b)"
    return rf"(?:cc by|creative commons (?:license )?(?:attribution|by)){terms}{no_trailing_term}"


def _build_grant_patterns() -> dict[str, tuple[str, str]]:
    """Map each license that can be granted by name, versioned or unversioned, to its category and name pattern."""
    grants = dict(NAMED_LICENSES)
    version_prefix = r"(?:(?: [a-z]+){0,9}? version |(?: license)?(?: ?v ?| ))"
    for family, (category, name_pattern, versions) in GNU_LICENSES.items():
        grants |= {
            f"{family}-{version}": (
                category,
                f"(?:{name_pattern}){version_prefix}{_build_version_pattern(version)}",
            )
            for version in versions
        }
        grants[family] = category, rf"(?:{name_pattern})(?!{version_prefix}[1-3]\b)"
    for (variant, category), version in product(
        CREATIVE_COMMONS_CATEGORIES.items(), CREATIVE_COMMONS_VERSIONS
    ):
        grants[f"{variant}-{version}"] = (
            category,
            f"{_build_creative_commons_pattern(variant)}{version_prefix}{_build_version_pattern(version)}",
        )
        grants[variant] = (
            category,
            rf"{_build_creative_commons_pattern(variant)}(?!{version_prefix}[1-4]\b)",
        )
    return grants


def _grant_sentence_id(name: str) -> str:
    return "grants_" + re.sub(r"\W", "_", name.lower())


def _build_grant_rules(name: str, category: str) -> list[LicenseRule]:
    """Build the rules for a license granted by name. The grant overrides an "all rights reserved" just before it."""
    grant = f"rights_reserved? {_grant_sentence_id(name)}"
    if name.rpartition("-")[0] not in GNU_LICENSES:
        return [LicenseRule(name, category, grant)]
    return [
        LicenseRule(f"{name}-or-later", category, f"{grant} later_version"),
        LicenseRule(f"{name}-only", category, grant),
    ]


SENTENCE_PATTERNS = CLAUSE_PATTERNS | {
    _grant_sentence_id(name): f"{GRANT_PATTERN}(?:{pattern})"
    for name, (_, pattern) in _build_grant_patterns().items()
}

# Order matters: each rule consumes the sentences it matches, so a license must precede any shorter one it contains.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "rights_reserved? bsd_grant bsd_source bsd_binary bsd_advertising",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "rights_reserved? bsd_grant bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "rights_reserved? bsd_grant bsd_source bsd_binary"
    ),
    LicenseRule("MIT", "permissive", "rights_reserved? mit_grant mit_condition"),
    LicenseRule("ISC", "permissive", "rights_reserved? isc_grant isc_condition"),
    LicenseRule("0BSD", "permissive", "rights_reserved? isc_grant"),
    LicenseRule("MPL-2.0", "weak_copyleft", "rights_reserved? mpl_notice"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant public_domain"),
    *(
        rule
        for name, (category, _) in _build_grant_patterns().items()
        for rule in _build_grant_rules(name, category)
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "rights_reserved"),
)
