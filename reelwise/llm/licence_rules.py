"""Default sentence patterns and rules for licence detection.

Sentence patterns are Java regular expressions over normalised text: lower case, the US spelling
"license", and runs of non-alphanumeric characters replaced by one space, so "v2.0" becomes "v2 0".
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A rule that identifies a ``licence`` by an ordered sequence of ``sentences``.

    Sentence names are space-separated. ``a|b`` matches either, and a trailing ``?`` means optional.
    """

    licence: str
    category: str
    sentences: str


# Ordered from least to most restrictive.
CATEGORIES = [
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
]

# Every known sentence contains one of these keywords, so they serve as a cheap prefilter.
LICENCE_KEYWORDS = "licen under terms governed reserved domain redistribut permission advertis endorse".split()

_NOT_NEGATED_PATTERN = r"(?<!not )(?<!never )(?<!no longer )(?<!n t )"
_GRANT_PATTERN = (
    rf"\b{_NOT_NEGATED_PATTERN}(?:(?:licensed|released|distributed|published|available|modify it) under"
    r"|subject to the terms of|governed by|spdx license identifier)\b.{0,100}?\b"
)


def _gnu_pattern(name: str, version: str = "") -> str:
    version_prefix = r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
    return rf"{_GRANT_PATTERN}(?:{name}){version_prefix + version if version else '(?:v[0-9])?'}\b"


def _creative_commons_pattern(terms: str) -> str:
    return rf"{_GRANT_PATTERN}(?:cc by|creative commons attribution){terms}\b(?!{_NC}|{_ND}|{_SA})"


_GPL_PATTERN = r"(?<!lesser )(?<!library )(?<!affero )(?:general public license|gpl)"
_NC = r" (?:nc|non ?commercial)\b"
_ND = r" (?:nd|no ?deriv\w*)\b"
_SA = r" (?:sa|share ?alike)\b"

# A sentence that matches several patterns gets all their names, in this order.
SENTENCE_PATTERNS = {
    "mit-named": rf"{_GRANT_PATTERN}(?:mit|expat)\b",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice shall be included in all copies",
    "isc-named": rf"{_GRANT_PATTERN}isc\b",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any",
    "bsd-2-named": rf"{_GRANT_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "bsd-3-named": rf"{_GRANT_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "bsd-grant": r"redistribution and use in source and binary forms",
    "bsd-source": r"redistributions of source code must retain",
    "bsd-binary": r"redistributions in binary form must reproduce",
    "bsd-advertising": r"all advertising materials mentioning features",
    "bsd-endorsement": r"to endorse or promote products derived from this software without",
    "apache-2-named": rf"{_GRANT_PATTERN}apache(?: software)?(?: license)? (?:version |v ?)?2\b",
    "apache-compliance": r"may not use this file except in compliance with the license",
    "mpl-2-named": rf"{_GRANT_PATTERN}(?:mozilla public license|mpl) (?:version |v ?)?2\b",
    "agpl-named": _gnu_pattern("affero general public license|agpl"),
    "lgpl-named": _gnu_pattern("(?:lesser|library) general public license|lgpl"),
    "gpl-named": _gnu_pattern(_GPL_PATTERN),
    "gpl-2": _gnu_pattern(_GPL_PATTERN, "2"),
    "gpl-3": _gnu_pattern(_GPL_PATTERN, "3"),
    "or-later": r"(?:public license|gpl).{0,120}?\bor (?:at your option )?(?:any )?later\b",
    "cc-by-nc-nd": _creative_commons_pattern(_NC + _ND),
    "cc-by-nc-sa": _creative_commons_pattern(_NC + _SA),
    "cc-by-nc": _creative_commons_pattern(_NC),
    "cc-by-nd": _creative_commons_pattern(_ND),
    "cc-by-sa": _creative_commons_pattern(_SA),
    "cc-by": _creative_commons_pattern(""),
    "cc-zero": rf"{_GRANT_PATTERN}(?:cc0|creative commons zero)\b",
    "unlicense": r"free and unencumbered software released into the public domain",
    "dedication": rf"{_NOT_NEGATED_PATTERN}(?:released into|dedicated to|placed in) the public domain",
    "rights-reserved": r"\ball rights reserved\b",
}

# Rules consume the sentences they match, so longer and more specific rules come first.
RULES = [
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "rights-reserved? bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "rights-reserved? bsd-grant bsd-source bsd-binary bsd-endorsement",
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", "rights-reserved? bsd-grant bsd-source bsd-binary"
    ),
    LicenceRule("BSD-3-Clause", "permissive", "bsd-3-named"),
    LicenceRule("BSD-2-Clause", "permissive", "bsd-2-named"),
    LicenceRule("MIT", "permissive", "rights-reserved? mit-grant mit-notice"),
    LicenceRule("MIT", "permissive", "mit-named"),
    LicenceRule("ISC", "permissive", "isc-named|isc-grant"),
    LicenceRule(
        "Apache-2.0", "permissive", "rights-reserved? apache-2-named apache-compliance"
    ),
    LicenceRule("Apache-2.0", "permissive", "apache-2-named"),
    LicenceRule("MPL-2.0", "weak-copyleft", "mpl-2-named"),
    LicenceRule("AGPL", "copyleft", "agpl-named or-later?"),
    LicenceRule("LGPL", "weak-copyleft", "lgpl-named or-later?"),
    LicenceRule("GPL-2.0-or-later", "copyleft", "gpl-named gpl-2 or-later"),
    LicenceRule("GPL-3.0-or-later", "copyleft", "gpl-named gpl-3 or-later"),
    LicenceRule("GPL-2.0-only", "copyleft", "gpl-named gpl-2"),
    LicenceRule("GPL-3.0-only", "copyleft", "gpl-named gpl-3"),
    LicenceRule("GPL", "copyleft", "gpl-named or-later?"),
    LicenceRule("CC-BY-NC-ND", "non-commercial", "cc-by-nc-nd"),
    LicenceRule("CC-BY-NC-SA", "non-commercial", "cc-by-nc-sa"),
    LicenceRule("CC-BY-NC", "non-commercial", "cc-by-nc"),
    LicenceRule("CC-BY-ND", "no-derivatives", "cc-by-nd"),
    LicenceRule("CC-BY-SA", "copyleft", "cc-by-sa"),
    LicenceRule("CC-BY", "permissive", "cc-by"),
    LicenceRule("CC0-1.0", "public-domain", "cc-zero"),
    LicenceRule("Unlicense", "public-domain", "unlicense dedication"),
    LicenceRule("public-domain", "public-domain", "dedication"),
    LicenceRule("all-rights-reserved", "proprietary", "rights-reserved"),
]
