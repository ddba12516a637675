"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns match normalised text: lower case, with words and version numbers separated by single spaces.
They are applied in order, and words consumed by one pattern cannot be matched by later ones.
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A sequence of consecutive sentences that identifies a licence. A trailing ``?`` marks one as optional."""

    licence: str
    kind: str
    sentences: tuple[str, ...]


# Ordered from most to least restrictive. A document is classified by its most restrictive licence.
LICENCE_KINDS = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)

# Sentences without any of these keywords are treated as non-licence text.
KEYWORD_PATTERN = (
    "licen[cs]|copyright|©|rights|public\\W+domain|creative\\W+commons|cc\\W*(?:by|0)|gpl|redistribut"
    "|permission|endorse|warrant|as\\W+is\\W+(?:basis|and)|proprietary|unencumbered|advertising\\W+materials"
    "|misrepresented|any\\W+damages"
)

# Context around a licence name that grants the licence, negates it, or ends the scope of a negation.
GRANT_PATTERN = (
    "(?:under|subject to|governed by|covered by|spdx license identifier|licenses?(?: is| are)?)"
    "(?: the)?(?: terms(?: and conditions)? of)?(?: either| both)?(?: version [0-9.]+ of)?(?: the| an?)?"
)
NAME_CONNECTOR_PATTERN = "and|or|the|an?|licenses?|only|later|any|version|v?[0-9.]+|international|at|your|option"
NEGATION_PATTERN = "not|never|no|nor|neither|none|nothing|cannot|[a-z]+n t"
CONTRAST_PATTERN = "but|however|instead|and|only|except|unless|otherwise|all"

# A grant applies to the whole work if it is preceded only by words like these.
WHOLE_WORK_PATTERN = (
    "this|these|it|is|are|was|has|been|work|software|files?|program|library|code|source|form|project|package"
    "|document|text|contents?|free|you|can|may|be|redistribute|modify|licensed|dual|released|distributed|published"
    "|made|available|provided|under|subject|to|governed|covered|by|terms|conditions|of|either|both|use|spdx|identifier"
)

_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_SA = "(?:sa|share ?alike)"
_GPL = "(?:gnu (?:general public license|gpl)|gpl)"
_AGPL = "(?:gnu affero general public license|(?:gnu )?agpl)"
_LGPL = "(?:gnu (?:lesser|library) general public license|(?:gnu )?lgpl)"
_VERSION = "(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version | v ?|v| )"

# Phrases from public licence texts and notices, keyed by identifier. These match regardless of context.
SENTENCE_PATTERNS = {
    "CC_BY_NC_ND": f"{_CC_BY} {_NC} {_ND}",
    "CC_BY_NC_SA": f"{_CC_BY} {_NC} {_SA}",
    "CC_BY_NC": f"{_CC_BY} {_NC}",
    "CC_BY_ND": f"{_CC_BY} {_ND}",
    "CC_BY_SA": f"{_CC_BY} {_SA}",
    "CC_BY": f"{_CC_BY} [1-4][.][05]",
    "UNLICENSE_GRANT": "free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": "(?:released into|dedicated to|placed in|is in) the public domain",
    "GNU_NO_WARRANTY": "distributed in the hope that it will be useful but without any warranty",
    "GNU_SEE": "see the gnu (?:[a-z]+ )?general public license for more details",
    "GNU_COPY": "should have received a copy of the gnu",
    "GNU_COMBINE": "combine any covered work with a work licensed under version 3 of the gnu",
    "APACHE_COMPLY": "may not use this file except in compliance with the license",
    "APACHE_OBTAIN": "may obtain a copy of the license at",
    "APACHE_AS_IS": "distributed on an as is basis",
    "APACHE_SEE": "see the license for the specific language governing permissions",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "above copyright notice and this permission notice shall be included",
    "ISC_GRANT": (
        "(?:permission )?to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
    ),
    "ZLIB_DAMAGES": "in no event will the authors be held liable for any damages",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "origin of this software must not be misrepresented",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain",
    "BSD_BINARY": "redistributions in binary form must reproduce",
    "BSD_ADVERTISE": "advertising materials mentioning features or use of this software",
    "BSD_ENDORSE": "to endorse or promote products derived from this software",
    "AS_IS": "software is provided (?:by [a-z0-9 ]{0,80} )?as is",
    "CONFIDENTIAL": "proprietary and confidential|confidential and proprietary|(?:is|are|remains?) proprietary",
    "RESERVED": "all (?:other )?rights (?:are )?reserved",
    "COPYRIGHT": "(?:copyright|©) (?:c |© )?[0-9]{4}",
}

# Licence names, keyed by identifier. These count only as part of a grant or as an entire sentence.
NAME_PATTERNS = {
    "CC_BY": _CC_BY,
    "CC_ZERO": "cc0(?: 1.0 universal)?|creative commons zero",
    "AGPL_3": f"{_AGPL}{_VERSION}3(?:.0)?",
    "AGPL": _AGPL,
    "LGPL_3": f"{_LGPL}{_VERSION}3(?:.0)?",
    "LGPL_2_1": f"{_LGPL}{_VERSION}2.1",
    "LGPL_2": f"{_LGPL}{_VERSION}2(?:.0)?",
    "LGPL": _LGPL,
    "GFDL": "gnu free documentation license|gfdl",
    "GPL_3": f"{_GPL}{_VERSION}3(?:.0)?",
    "GPL_2": f"{_GPL}{_VERSION}2(?:.0)?",
    "GPL": _GPL,
    "MPL_2": f"(?:mozilla public license|mpl){_VERSION}2.0",
    "EPL_2": f"(?:eclipse public license|epl){_VERSION}2.0",
    "EPL_1": f"(?:eclipse public license|epl){_VERSION}1.0",
    "CDDL": "common development and distribution license|cddl",
    "ODBL": "(?:open data commons )?open database license|odbl",
    "BOOST_1": f"(?:boost software license|bsl){_VERSION}1.0",
    "UNLICENSE_NAMED": "unlicense",
    "APACHE_2": f"apache(?: software)?{_VERSION}2(?:.0)?",
    "MIT_NAMED": "mit",
    "ISC_NAMED": "isc",
    "ZLIB_NAMED": "zlib",
    "BSD_3_NAMED": "bsd 3 clause|3 clause bsd|new bsd",
    "BSD_2_NAMED": "bsd 2 clause|2 clause bsd|simplified bsd",
}


def _build_rule(licence: str, kind: str, sentence_ids: str) -> LicenceRule:
    """Build a rule that also consumes any copyright and "all rights reserved" notice before a whole-work licence."""
    return LicenceRule(
        licence, kind, ("COPYRIGHT?", "RESERVED?", *sentence_ids.split())
    )


_GNU_SUFFIX = "GNU_NO_WARRANTY? GNU_SEE? GNU_COPY?"

# In precedence order, using SPDX identifiers where available. The first matching rule consumes a sentence.
RULES = (
    _build_rule(
        "BSD-4-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISE"
    ),
    _build_rule(
        "BSD-3-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE AS_IS?",
    ),
    _build_rule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY AS_IS?"),
    _build_rule("MIT", "permissive", "MIT_GRANT MIT_NOTICE AS_IS?"),
    _build_rule("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    _build_rule("ISC", "permissive", "ISC_GRANT AS_IS?"),
    _build_rule("Zlib", "permissive", "AS_IS? ZLIB_DAMAGES? ZLIB_GRANT ZLIB_ORIGIN"),
    _build_rule(
        "Apache-2.0",
        "permissive",
        "APACHE_2 APACHE_COMPLY? APACHE_OBTAIN? APACHE_AS_IS? APACHE_SEE?",
    ),
    _build_rule("MIT", "permissive", "MIT_NAMED"),
    _build_rule("BSD-3-Clause", "permissive", "BSD_3_NAMED"),
    _build_rule("BSD-2-Clause", "permissive", "BSD_2_NAMED"),
    _build_rule("ISC", "permissive", "ISC_NAMED"),
    _build_rule("Zlib", "permissive", "ZLIB_NAMED"),
    _build_rule("BSL-1.0", "permissive", "BOOST_1"),
    _build_rule("AGPL-3.0", "copyleft", f"AGPL_3 {_GNU_SUFFIX}"),
    _build_rule("AGPL", "copyleft", f"AGPL {_GNU_SUFFIX}"),
    _build_rule("LGPL-3.0", "copyleft", f"LGPL_3 {_GNU_SUFFIX}"),
    _build_rule("LGPL-2.1", "copyleft", f"LGPL_2_1 {_GNU_SUFFIX}"),
    _build_rule("LGPL-2.0", "copyleft", f"LGPL_2 {_GNU_SUFFIX}"),
    _build_rule("LGPL", "copyleft", f"LGPL {_GNU_SUFFIX}"),
    _build_rule("GPL-3.0", "copyleft", f"GPL_3 {_GNU_SUFFIX}"),
    _build_rule("GPL-2.0", "copyleft", f"GPL_2 {_GNU_SUFFIX}"),
    _build_rule("GPL", "copyleft", f"GPL {_GNU_SUFFIX}"),
    _build_rule("GFDL", "copyleft", "GFDL"),
    _build_rule("MPL-2.0", "copyleft", "MPL_2"),
    _build_rule("EPL-2.0", "copyleft", "EPL_2"),
    _build_rule("EPL-1.0", "copyleft", "EPL_1"),
    _build_rule("CDDL", "copyleft", "CDDL"),
    _build_rule("ODbL-1.0", "copyleft", "ODBL"),
    _build_rule("CC-BY-NC-ND", "non_commercial", "CC_BY_NC_ND"),
    _build_rule("CC-BY-NC-SA", "non_commercial", "CC_BY_NC_SA"),
    _build_rule("CC-BY-NC", "non_commercial", "CC_BY_NC"),
    _build_rule("CC-BY-ND", "no_derivatives", "CC_BY_ND"),
    _build_rule("CC-BY-SA", "copyleft", "CC_BY_SA"),
    _build_rule("CC-BY", "permissive", "CC_BY"),
    _build_rule("CC0-1.0", "public_domain", "CC_ZERO"),
    _build_rule("Unlicense", "public_domain", "UNLICENSE_GRANT"),
    _build_rule("Unlicense", "public_domain", "UNLICENSE_NAMED"),
    _build_rule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    _build_rule("Proprietary", "proprietary", "CONFIDENTIAL"),
    LicenceRule("All-Rights-Reserved", "proprietary", ("COPYRIGHT?", "RESERVED")),
)
