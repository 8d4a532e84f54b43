"""Licence sentence patterns and the rules that map sequences of sentences to licences.

A sentence pattern is a regular expression for normalised text: lower case, words joined by single
spaces, "licence" spelled "license" and versions written as bare numbers. It may match any run of whole
words in a sentence. The first matching pattern determines the sentence id.
"""

from typing import NamedTuple

# Prefilter: sentences that contain none of these word prefixes are treated as unrelated to licensing.
# Any text matched by `SENTENCE_PATTERNS` or `STRONG_STEMS` must contain at least one.
LEGAL_STEMS = (
    "licen",
    "unlicen",
    "copyright",
    "right",
    "permi",
    "warrant",
    "liab",
    "distribut",
    "redistribut",
    "released",
    "public domain",
    "creative commons",
    "cc by",
    "cc0",
    "gpl",
    "lgpl",
    "agpl",
    "endorse",
    "advertising material",
    "misrepresent",
    "sublicen",
    "available under",
    "published under",
    "provided under",
    "modify it under",
    "modified under",
    "used under",
    "mpl",
    "altered source",
    "software is provided",
    "in no event",
    "see the gnu",
)
# A sentence that passes the prefilter but matches no pattern is reported as unknown if it contains one of these.
STRONG_STEMS = ("licen", "redistribut", "warrant", "sublicen")
# At the start of a line these words begin a new sentence, even if the previous line has no full stop.
SENTENCE_OPENERS = (
    "All rights",
    "All Rights",
    "Copyright",
    "Distributed",
    "Dual",
    "Licenced",
    "Licensed",
    "Permission",
    "Redistribution",
    "Released",
    "SPDX",
    "This",
)

_GRANT = r"(?:licensed|released|distributed|available|published|provided|modify it|modified|used) under (?:the |a )?"
_LICENCE_PREFIX = rf"(?:{_GRANT}(?:terms (?:and conditions )?of (?:the )?)?|spdx license identifier |^license )"
_OR_LATER = ".*(?:or later|any later version)"
_WORD_GAP = r"(?: [a-z]+){0,12}? ?"
_GPL = r"(?:gnu )?(?:general public license|gplv?)"
_LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license|lgplv?)"
_AGPL = r"(?:gnu )?(?:affero general public license|agplv?)"
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_SA = "(?:sa|share ?alike)"

SENTENCE_PATTERNS = {
    "denial": rf"(?:not|never|no longer)(?: be)? {_GRANT}.+",
    "apache_2": rf"{_LICENCE_PREFIX}apache (?:software )?(?:license )?2(?:\.0)?",
    "apache_use": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "software distributed under the license is distributed on an as is basis",
    "apache_see": "see the license for the specific language governing",
    "mit": rf"{_LICENCE_PREFIX}(?:mit|expat)",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice .*shall be included in all copies",
    "isc": rf"{_LICENCE_PREFIX}isc",
    "isc_grant": "distribute this software for any purpose with or without fee is hereby granted provided that",
    "zero_bsd_grant": "distribute this software for any purpose with or without fee is hereby granted",
    "boost": rf"{_LICENCE_PREFIX}(?:boost software license|bsl 1\.0)",
    "zlib": rf"{_LICENCE_PREFIX}zlib",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "zlib_notice": "this notice may not be removed or altered from any source distribution",
    "bsd_3": rf"{_LICENCE_PREFIX}(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    "bsd_2": rf"{_LICENCE_PREFIX}(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "agpl_3_or_later": rf"{_LICENCE_PREFIX}{_AGPL}{_WORD_GAP}3{_OR_LATER}",
    "agpl_3": rf"{_LICENCE_PREFIX}{_AGPL}{_WORD_GAP}3(?:\.0)?",
    "lgpl_3_or_later": rf"{_LICENCE_PREFIX}{_LGPL}{_WORD_GAP}3{_OR_LATER}",
    "lgpl_3": rf"{_LICENCE_PREFIX}{_LGPL}{_WORD_GAP}3(?:\.0)?",
    "lgpl_2_1_or_later": rf"{_LICENCE_PREFIX}{_LGPL}{_WORD_GAP}2\.1{_OR_LATER}",
    "lgpl_2_1": rf"{_LICENCE_PREFIX}{_LGPL}{_WORD_GAP}2\.1",
    "gpl_3_or_later": rf"{_LICENCE_PREFIX}{_GPL}{_WORD_GAP}3{_OR_LATER}",
    "gpl_3": rf"{_LICENCE_PREFIX}{_GPL}{_WORD_GAP}3(?:\.0)?",
    "gpl_2_or_later": rf"{_LICENCE_PREFIX}{_GPL}{_WORD_GAP}2{_OR_LATER}",
    "gpl_2": rf"{_LICENCE_PREFIX}{_GPL}{_WORD_GAP}2(?:\.0)?",
    "gpl": rf"{_LICENCE_PREFIX}{_GPL}",
    "gnu_hope": "is distributed in the hope that it will be useful",
    "gnu_see": "see the gnu .*license for more details",
    "gnu_copy": "you should have received a copy of the gnu",
    "mpl_2": rf"(?:{_LICENCE_PREFIX}|subject to the terms of the )(?:mozilla public license|mpl) 2(?:\.0)?",
    "mpl_copy": "if a copy of the mpl was not distributed with this file",
    "epl_2": rf"{_LICENCE_PREFIX}(?:eclipse public license|epl) 2(?:\.0)?",
    "epl_1": rf"{_LICENCE_PREFIX}(?:eclipse public license|epl) 1(?:\.0)?",
    "gfdl": r"under (?:the terms of )?the gnu free documentation license",
    "cc_by_nc_nd": f"{_LICENCE_PREFIX}{_CC_BY} {_NC} {_ND}",
    "cc_by_nc_sa": f"{_LICENCE_PREFIX}{_CC_BY} {_NC} {_SA}",
    "cc_by_nc": f"{_LICENCE_PREFIX}{_CC_BY} {_NC}",
    "cc_by_nd": f"{_LICENCE_PREFIX}{_CC_BY} {_ND}",
    "cc_by_sa": f"{_LICENCE_PREFIX}{_CC_BY} {_SA}",
    "cc_by": f"{_LICENCE_PREFIX}{_CC_BY}",
    "cc_0": f"{_LICENCE_PREFIX}(?:cc0|creative commons (?:zero|cc0))",
    "unlicense": f"this is free and unencumbered software released into the public domain|{_LICENCE_PREFIX}unlicense",
    "public_domain": "(?:is in|(?:dedicated|released|placed) (?:to|in|into)) the public domain",
    "as_is": "software is provided .*as is",
    "no_liability": "in no event (?:shall|will) .*liable",
    "rights_reserved": "all rights reserved",
    "copyright": r"copyright (?:c )?\d{4}",
}

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenceRule(NamedTuple):
    """A rule that detects a licence when the space-separated ids in `sentences` occur consecutively.

    Rules are applied in order, and each consumes the sentences it matches. A `fallback` rule applies only
    if no earlier rule matched.
    """

    licence: str
    category: str
    sentences: str
    fallback: bool = False


# Licences are named by SPDX identifier, omitting the version for Creative Commons and the GFDL.
LICENCE_RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenceRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenceRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenceRule(
        "Zlib", "permissive", "zlib_grant zlib_origin zlib_altered zlib_notice"
    ),
    LicenceRule("MIT", "permissive", "mit_grant mit_notice"),
    LicenceRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenceRule("ISC", "permissive", "isc_grant as_is"),
    LicenceRule("0BSD", "permissive", "zero_bsd_grant as_is"),
    LicenceRule("AGPL-3.0-or-later", "copyleft", "agpl_3_or_later"),
    LicenceRule("AGPL-3.0-only", "copyleft", "agpl_3"),
    LicenceRule("GPL-3.0-or-later", "copyleft", "gpl_3_or_later"),
    LicenceRule("GPL-3.0-only", "copyleft", "gpl_3"),
    LicenceRule("GPL-2.0-or-later", "copyleft", "gpl_2_or_later"),
    LicenceRule("GPL-2.0-only", "copyleft", "gpl_2"),
    LicenceRule("GPL-1.0-or-later", "copyleft", "gpl"),
    LicenceRule("GFDL", "copyleft", "gfdl"),
    LicenceRule("LGPL-3.0-or-later", "weak_copyleft", "lgpl_3_or_later"),
    LicenceRule("LGPL-3.0-only", "weak_copyleft", "lgpl_3"),
    LicenceRule("LGPL-2.1-or-later", "weak_copyleft", "lgpl_2_1_or_later"),
    LicenceRule("LGPL-2.1-only", "weak_copyleft", "lgpl_2_1"),
    LicenceRule("MPL-2.0", "weak_copyleft", "mpl_2"),
    LicenceRule("EPL-2.0", "weak_copyleft", "epl_2"),
    LicenceRule("EPL-1.0", "weak_copyleft", "epl_1"),
    LicenceRule("CC-BY-NC-ND", "restricted", "cc_by_nc_nd"),
    LicenceRule("CC-BY-NC-SA", "restricted", "cc_by_nc_sa"),
    LicenceRule("CC-BY-NC", "restricted", "cc_by_nc"),
    LicenceRule("CC-BY-ND", "restricted", "cc_by_nd"),
    LicenceRule("CC-BY-SA", "copyleft", "cc_by_sa"),
    LicenceRule("CC-BY", "permissive", "cc_by"),
    LicenceRule("Apache-2.0", "permissive", "apache_2"),
    LicenceRule("MIT", "permissive", "mit"),
    LicenceRule("BSD-3-Clause", "permissive", "bsd_3"),
    LicenceRule("BSD-2-Clause", "permissive", "bsd_2"),
    LicenceRule("ISC", "permissive", "isc"),
    LicenceRule("BSL-1.0", "permissive", "boost"),
    LicenceRule("Zlib", "permissive", "zlib"),
    LicenceRule("CC0-1.0", "public_domain", "cc_0"),
    LicenceRule("Unlicense", "public_domain", "unlicense"),
    LicenceRule("Public-Domain", "public_domain", "public_domain", fallback=True),
    LicenceRule("All-Rights-Reserved", "proprietary", "rights_reserved", fallback=True),
)
