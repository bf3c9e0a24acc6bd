"""Default sentence patterns and rules for licence scanning. Licences are named by their SPDX identifiers."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """Matches a licence when the IDs in ``sentences`` appear in order with no other legal sentence between them."""

    license: str
    category: str
    sentences: str


# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# A sentence is treated as legal text only if it contains one of these stems.
LEGAL_STEMS = (
    "cc by",
    "cc-by",
    "cc0",
    "commons",
    "copyright",
    "disclaimer",
    "domain",
    "endorse",
    "gpl",
    "liable",
    "licenc",
    "licens",
    "permission",
    "redistribut",
    "reserved",
    "warrant",
)

# Maps regexes for equivalent spellings in normalised sentences to their canonical form.
SYNONYM_PATTERNS = {
    "licence": "license",
    "(gnu )?affero general public license|gnu agpl": "agpl",
    "(gnu )?(lesser|library) general public license|gnu lgpl": "lgpl",
    "(gnu )?general public license|gnu gpl": "gpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc by",
    "creative commons zero": "cc0",
    "non ?commercial": "nc",
    "no ?deriv(ative)?s": "nd",
    "share ?alike": "sa",
}

# Regex fragments for the grant phrase before a licence name and the wording around its version number.
_GRANT = r"(\b(under|subject to) (the terms of )?(the |an? )?|^(spdx )?license (identifier )?)"
_VERSION = r"( license)?( as published by the free software foundation)?( either)? ?(version |v ?)?"
_OR_LATER = r"( 0)?( of the license)? or (at your option )?(any )?later"

# (category, name regex) for each licence that a single sentence can grant. Longer names come first.
_NAMED_LICENSES = {
    "Apache-2.0": ("permissive", f"apache( software)?{_VERSION}2"),
    "BSD-2-Clause": ("permissive", "(bsd 2 clause|2 clause bsd|simplified bsd)"),
    "BSD-3-Clause": ("permissive", "(bsd 3 clause|3 clause bsd|new bsd)"),
    "ISC": ("permissive", "isc"),
    "MIT": ("permissive", "mit"),
    "AGPL-3.0-or-later": ("copyleft", f"agpl{_VERSION}3{_OR_LATER}"),
    "AGPL-3.0-only": ("copyleft", f"agpl{_VERSION}3"),
    "GPL-2.0-or-later": ("copyleft", f"gpl{_VERSION}2{_OR_LATER}"),
    "GPL-2.0-only": ("copyleft", f"gpl{_VERSION}2"),
    "GPL-3.0-or-later": ("copyleft", f"gpl{_VERSION}3{_OR_LATER}"),
    "GPL-3.0-only": ("copyleft", f"gpl{_VERSION}3"),
    "LGPL-2.1-or-later": ("copyleft", f"lgpl{_VERSION}2 1{_OR_LATER}"),
    "LGPL-2.1-only": ("copyleft", f"lgpl{_VERSION}2 1"),
    "LGPL-3.0-or-later": ("copyleft", f"lgpl{_VERSION}3{_OR_LATER}"),
    "LGPL-3.0-only": ("copyleft", f"lgpl{_VERSION}3"),
    "MPL-2.0": ("copyleft", f"mpl{_VERSION}2"),
    **{
        f"CC-{terms}-{version}.0": (
            category,
            f"cc {terms.lower().replace('-', ' ')}{_VERSION}{version}",
        )
        for terms, category in {
            "BY": "permissive",
            "BY-SA": "copyleft",
            "BY-ND": "no_derivatives",
            "BY-NC": "non_commercial",
            "BY-NC-SA": "non_commercial",
            "BY-NC-ND": "non_commercial",
        }.items()
        for version in (3, 4)
    },
    "CC0-1.0": ("public_domain", "cc0"),
    "Unlicense": ("public_domain", "unlicense"),
}

# Maps sentence IDs to regexes over normalised sentences. The first matching pattern determines the ID.
SENTENCE_PATTERNS = {
    "denial": r"\b(not|never|no longer|(is|are|was)n t) (licensed|released|distributed|available) under\b",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "isc_grant": "permission to use copy modify and (or )?distribute this software for any purpose with or without fee",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "dedication": r"\b(released|dedicated|placed) (in|into|to) the public domain",
    **{
        f"grants_{name}": rf"{_GRANT}{pattern}\b"
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    "no_warranty": r"\bwithout (any )?warrant(y|ies)\b|any express or implied warranties|disclaims all warranties",
    "no_liability": "^in no event shall ",
    "rights_reserved": r"\ball rights reserved\b",
    "copyright": r"^copyright (c )?\d{4}",
}

# Directly before a licence, these sentences only identify the copyright holder and do not restrict the grant.
COPYRIGHT_SENTENCES = "copyright rights_reserved"

# Rules apply in order and consume the sentences they match, so BSD-3-Clause text does not also match BSD-2-Clause.
RULES = (
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice"),
    LicenseRule("ISC", "permissive", "isc_grant no_warranty"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    *(
        LicenseRule(name, category, f"grants_{name}")
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "dedication"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", "rights_reserved"),
)
