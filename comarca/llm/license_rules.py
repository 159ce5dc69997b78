"""Sentence patterns and the rules that map sequences of them to licenses.

Patterns match normalised sentences: lowercase, American spelling, and all punctuation replaced by
single spaces, except for the dots in version numbers. Licenses are named by SPDX identifier.
"""

import re
from itertools import permutations
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# An unrecognised sentence containing one of these words is flagged for review.
LEGAL_WORDS = ("licen", "copyright", "permission", "warrant", "redistribut")

# Prefilter: every known sentence contains one of these, so texts without any can be skipped.
KEYWORDS = (
    *LEGAL_WORDS,
    *("reserved", "domain", "advertising", "under", "subject", "covered", "governed"),
    *("preamble", "definitions", "conditions"),
)

# Words that may negate or restrict a grant in the same sentence, which is then treated as unknown.
CAVEAT_PATTERN = (
    "not|never|neither|nor|none|nothing|cannot|n t|no (?:longer|part|portion)|formerly|previously"
    "|except|excluding|unless|only|(?:non ?)?commercial(?:ly)?|(?:no ?)?deriv(?:s|atives?)"
    "|share ?alike|commons clause|prohibited|forbidden"
)


class LicenseRule(NamedTuple):
    """A license and the consecutive sentence IDs that identify it; ``?`` marks optional ones."""

    license: str
    category: str
    sentences: str


# Patterns for the opening words of sentences in standard license texts.
_STANDARD_WORDING = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "mit-warranty": "the software is provided as is without warranty of any kind",
    "isc-grant": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose with"
        " or without fee is hereby granted provided that"
    ),
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": (
        "be used to endorse or promote products derived from this software without specific prior"
        " written permission"
    ),
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "dedication": (
        "(?<!not )(?:released|placed|dedicated|this work is) (?:in|into|to) the public domain"
    ),
    "rights-reserved": "all rights reserved",
    "text-opening": (
        "everyone is permitted to copy and distribute verbatim copies of this license document"
        "|^terms and conditions for use reproduction and distribution$|^preamble$|^definitions$"
    ),
}

# Grant phrases that precede a license name. The last alternative continues a list of names.
_GRANT_PATTERN = (
    r"(?:(?<!not |not be |never |no longer |n t )"
    r"(?:(?:licensed|released|distributed|published|provided|available|shared|modify it"
    r"|licenses this file to you) under|subject to|covered by|governed by)"
    r"(?: the terms(?: and conditions)? of)?(?: either(?: of)?)?"
    r"|spdx license identifier|^license|\G (?:or|and))(?: the| an?)? "
)
_VERSION_PATTERN = "(?: license)?(?: version| ?v)? ?"
_GNU_PUBLISHER_PATTERN = (
    "(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
)
_DATE_PATTERN = r"(?:(?: \d\d?)? [a-z]+ \d{4})?(?: https?(?: [a-z]+)+)?"
_OR_LATER_PATTERN = "(?: of the license)? or (?:at your option )?(?:any )?later"

# License families, with their name patterns and their versions or categories.
_GNU_LICENSES = {
    "GPL": ("general public license|gpl", ("1.0", "2.0", "3.0")),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ("2.0", "2.1", "3.0")),
    "AGPL": ("affero general public license|agpl", ("3.0",)),
    "GFDL": ("free documentation license|gfdl", ("1.1", "1.2", "1.3")),
}
_CREATIVE_COMMONS_CATEGORIES = {
    "BY-NC-ND": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC": "non-commercial",
    "BY-ND": "no-derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "(?:cc|creative commons)(?: cc)? (?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works?))",
    "SA": "(?:sa|share ?alike)",
}


def _version_number_pattern(version: str) -> str:
    return version.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?") + r"(?![.\d])"


def _build_license_names() -> dict[str, tuple[str, str]]:
    """Map each license to its category and name pattern, with longer names before their prefixes."""
    names = {
        "MIT": ("permissive", "(?:mit|expat)(?= license| or | and |$)"),
        "ISC": ("permissive", "isc(?= license| or | and |$)"),
        "Apache-2.0": (
            "permissive",
            f"apache(?: software)?{_VERSION_PATTERN}{_version_number_pattern('2.0')}",
        ),
        "Apache-1.1": (
            "permissive",
            f"apache(?: software)?{_VERSION_PATTERN}{_version_number_pattern('1.1')}",
        ),
        "Apache": ("permissive", "apache(?: software)? license"),
        "BSD-3-Clause": ("permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
        "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
        "BSD": ("permissive", "bsd(?: style)? license"),
        "MPL-2.0": (
            "copyleft",
            f"(?:mozilla public|mpl){_VERSION_PATTERN}{_version_number_pattern('2.0')}",
        ),
        "MPL-1.1": (
            "copyleft",
            f"(?:mozilla public|mpl){_VERSION_PATTERN}{_version_number_pattern('1.1')}",
        ),
        "Artistic-2.0": (
            "copyleft",
            f"artistic{_VERSION_PATTERN}{_version_number_pattern('2.0')}",
        ),
        "Artistic": ("copyleft", "artistic license"),
        "EPL-2.0": (
            "copyleft",
            f"(?:eclipse public|epl){_VERSION_PATTERN}{_version_number_pattern('2.0')}",
        ),
        "EPL-1.0": (
            "copyleft",
            f"(?:eclipse public|epl){_VERSION_PATTERN}{_version_number_pattern('1.0')}",
        ),
        "CC0-1.0": ("public-domain", "(?:creative commons )?cc0|creative commons zero"),
        "Unlicense": ("public-domain", "unlicense"),
    }
    for family, (name_pattern, versions) in _GNU_LICENSES.items():
        base_pattern = f"(?:gnu )?(?:{name_pattern})"
        for version in versions:
            versioned_pattern = (
                base_pattern
                + _GNU_PUBLISHER_PATTERN
                + _VERSION_PATTERN
                + _version_number_pattern(version)
            )
            names[f"{family}-{version}-or-later"] = (
                "copyleft",
                versioned_pattern + _OR_LATER_PATTERN,
            )
            names[f"{family}-{version}-only"] = (
                "copyleft",
                versioned_pattern + "(?: only)?",
            )
        names[family] = "copyleft", base_pattern
    for terms, category in _CREATIVE_COMMONS_CATEGORIES.items():
        attribution, *modifiers = (
            _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        suffixes = (
            "".join(f" (?:and )?{term}" for term in order)
            for order in permutations(modifiers)
        )
        base_pattern = f"{attribution}(?:{'|'.join(suffixes)})"
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{terms}-{version}"] = (
                category,
                base_pattern + _VERSION_PATTERN + _version_number_pattern(version),
            )
        names[f"CC-{terms}"] = category, base_pattern
    return names


_LICENSE_NAMES = _build_license_names()

# Licenses whose full text starts with the license name as a standalone title.
_TITLED_LICENSES = [
    name
    for name in _LICENSE_NAMES
    if re.fullmatch(r".*-only|(Apache|MPL)-.*|Artistic.*", name)
]

# Sentence ID prefixes of short grants, which a caveat in the same sentence can invalidate.
SHORT_GRANT_PREFIXES = ("grants-", "dedication")

SENTENCE_PATTERNS = {
    **_STANDARD_WORDING,
    **{
        f"grants-{name}": f"{_GRANT_PATTERN}(?:{pattern})(?: license)?"
        for name, (_, pattern) in _LICENSE_NAMES.items()
    },
    **{
        f"title-{name}": f"^(?:the )?(?:{_LICENSE_NAMES[name][1]}){_DATE_PATTERN}$"
        for name in _TITLED_LICENSES
    },
}

# Order matters: if several rules match at the same sentence, the first takes precedence.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising other? bsd-endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary other? bsd-endorsement",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary"),
    LicenseRule("MIT", "permissive", "mit-grant mit-notice mit-warranty?"),
    LicenseRule("MIT-0", "permissive", "mit-grant mit-warranty"),
    LicenseRule("ISC", "permissive", "isc-grant"),
    LicenseRule(
        "Apache-2.0", "permissive", "grants-Apache-2.0 apache-compliance apache-copy?"
    ),
    LicenseRule("Unlicense", "public-domain", "unlicense-grant"),
    *(
        LicenseRule(license, category, f"grants-{license}")
        for license, (category, _) in _LICENSE_NAMES.items()
    ),
    *(
        LicenseRule(
            license,
            _LICENSE_NAMES[license][0],
            f"title-{license} unknown? other? text-opening",
        )
        for license in _TITLED_LICENSES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "dedication"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "rights-reserved"),
)
