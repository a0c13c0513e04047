"""Sentence patterns for licence notices, and the rules that map them to licences.

Patterns are matched against lowercase text in which each run of non-alphanumeric characters is
collapsed to a single space. They quote the public licences that they identify.
"""

from typing import NamedTuple

PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A licence and the space-separated sequence of consecutive sentence ids that identifies it."""

    license: str
    category: str
    sentences: str


# Prefilter: every known sentence contains one of these stems, so all other text is skipped.
LEGAL_STEMS = """
    licen copyright permission redistribut rights domain endorse warrant liable under subject
    governed
""".split()

_GRANT_PREFIX = (
    r"(?:(?<!not )(?:licen[cs]ed|released|distributed|published|available|provided|modify it) under"
    r"|subject to|governed by|spdx license identifier|^licen[cs]e)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_VERSION = (
    r"(?: licen[cs]e)?(?: as published by the free software foundation)?(?: either)?"
)
_VERSION += r"(?: version| ?v)? ?"
_CREATIVE_COMMONS = r"(?:cc by|creative commons attribution)"
_NON_COMMERCIAL = r" (?:nc|non ?commercial)"
_SHARE_ALIKE = r" (?:sa|share ?alike)"
_NO_DERIVATIVES = r" (?:nd|no ?deriv(?:ative)?s)"

_GNU_FAMILIES = {
    "AGPL": (r"(?:gnu )?(?:affero general public licen[cs]e|agpl)", ["3.0"]),
    "LGPL": (
        r"(?:gnu )?(?:(?:lesser|library) general public licen[cs]e|lgpl)",
        ["3.0", "2.1", "2.0"],
    ),
    "GPL": (r"(?:gnu )?(?:general public licen[cs]e|gpl)", ["3.0", "2.0"]),
}


def _expand_versions(
    family: str, name_pattern: str, versions: list[str], category: str
) -> list[tuple]:
    """Return one entry per licence version, followed by an unversioned fallback."""
    version_patterns = {
        version: version.removesuffix(".0").replace(".", " ") for version in versions
    }
    versioned = [
        (f"{family}-{v}", category, f"{name_pattern}{_VERSION}{version_patterns[v]}")
        for v in versions
    ]
    return [*versioned, (family, category, name_pattern)]


def _creative_commons_versions(
    suffix: str, terms_pattern: str, category: str
) -> list[tuple]:
    return _expand_versions(
        f"CC-BY{suffix}", _CREATIVE_COMMONS + terms_pattern, ["4.0", "3.0"], category
    )


# Licences identifiable from one sentence, as (SPDX id, category, name pattern), most specific first.
_NAMED_LICENSES = [
    *[
        entry
        for family, spec in _GNU_FAMILIES.items()
        for entry in _expand_versions(family, *spec, COPYLEFT)
    ],
    *_expand_versions("Apache", r"apache(?: software)?", ["2.0", "1.1"], PERMISSIVE),
    *_expand_versions("MPL", r"(?:mozilla public|mpl)", ["2.0", "1.1"], COPYLEFT),
    *_expand_versions("EPL", r"(?:eclipse public|epl)", ["2.0", "1.0"], COPYLEFT),
    *_creative_commons_versions("-NC-SA", _NON_COMMERCIAL + _SHARE_ALIKE, RESTRICTED),
    *_creative_commons_versions(
        "-NC-ND", _NON_COMMERCIAL + _NO_DERIVATIVES, RESTRICTED
    ),
    *_creative_commons_versions("-NC", _NON_COMMERCIAL, RESTRICTED),
    *_creative_commons_versions("-ND", _NO_DERIVATIVES, RESTRICTED),
    *_creative_commons_versions("-SA", _SHARE_ALIKE, COPYLEFT),
    *_creative_commons_versions("", "", PERMISSIVE),
    ("CC0-1.0", PUBLIC_DOMAIN, r"(?:cc0|creative commons (?:cc0|zero))"),
    ("Unlicense", PUBLIC_DOMAIN, r"unlicense"),
    ("BSD-3-Clause", PERMISSIVE, r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSD-2-Clause", PERMISSIVE, r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSD", PERMISSIVE, r"bsd"),
    ("MIT", PERMISSIVE, r"mit"),
    ("ISC", PERMISSIVE, r"isc"),
    ("BSL-1.0", PERMISSIVE, r"(?:boost software|bsl 1 0)"),
    ("Zlib", PERMISSIVE, r"zlib"),
]


def _grant_sentence_id(license_id: str) -> str:
    """Return the id of the "licensed under ..." sentence for `license_id`."""
    return "under_" + license_id.lower().replace("-", "_").replace(".", "_")


def _grant_pattern(name_pattern: str) -> str:
    """Build a regex matching a grant of the licence, or "or/and <licence>" shortly after a grant."""
    return rf"{_GRANT_PREFIX}{name_pattern}|(?:or|and)(?: under)?(?: the| an?)? {name_pattern}(?<={_GRANT_PREFIX}.{{1,200}})"


# Patterns by sentence id. If several match at the same position, the first takes precedence.
SENTENCES = {
    _grant_sentence_id(license_id): _grant_pattern(name_pattern)
    for license_id, _, name_pattern in _NAMED_LICENSES
} | {
    "copyright": r"copyright (?:c )?[0-9]{4}",
    "rights_reserved": r"all rights reserved",
    "public_domain": r"(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "or_later": r"(?:any later version|(?<=[0-9] )or later)",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any "
    r"purpose with or without fee is hereby granted",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "as_is": r"(?:is provided(?: by .{1,80}?)? as is|distributed on an as is basis)",
    "no_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "no_liability": r"in no event shall .{1,100}? be liable",
    "compliance": r"you may not use this file except in compliance with the license",
    "where_to_get": r"you (?:may obtain|should have received) a copy of the",
    "see_license": r"see the .{0,40}licen[cs]e for (?:more details|the specific language)",
}

# Rules in priority order. Each consumes the sentences it matches, so a longer licence must precede
# the one it extends. A grant also consumes a preceding copyright and "all rights reserved" header.
RULES = [
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", PERMISSIVE, "mit_grant mit_notice"),
    LicenseRule("MIT-0", PERMISSIVE, "mit_grant as_is"),
    LicenseRule("ISC", PERMISSIVE, "isc_grant isc_notice"),
    LicenseRule("0BSD", PERMISSIVE, "isc_grant as_is"),
    *[
        LicenseRule(
            f"{family}-{version}-or-later",
            COPYLEFT,
            _grant_sentence_id(f"{family}-{version}") + " or_later",
        )
        for family, (_, versions) in _GNU_FAMILIES.items()
        for version in versions
    ],
    *[
        LicenseRule(license_id, category, _grant_sentence_id(license_id))
        for license_id, category, _ in _NAMED_LICENSES
    ],
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, "public_domain"),
    LicenseRule("All-Rights-Reserved", PROPRIETARY, "rights_reserved"),
]
