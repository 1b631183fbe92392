"""Templates for common public licenses: full texts, standard notices and one-line statements."""

from __future__ import annotations

from importlib.resources import files
from itertools import product
from typing import NamedTuple

from factorloom.operators.vectors import register_pickle_by_value

register_pickle_by_value(__name__)

# Ordered from least to most restrictive. Unknown ranks high because it could impose any terms.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "unknown",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, UNKNOWN, PROPRIETARY = CATEGORIES
UNKNOWN_LICENSE = "Unknown"

# Maps alternative spellings to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licences": "licenses",
    "v": "version",
    "ver": "version",
}
# Words that a one-line statement may add or omit without changing its meaning.
STOP_WORDS = "a and conditions license of terms the version"
# Words that restrict a license when inserted into its text.
RESTRICTION_WORDS = "except forbidden non noncommercial not only prohibited"


class Template(NamedTuple):
    """A text variant of a license. ``required`` words distinguish it from similar licenses."""

    license: str
    category: str
    text: str
    required: str = ""


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_MIT_DISCLAIMER = """The software is provided "as is", without warranty of any kind, express or
implied, including but not limited to the warranties of merchantability, fitness for a particular
purpose and noninfringement. In no event shall the authors or copyright holders be liable for any
claim, damages or other liability, whether in an action of contract, tort or otherwise, arising
from, out of or in connection with the software or the use or other dealings in the software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

# Categories of the licenses whose full text is bundled in the license_texts directory.
_FULL_TEXT_CATEGORIES = {
    "Apache-2.0": PERMISSIVE,
    "Artistic-1.0-Perl": COPYLEFT,
    "CC0-1.0": PUBLIC_DOMAIN,
    **dict.fromkeys(
        ["GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0"], COPYLEFT
    ),
    **dict.fromkeys(
        ["LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0"], COPYLEFT
    ),
}
# GNU licenses as (abbreviation, full name, versions).
_GNU_FAMILY = [
    ("GPL", "GNU General Public License", ["1", "2", "3"]),
    ("LGPL", "GNU Library General Public License", ["2"]),
    ("LGPL", "GNU Lesser General Public License", ["2", "2.1", "3"]),
    ("AGPL", "GNU Affero General Public License", ["3"]),
    ("GFDL", "GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
]
# Creative Commons licenses: category by code, versions, and the spelled-out forms of each term.
_CC_CATEGORIES = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    **dict.fromkeys(["BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"], RESTRICTED),
}
_CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
_CC_TERMS = {
    "BY": ["Attribution"],
    "NC": ["NonCommercial", "Non-Commercial"],
    "ND": ["NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"],
    "SA": ["ShareAlike", "Share Alike"],
}
# License family names that are ambiguous unless followed by a known version.
_FAMILY_NAMES = [
    "a Creative Commons",
    "CC BY",
    "the Apache License",
    "the Artistic License",
    "the BSD License",
    "the Mozilla Public License",
    *(f"the {name}" for _, name, _ in _GNU_FAMILY),
]


def _load_full_text_template(license_id: str, category: str) -> Template:
    path = files(__package__) / "license_texts" / f"{license_id}.txt"
    return Template(license_id, category, path.read_text("utf-8"))


def _build_gnu_templates(abbrev: str, name: str, version: str) -> list[Template]:
    license_id = f"{abbrev}-{float(version)}"
    variants = product(["", "the ", "the GNU "], [f"{abbrev}v", f"{abbrev} version "])
    return [
        Template(
            license_id,
            COPYLEFT,
            _GNU.format(name=name, version=version),
            f"{name} {version}",
        ),
        Template(license_id, COPYLEFT, f"under the {name}, version {version}"),
        *(
            Template(license_id, COPYLEFT, f"under {prefix}{stem}{version}")
            for prefix, stem in variants
        ),
    ]


def _build_cc_templates(abbrev: str, version: str) -> list[Template]:
    license_id = f"CC-{abbrev}-{version}"
    variants = product(*map(_CC_TERMS.get, abbrev.split("-")))
    names = [
        license_id,
        *(f"a Creative Commons {'-'.join(terms)} {version}" for terms in variants),
    ]
    return [
        Template(license_id, _CC_CATEGORIES[abbrev], f"under {name}") for name in names
    ]


_BASE_TEMPLATES = [
    Template("MIT", PERMISSIVE, f"{_MIT} {_MIT_DISCLAIMER}"),
    Template("MIT", PERMISSIVE, _MIT),
    Template("MIT", PERMISSIVE, "under the MIT License"),
    Template("ISC", PERMISSIVE, _ISC),
    Template("ISC", PERMISSIVE, "under the ISC License"),
    Template("BSD-2-Clause", PERMISSIVE, _BSD),
    Template("BSD-2-Clause", PERMISSIVE, "under the BSD 2-Clause License"),
    Template(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse promote"
    ),
    Template("BSD-3-Clause", PERMISSIVE, "under the BSD 3-Clause License"),
    Template("Apache-2.0", PERMISSIVE, _APACHE, "Apache 2"),
    Template("Apache-2.0", PERMISSIVE, "under the Apache License, Version 2.0"),
    Template("MPL-2.0", COPYLEFT, _MPL, "Mozilla 2"),
    Template("MPL-2.0", COPYLEFT, "under the Mozilla Public License, version 2.0"),
    Template("MPL-1.1", COPYLEFT, "under the Mozilla Public License, version 1.1"),
    *(
        t
        for abbrev, name, versions in _GNU_FAMILY
        for v in versions
        for t in _build_gnu_templates(abbrev, name, v)
    ),
    *(
        t
        for variant in product(_CC_CATEGORIES, _CC_VERSIONS)
        for t in _build_cc_templates(*variant)
    ),
    *(
        _load_full_text_template(license_id, category)
        for license_id, category in _FULL_TEXT_CATEGORIES.items()
    ),
    Template("CC0-1.0", PUBLIC_DOMAIN, "under CC0 1.0 Universal"),
    Template("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
]
_CATEGORY_BY_LICENSE = {
    template.license: template.category for template in _BASE_TEMPLATES
}

TEMPLATES = (
    *dict.fromkeys(_BASE_TEMPLATES),
    *(
        Template(license_id, category, f"SPDX-License-Identifier: {license_id}")
        for license_id, category in _CATEGORY_BY_LICENSE.items()
    ),
    *(Template(UNKNOWN_LICENSE, UNKNOWN, f"under {name}") for name in _FAMILY_NAMES),
    Template("All-Rights-Reserved", PROPRIETARY, "All rights reserved"),
)
