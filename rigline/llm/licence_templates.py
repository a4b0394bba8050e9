"""Default licence text and notice templates for licence scanning, labelled by SPDX identifier."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a licence. A licence may have multiple templates.

    A passage matches only if it contains every bigram of the phrases in ``must_say``. These
    phrases, such as the version, distinguish the template from those of related licences.
    """

    licence: str
    text: str
    must_say: tuple[str, ...] = ()


# GNU licences as (identifier, name, version, date in the title of the full text).
_GNU_LICENCES = (
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
    ("GFDL-1.2", "Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "Free Documentation License", "1.3", "3 November 2008"),
    ("GPL-1.0", "General Public License", "1", "February 1989"),
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
)

# Creative Commons licence elements, and the scope label of each version.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# Common prefixes of one-line notices, and additional licence names that can follow them.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is licensed under",
)
_NAME_TEMPLATES = (
    Template(
        "Apache-1.1",
        "the Apache License, Version 1.1",
        ("Apache License, Version 1.1",),
    ),
    Template(
        "Apache-2.0",
        "the Apache License, Version 2.0",
        ("Apache License, Version 2.0",),
    ),
    Template("Apache-2.0", "the Apache 2.0 License", ("Apache 2.0",)),
    Template("BSD-2-Clause", "the BSD 2-Clause License", ("BSD 2",)),
    Template("BSD-3-Clause", "the BSD 3-Clause License", ("BSD 3",)),
    Template("CC0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Template("ISC", "the ISC License", ("the ISC",)),
    Template("MIT", "the MIT License", ("the MIT",)),
    Template(
        "MPL-1.1",
        "the Mozilla Public License, version 1.1",
        ("the Mozilla", "version 1.1"),
    ),
    Template(
        "MPL-2.0",
        "the Mozilla Public License, version 2.0",
        ("the Mozilla", "version 2.0"),
    ),
)

# Opening titles of additional long licences.
_TITLES = {
    "Apache-2.0": "Apache License, Version 2.0, January 2004",
    "CC0-1.0": "Creative Commons Legal Code, CC0 1.0 Universal",
    "MPL-1.1": "Mozilla Public License, Version 1.1, 1. Definitions",
    "MPL-2.0": "Mozilla Public License, Version 2.0, 1. Definitions",
}

# Official texts of short licences, and standard file headers of long ones.
_MIT_TEXT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:

    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.

    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_TEXT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.

    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
    OF THIS SOFTWARE."""
_BSD_TEXT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.{third_clause}

    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

    Unless required by applicable law or agreed to in writing, software distributed under the
    License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
    express or implied. See the License for the specific language governing permissions and
    limitations under the License."""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version.

    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
    the GNU {name} for more details."""
_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""

FULL_TEXTS = {
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_TEXT.format(third_clause=""),
    "BSD-3-Clause": _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE),
    "ISC": _ISC_TEXT,
    "MIT": _MIT_TEXT,
    "MPL-2.0": _MOZILLA_HEADER,
    **{
        licence: _GNU_HEADER.format(name=name, version=version)
        for licence, name, version, _ in _GNU_LICENCES
        if "GPL" in licence
    },
}
_FULL_TEXT_REQUIRED_PHRASES = {
    "Apache-2.0": ("Version 2.0",),
    "MPL-2.0": ("v. 2.0",),
    **{
        licence: (f"GNU {name}", f"version {number}")
        for licence, name, number, _ in _GNU_LICENCES
    },
}


def _iter_cc_licences() -> Iterator[tuple[str, str, str]]:
    """Yield the identifier, versioned name and scope of each Creative Commons licence."""
    for code, elements in _CC_ELEMENTS.items():
        for version, scope in _CC_VERSIONS.items():
            name = (
                elements
                if version == "4.0"
                else elements.replace("NoDerivatives", "NoDerivs")
            )
            yield f"CC-{code}-{version}", f"{name} {version}", scope


def _iter_name_templates() -> Iterator[Template]:
    """Yield a template for each licence name variant used in notices."""
    yield from _NAME_TEMPLATES
    for licence, name, version, _ in _GNU_LICENCES:
        for number in dict.fromkeys([version, licence.partition("-")[2]]):
            for suffix in (f"version {number}", f"v{number}"):
                yield Template(
                    licence, f"the GNU {name} {suffix}", (f"GNU {name} {suffix}",)
                )
    for licence, name, scope in _iter_cc_licences():
        yield Template(licence, licence, (licence,))
        yield Template(
            licence, f"a Creative Commons {name} {scope} License", (f"Commons {name}",)
        )


def _iter_titles() -> Iterator[tuple[str, str]]:
    """Yield the identifier and full-text title of each long licence."""
    yield from _TITLES.items()
    for licence, name, version, date in _GNU_LICENCES:
        yield licence, f"GNU {name}, Version {version}, {date}"
    for licence, name, scope in _iter_cc_licences():
        if scope == "International":
            yield licence, f"Creative Commons {name} International Public License"
        else:
            yield licence, f"Creative Commons Legal Code, {name}"


def _iter_templates() -> Iterator[Template]:
    yield Template("LicenseRef-All-Rights-Reserved", "All rights reserved")
    for licence, text in FULL_TEXTS.items():
        # Matching the grant paragraph alone detects a licence quoted inside a longer document.
        for variant in dict.fromkeys([text, text.split("\n\n")[0]]):
            yield Template(
                licence, variant, _FULL_TEXT_REQUIRED_PHRASES.get(licence, ())
            )
    for licence, title in _iter_titles():
        yield Template(licence, title, (title,))
    for name, prefix in product(_iter_name_templates(), _NOTICE_PREFIXES):
        # Require the end of the prefix, or a mere mention of a long name would match as a notice.
        grant = [f"{prefix.split()[-1]} the"] if name.text.startswith("the ") else []
        yield Template(name.licence, f"{prefix} {name.text}", (*name.must_say, *grant))
    for licence in dict.fromkeys(name.licence for name in _iter_name_templates()):
        tag = f"SPDX-License-Identifier: {licence}"
        yield Template(licence, tag, (tag,))


TEMPLATES = tuple(_iter_templates())
