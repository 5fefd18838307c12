"""Built-in licence texts and notices for the default catalogue, keyed by SPDX identifier."""

from __future__ import annotations

from itertools import product

_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
{_MIT_DISCLAIMER}"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
ZERO_CLAUSE_BSD = f"{_ISC_GRANT}.\n{_ISC_DISCLAIMER}"
ISC = f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear
in all copies.
{_ISC_DISCLAIMER}"""

_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
TWO_CLAUSE_BSD = _BSD_CLAUSES + _BSD_DISCLAIMER
THREE_CLAUSE_BSD = f"""{_BSD_CLAUSES}
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
{_BSD_DISCLAIMER}"""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_NOTICE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version.
"""

# Maps each licence family to its full name and the versions in use.
_VERSIONED_LICENCES = {
    "Apache": ("Apache License", ["2.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_FULL_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "0BSD": ZERO_CLAUSE_BSD,
    "BSD-2-Clause": TWO_CLAUSE_BSD,
    "BSD-3-Clause": THREE_CLAUSE_BSD,
}
# Sentence fragments used to generate one-line licence notices.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "a", "the", "the terms of the")


def texts() -> list[tuple[str, str]]:
    """Return (SPDX ID, text) pairs for full licences, titled and untitled, and standard notices."""
    entries = [
        ("Apache-2.0", APACHE_NOTICE),
        ("Apache-2.0", APACHE_NOTICE.partition("\n\n")[0]),
        ("MPL-2.0", MOZILLA_NOTICE),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ]
    for licence, text in _FULL_TEXTS.items():
        titles = ("", f"{licence} License", f"The {licence} License ({licence})")
        entries += [(licence, f"{title}\n{text}") for title in titles]
    for family, work in product(("GPL", "LGPL", "AGPL"), ("program", "library")):
        name, versions = _VERSIONED_LICENCES[family]
        for version in versions:
            notice = _GNU_NOTICE.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            entries.append((f"{family}-{version}-or-later", notice))
    identifiers = sorted({licence for licence, _ in entries + names()})
    return entries + [
        (licence, f"SPDX-License-Identifier: {licence}") for licence in identifiers
    ]


def names() -> list[tuple[str, str]]:
    """Return (SPDX ID, alias) pairs for the licence names used in one-line notices."""
    aliases = [
        (licence, licence) for licence in (*_FULL_TEXTS, "CC0-1.0", "Unlicense", "Zlib")
    ]
    for family, (name, versions) in _VERSIONED_LICENCES.items():
        for version, title, prefix in product(
            versions, (family, name), ("", "v", "version ")
        ):
            version_forms = {version, version.removesuffix(".0")}
            aliases += [
                (f"{family}-{version}", f"{title} {prefix}{v}")
                for v in sorted(version_forms)
            ]
    for (code, name), version in product(_CREATIVE_COMMONS.items(), ("3.0", "4.0")):
        licence, full_name = (
            f"CC-{code}-{version}",
            f"Creative Commons {name} {version}",
        )
        aliases += [
            (licence, title)
            for title in (licence, full_name, f"{full_name} International")
        ]
    return aliases


def notice_templates() -> list[str]:
    """Return one-line notice templates with a ``%s`` placeholder for the licence name."""
    forms = product(_SUBJECTS, _VERBS, _ARTICLES, ("", "license"))
    return [
        f"{subject} {verb} under {article} %s {noun}"
        for subject, verb, article, noun in forms
    ]
