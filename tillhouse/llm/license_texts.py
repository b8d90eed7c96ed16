"""The default catalog of license texts and notices for license scanning, by SPDX ID."""

from typing import NamedTuple


class LicenseText(NamedTuple):
    """A reference text with its license ID and license category (``terms``)."""

    license: str
    terms: str
    text: str


# Maps each SPDX ID to its license category and the aliases used in notices.
_LICENSES = {
    "0BSD": ("permissive", ["BSD Zero Clause"]),
    "AGPL-3.0": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPLv3"],
    ),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD", "Modified BSD"]),
    "BSL-1.0": ("permissive", ["Boost Software License, Version 1.0"]),
    "CC0-1.0": ("public domain", ["CC0", "CC0 1.0 Universal"]),
    "EPL-2.0": ("copyleft", ["Eclipse Public License 2.0"]),
    "GFDL-1.3": ("copyleft", ["GNU Free Documentation License, version 1.3"]),
    "GPL-2.0": (
        "copyleft",
        ["GNU General Public License, version 2", "GPLv2", "GNU GPLv2"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["GNU General Public License, version 3", "GPLv3", "GNU GPLv3"],
    ),
    "ISC": ("permissive", []),
    "LGPL-2.1": (
        "copyleft",
        ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPLv3"],
    ),
    "MIT": ("permissive", ["Expat"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    ),
    "Unlicense": ("public domain", []),
    "Zlib": ("permissive", []),
}

# Maps each Creative Commons abbreviation to its full name and license category.
_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "restricted"),
    "BY-NC": ("Attribution-NonCommercial", "restricted"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "restricted"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "restricted"),
}
_CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Fragments used to build the prefixes of one-line notices.
_SUBJECTS = ["", "This work is", "This file is", "This project is", "This software is"]
_VERBS = ["licensed under", "released under", "distributed under", "available under"]
_ARTICLES = ["", "a", "the", "the terms of the"]
_TAGS = ["License:", "SPDX-License-Identifier:"]

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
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

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""

_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.

3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version}
of the License, or (at your option) any later version.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# Full texts of short licenses and standard headers of long ones.
_LICENSE_BODIES = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero", version=3),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_THIRD_CONDITION + _BSD_DISCLAIMER,
    "GPL-2.0": _GNU_HEADER.format(kind="", version=2),
    "GPL-3.0": _GNU_HEADER.format(kind="", version=3),
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser", version=3),
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
    "Zlib": _ZLIB,
}


def common_license_texts() -> list[LicenseText]:
    """Return the bodies (with and without titles) and one-line notices of common licenses."""
    licenses = dict(_LICENSES)
    for abbreviation, (full_name, terms) in _CREATIVE_COMMONS.items():
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items():
            name = f"Creative Commons {full_name} {version}"
            licenses[f"CC-{abbreviation}-{version}"] = (
                terms,
                [name, f"{name} {scope}"],
            )

    prefixes = _TAGS + [
        f"{s} {v} {a}" for s in _SUBJECTS for v in _VERBS for a in _ARTICLES
    ]
    catalog = [
        LicenseText(
            "LicenseRef-All-Rights-Reserved", "restricted", "All rights reserved."
        )
    ]
    for spdx_id, (terms, aliases) in licenses.items():
        titles = [
            f"{name}{suffix}"
            for name in (spdx_id, *aliases)
            for suffix in ("", " License")
        ]
        texts = [f"{prefix} {title}." for prefix in prefixes for title in titles]
        if body := _LICENSE_BODIES.get(spdx_id):
            headings = ["", *titles, f"The {spdx_id} License ({spdx_id})"]
            texts += [heading + body for heading in headings]
        catalog += [LicenseText(spdx_id, terms, text) for text in texts]
    return catalog
