"""The built-in catalogue: common public licences in full, standard headers, and one-line notices.

Long licences are stored in the ``full_licenses`` directory, in files named by SPDX identifier.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

# Maps each GNU licence's short name to its full name and published versions.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}

# Creative Commons licence terms and their valid combinations.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# Fragments used to generate notices such as "This work is licensed under the ...".
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Text is",
]
_NOTICE_VERBS = ["licensed", "released", "distributed", "available"]
_NOTICE_PREPOSITIONS = ["under", "under a", "under the", "under the terms of the"]

# Copies often end at this marker, omitting the appendix on how to apply the licence.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def _full_licenses() -> Iterator[tuple[str, str]]:
    """Yield ``(spdx_id, text)`` for each full licence, plus variants without its appendix."""
    for file in (files("linkrank.llm") / "full_licenses").iterdir():
        spdx_id = file.name.removesuffix(".txt")
        text = file.read_text(encoding="utf-8")
        yield spdx_id, text
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield spdx_id, terms
            yield spdx_id, terms + end_marker


def _names() -> Iterator[tuple[str, list[str]]]:
    """Yield each SPDX identifier with the aliases used for it in licence notices."""
    for spdx_id in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"):
        yield spdx_id, []
    yield "Apache-2.0", ["Apache License, Version 2.0", "Apache License 2.0"]
    yield "MPL-2.0", [
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
    ]
    yield "CC0-1.0", ["CC0", "CC0 1.0 Universal"]
    for short_name, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            aliases = [f"{name}, version {version}", f"{name} v{float(version)}"]
            yield f"{short_name}-{float(version)}", [
                *aliases,
                f"{short_name}v{version}",
            ]
    for variant, version in product(_CC_VARIANTS, ["3.0", "4.0"]):
        name = f"Creative Commons {'-'.join(map(_CC_TERMS.get, variant.split('-')))} {version}"
        yield f"CC-{variant}-{version}", [
            f"{name} License",
            f"{name} International License",
        ]


def known_licenses() -> Iterator[tuple[str, str]]:
    """Yield ``(identifier, text)`` for every built-in entry, including "All rights reserved"."""
    yield "MIT", MIT
    yield "ISC", ISC
    yield "BSD-2-Clause", _BSD.format(third_clause="")
    yield "BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)
    yield from _full_licenses()
    yield "Apache-2.0", _APACHE_HEADER
    yield "MPL-2.0", _MOZILLA_HEADER
    yield "All-Rights-Reserved", "All rights reserved."
    for short_name, (name, versions) in _GNU_LICENSES.items():
        for work_type, version in product(["program", "library"], versions):
            header = _GNU_HEADER.format(work=work_type, name=name, version=version)
            yield f"{short_name}-{float(version)}-or-later", header
    for spdx_id, aliases in _names():
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"
        names = [spdx_id, f"{spdx_id} License", *aliases]
        for parts in product(
            _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_PREPOSITIONS, names
        ):
            yield spdx_id, " ".join(parts)
