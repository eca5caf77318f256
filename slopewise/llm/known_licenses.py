"""Reference texts of common short licenses and of notices for longer ones, keyed by SPDX id."""

from collections.abc import Iterator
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

# The zero-clause BSD license is the ISC license without its condition.
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted"""
_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""
_ISC_DISCLAIMER = """.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

# The 2-clause and 3-clause BSD licenses differ only in the third clause.
_BSD_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# Full texts and their optional titles.
_LICENSE_TEXTS = {
    "MIT": (MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "ISC": (
        _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
        ["ISC License", "The ISC License"],
    ),
    "0BSD": (_ISC_GRANT + _ISC_DISCLAIMER, ["BSD Zero Clause License"]),
    "BSD-2-Clause": (_BSD_CLAUSES + _BSD_DISCLAIMER, ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        _BSD_CLAUSES + _BSD_THIRD_CLAUSE + _BSD_DISCLAIMER,
        ["BSD 3-Clause License"],
    ),
    "Apache-2.0": (APACHE_HEADER, []),
    "GPL-2.0-or-later": (_GPL_HEADER.format(2), []),
    "GPL-3.0-or-later": (_GPL_HEADER.format(3), []),
    "MPL-2.0": (_MOZILLA_HEADER, []),
}

# License names as they appear in notices.
_LICENSE_NAMES = {
    "MIT": ["MIT", "MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Apache-2.0": ["Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0"],
    "MPL-2.0": [
        "MPL 2.0",
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
    ],
    "GPL-2.0-only": ["GPLv2", "GNU General Public License, version 2"],
    "GPL-3.0-only": ["GPLv3", "GNU General Public License, version 3"],
    "LGPL-3.0-only": ["LGPLv3", "GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["AGPLv3", "GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0", "CC0 1.0"],
} | {
    f"CC-BY{terms}-{version}": [f"CC BY{terms} {version}"]
    for terms, version in product(
        ["", "-SA", "-ND", "-NC", "-NC-SA", "-NC-ND"], ["3.0", "4.0"]
    )
}

# Phrases that precede the license name in a notice.
_SUBJECTS = ["", "This work is", "This project is", "This software is", "This file is"]
_VERBS = ["licensed under", "released under", "distributed under", "available under"]
_ARTICLES = ["", "the", "the terms of the"]

_ALL_RIGHTS_RESERVED = "All rights reserved."


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every variant of each license text and notice."""
    yield "LicenseRef-All-Rights-Reserved", _ALL_RIGHTS_RESERVED
    for license_id, (text, titles) in _LICENSE_TEXTS.items():
        for parts in product(["", *titles], ["", _ALL_RIGHTS_RESERVED], [text]):
            yield license_id, "\n".join(parts)
    for license_id, names in _LICENSE_NAMES.items():
        for parts in product(_SUBJECTS, _VERBS, _ARTICLES, names):
            yield license_id, " ".join(parts)
    for license_id in _LICENSE_TEXTS | _LICENSE_NAMES:
        yield license_id, f"SPDX-License-Identifier: {license_id}"
