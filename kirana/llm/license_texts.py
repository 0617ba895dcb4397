"""Texts of well-known licences, and the short notices that stand for them.

Longer licences are files of the folder ``license_files``, named by licence id.
"""

import re
from pathlib import Path

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{}.
"""
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution.
"""

#: The part of a longer licence between its title and the advice on how to apply it, which are often left out.
_BODY = re.compile(r"^\W*(?:Preamble|TERMS AND CONDITIONS FOR USE|1\. Definitions|Statement of Purpose"
                   r"|This version of the GNU Lesser|Section 1 . Definitions).*?"
                   r"(?=^\W*END OF TERMS AND CONDITIONS|^Exhibit A - |^\W*Creative Commons is not a party|\Z)", re.S | re.M)

#: Licence id to its whole text; those written here have no title and copyright lines.
FULL_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC_GRANT.format(", provided that the above copyright notice and this permission notice appear in all copies")
    + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT.format("") + _ISC_DISCLAIMER,
    "Zlib": _ZLIB,
    **{file.stem: file.read_text(encoding="utf-8")
       for file in sorted((Path(__file__).parent / "license_files").glob("*.txt"))},
}

#: Licence id to the names that notices use.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0"],
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"Creative Commons {long} 4.0 International License"]
       for kind, long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                          "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                          "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
}

#: Titles that stand above licence texts.
TITLES = [*(name for names in NAMES.values() for name in names), "MIT License (MIT)", "ISC License (ISC)",
          "BSD Zero Clause License", "Zero-Clause BSD", "zlib License", "zlib/libpng License",
          "BSD 3-Clause License (Revised)", "The 3-Clause BSD License", "New BSD License"]

#: How notices begin; the name of the licence follows.
PHRASES = ["Licensed under", "Released under", "Distributed under", "Available under", "Published under",
           "SPDX-License-Identifier:"]
SUBJECTS = ["", "This work is", "This software is", "This project is", "This file is", "This document is"]


def known_texts() -> list[tuple[str, str]]:
    """``(licence id, text)`` of every whole text and every notice."""
    out = list(FULL_TEXTS.items())
    out += [(licence, body[0]) for licence, text in FULL_TEXTS.items() if (body := _BODY.search(text))]
    out.append(("BSD-3-Clause", re.sub(r"(?m)^\d\.", "*", FULL_TEXTS["BSD-3-Clause"])))
    for licence, names in NAMES.items():
        out += [(licence, f"{subject} {phrase} {name}") for name in [*names, licence]
                for phrase in PHRASES for subject in SUBJECTS]
    return out
