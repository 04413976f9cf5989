"""Whole texts of widely used licenses and license notices, by name.

Short ones stand here, long ones in the folder ``licenses``, a file for each.
"""

from __future__ import annotations

import re
from importlib.resources import files

_MIT_GRANT = """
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
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted{}

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_KEEP_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies."

# The headings that copies of a text carry; some have none.
_HEADED = [
    ("MIT", ["MIT License", "The MIT License", "MIT License (MIT)", "The MIT License (MIT)", ""], _MIT_GRANT),
    ("ISC", ["ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)", ""], _ISC_GRANT.format(_KEEP_NOTICE)),
    ("0BSD", ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)", ""], _ISC_GRANT.format(".")),
    (
        "BSD-2-Clause",
        ["BSD 2-Clause License", "The BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", "BSD License", ""],
        _BSD_GRANT.format(""),
    ),
    (
        "BSD-3-Clause",
        ["BSD 3-Clause License", "The BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "BSD License", ""],
        _BSD_GRANT.format(_NO_ENDORSEMENT),
    ),
]

KNOWN_LICENSES = [
    *((name, heading + text) for name, headings, text in _HEADED for heading in headings),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
]

# Passages that differ between editions of the same license.
_EDITIONS = [
    (r"51 Franklin St(?:reet)?, Fifth Floor, Boston, MA\s+02110-1301,?", "59 Temple Place, Suite 330, Boston, MA 02111-1307"),
    (r"licenses/why-not-lgpl", "philosophy/why-not-lgpl"),
    (r"philosophy/why-not-lgpl", "licenses/why-not-lgpl"),
]
_END = re.compile(r"^.*END OF TERMS AND CONDITIONS.*$", re.MULTILINE)


def wordings(text: str) -> set[str]:
    """A license text as its copies have it: by edition, and with or without what follows its terms."""
    editions = {text} | {re.sub(passage, other, text) for passage, other in _EDITIONS}
    ends = [(edition, end) for edition in editions if (end := _END.search(edition))]
    return editions | {edition[: end.end()] for edition, end in ends} | {edition[: end.start()] for edition, end in ends}


def known_licenses() -> list[tuple[str, str]]:
    """(name, text) of every known license, in all wordings."""
    long = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files(__package__).joinpath("licenses").iterdir()]
    return KNOWN_LICENSES + sorted((name, wording) for name, text in long for wording in wordings(text))
