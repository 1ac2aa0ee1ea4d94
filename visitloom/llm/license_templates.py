"""Text templates for detecting common licences, keyed by SPDX identifier.

Each entry lists the licence's common names and the standard header, title or operative text published by its steward.
"""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _gnu_templates(
    title: str, abbreviation: str, version: str, date: str
) -> tuple[str, ...]:
    header = f"""This program is free software: you can redistribute it and/or modify it under the terms of the {title}
        as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
        later version."""
    warranty = f"""This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more
        details. You should have received a copy of the {title} along with this program."""
    names = (
        f"{abbreviation} {version}",
        f"{abbreviation}v{version}",
        f"{title}, version {version}",
    )
    return *names, f"{title} Version {version}, {date}", header, f"{header} {warranty}"


def _gfdl_templates(version: str, date: str) -> tuple[str, ...]:
    title = f"GNU Free Documentation License, Version {version}"
    return f"GFDL {version}", title, f"{title}, {date}"


def _creative_commons_templates(abbreviation: str, conditions: str) -> tuple[str, ...]:
    return f"CC {abbreviation} 4.0", f"Creative Commons {conditions} 4.0 International"


_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
    IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
    SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
    ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
    MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_BOOST_TITLE = "Boost Software License - Version 1.0 - August 17th, 2003"

TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu_templates(
        "GNU Affero General Public License", "AGPL", "3", "19 November 2007"
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        _APACHE_HEADER,
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        f"{_BSD_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
    ),
    "BSL-1.0": ("BSL 1.0", "Boost Software License, Version 1.0", _BOOST_TITLE),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-ND-4.0": _creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"),
    "EPL-1.0": ("EPL 1.0", "Eclipse Public License - v 1.0"),
    "EPL-2.0": ("EPL 2.0", "Eclipse Public License - v 2.0"),
    "GFDL-1.2": _gfdl_templates("1.2", "November 2002"),
    "GFDL-1.3": _gfdl_templates("1.3", "3 November 2008"),
    "GPL-1.0": _gnu_templates(
        "GNU General Public License", "GPL", "1", "February 1989"
    ),
    "GPL-2.0": _gnu_templates("GNU General Public License", "GPL", "2", "June 1991"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "GPL", "3", "29 June 2007"),
    "ISC": ("ISC License", _ISC_GRANT),
    "LGPL-2.0": _gnu_templates(
        "GNU Library General Public License", "LGPL", "2", "June 1991"
    ),
    "LGPL-2.1": _gnu_templates(
        "GNU Lesser General Public License", "LGPL", "2.1", "February 1999"
    ),
    "LGPL-3.0": _gnu_templates(
        "GNU Lesser General Public License", "LGPL", "3", "29 June 2007"
    ),
    "MIT": ("MIT License", _MIT_GRANT, f"{_MIT_GRANT} {_MIT_CONDITIONS}"),
    "MPL-1.1": ("MPL 1.1", "Mozilla Public License Version 1.1"),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License Version 2.0", _MPL_HEADER),
    "PSF-2.0": ("PSF 2.0", "Python Software Foundation License Version 2"),
    "Unlicense": (
        "The Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}
