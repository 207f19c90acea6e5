"""Templates for common licence texts and notices, labelled with their SPDX identifiers."""

from deskroute.llm.license_markup import Template, compile_template

_GRANT_CLAUSE = (
    '<<var;match="licensed|released|distributed|available|published|provided">> under '
    "<<beginOptional>>the terms of<<endOptional>> "
    '<<beginOptional>><<var;match="the|a|an">><<endOptional>> '
)
_LICENSE = ' <<var;match="license|licence">> '
_COPYRIGHT = (
    '<<beginOptional>>Copyright <<var;name="holder";match=".{1,20}">><<endOptional>> '
)
_HOLDER = '<<var;name="holder";match=".{1,12}">>'

_MIT = f"""{_COPYRIGHT}
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice
<<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = f"""{_COPYRIGHT}
Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for
any purpose with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {_HOLDER} BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BULLET = '<<var;name="bullet";match=".{0,1}">>'
_BSD_CONDITIONS = f"""{_COPYRIGHT}
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
{_BULLET} Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer.
{_BULLET} Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = f"""
{_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = f"""
THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE."""

_APACHE = f"""{_GRANT_CLAUSE} Apache {_LICENSE}, <<var;match="Version 2.0|v2.0|2.0">>
<<beginOptional>>(the "License"); you may not use this file except in compliance with the
License.<<endOptional>>"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
<<beginOptional>>If a copy of the MPL was not distributed with this file, You can obtain one
at<<endOptional>>"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# (name, label, markup) for templates that are not generated from a licence family.
_STANDALONE_TEMPLATES = (
    ("MIT text", "MIT", _MIT),
    ("MIT notice", "MIT", f"{_GRANT_CLAUSE} MIT {_LICENSE}"),
    ("ISC text", "ISC", _ISC),
    ("BSD-2-Clause text", "BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    (
        "BSD-3-Clause text",
        "BSD-3-Clause",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    ("Apache-2.0 notice", "Apache-2.0", _APACHE),
    ("MPL-2.0 notice", "MPL-2.0", _MOZILLA),
    ("Unlicense notice", "Unlicense", _UNLICENSE),
)

# GNU licences as (label, family name, accepted version spellings).
_GNU = (
    ("GPL-2.0", "", "2.0|2"),
    ("GPL-3.0", "", "3.0|3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3.0|3"),
    ("AGPL-3.0", "Affero", "3.0|3"),
)

# Creative Commons licences: short name to full name, followed by the supported versions.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")


def common_licenses() -> list[Template]:
    """Compile the built-in templates, labelled with lowercase SPDX identifiers."""
    sources = list(_STANDALONE_TEMPLATES)
    for label, family, versions in _GNU:
        markup = f"""under <<beginOptional>>the terms of<<endOptional>> the GNU {family} General
        Public {_LICENSE} <<beginOptional>>as published by the Free Software Foundation,
        <<beginOptional>>either<<endOptional>><<endOptional>> version <<var;match="{versions}">>"""
        sources.append((f"{label} notice", label, markup))
    for short_name, full_name in _CREATIVE_COMMONS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            markup = f'<<var;match="CC {short_name}|Creative Commons {full_name}">> {version}'
            sources.append(
                (
                    f"CC-{short_name}-{version} notice",
                    f"CC-{short_name}-{version}",
                    markup,
                )
            )
    return [
        compile_template(name, label.lower(), markup) for name, label, markup in sources
    ]
