"""Templates for common licence texts and notices, keyed by SPDX identifier.

Braces mark required words that distinguish one licence from another. A match must contain them, regardless of how
much of the remaining template it covers.
"""

from __future__ import annotations

# Published texts of short permissive licences.
MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software {without restriction}, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
"""
MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote}
products derived from this software without specific prior written permission.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
UNLICENSE = """
This is free and {unencumbered} software released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means.
"""

# Standard source file headers for longer licences.
APACHE_HEADER = """
Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {GNU %s} Public
License as published by the Free Software Foundation, either version {%s} of the License, or (at your option) any
later version.
"""

# One-line notices consist of a prefix followed by a licence name.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
)
LICENSE_NAMES = {
    "MIT": "the {MIT} License",
    "ISC": "the {ISC} License",
    "BSD-2-Clause": "the {BSD 2}-Clause License",
    "BSD-3-Clause": "the {BSD 3}-Clause License",
    "Apache-2.0": "the {Apache} License, Version {2}.0",
    "MPL-2.0": "the {Mozilla} Public License, Version {2}.0",
    "CC0-1.0": "{CC0} 1.0",
}
GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return ``(spdx_id, template)`` pairs for all licence texts, headers and one-line notices."""
    names = [*LICENSE_NAMES.items()]
    names += [
        (spdx_id, f"the {{GNU {variant}}} Public License, version {{{version}}}")
        for spdx_id, variant, version in GNU_LICENSES
    ]
    for code, terms in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            names.append((f"CC-{code}-{version}", f"{{CC {code} {version}}}"))
            names.append(
                (
                    f"CC-{code}-{version}",
                    f"a Creative Commons {{{terms} {version}}} License",
                )
            )
    return [
        ("MIT", MIT),
        ("MIT", MIT + MIT_DISCLAIMER),
        ("BSD-2-Clause", BSD),
        ("BSD-3-Clause", BSD + BSD_THIRD_CLAUSE),
        ("ISC", ISC),
        ("Unlicense", UNLICENSE),
        ("Apache-2.0", APACHE_HEADER),
        ("MPL-2.0", MOZILLA_HEADER),
        ("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
        *(
            (spdx_id, GNU_HEADER % (variant, version))
            for spdx_id, variant, version in GNU_LICENSES
        ),
        *(
            (spdx_id, f"{prefix} {license_name}")
            for spdx_id, license_name in names
            for prefix in NOTICE_PREFIXES
        ),
    ]
