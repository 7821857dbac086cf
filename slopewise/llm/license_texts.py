"""Text of common licenses and license notices, keyed by SPDX identifier."""

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# Clauses shared by multiple licenses.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""

_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted"""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should
have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""

# Full text for short licenses; standard file headers for long ones.
TEXTS = {
    "MIT": f"""{_MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission
        notice shall be included in all copies or substantial portions of the Software. {_MIT_WARRANTY}""",
    "MIT-0": f"{_MIT_GRANT}. {_MIT_WARRANTY}",
    "ISC": f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.
        {_ISC_WARRANTY}""",
    "0BSD": f"{_ISC_GRANT}. {_ISC_WARRANTY}",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n{_BSD_WARRANTY}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n{_BSD_ENDORSEMENT}\n{_BSD_WARRANTY}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version=3),
    "LGPL-3.0": _GNU_HEADER.format(name="GNU Lesser General Public License", version=3),
    "AGPL-3.0": _GNU_HEADER.format(name="GNU Affero General Public License", version=3),
    ALL_RIGHTS_RESERVED_ID: "All rights reserved.",
}

# Digests of the canonicalized full text of long licenses. Regenerate these whenever canonicalization changes.
DIGESTS = {
    "Apache-2.0": "45932509c4efb0a0d123e788b6190fb88cd4f828cd0f04d11e70243e8ada3166",
    "CC0-1.0": "dccfd5e20f87444d557eea9eeb8559b283e4be2487b1ee64debd02eaaf7b8d85",
    "GFDL-1.2": "78d58f0587ae01fbedcfc4ed3d1a5e9e676424eea629bf1e51a19f64a9b2561f",
    "GFDL-1.3": "39fdf778c6b0b2208920ddf8fc5a0f803c0162952150db64e8bd940d9a4ccb72",
    "GPL-1.0": "ab13ba9b353be9e8ed6ea71c3bd55a202f6699ed5e634a001594068c10db7895",
    "GPL-2.0": "dcf8d48fb962e731bff3aa52ac76a1401c1300cf65c059bfe7554e119374874a",
    "GPL-3.0": "855be35f6fc69200c88726c912f617822f07597086bf8d5d478b13bfcdfcf54a",
    "LGPL-2.0": "42ae11ad86646e76f294e876ee1ffe06d316315706d154b1e08f8c66efcf3c52",
    "LGPL-2.1": "41f4d7e27dd539fb6da42aff257851bdcd1bc0949a542df96892e4f240cc79e0",
    "LGPL-3.0": "c5827aee274a62149a79a22556f6bc4ef548bb510b8012aa1af0367cf43ab513",
    "MPL-1.1": "cb37811ffdee8b80992eea68eb439362b0cac48f2aa87cf51ecefa6fdbcc6718",
    "MPL-2.0": "612f3d54bc6165dc8e36cefabd668f5af0b1f3e4c8de2fb8c81b9b07bb96aaa4",
}

# Names used for each license in titles and notices.
NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "MIT-0": ["MIT No Attribution"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": [
        "GNU Lesser General Public License, version 3",
        "GNU LGPL v3",
        "LGPLv3",
    ],
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "Unlicense": [],
}

# One-sentence notices combine a subject, a verb and an article with a license identifier or name.
SUBJECTS = ["", "This work is", "This project is", "This software is", "This file is"]
VERBS = ["licensed under", "released under", "distributed under", "available under"]
ARTICLES = ["", "the", "the terms of the"]

# Maps spelling variants to their canonical form. Both are lowercase with spaces removed.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "underacreativecommons": "underthecreativecommons",
    "whilst": "while",
}
