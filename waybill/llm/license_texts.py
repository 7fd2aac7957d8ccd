"""Identifying phrases and standard notice templates for common licenses."""

# Short phrases mapped to license labels. These require an exact word-for-word match.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Tokenized SPDX identifiers mapped to license labels.
_SPDX_IDENTIFIERS = {
    "agpl 3": "agpl-3",
    "apache 2": "apache-2",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "bsl 1 0": "bsl-1",
    "epl 2": "epl-2",
    "gpl 2": "gpl-2",
    "gpl 3": "gpl-3",
    "isc": "isc",
    "lgpl": "lgpl",
    "mit": "mit",
    "mpl 2": "mpl-2",
    "unlicense": "unlicense",
    "zlib": "zlib",
}
# Creative Commons conditions beyond attribution, mapped to their abbreviations.
_CC_CONDITIONS = {
    "sharealike": "sa",
    "noderivatives": "nd",
    "noncommercial": "nc",
    "noncommercial sharealike": "nc sa",
    "noncommercial noderivatives": "nc nd",
}
PHRASES = BASE_PHRASES | {
    **{
        f"spdx license identifier {name}": label
        for name, label in _SPDX_IDENTIFIERS.items()
    },
    **{
        phrase: f"cc by {abbreviation}".replace(" ", "-")
        for full_name, abbreviation in _CC_CONDITIONS.items()
        for phrase in (
            f"cc by {abbreviation}",
            f"creative commons attribution {full_name}",
        )
    },
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "gnu free documentation license": "gfdl",
    "mozilla public license version 2": "mpl-2",
    "boost software license version 1": "bsl-1",
    "eclipse public license 2": "epl-2",
    "open database license": "odbl",
    "cc by 4 0": "cc-by",
    "creative commons attribution 4 0": "cc-by",
    "cc0 1 0": "cc0",
    "all rights reserved": "all-rights-reserved",
}

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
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
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""
_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This {work} is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

# Longer notices mapped to license labels. Fuzzy matching allows filled-in names and changed words.
TEMPLATES = {
    _MIT: "mit",
    _ISC: "isc",
    _BSD.format(third_clause=""): "bsd-2-clause",
    _BSD.format(third_clause=_NO_ENDORSEMENT): "bsd-3-clause",
    _APACHE: "apache-2",
    _GNU.format(work="program", name="General", version="2"): "gpl-2",
    _GNU.format(work="program", name="General", version="3"): "gpl-3",
    _GNU.format(work="library", name="Lesser General", version="2.1"): "lgpl",
    _GNU.format(work="program", name="Affero General", version="3"): "agpl-3",
    _MOZILLA: "mpl-2",
    _UNLICENSE: "unlicense",
}
