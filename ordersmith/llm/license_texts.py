"""Wording of common licences: whole texts of short ones, and the notices that long ones ask files to carry.

Each entry is a label, a key phrase that must stand in a file, and the text that holds it.
"""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

ZLIB = """Permission is granted to anyone to use this software for any purpose, including commercial applications,
and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software
must not be misrepresented; you must not claim that you wrote the original software."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
any later version."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

TEXTS = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", MIT),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", BSD),
    ("isc", "distribute this software for any purpose with or without fee is hereby granted", ISC),
    ("zlib", "Permission is granted to anyone to use this software for any purpose", ZLIB),
    ("apache", "Licensed under the Apache License", APACHE),
    ("gpl", "under the terms of the GNU General Public License", GPL),
    ("lgpl", "GNU Lesser General Public License", GPL.replace("GNU General", "GNU Lesser General")),
    ("agpl", "GNU Affero General Public License", GPL.replace("GNU General", "GNU Affero General")),
    ("mpl", "Mozilla Public License", MPL),
]

# Identifiers that stand for a licence in a tag such as "SPDX-License-Identifier: MIT".
TAGS = {
    "agpl": "AGPL-3.0", "apache": "Apache-2.0", "bsd": "BSD", "cc-by": "CC-BY-4.0", "cc-by-nc": "CC-BY-NC-4.0",
    "cc-by-sa": "CC-BY-SA-4.0", "gpl": "GPL", "isc": "ISC", "lgpl": "LGPL", "mit": "MIT", "mpl": "MPL-2.0", "zlib": "Zlib",
}
TEXTS += [(label, f"SPDX-License-Identifier: {tag}", f"SPDX-License-Identifier: {tag}") for label, tag in TAGS.items()]
