"""Licence notices and licence texts to compare documents with, by SPDX id.

Short licences are here as a whole. Long ones are known by their title and opening.
"""

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
     THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
     OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
     OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
     documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
     rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
     persons to whom the Software is furnished to do so"""

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
     the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
     of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
     notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
     the distribution."""

_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
     products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
     WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
     PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
     INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
     GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
     LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
     OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu(kind: str, work: str, version: str, short: str, title: str) -> list[tuple[str, str]]:
    """Notices and opening of a GNU licence."""
    name = f"GNU {kind}General Public License"
    return [
        (f"{short}-{version}", f"This work is licensed under the {name}, version {version.removesuffix('.0')}."),
        (f"{short}-{version}", f"{name} {title} Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."),
        (f"{short}-{version}-or-later", f"""This {work} is free software: you can redistribute it and/or modify it under the terms
         of the {name} as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the
         License, or (at your option) any later version."""),
        (f"{short}-{version}-only", f"""This {work} is free software: you can redistribute it and/or modify it under the terms
         of the {name} as published by the Free Software Foundation, version {version.removesuffix('.0')} of the License."""),
    ]


_FSF_1991 = "Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
_FSF_2007 = "Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>"

TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
     in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted
     provided that the following conditions are met: Redistributions of source code must retain the above copyright
     notice, this list of conditions and the following disclaimer."""),
    *_gnu("", "program", "3.0", "GPL", f"Version 3, 29 June 2007 {_FSF_2007}"),
    *_gnu("", "program", "2.0", "GPL", f"Version 2, June 1991 Copyright (C) 1989, 1991 {_FSF_1991}"),
    *_gnu("", "program", "1.0", "GPL", f"Version 1, February 1989 Copyright (C) 1989 {_FSF_1991}"),
    *_gnu("Affero ", "program", "3.0", "AGPL", f"Version 3, 19 November 2007 {_FSF_2007}"),
    *_gnu("Lesser ", "library", "3.0", "LGPL", f"Version 3, 29 June 2007 {_FSF_2007}"),
    *_gnu("Lesser ", "library", "2.1", "LGPL", f"Version 2.1, February 1999 Copyright (C) 1991, 1999 {_FSF_1991}"),
    *_gnu("Library ", "library", "2.0", "LGPL", f"Version 2, June 1991 Copyright (C) 1991 {_FSF_1991}"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
     MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", """Creative Commons Legal Code CC0 1.0 Universal CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT
     PROVIDE LEGAL SERVICES."""),
    ("Apache-2.0", """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,
     REPRODUCTION, AND DISTRIBUTION 1. Definitions."""),
    ("MPL-2.0", """Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity
     that creates, contributes to the creation of, or owns Covered Software."""),
    ("MIT", f"""{_MIT_GRANT}, subject to the following conditions: The above copyright notice and this permission notice shall
     be included in all copies or substantial portions of the Software. {_AS_IS}"""),
    ("MIT-0", f"{_MIT_GRANT}."),
    ("MIT-0", f"{_MIT_GRANT}. {_AS_IS}"),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted."""),
    ("BSD-2-Clause", f"{_BSD_CLAUSES} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_NAMES}"),
    ("BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    ("EPL-2.0", """This program and the accompanying materials are made available under the terms of the Eclipse Public
     License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"""),
    ("EPL-2.0", """Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC
     LICENSE ("AGREEMENT"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS
     AGREEMENT."""),
    ("EPL-1.0", """All rights reserved. This program and the accompanying materials are made available under the terms of the
     Eclipse Public License v1.0 which accompanies this distribution, and is available at
     http://www.eclipse.org/legal/epl-v10.html"""),
    ("EPL-1.0", """Eclipse Public License - v 1.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC
     LICENSE ("AGREEMENT"). ANY USE, REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS
     AGREEMENT."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
     liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
     any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
     restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
     software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated
     but is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
     the original software. 3. This notice may not be removed or altered from any source distribution."""),
    ("BSL-1.0", """Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at
     http://www.boost.org/LICENSE_1_0.txt)"""),
    ("BSL-1.0", """Boost Software License - Version 1.0 - August 17th, 2003 Permission is hereby granted, free of charge, to any
     person or organization obtaining a copy of the software and accompanying documentation covered by this license (the
     "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works
     of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:"""),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
