"""Wordings by which texts and source files state their licence."""

LICENSE_TEXTS = {
    "Apache-2.0 line": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
        " Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ),
    "BSD-3-Clause conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: Redistributions of source code must retain the above copyright notice, this"
        " list of conditions and the following disclaimer."
    ),
    "CC-BY-4.0 line": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0 line": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0 line": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version."
    ),
    "MIT line": "Released under the MIT License.",
    "MIT permission": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions: The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software."
    ),
    "AGPL header": "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "LGPL header": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "GPL-2.0 header": (
        "General Public License as published by the Free Software Foundation; either version 2 of the License"
    ),
    "GPL-3.0 text": "GNU General Public License Version 3, 29 June 2007",
    "GPL-2.0 text": "GNU General Public License Version 2, June 1991",
    "Apache-2.0 text": (
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE,"
        " REPRODUCTION, AND DISTRIBUTION"
    ),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at"
    ),
    "EPL-2.0 header": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"
    ),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "Unlicense text": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,"
        " publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,"
        " for any purpose, commercial or non-commercial, and by any means."
    ),
    "BSL-1.0 permission": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"
        " and accompanying documentation covered by this license"
    ),
    "Zlib permission": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely, subject to the following restrictions"
    ),
    "BSD licence file": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file",
}

#: What follows "under the" or "under a" in usual short statements.
SHORT_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License", "AGPL-3.0", "AGPLv3 license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 license"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD": ["BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL version 2", "GPLv2 license", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL version 3", "GPLv3 license", "GPL-3.0"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"],
    "MIT": ["MIT License", "terms of the MIT License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense license", "terms of the Unlicense"],
    "Zlib": ["zlib License"],
}
LICENSE_TEXTS |= {f"{name} statement {k}": f"under the {short}" for name, some in SHORT_NAMES.items() for k, short in enumerate(some, 1)}

#: Creative Commons licences by the words of their names.
COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for terms, words in COMMONS.items():
    for version in ("3.0", "4.0"):
        LICENSE_TEXTS[f"CC-{terms}-{version} name"] = f"Creative Commons {words} {version}"
        LICENSE_TEXTS[f"CC-{terms}-{version} statement"] = f"under CC {terms} {version}"
        LICENSE_TEXTS[f"CC-{terms}-{version} address"] = f"creativecommons.org/licenses/{terms.lower()}/{version}"
LICENSE_TEXTS["CC0-1.0 name"] = "CC0 1.0 Universal Public Domain Dedication"
LICENSE_TEXTS["CC0-1.0 address"] = "creativecommons.org/publicdomain/zero/1.0"

SPDX = (
    "0BSD AGPL-3.0 Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0 EPL-2.0 GPL-2.0 GPL-3.0 ISC"
    " LGPL-2.1 LGPL-3.0 MIT MPL-2.0 Unlicense Zlib"
).split()
LICENSE_TEXTS |= {f"{name} SPDX": f"SPDX-License-Identifier: {name}" for name in SPDX}
