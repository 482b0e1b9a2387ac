"""The wording by which documents state a license: standard texts, file headers and short notices.

Of long licenses the title and first lines are held, as any copy of the whole text has them.
"""

from __future__ import annotations

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so"
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. {}THIS SOFTWARE IS PROVIDED BY"
)
_BSD_NAMES = (
    "{}Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission. "
)

#: Wording by SPDX identifier.
TEXTS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "BSD-2-Clause": [_BSD.format("")],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license.",
        *[_BSD.format(_BSD_NAMES.format(number, holder)) for number in ("", "3. ") for holder in ("the copyright holder", "the University")],
    ],
    "CC0-1.0": [
        "Creative Commons Legal Code CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Distributed under the MIT License.",
        "under the terms of the MIT License.",
        f"{_MIT}, subject to the following conditions:",
    ],
    "MIT-0": [f"{_MIT}. THE SOFTWARE IS PROVIDED"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

for _kind, _name in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    TEXTS[f"CC-{_kind}-4.0"] = [
        f"This work is licensed under a Creative Commons {_name} 4.0 International License.",
        f"Licensed under CC {_kind} 4.0.",
        f"under a CC {_kind} 4.0 license",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
        f'of this Creative Commons {_name} 4.0 International Public License ("Public License").',
    ]

for _key, _name, _version, _dated in [
    ("AGPL-3.0", "Affero General", "3", "19 November 2007 Copyright (C) 2007"),
    ("GPL-1.0", "General", "1", "February 1989 Copyright (C) 1989"),
    ("GPL-2.0", "General", "2", "June 1991 Copyright (C) 1989, 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007 Copyright (C) 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991 Copyright (C) 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999 Copyright (C) 1991, 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007 Copyright (C) 2007"),
]:
    _header = f"is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    TEXTS[_key] = [
        f"Licensed under the GNU {_name} Public License, version {_version}.",
        f"This work is licensed under the GNU {_name} Public License, version {_version}.",
        f"{_header} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
        f"{_header} as published by the Free Software Foundation, version {_version} of the License.",
        f"{_header} version {_version} as published by the Free Software Foundation.",
        f"GNU {_name} PUBLIC LICENSE Version {_version}, {_dated} Free Software Foundation, Inc.",
    ]
