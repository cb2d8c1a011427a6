"""License notices to look for, by SPDX identifier; texts as their publishers word them.

Licenses with nearly the same notice all have their own one, so that the best coverage tells them apart. Words between ``*``
name the license: a copy must have them as they are, side by side.
"""


def _gnu(name: str, version: str, work: str = "program") -> str:
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the *GNU {name} Public "
        f"License* as published by the Free Software Foundation, either *version {version}* of the License, or (at your option) any "
        "later version."
    )


_BSD_2 = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_3 = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)

NOTICES = {
    "MIT": [
        "Released under the *MIT License*.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the *Apache License, Version 2.0*.",
        "Licensed under the *Apache License, Version 2.0* (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0-only": ["This work is licensed under the *GNU General Public License, version 2*."],
    "GPL-3.0-only": ["This work is licensed under the *GNU General Public License, version 3*."],
    "LGPL-2.1-only": ["This work is licensed under the *GNU Lesser General Public License, version 2.1*."],
    "LGPL-3.0-only": ["This work is licensed under the *GNU Lesser General Public License, version 3*."],
    "AGPL-3.0-only": ["This work is licensed under the *GNU Affero General Public License, version 3*."],
    "GPL-2.0-or-later": [_gnu("General", "2")],
    "GPL-3.0-or-later": [_gnu("General", "3")],
    "LGPL-2.0-or-later": [_gnu("Library General", "2", "library")],
    "LGPL-2.1-or-later": [_gnu("Lesser General", "2.1", "library")],
    "LGPL-3.0-or-later": [_gnu("Lesser General", "3")],
    "AGPL-3.0-or-later": [_gnu("Affero General", "3")],
    "CC-BY-NC-4.0": ["Licensed under *CC BY-NC 4.0*."],
    "CC-BY-4.0": ["Licensed under *CC BY 4.0*.", "This work is licensed under a *Creative Commons Attribution 4.0 International* License."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-2-Clause": [_BSD_2],
    "BSD-3-Clause": [_BSD_2 + _BSD_3],
}
