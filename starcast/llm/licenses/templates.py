"""Templates for matching common license notices in text."""

from dataclasses import dataclass

# License usage categories, ordered from least to most restrictive.
USAGES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)


@dataclass(frozen=True)
class Template:
    """A license notice template. A match requires all ``key_words``, which distinguish it from similar templates."""

    license: str
    usage: str
    key_words: str
    wording: str


# The code, name, distinguishing keyword and versions of each GNU license, followed by their shared notice formats.
_GNU_LICENSES = (
    ("GPL", "General Public License", "general", (2, 3)),
    ("LGPL", "Library General Public License", "library", (2,)),
    ("LGPL", "Lesser General Public License", "lesser", (2.1, 3)),
    ("AGPL", "Affero General Public License", "affero", (3,)),
)
_GNU_NOTICE_FORMATS = (
    "licensed under the GNU {name}, version {version}",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License",
)

# The title and date in the header of each GNU license's full text.
_GNU_TITLES = {
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
}

# Maps each Creative Commons license code to its full name and usage category.
_CREATIVE_COMMONS_LICENSES = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "no-derivatives"),
    "BY-NC": ("Attribution-NonCommercial", "non-commercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "non-commercial"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "non-commercial"),
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# The grant and the first two conditions of the BSD licenses.
_BSD_TEXT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Short notices and grant clauses from the full license texts, labeled with their SPDX identifiers.
# Placeholders for names and addresses are omitted.
_NOTICE_TEMPLATES = (
    Template("MIT", "permissive", "mit license", "Released under the MIT License"),
    Template(
        "MIT",
        "permissive",
        "granted sublicense",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so",
    ),
    Template(
        "Apache-2.0",
        "permissive",
        "apache 2.0",
        "Licensed under the Apache License, Version 2.0",
    ),
    Template("BSD-2-Clause", "permissive", "redistribution binary", _BSD_TEXT),
    Template(
        "BSD-3-Clause",
        "permissive",
        "redistribution endorse",
        f"{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    Template(
        "ISC",
        "permissive",
        "granted fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "MPL-2.0",
        "copyleft",
        "mozilla 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "Unlicense",
        "public-domain",
        "unencumbered domain",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "MPL-1.1", "copyleft", "mozilla 1.1", "Mozilla Public License Version 1.1"
    ),
    Template(
        "MPL-1.1",
        "copyleft",
        "mozilla 1.1 developer",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License. You may obtain a copy of the License at Software "
        'distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either '
        "express or implied. See the License for the specific language governing rights and limitations under the "
        "License. The Original Code is The Initial Developer of the Original Code is Portions created by are "
        "Copyright (C) All Rights Reserved.",
    ),
    Template(
        "Artistic-1.0",
        "copyleft",
        "artistic semblance",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package, while "
        "giving the users of the package the right to use and distribute the Package in a more-or-less customary "
        "fashion, plus the right to make reasonable modifications.",
    ),
    Template(
        "Zlib",
        "permissive",
        "alter misrepresented",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions: The origin of this software "
        "must not be misrepresented; you must not claim that you wrote the original software.",
    ),
    *(
        Template(
            f"GFDL-{version}",
            "copyleft",
            f"documentation {version}",
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            f"Documentation License, Version {version} or any later version published by the Free Software Foundation",
        )
        for version in ("1.2", "1.3")
    ),
    *(Template(code, "copyleft", title, title) for code, title in _GNU_TITLES.items()),
    Template("CC0-1.0", "public-domain", "cc0 1.0", "CC0 1.0"),
    Template(
        "All-Rights-Reserved", "proprietary", "rights reserved", "All rights reserved"
    ),
    *(
        Template(
            f"{code}-{version:.1f}",
            "copyleft",
            f"gnu {keyword} {version}",
            notice_format.format(name=name, version=version),
        )
        for code, name, keyword, versions in _GNU_LICENSES
        for version in versions
        for notice_format in _GNU_NOTICE_FORMATS
    ),
    *(
        Template(
            f"CC-{code}-{version}", usage, f"{label} {version}", f"{label} {version}"
        )
        for code, (name, usage) in _CREATIVE_COMMONS_LICENSES.items()
        for label in (f"CC {code}", f"Creative Commons {name}")
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
)

# One SPDX-License-Identifier tag template for each non-proprietary license above.
_SPDX_TAG_TEMPLATES = dict.fromkeys(
    Template(
        notice.license,
        notice.usage,
        f"spdx {notice.license}",
        f"SPDX-License-Identifier: {notice.license}",
    )
    for notice in _NOTICE_TEMPLATES
    if notice.usage != "proprietary"
)

TEMPLATES = (*_NOTICE_TEMPLATES, *_SPDX_TAG_TEMPLATES)
