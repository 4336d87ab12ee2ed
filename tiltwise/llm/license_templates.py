"""Built-in license templates: one-line notices and the boilerplate of common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a license. A match must contain ``required``, a phrase within ``text``."""

    license: str
    text: str
    required: str = ""


ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

# Phrases that precede the license name in a one-line notice.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
)

# SPDX identifiers mapped to the license names used in notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Unlicense": ["the Unlicense"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
}

# Creative Commons license conditions: abbreviation to full name.
_CREATIVE_COMMONS_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard public license text: the notice that each license asks authors to include in a work.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
    with or without fee is hereby granted, provided that the above copyright notice and this
    permission notice appear in all copies."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
    are permitted provided that the following conditions are met: 1. Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission."""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
    v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the {} of the License, or (at your option) any later version."""
_GNU_TERMS = "GNU {} Public License as published by the Free Software Foundation, either version {}"
_GNU_FIXED_HEADER = """This program is free software; you can redistribute it and/or modify it under
    the terms of the {}."""
_GNU_FIXED_TERMS = (
    "GNU {} Public License version {} as published by the Free Software Foundation",
    "GNU {} Public License as published by the Free Software Foundation; version {}",
)
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Standard public license text: the title and opening lines of each full license.
_GNU_COPYING_NOTICE = """Free Software Foundation, Inc. {} Everyone is permitted to copy and distribute
    verbatim copies of this license document, but changing it is not allowed."""
_GNU_POSTAL_NOTICE = _GNU_COPYING_NOTICE.format(
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA"
)
_GNU_WEB_NOTICE = "2007 Copyright (C) 2007 " + _GNU_COPYING_NOTICE.format(
    "<https://fsf.org/>"
)
_FULL_TEXT_OPENINGS = {
    "GPL-2.0": (
        "GNU GENERAL PUBLIC LICENSE Version 2",
        f"June 1991 Copyright (C) 1989, 1991 {_GNU_POSTAL_NOTICE}",
    ),
    "GPL-3.0": ("GNU GENERAL PUBLIC LICENSE Version 3", f"29 June {_GNU_WEB_NOTICE}"),
    "LGPL-2.1": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1",
        f"February 1999 Copyright (C) 1991, 1999 {_GNU_POSTAL_NOTICE}",
    ),
    "LGPL-3.0": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3",
        f"29 June {_GNU_WEB_NOTICE}",
    ),
    "AGPL-3.0": (
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3",
        f"19 November {_GNU_WEB_NOTICE}",
    ),
    "Apache-2.0": (
        "Apache License Version 2.0",
        """January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION,
        AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and conditions for use,
        reproduction, and distribution as defined by Sections 1 through 9 of this document.""",
    ),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        """1. Definitions 1.1. "Contributor" means each individual or legal entity that creates,
        contributes to the creation of, or owns Covered Software.""",
    ),
    "CC0-1.0": (
        "CC0 1.0 Universal",
        """CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM AND DOES NOT PROVIDE LEGAL SERVICES.
        DISTRIBUTION OF THIS DOCUMENT DOES NOT CREATE AN ATTORNEY-CLIENT RELATIONSHIP.""",
    ),
    "Unlicense": (
        "This is free and unencumbered software",
        """released into the public domain. Anyone is free to copy, modify, publish, use, compile,
        sell, or distribute this software, either in source code form or as a compiled binary, for
        any purpose, commercial or non-commercial, and by any means.""",
    ),
}


def standard_templates() -> list[LicenseTemplate]:
    names_by_license = dict(_LICENSE_NAMES)
    for abbreviation, full_name in _CREATIVE_COMMONS_CONDITIONS.items():
        for version in ("3.0", "4.0"):
            names = [
                f"CC {abbreviation} {version}",
                f"a Creative Commons {full_name} {version}",
            ]
            names_by_license[f"CC-{abbreviation}-{version}"] = names
    templates = [
        LicenseTemplate(
            ALL_RIGHTS_RESERVED, "All rights reserved", "All rights reserved"
        ),
        LicenseTemplate("MIT", _MIT_GRANT),
        LicenseTemplate("ISC", _ISC_GRANT),
        LicenseTemplate("Apache-2.0", _APACHE_HEADER, "Apache License"),
        LicenseTemplate("BSD-2-Clause", _BSD_CLAUSES),
        LicenseTemplate(
            "BSD-3-Clause", _BSD_CLAUSES + _BSD_THIRD_CLAUSE, "endorse or promote"
        ),
        LicenseTemplate("MPL-2.0", _MOZILLA_HEADER, "Mozilla Public License"),
    ]
    for license, (variant, version) in _GNU_LICENSES.items():
        terms = _GNU_TERMS.format(variant, version)
        templates.append(LicenseTemplate(license, _GNU_HEADER.format(terms), terms))
        for terms in (pattern.format(variant, version) for pattern in _GNU_FIXED_TERMS):
            templates.append(
                LicenseTemplate(license, _GNU_FIXED_HEADER.format(terms), terms)
            )
    for license, (title, opening) in _FULL_TEXT_OPENINGS.items():
        templates.append(LicenseTemplate(license, f"{title} {opening}", title))
    for license, names in names_by_license.items():
        templates.append(
            LicenseTemplate(license, f"SPDX-License-Identifier: {license}", license)
        )
        templates.append(
            LicenseTemplate(license, f"License: {license}", f"License: {license}")
        )
        # Require "under" to avoid matching mere mentions, e.g. when one license lists others.
        for name in names:
            templates += [
                LicenseTemplate(license, f"{prefix} {name}", f"under {name}")
                for prefix in _NOTICE_PREFIXES
            ]
    return templates
