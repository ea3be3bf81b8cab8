"""Default templates for licence detection: full texts, standard headers and one-line notices."""

from __future__ import annotations

from importlib import resources
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One text variant of a licence. ``license`` holds its SPDX identifier."""

    license: str
    category: str
    text: str


# Maps each SPDX identifier to the licence's category and the name used in notices.
_LICENSES = {
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": ("permissive", "the Apache License, Version 2.0"),
    "CC0-1.0": ("permissive", "CC0 1.0"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0"),
    "CC-BY-SA-4.0": ("copyleft", "CC BY-SA 4.0"),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, Version 2.0"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "CC-BY-ND-4.0": ("restricted", "CC BY-ND 4.0"),
    "CC-BY-NC-4.0": ("restricted", "CC BY-NC 4.0"),
    "CC-BY-NC-SA-4.0": ("restricted", "CC BY-NC-SA 4.0"),
    "CC-BY-NC-ND-4.0": ("restricted", "CC BY-NC-ND 4.0"),
}

_NOTICES = (
    "Licensed under {name}.",
    "Released under {name}.",
    "Distributed under {name}.",
    "This work is licensed under {name}.",
    "This project is licensed under {name}.",
    "SPDX-License-Identifier: {identifier}",
)


def load_standard_templates() -> list[LicenseTemplate]:
    """Return the notice templates for each licence, plus its full text or header if ``license_texts`` contains one."""
    templates = [
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."
        )
    ]
    for spdx_id, (category, name) in _LICENSES.items():
        variants = [notice.format(name=name, identifier=spdx_id) for notice in _NOTICES]
        license_file = resources.files(__package__) / "license_texts" / f"{spdx_id}.txt"
        if license_file.is_file():
            variants.append(license_file.read_text(encoding="utf-8"))
        templates += [
            LicenseTemplate(spdx_id, category, variant) for variant in variants
        ]
    return templates
