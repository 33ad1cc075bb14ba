"""Templates for license detection: license texts, file headers and one-line notices."""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import product
from typing import NamedTuple

# License names as they appear in notices, keyed by SPDX identifier where one exists.
LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "EPL-2.0": "the Eclipse Public License, Version 2.0",
    "GPL": "the GNU General Public License",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "GFDL": "the GNU Free Documentation License",
    "CC0-1.0": "CC0 1.0",
}
# Creative Commons license variants, versions and full element names.
CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
CC_ELEMENTS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
# Phrases that precede the license name in a notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
)
# Tag that declares a license by its identifier in source files.
SPDX_TAG = "SPDX-License-Identifier:"
# Words in a license name that a notice may omit.
OPTIONAL_WORDS = re.compile(
    r"\b(a|the|gnu|license|version|international|unported)\b", re.I
)
# Rights statements that do not name a license.
LICENSE_STATEMENTS = {
    "All-Rights-Reserved": "All rights reserved.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


class LicenseTemplate(NamedTuple):
    """A text variant of a license. A passage must contain all of the ``key_words`` to match."""

    license: str
    text: str
    key_words: str = ""


def read_templates(directory: Traversable) -> list[LicenseTemplate]:
    """Read one template per ``<license>.txt`` file in a directory, e.g. the SPDX license list."""
    text_files = (file for file in directory.iterdir() if file.name.endswith(".txt"))
    return sorted(
        LicenseTemplate(file.name[:-4], file.read_text(encoding="utf-8"))
        for file in text_files
    )


def get_standard_templates() -> list[LicenseTemplate]:
    """Return templates for common licenses: texts or standard headers, notices and SPDX tags."""
    names = list(LICENSE_NAMES.items())
    for variant, (version, scope) in product(CC_VARIANTS, CC_VERSIONS.items()):
        full_name = "-".join(CC_ELEMENTS[element] for element in variant.split("-"))
        aliases = (
            f"CC {variant} {version}",
            f"a Creative Commons {full_name} {version} {scope} License",
        )
        names += [(f"CC-{variant}-{version}", name) for name in aliases]
    notices = (
        LicenseTemplate(identifier, f"{prefix} {name}.", OPTIONAL_WORDS.sub("", name))
        for (identifier, name), prefix in product(names, NOTICE_PREFIXES)
    )
    tags = (
        LicenseTemplate(identifier, f"{SPDX_TAG} {identifier}", identifier)
        for identifier in dict(names)
    )
    return [
        *read_templates(files(__package__) / "license_texts"),
        *notices,
        *tags,
        *(LicenseTemplate(*statement) for statement in LICENSE_STATEMENTS.items()),
    ]
