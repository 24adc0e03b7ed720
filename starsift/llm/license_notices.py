"""Labels for common licenses, and matching templates built from their public notices and identifiers.

A template of up to five words must match in full, while a longer one tolerates small changes. A template that could be
a prefix of a stricter license's name, such as "CC BY", always includes a version or the word "license".
"""

from collections.abc import Iterator
from itertools import permutations, product

# Phrases matched as exact word sequences anywhere in a text, mapped to their license labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# The opening sentences of each license's standard notice.
NOTICES = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses""",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/""",
    "ofl": """Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use,
        study, copy, merge, embed, modify, redistribute, and sell""",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the {} as published by
    the Free Software Foundation"""
GNU_NAMES = {
    "agpl": "GNU Affero General Public License",
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
}

# Full license names.
NAMES = {
    "apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "artistic": ("Artistic License 1.0", "Artistic License 2.0"),
    "bsd": ("BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD"),
    "bsl": ("Boost Software License",),
    "busl": ("Business Source License",),
    "cc-by": ("Attribution 3.0 Unported", "Attribution 4.0 International"),
    "cc0": ("CC0 1.0", "Creative Commons Zero"),
    "cddl": ("Common Development and Distribution License",),
    "commons-clause": (
        "Commons Clause License Condition",
        "with Commons Clause",
        "with the Commons Clause",
    ),
    "elastic": ("Elastic License 2.0",),
    "epl": ("Eclipse Public License",),
    "eupl": ("European Union Public Licence", "European Union Public License"),
    "gfdl": ("GNU Free Documentation License",),
    "lgpl": ("GNU Library General Public License",),
    "mpl": ("Mozilla Public License",),
    "ofl": ("SIL Open Font License",),
    "polyform-nc": ("PolyForm Noncommercial License",),
    "sspl": ("Server Side Public License",),
}

# A label followed by one of these versions is an SPDX identifier and matches anywhere in a text.
VERSIONS = {
    "agpl": ("1.0", "3.0"),
    "busl": ("1.1",),
    "cddl": ("1.0", "1.1"),
    "epl": ("1.0", "2.0"),
    "eupl": ("1.1", "1.2"),
    "gfdl": ("1.2", "1.3"),
    "gpl": ("1.0", "2.0", "3.0"),
    "lgpl": ("2.0", "2.1", "3.0"),
    "mpl": ("1.1", "2.0"),
    "ofl": ("1.1",),
    "sspl": ("1.0",),
}

# "Apache 2.0" is also a web server, so it only matches after one of these prefixes.
APACHE_PREFIXES = ("License:", "Licensed under", "MIT OR")

# URLs where the licenses are published.
LICENSE_URLS = {
    "agpl": "gnu.org/licenses/agpl",
    "apache": "apache.org/licenses/LICENSE-2",
    "cc0": "creativecommons.org/publicdomain/zero",
    "gfdl": "gnu.org/licenses/fdl",
    "gpl": "gnu.org/licenses/gpl",
    "lgpl": "gnu.org/licenses/lgpl",
    "mit": "opensource.org/licenses/MIT",
}

# Labels that are also a prefix of the license's SPDX identifier.
SHORT_NAMES = (
    "agpl",
    "apache",
    "bsd",
    "cc0",
    "epl",
    "gfdl",
    "gpl",
    "isc",
    "lgpl",
    "mit",
    "mpl",
    "ofl",
    "unlicense",
)

# The conditions that Creative Commons licenses add to attribution, their spellings, and the license versions.
CC_CONDITIONS = ("nc", "nd", "sa", "nc-nd", "nc-sa")
CC_SPELLINGS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "nd": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative"),
    "sa": ("ShareAlike", "Share Alike"),
}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

LICENSE_SPELLINGS = ("License", "Licence")

# A negation combines one option from each group, in order, and precedes a license name.
NEGATION_PARTS = (
    ("not", "no longer"),
    ("available", "distributed", "licenced", "licensed", "published", "released"),
    ("under", "under a", "under the", "under the terms of the"),
)
NEGATIONS = tuple(map(" ".join, product(*NEGATION_PARTS)))


def _templates() -> Iterator[tuple[str, str]]:
    yield from NOTICES.items()
    yield from ((label, name) for label, names in NAMES.items() for name in names)
    yield from (
        (label, f"{label}-{version}")
        for label, versions in VERSIONS.items()
        for version in versions
    )
    yield from (("apache", f"{prefix} Apache-2.0") for prefix in APACHE_PREFIXES)
    yield from LICENSE_URLS.items()
    for label in SHORT_NAMES:
        yield label, f"SPDX-License-Identifier: {label}"
        yield from ((label, f"under the {label} {word}") for word in LICENSE_SPELLINGS)
    for label, name in GNU_NAMES.items():
        formats = [
            "{}-{}.0-only",
            "{}-{}.0-or-later",
            "under the {}v{}",
            "under the {} v{}",
            "licensed under {}v{}",
        ]
        versioned_texts = [
            fmt.format(label, version) for fmt in formats for version in (2, 3)
        ]
        yield from (
            (label, text) for text in (name, GNU_NOTICE.format(name), *versioned_texts)
        )


def _creative_commons_templates() -> Iterator[tuple[str, str]]:
    for name, suffix in product(
        ("CC BY", "Creative Commons Attribution"), (*CC_VERSIONS, *LICENSE_SPELLINGS)
    ):
        yield "cc-by", f"{name} {suffix}"
    yield from (("cc-by", f"org/licenses/by/{version}") for version in CC_VERSIONS)
    for conditions in CC_CONDITIONS:
        for ordering in permutations(conditions.split("-")):
            texts = [
                f"{prefix}-{'-'.join(ordering)}"
                for prefix in ("CC BY", "org/licenses/by")
            ]
            for spellings in product(*map(CC_SPELLINGS.get, ordering)):
                title = "-".join(["Attribution", *spellings])
                standalone_titles = (
                    [title]
                    if len(ordering) > 1
                    else [f"{title} {version}" for version in CC_VERSIONS]
                )
                texts += [f"Creative Commons {title}", *standalone_titles]
            yield from ((f"cc-by-{conditions}", text) for text in texts)


TEMPLATES = (*_templates(), *_creative_commons_templates())
