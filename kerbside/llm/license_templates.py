"""License texts and notices to look for, with the words that tell them apart.

A template is ``(license, text, keys)``: the SPDX identifier, its words, and
phrases that must occur word for word.  Most licenses share long passages or
most of their name with others, so likeness alone doesn't name them.  Where a
passage opens several licenses, the identifier is an expression with ``OR``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from importlib.resources import files

Template = tuple[str, str, tuple[str, ...]]

#: Phrases of whole texts that similar licenses lack.
_TEXT_KEYS = {
    "BSD-3-Clause": ("endorse or promote products derived from this software",),
    "BSD-4-Clause": ("All advertising materials mentioning features",),
    "GFDL-1.2": ("Version 1.2",),
    "GFDL-1.3": ("Version 1.3",),
    "GPL-3.0": ("Use with the GNU Affero General Public License",),
    "ISC": ("this permission notice appear in all copies",),
    "LGPL-2.0": ("GNU Library General Public License",),
    "LGPL-2.1": ("GNU Lesser General Public License",),
    "MIT": ("this permission notice shall be included",),
}
_GNU = {
    "GPL": (("GNU General Public License",), ("1", "2", "3")),
    "LGPL": (("GNU Lesser General Public License", "GNU Library General Public License"), ("2", "2.1", "3")),
    "AGPL": (("GNU Affero General Public License",), ("3",)),
}
_NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "0BSD": ("Zero-Clause BSD License", "0BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "BSD-4-Clause": ("BSD 4-Clause License", "4-Clause BSD License"),
    "BSD-2-Clause OR BSD-3-Clause": ("BSD License",),
    "Apache-1.1": ("Apache License, Version 1.1", "Apache License 1.1"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License, v. 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "EPL-1.0": ("Eclipse Public License, version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License, version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0"),
    "Zlib": ("zlib License",),
    "Unlicense": ("The Unlicense",),
}
_TERMS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
#: Passages that stand for a license without naming it.
_PASSAGES = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction", ("any person obtaining a copy of this software",)),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND", ()),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", ("Version 1.1",)),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("v. 2.0",)),
    ("BSD-2-Clause OR BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ()),
    ("ISC OR 0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", ()),
    ("GPL-2.0 OR LGPL-2.0", "either version 2 of the License, or (at your option) any later version", ("version 2 of",)),
    ("LGPL-2.1", "either version 2.1 of the License, or (at your option) any later version", ("version 2.1 of",)),
    ("GPL-3.0 OR LGPL-3.0 OR AGPL-3.0", "either version 3 of the License, or (at your option) any later version", ("version 3 of",)),
    ("Unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered",)),
)


def _named(license: str, name: str, key: str | None = None) -> Iterator[Template]:
    for lead in ("licensed under the", "licensed under a", "licensed under", "released under the", "under the terms of the"):
        yield license, f"{lead} {name}", (key or name,)


def _gnu() -> Iterator[Template]:
    for short, (names, versions) in _GNU.items():
        for name in names:
            yield from _named(f"{short}-{'2.0' if short == 'LGPL' else '1.0'}-or-later", name)
        for v in versions:
            license = f"{short}-{v if '.' in v else v + '.0'}"
            for name in (*names, short):
                for full in (f"{name} version {v}", f"{name} v{v}", f"{name} {v}", f"version {v} of the {name}"):
                    yield from _named(license, full)
            yield from _named(license, f"{short}v{v}")
            for name in names:
                notice = f"under the terms of the {name} as published by the Free Software Foundation; either version {v} of the License, or (at your option) any later version"
                yield license, notice, (name, f"version {v} of the License")


def _creative_commons() -> Iterator[Template]:
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(_TERMS[x] for x in terms.split("-"))
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            license, kind = f"CC-{terms}-{v}", "International" if v == "4.0" else "Unported" if v == "3.0" else ""
            yield from _named(license, f"Creative Commons {name} {v} {kind} License", f"Creative Commons {name} {v}")
            yield from _named(license, f"CC {terms} {v}")
            yield license, f"creativecommons.org/licenses/{terms}/{v}", (f"licenses/{terms}/{v}",)


@cache
def templates() -> tuple[Template, ...]:
    """All templates, whole texts first."""
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}
    out = [(name, text, _TEXT_KEYS.get(name, ())) for name, text in texts.items()]
    # The Affero license has the terms of the GPL, but for its title, preamble and section 13.
    gpl = texts["GPL-3.0"]
    affero = f"{gpl[: gpl.index('Use with the GNU Affero')]}Remote Network Interaction; {gpl[gpl.index('14. Revised') :]}"
    out.append(("AGPL-3.0", affero.replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1), ("Remote Network Interaction",)))
    out += _PASSAGES
    for license, names in _NAMES.items():
        for name in names:
            out += _named(license, name)
    out += [*_gnu(), *_creative_commons()]
    single = sorted({license for license, _, _ in out if " OR " not in license} | {"MIT-0"})
    return (*out, *((x, f"SPDX-License-Identifier: {x}", (f"Identifier: {x}",)) for x in single))
