"""Officially published notices and distinctive clauses of common licenses, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator

_REDISTRIBUTION = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_CLAUSES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _REDISTRIBUTION,
    "BSD-3-Clause": f"""{_REDISTRIBUTION} 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _generate_templates() -> Iterator[tuple[str, str]]:
    yield from _CLAUSES.items()
    yield "MIT", "under the MIT License"
    yield "Apache-2.0", "the Apache License, Version 2.0"
    yield "CC0-1.0", "CC0 1.0 Universal"
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        yield spdx_id, f"{name}, version {version}"
        publisher_clause = "as published by the Free Software Foundation"
        yield spdx_id, f"{name} {publisher_clause}, either version {version} of the License"
    for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        yield f"CC-{terms}-4.0", f"CC {terms} 4.0"
        yield f"CC-{terms}-4.0", f"Creative Commons {'-'.join(map(_CREATIVE_COMMONS_TERMS.get, terms.split('-')))} 4.0"
    for spdx_id in (
        "MIT",
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "ISC",
        "MPL-2.0",
        *_GNU_LICENSES,
    ):
        yield spdx_id, f"SPDX-License-Identifier: {spdx_id}"


TEMPLATES = tuple(_generate_templates())
