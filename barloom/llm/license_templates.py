"""Text templates for common public license notices, by SPDX identifier."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

# Standard notices prescribed by the licenses, plus common one-line statements.
_NOTICES = [
    ("MIT", "under the MIT License"),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache License 2.0"),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    (
        "BSD-3-Clause",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

_GNU_NOTICE = """you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free
    Software Foundation, either version {version} of the License, or (at your option) any later version."""
_GNU_LICENSES = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]

_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CREATIVE_COMMONS_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CREATIVE_COMMONS_VERSIONS = ["3.0", "4.0"]


def get_common_templates() -> list[tuple[str, str]]:
    """Return (license identifier, template text) pairs. Each license has several templates, including its SPDX tag."""
    templates = list(_NOTICES)
    for identifier, name, version in _GNU_LICENSES:
        templates.append((identifier, f"GNU {name}, version {version}"))
        templates.append((identifier, _GNU_NOTICE.format(name=name, version=version)))
    for kind in _CREATIVE_COMMONS_KINDS:
        full_name = "-".join(_CREATIVE_COMMONS_TERMS[term] for term in kind.split("-"))
        for version in _CREATIVE_COMMONS_VERSIONS:
            templates.append((f"CC-{kind}-{version}", f"CC {kind} {version}"))
            templates.append(
                (f"CC-{kind}-{version}", f"Creative Commons {full_name} {version}")
            )
    return templates + [
        (identifier, f"License-Identifier: {identifier}")
        for identifier in dict(templates)
    ]
