"""Text templates for the names, tags and notices of common public licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """License text and the key phrases that must match exactly. The first key phrase anchors the match position."""

    label: str
    text: str
    key_phrases: tuple[str, ...]
    kind: str = "notice"


def _exact_template(label: str, text: str, kind: str) -> LicenseTemplate:
    return LicenseTemplate(label, text, (text,), kind)


# Name-only mentions of the three most common license families.
NAME_TEMPLATES = (
    _exact_template("mit", "MIT License", "name"),
    _exact_template("apache", "Apache License", "name"),
    _exact_template("gpl", "General Public License", "name"),
)

_CREATIVE_COMMONS = (
    "cc-by",
    "cc-by-sa",
    "cc-by-nc",
    "cc-by-nd",
    "cc-by-nc-sa",
    "cc-by-nc-nd",
)
_SPDX_IDENTIFIERS = (
    *("mit", "apache-2.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0"),
    *("bsd-2-clause", "bsd-3-clause", "mpl-2.0", "isc", "unlicense"),
)
TAG_TEMPLATES = (
    *(
        _exact_template(f"{terms}-{version}", f"{terms} {version}", "tag")
        for terms in _CREATIVE_COMMONS
        for version in (3.0, 4.0)
    ),
    _exact_template("cc0-1.0", "CC0 1.0", "tag"),
    *(
        _exact_template(name, f"SPDX-License-Identifier: {name}", "tag")
        for name in _SPDX_IDENTIFIERS
    ),
)

_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "version 2"),
    ("gpl-3.0", "GNU General Public License", "version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "version 3"),
    ("agpl-3.0", "GNU Affero General Public License", "version 3"),
)
_GNU_NOTICE_FORMATS = (
    "licensed under the {}, {}",
    "you can redistribute it and/or modify it under the terms of the {} as published by the "
    "Free Software Foundation, either {} of the License",
)
NOTICE_TEMPLATES = (
    *(
        LicenseTemplate(label, notice_format.format(name, version), (name, version))
        for label, name, version in _GNU_LICENSES
        for notice_format in _GNU_NOTICE_FORMATS
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License", "1.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = (*NAME_TEMPLATES, *TAG_TEMPLATES, *NOTICE_TEMPLATES)
