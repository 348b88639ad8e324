"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text, its label, and the minimum word-level similarity required for a match."""

    name: str
    label: str
    text: str
    min_similarity: float = 1.0


# Phrases matched as exact word sequences anywhere in a document.
KEY_PHRASES = (
    LicenseTemplate("cc-by phrase", "cc-by", "CC BY"),
    LicenseTemplate("gpl phrase", "gpl", "General Public License"),
    LicenseTemplate("reserved phrase", "reserved", "All rights reserved"),
)

# The short names of common licenses.
LICENSE_NAMES = (
    LicenseTemplate("agpl name", "agpl", "Affero General Public License"),
    LicenseTemplate("apache name", "apache-2.0", "Apache License, Version 2.0", 0.8),
    LicenseTemplate("cc-by name", "cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc name", "cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd name", "cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa name", "cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0 name", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2 name", "gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3 name", "gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl name", "lgpl", "Lesser General Public License"),
    LicenseTemplate("mit name", "mit", "the MIT License"),
)

# Opening text of the standard notices, fuzzy-matched because authors reflow and edit them.
NOTICES = (
    LicenseTemplate(
        "apache notice",
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        0.75,
    ),
    LicenseTemplate(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        0.75,
    ),
    LicenseTemplate(
        "gpl notice",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
        0.75,
    ),
    LicenseTemplate(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        0.75,
    ),
    LicenseTemplate(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        0.75,
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file",
        0.75,
    ),
    LicenseTemplate(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        0.75,
    ),
)

TEMPLATES = KEY_PHRASES + LICENSE_NAMES + NOTICES
