"""Default license notice templates and phrases for the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice. Notices differ by few words, so a block also needs the ``naming`` keywords to get the label."""

    label: str
    naming: str
    text: str


# Phrases matched as consecutive words anywhere in a text, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Creative Commons license terms, mapped from abbreviation to full name.
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# GNU license names by label.
_GNU_NAMES = {
    "gpl": "General Public",
    "lgpl": "Lesser General Public",
    "agpl": "Affero General Public",
}

# Standard license notice texts, one sentence each.
TEMPLATES = (
    Template("mit", "MIT License", "Released under the MIT License."),
    Template("mit", "MIT License", "Licensed under the MIT License."),
    Template(
        "mit",
        "permission granted",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction.',
    ),
    Template(
        "apache-2.0", "Apache 2", "Licensed under the Apache License, Version 2.0."
    ),
    Template("bsd", "BSD License", "Distributed under the BSD License."),
    Template(
        "bsd",
        "redistribution permitted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    Template(
        "isc",
        "permission granted",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted.",
    ),
    Template(
        "mpl-2.0",
        "Mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template("cc0", "CC0", "Dedicated to the public domain under CC0 1.0."),
    Template(
        "gfdl",
        "Free Documentation",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License.",
    ),
    Template("reserved", "rights reserved", "All rights reserved."),
    *(
        Template(label, name, notice.format(name))
        for label, name in _GNU_NAMES.items()
        for notice in (
            "This work is licensed under the GNU {} License.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
            "License as published by the Free Software Foundation.",
        )
    ),
    *(
        Template(
            f"cc-{terms}", f"CC {terms}", f"Licensed under CC {terms.upper()} 4.0."
        )
        for terms in _CREATIVE_COMMONS_TERMS
    ),
    *(
        Template(
            f"cc-{terms}",
            f"Commons {name}",
            f"This work is licensed under a Creative Commons {name} License.",
        )
        for terms, name in _CREATIVE_COMMONS_TERMS.items()
    ),
)
