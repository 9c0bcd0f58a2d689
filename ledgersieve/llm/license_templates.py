"""Text templates matched by the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and the label assigned to its matches.

    Without a ``key``, the text must match word for word. With one, fuzzy matches are allowed as long as they
    contain the key phrase unchanged; this distinguishes licenses whose notices differ by a single word.
    """

    label: str
    text: str
    key: str | None = None


BASE_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# Names commonly used to refer to each license.
_LICENSE_NAMES = {
    "agpl": ["Affero General Public License"],
    "apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "License-Identifier: Apache-2.0",
    ],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause"],
    "cc-by": ["Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gpl-2.0": ["General Public License, version 2", "License-Identifier: GPL-2.0"],
    "gpl-3.0": ["General Public License, version 3", "License-Identifier: GPL-3.0"],
    "lgpl": ["Lesser General Public License"],
    "mit": ["MIT License", "License-Identifier: MIT"],
    "mpl": ["Mozilla Public License"],
}

# The opening words of the standard license notices.
_NOTICES = (
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        key="Apache",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        key="are permitted",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        key="GNU General",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        key="without fee",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        key="without restriction",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        key="public domain",
    ),
)

TEMPLATES = (
    *BASE_PHRASES,
    *(
        Template(label, name)
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *_NOTICES,
)
