"""Default phrases and templates for license detection."""

# Phrases that unambiguously identify a license, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# (label, text) pairs: standard notices and the most distinctive sentence of common licenses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License, version"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "under the Apache License, Version 2"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("bsd", "under the BSD License"),
    ("bsd", "SPDX-License-Identifier: BSD-Clause"),
    ("cc-by", "under CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "under CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nd", "under CC BY-ND 4.0"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-sa", "under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc0", "CC0 1.0 Universal"),
    ("cc0", "CC0 Public Domain Dedication"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License, version"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl-2", "Mozilla Public License 2.0"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
