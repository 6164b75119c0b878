"""Standard license notice templates, each paired with its SPDX identifier."""

# Creative Commons license elements beyond attribution (abbreviation to full name), and the license versions.
_CC_ELEMENTS = {
    "": "",
    "-SA": "-ShareAlike",
    "-ND": "-NoDerivatives",
    "-NC": "-NonCommercial",
    "-NC-SA": "-NonCommercial-ShareAlike",
    "-NC-ND": "-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
# The variant and version of each GNU license, as written in notices.
_GNU_LICENSES = {
    "GPL-1.0": ("General", "1"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# The names used for each license in one-line notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        spdx: [f"the GNU {variant} Public License, version {version}"]
        for spdx, (variant, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-BY{abbreviation}-{version}": [
            f"CC BY{abbreviation} {version}",
            f"a Creative Commons Attribution{versioned_name} {version} {scope} License",
        ]
        for abbreviation, full_name in _CC_ELEMENTS.items()
        for version, scope in _CC_VERSIONS.items()
        for versioned_name in [
            (
                full_name
                if version == "4.0"
                else full_name.replace("NoDerivatives", "NoDerivs")
            )
        ]
    },
}
_NOTICE_PREFIXES = (
    *[
        f"{verb} under"
        for verb in (
            "Licensed",
            "Released",
            "Distributed",
            "Published",
            "Provided",
            "Available",
        )
    ],
    *[
        f"This {subject} is licensed under"
        for subject in ("work", "project", "software", "code", "file")
    ],
    "Under the terms of",
)

RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"
# Words that distinguish licenses in the same family by what they permit.
RESTRICTION_WORDS = "nc nd sa noncommercial noderivatives noderivs sharealike lesser library affero".split()
# Words that negate the text after them. "t" is the last token of contractions such as "isn't".
NEGATION_WORDS = "not no never neither nor cannot t".split()

_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied '
    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
    "particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any "
    "direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, "
    "procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however "
    "caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or "
    "otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."
)
_BSD_TERMS = {
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": f"{_BSD_GRANT} 3. {_BSD_ENDORSEMENT}",
    "BSD-4-Clause": f"{_BSD_GRANT} 3. {_BSD_ADVERTISING} 4. {_BSD_ENDORSEMENT}",
}

# The official grant texts and file headers of the licenses, plus the standard "All rights reserved" notice.
_NOTICES = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    *[
        (
            spdx,
            f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{variant} Public License as published by the Free Software Foundation, either version {version} of the "
            "License, or (at your option) any later version.",
        )
        for spdx, (variant, version) in _GNU_LICENSES.items()
        for subject in ("program", "library")
    ],
    *[
        (spdx, text)
        for spdx, terms in _BSD_TERMS.items()
        for text in (terms, f"{terms} {_BSD_DISCLAIMER}")
    ],
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (RIGHTS_RESERVED, "All rights reserved."),
]

_SPDX_IDENTIFIERS = (
    *_LICENSE_NAMES,
    *[f"{spdx}-{suffix}" for spdx in _GNU_LICENSES for suffix in ("only", "or-later")],
    "BSD-4-Clause",
    "Unlicense",
)

STANDARD_TEMPLATES = (
    *[
        (spdx, f"{prefix} {name}.")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ],
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _SPDX_IDENTIFIERS],
    *_NOTICES,
)
