"""License detection templates, as (label, text) pairs."""

# The names of the three most common licenses.
COMMON_LICENSE_NAMES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

# Other license names and SPDX identifiers.
OTHER_LICENSE_NAMES = (
    ("lgpl", "Lesser General Public License"),
    ("agpl", "Affero General Public License"),
    ("mpl", "Mozilla Public License"),
    ("bsd", "BSD License"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc0", "CC0 1.0"),
    ("all-rights-reserved", "All rights reserved"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("apache", "SPDX-License-Identifier: Apache"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("bsd", "SPDX-License-Identifier: BSD"),
)

# The standard notice text specified by each license.
NOTICES = (
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    (
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    (
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    ),
    (
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    ),
    (
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = COMMON_LICENSE_NAMES + OTHER_LICENSE_NAMES + NOTICES
