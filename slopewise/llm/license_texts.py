"""Templates for detecting common public licences, as (label, text) pairs."""

# Common licence names and SPDX identifiers.
NAMES = (
    ("agpl-3", "GNU Affero General Public License, version 3"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "Apache License, Version 2"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd-2", "BSD 2-Clause"),
    ("bsd-3", "BSD 3-Clause"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl-2", "Mozilla Public License, v. 2.0"),
)

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: Redistributions of
    source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the
    terms of the {name} as published by the Free Software Foundation, either version {version} of
    the License, or (at your option) any later version."""

# The grant clause or standard file header notice of each licence.
NOTICES = (
    ("agpl-3", _GPL_NOTICE.format(name="GNU Affero General Public License", version=3)),
    (
        "apache-2",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ),
    ("bsd-2", _BSD_CONDITIONS),
    (
        "bsd-3",
        f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ),
    ("gpl-2", _GPL_NOTICE.format(name="GNU General Public License", version=2)),
    ("gpl-3", _GPL_NOTICE.format(name="GNU General Public License", version=3)),
    (
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("lgpl", _GPL_NOTICE.format(name="GNU Lesser General Public License", version=2.1)),
    ("lgpl", _GPL_NOTICE.format(name="GNU Lesser General Public License", version=3)),
    (
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    (
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.""",
    ),
)

TEMPLATES = NAMES + NOTICES
