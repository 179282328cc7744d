"""Licence notices as they stand in source files and README files; names and products are made up."""

import pytest

from holdwise.llm.licenses import scan_licenses

APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
NAME = """

3. Neither the name of Example Widgets nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""

HEADERS = [(APACHE, "Apache-2.0"), (MIT, "MIT"), (BSD, "BSD-2-Clause"), (BSD + NAME, "BSD-3-Clause"), (GPL, "GPL-3.0-or-later"), (MPL, "MPL-2.0"), (ISC, "ISC")]
LAYOUTS = {
    "plain": lambda t: t,
    "no blank lines": lambda t: t.replace("\n\n", "\n"),
    "hashes": lambda t: "\n".join(f"# {line}".rstrip() for line in t.split("\n")),
    "stars": lambda t: "/*\n" + "\n".join(f" * {line}".rstrip() for line in t.split("\n")) + "\n */",
    "slashes": lambda t: "\n".join(f"// {line}".rstrip() for line in t.split("\n")),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_headers_in_source_files(spark, layout):
    rows = []
    for k, (header, name) in enumerate(HEADERS):
        for before in ("", "Copyright (c) 2021 Example Widgets\n\n", "Copyright 2021 Example Widgets\n", "Tools for widgets\n"):
            rows.append((name, LAYOUTS[layout](before + header) + f"\n\nimport widgets\nrun({k})\n"))
    missed = [(r.name, r.licenses, r.text[:60]) for r in scan_licenses(spark.createDataFrame(rows, "name string, text string")).collect() if r.licenses != [r.name]]
    assert not missed


def test_tags_and_readme_sentences(spark):
    cases = {
        "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"],
        "# SPDX-License-Identifier: (GPL-2.0+ OR MIT)\nx": ["GPL-2.0-or-later", "MIT"],
        "/* SPDX-License-Identifier: GPL-2.0 */": ["GPL-2.0-only"],
        "SPDX-License-Identifier: Unheard-1.0": [],
        "This project is licensed under the MIT License - see the LICENSE.md file for details.": ["MIT"],
        "Content is licensed under CC BY-SA 4.0 unless otherwise noted.": ["CC-BY-SA-4.0"],
        "Distributed under the BSD 3-Clause License. See `LICENSE` for more information.": ["BSD-3-Clause"],
        "We lost our license.\n# MIT is a school\nApache, version two": [],
    }
    found = scan_licenses(spark.createDataFrame([(text,) for text in cases], "text string")).collect()
    assert {r.text: r.licenses for r in found} == cases


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "text string")).isEmpty()
