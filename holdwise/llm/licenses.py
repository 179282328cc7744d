"""Licence notices in texts, recognised sentence by sentence.

A text is cut into sentences, each is normalised and mapped to the id of a
known licence sentence, and the sequence of ids found is matched against the
ordered sentence sequences that make up each licence notice.

Covered are "All rights reserved", also in French, German and Spanish, and the
usual notices and short forms ("Licensed under the ...") of MIT, MIT-0, ISC,
0BSD, BSD with 2, 3 and 4 clauses, Apache 2.0, GPL 2 and 3, LGPL 2, 2.1 and 3,
AGPL 3, MPL 1.1 and 2.0, EPL 1.0 and 2.0, Boost 1.0, Zlib, Unlicense, CC0 and
all six Creative Commons licences in versions 2.0 to 4.0, as plain text or in
the comments of source code, and their SPDX-License-Identifier tags.  Other
licences, notices in other words and the full texts of long licences are not
recognised.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAG = "SPDX-License-Identifier"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
_RESERVED = ("All rights reserved.", "Tous droits réservés.", "Alle Rechte vorbehalten.", "Todos los derechos reservados.")

#: Names of licences in short forms, without "License" at their end.
_SHORT_NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT",),
    "ISC": ("ISC",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0", "Apache 2", "Apache Version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "BSD 2-Clause \"Simplified\""),
    "BSD-3-Clause": ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "BSD 3-Clause \"New\" or \"Revised\""),
    "MPL-1.1": ("Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License v2.0", "MPL 2.0", "MPLv2"),
    "EPL-1.0": ("Eclipse Public License 1.0", "Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "EPL 1.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "EPL 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software"),
    "Zlib": ("zlib",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "Creative Commons CC0 1.0 Universal"),
}


def _gnu_notices() -> list[tuple[str, tuple[str, ...]]]:
    """Notices and short forms of the GNU licences, for one version only and with later ones."""
    out = []
    for short, kind, version in (
        ("GPL", "General", "2"),
        ("GPL", "General", "3"),
        ("LGPL", "Library General", "2"),
        ("LGPL", "Lesser General", "2.1"),
        ("LGPL", "Lesser General", "3"),
        ("AGPL", "Affero General", "3"),
    ):
        full = version if "." in version else f"{version}.0"
        name, license_name = f"{short}-{full}", f"GNU {kind} Public License"
        by, later = "as published by the Free Software Foundation", f"either version {version} of the License, or (at your option) any later version"
        terms = [
            (f"{name}-or-later", f"{license_name} {by}, {later}."),
            (f"{name}-only", f"{license_name} {by}, version {version}."),
            (f"{name}-only", f"{license_name} {by}, version {version} of the License."),
            (f"{name}-only", f"{license_name} version {version} {by}."),
            (f"{name}-only", f"{license_name}, version {version}, {by}."),
        ]
        for own, term in terms:
            rest = f"you can redistribute it and/or modify it under the terms of the {term}"
            out += [(own, (rest,)), *((own, (f"This {work} is free software; {rest}",)) for work in ("program", "library", "software", "file"))]
        versions = dict.fromkeys((version, full))
        forms = [f"{license_name}{v}{n}" for v in (", version ", " v", " ") for n in versions]
        forms += [f"{gnu}{short}{v}{n}" for gnu in ("", "GNU ") for v in (" version ", " v", "v", " ") for n in versions]
        for form in forms:
            out += [(f"{name}-only", (f"Licensed under the {form}{end}.",)) for end in ("", " only")]
            out += [(f"{name}-or-later", (f"Licensed under the {form} {end}.",)) for end in ("or later", "or any later version")]
    return out


def _creative_commons_notices() -> list[tuple[str, tuple[str, ...]]]:
    """Short forms of the six Creative Commons licences."""
    out = []
    for version, port, no_change in (
        ("2.0", "Generic", "NoDerivs"),
        ("2.5", "Generic", "NoDerivs"),
        ("3.0", "Unported", "NoDerivs"),
        ("4.0", "International", "NoDerivatives"),
    ):
        words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": no_change}
        for parts in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
            long = f"Creative Commons {'-'.join(words[part] for part in parts.split('-'))} {version}"
            forms = (f"CC {parts} {version}", f"Creative Commons {parts} {version}", long, f"{long} {port}")
            out += [(f"CC-{parts}-{version}", (f"Licensed under {form}.",)) for form in forms]
    return out


def _tags() -> list[tuple[str, tuple[str, ...]]]:
    """Identifiers as tags name them; GNU ones without an ending are the older form of ``-only``."""
    gnu = dict.fromkeys(name for name, _ in _gnu_notices())
    others = [*_SHORT_NAMES, *dict.fromkeys(name for name, _ in _creative_commons_notices()), "MIT-0", "0BSD", "BSD-4-Clause"]
    older = [(name, name.removesuffix("-only")) for name in gnu if name.endswith("-only")]
    return [(name, (f"{_TAG} {tag}",)) for name, tag in [*((name, name) for name in (*others, *gnu)), *older]]


#: Licence notices as their sentences in order, under their SPDX identifiers.
NOTICES: tuple[tuple[str, tuple[str, ...]], ...] = (
    *((ALL_RIGHTS_RESERVED, (phrase,)) for phrase in _RESERVED),
    *((name, (f"Licensed under the {form} License.",)) for name, forms in _SHORT_NAMES.items() for form in forms),
    *_gnu_notices(),
    *_creative_commons_notices(),
    *_tags(),
    (
        "MIT",
        (
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        ),
    ),
    (
        "Apache-2.0",
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        ),
    ),
    (
        "GPL-3.0-or-later",
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
        ),
    ),
    (
        "BSD-3-Clause",
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        ),
    ),
    (
        "BSD-2-Clause",
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        ),
    ),
    (
        "BSD-4-Clause",
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
            "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
        ),
    ),
    (
        "MIT-0",
        (
            'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.',
        ),
    ),
    (
        "ISC",
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ),
    ),
    (
        "ISC",
        (
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ),
    ),
    (
        "0BSD",
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        ),
    ),
    (
        "MPL-1.1",
        (
            'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.',
        ),
    ),
    (
        "MPL-2.0",
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
        ),
    ),
    (
        "EPL-1.0",
        (
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
        ),
    ),
    (
        "EPL-2.0",
        (
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
        ),
    ),
    (
        "EPL-2.0",
        (
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at http://www.eclipse.org/legal/epl-2.0.",
        ),
    ),
    (
        "BSL-1.0",
        (
            'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:',
        ),
    ),
    (
        "Zlib",
        (
            "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
        ),
    ),
    (
        "Unlicense",
        (
            "This is free and unencumbered software released into the public domain.",
        ),
    ),
    (
        "CC0-1.0",
        (
            "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
        ),
    ),
)

_SENTENCE_END = r"(?<=[.!?:])\s+|\n\s*\n"
#: Marks that begin the lines of a comment.
_COMMENT_MARKS = r"(?m)^[ \t]*(?:/?\*+/?|#+|//+|--+|;+|%+|<!--+)[ \t]*"
#: Ends of lines where a sentence ends without a full stop: after a copyright line, and before the usual openings.
_LINE_BREAK = (
    r"(?<=\n|^)((?:Copyright|\([cC]\)|©)[^\n]*)\n"
    r"|\n(?=(?:Licensed under|Permission (?:is|to)|Redistribution and use|This (?:program|library|software|file|project|Source Code Form)) )"
)
#: Every known sentence has one of these, so a text without them is not cut at all.
_HINTS = (
    "licen", "under ", "permission", "redistribution", "warranty", "public domain", "neither the name",
    "reserve", "réservés", "reservados", "vorbehalten",
)
_NOT_WORD = r"[^\p{L}\p{N}]+"
#: Normalised short forms; what matters is the licence they name.
_SHORT_FORM = (
    r"^(?:(?:[a-z]+ ){1,4}(?:is|are) )?(?:dual )?(?:licen[cs]ed|released|distributed|published|available|made available|shared|provided) under "
    r"(?:(?:the )?terms (?:and conditions )?of )?(?:the |an? )?(.+?)(?: licen[cs]e)?(?: (?:see|unless|except where) .*)?$"
)
_ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"
_HOLDER = r"^neither the name of .+? nor the names of (?:its|any) contributors"


def normalised(sentence: Column) -> Column:
    """Lower-case words of a sentence, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(sentence), _NOT_WORD, " "))


def _essence(sentence: Column) -> Column:
    """A normalised sentence without the words that vary around a short form or a reservation of rights."""
    reserved = F.lit(_sentences(_RESERVED[:1])[0])
    short = F.when(F.contains(sentence, F.lit(" under ")), F.regexp_replace(sentence, _SHORT_FORM, "under $1"))
    named = F.when(F.startswith(sentence, F.lit("neither the name of ")), F.regexp_replace(sentence, _HOLDER, _ANY_HOLDER))
    return F.when(F.endswith(sentence, reserved), reserved).otherwise(F.coalesce(short, named, sentence))


def _sentences(notice: tuple[str, ...]) -> list[str]:
    """Normalised sentences of a notice, cut and reduced as texts are."""
    pieces = re.split(_SENTENCE_END, " ".join(notice))
    return [re.sub(_SHORT_FORM, r"under \1", re.sub(r"[\W_]+", " ", piece.lower()).strip()) for piece in pieces]


def _pieces(text: Column) -> Column:
    """Sentences of a text in order, each followed by its lines if it has several, then its tags."""
    plain = F.regexp_replace(F.regexp_replace(text, _COMMENT_MARKS, ""), _LINE_BREAK, "$1\n\n")
    sentences = F.flatten(
        F.transform(
            F.split(plain, _SENTENCE_END),
            lambda s: F.when(F.contains(s, F.lit("\n")), F.concat(F.array(s), F.split(s, "\n"))).otherwise(F.array(s)),
        )
    )
    expressions = F.regexp_extract_all(text, F.lit(_TAG + r":[ \t]*([\w.+() \t-]+)"), F.lit(1))
    names = F.flatten(F.transform(expressions, lambda e: F.split(F.regexp_replace(e, r"\+", "-or-later"), r"[\s()]+")))
    tags = F.transform(names, lambda name: F.concat(F.lit(f"{_TAG} "), name))
    return F.concat(sentences, F.when(F.contains(text, F.lit(_TAG)), tags).otherwise(F.array().cast("array<string>")))


def scan_licenses(
    documents: DataFrame, notices: tuple[tuple[str, tuple[str, ...]], ...] = NOTICES, text_column: str = "text"
) -> DataFrame:
    """Add ``licenses`` (names found, sorted) and ``n_license_sentences`` to each row.

    A notice is found where its sentences follow each other, with no other
    licence sentence between them; text in between does not matter.  Longer
    notices are matched first and use up their sentences, so a licence that
    begins like another is told apart.  Case, punctuation and line breaks
    inside a sentence are ignored.  A null or empty text has no licence, and
    existing columns of these two names are replaced.  Each row is judged on
    its own, so nothing is shuffled.
    """
    rules = [(name, _sentences(own)) for name, own in notices]
    sentences = {s: k for k, s in enumerate(dict.fromkeys(s for _, own in rules for s in own))}
    known = F.create_map(*(F.lit(x) for pair in sentences.items() for x in pair))
    longest = max(map(len, sentences))
    text = F.col(text_column)
    if all(any(hint in s for hint in _HINTS) for s in sentences):
        lowered = F.lower(text)
        text = F.when(reduce(Column.__or__, (F.contains(lowered, F.lit(hint)) for hint in _HINTS)), text)
    found = F.transform(F.transform(_pieces(text), normalised), _essence)
    found = F.filter(found, lambda s: F.length(s).between(1, longest))
    found = F.filter(F.transform(found, lambda s: F.element_at(known, s)), F.isnotnull)
    sequence = F.concat(F.lit(" "), F.array_join(F.transform(found, lambda k: F.concat(k.cast("string"), F.lit("; "))), " "))

    rest = [c for c in documents.columns if c.lower() not in {"licenses", "n_license_sentences"}]
    scanned = documents.select(F.struct(*rest).alias("document"), F.coalesce(sequence, F.lit(" ")).alias("sentence_sequence"))
    left, names = F.col("sentence_sequence"), []
    for name, own in sorted((rule for rule in rules if len(rule[1]) > 1), key=lambda rule: -len(rule[1])):
        ids = " " + " ".join(f"{sentences[s]}; " for s in own)
        names.append(F.when(F.contains(left, F.lit(ids)), F.lit(name)))
        left = F.replace(left, F.lit(ids), F.lit(" "))
    alone = {str(sentences[own[0]]): name for name, own in rules if len(own) == 1}
    of_one = F.create_map(*(F.lit(x) for pair in alone.items() for x in pair)) if alone else F.lit(None).cast("map<string,string>")
    single = F.transform(F.split(left, "; *"), lambda k: F.element_at(of_one, F.trim(k)))
    names = F.concat(F.array(*names).cast("array<string>"), single)
    return scanned.select(
        "document.*",
        F.array_sort(F.array_distinct(F.array_compact(names))).alias("licenses"),
        F.regexp_count("sentence_sequence", F.lit(";")).cast("long").alias("n_license_sentences"),
    )
