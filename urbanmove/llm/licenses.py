"""Licences recognised from known sentences in a known order.

Each sentence of a text is normalised and looked up among the sentences of
licence notices.  Rules name ordered sequences of such sentences; the first rule
that matches at a place decides, so longer notices come before their parts.
``SPDX-License-Identifier`` lines name their licence themselves.
"""

from __future__ import annotations

import re
from typing import Iterator, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentences of public licence notices by identifier.
SENTENCES = {
    "apache-2-line": "Licensed under the Apache License, Version 2.0.",
    "apache-2-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-address": "http://www.apache.org/licenses/LICENSE-2.0",
    "apache-disclaimer": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "apache-see": "See the License for the specific language governing permissions and limitations under the License.",
    "asf-contributed": "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    "asf-notice": "See the NOTICE file distributed with this work for additional information regarding copyright ownership.",
    "asf-grant": "The ASF licenses this file to you under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "mit-line": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-disclaimer": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "gpl-2-line": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3-line": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl-see": "See the GNU General Public License for more details.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc-by-4-line": "Licensed under CC BY 4.0.",
    "cc-by-sa-4-line": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4-line": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc0-line": "Licensed under CC0 1.0.",
    "lgpl-2.1-line": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl-3-line": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "lgpl-2.1-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-hope": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "lgpl-see": "See the GNU Lesser General Public License for more details.",
    "agpl-3-line": "This work is licensed under the GNU Affero General Public License, version 3.",
    "agpl-3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-see": "See the GNU Affero General Public License for more details.",
    "mpl-2-line": "Licensed under the Mozilla Public License, version 2.0.",
    "mpl-2-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-2-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "mpl-2-copy-https": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "isc-line": "Released under the ISC License.",
    "isc-licensed": "Licensed under the ISC License.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "unlicense-line": "Released under the Unlicense.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "unlicense-anyone": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    "all-rights": "All rights reserved.",
}

# Names no licence; before a notice it belongs to that notice's copyright line.
RESERVED = "LicenseRef-All-Rights-Reserved"

# Rules in order of precedence: licence, then the sentences it takes, in order.
RULES = (
    ("Apache-2.0", ("apache-2-grant", "apache-copy", "apache-address", "apache-disclaimer", "apache-see")),
    ("Apache-2.0", ("apache-2-grant",)),
    ("Apache-2.0", ("apache-2-line",)),
    ("MIT", ("mit-grant", "mit-notice", "mit-disclaimer")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-line",)),
    ("MIT", ("mit-licensed",)),
    ("GPL-2.0-or-later", ("gpl-2-grant", "gpl-hope", "gpl-see")),
    ("GPL-2.0-or-later", ("gpl-2-grant",)),
    ("GPL-3.0-or-later", ("gpl-3-grant", "gpl-hope", "gpl-see")),
    ("GPL-3.0-or-later", ("gpl-3-grant",)),
    ("GPL-2.0-only", ("gpl-2-line",)),
    ("GPL-3.0-only", ("gpl-3-line",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("CC-BY-4.0", ("cc-by-4-line",)),
    ("CC-BY-4.0", ("cc-by-4-work",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-line",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-line",)),
    ("CC0-1.0", ("cc0-line",)),
    ("LGPL-2.1-or-later", ("lgpl-2.1-grant", "lgpl-hope", "lgpl-see")),
    ("LGPL-2.1-or-later", ("lgpl-2.1-grant",)),
    ("LGPL-3.0-or-later", ("lgpl-3-grant", "gpl-hope", "lgpl-see")),
    ("LGPL-3.0-or-later", ("lgpl-3-grant",)),
    ("LGPL-2.1-only", ("lgpl-2.1-line",)),
    ("LGPL-3.0-only", ("lgpl-3-line",)),
    ("AGPL-3.0-or-later", ("agpl-3-grant", "gpl-hope", "agpl-see")),
    ("AGPL-3.0-or-later", ("agpl-3-grant",)),
    ("AGPL-3.0-only", ("agpl-3-line",)),
    ("MPL-2.0", ("mpl-2-grant", "mpl-2-copy")),
    ("MPL-2.0", ("mpl-2-grant", "mpl-2-copy-https")),
    ("MPL-2.0", ("mpl-2-grant",)),
    ("MPL-2.0", ("mpl-2-line",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("ISC", ("isc-line",)),
    ("ISC", ("isc-licensed",)),
    ("Unlicense", ("unlicense-grant", "unlicense-anyone")),
    ("Unlicense", ("unlicense-grant",)),
    ("Unlicense", ("unlicense-line",)),
    (RESERVED, ("all-rights",)),
    ("Apache-2.0", ("asf-contributed", "asf-notice", "asf-grant", "apache-copy", "apache-address",
                    "apache-disclaimer", "apache-see")),
    ("Apache-2.0", ("asf-contributed", "asf-notice", "asf-grant")),
    ("Apache-2.0", ("asf-grant",)),
)
# The rule number of lines that name their licence, alone or in an expression.
STATED_RULE = len(RULES)
STATED = re.compile(r"\W*SPDX-License-Identifier:[ \t]*(\(*ID\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*ID\)*)*)".replace(
    "ID", r"[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?"))

# A sentence ends at a stop and white space before a capital, or at an empty line
# or list mark; a single line break inside a notice is only wrapping.  The stop of
# "v. 2.0" ends none, nor does the colon before a stated licence.
SENTENCE_END = re.compile(r"(?<=[.:;!?])(?<!\bv\.)(?<!License-Identifier:)\s+(?=[\"'(]?[A-Z0-9*-])|\n\s*\n")
NOT_WORD = re.compile(r"[^a-z0-9.]+")
LIST_MARK = re.compile(r"^(?:[0-9]+\. |\* |- )")
# What marks a line of source code as a comment.
COMMENT_MARK = re.compile(r"(?m)^[ \t]*(?:#+|//+|/?\*+/?|;+|--+|%+)[ \t]*")


class Found(NamedTuple):
    licence: str
    rule: int
    sentence: int


def normalised(sentence: str) -> str:
    """Lower case, words only, with inner stops such as that of ``2.0``."""
    sentence = NOT_WORD.sub(" ", LIST_MARK.sub("", sentence.strip()).lower())
    return " ".join(filter(None, (w.strip(".") for w in sentence.split())))


KNOWN = {normalised(text): name for name, text in SENTENCES.items()}
BEGINNINGS = {" ".join(words[:n]) for words in map(str.split, KNOWN) for n in range(1, len(words) + 1)}


def unwrapped(lines: list[str]) -> Iterator[str]:
    """The lines, with those over which a known sentence is wrapped as one."""
    at = 0
    while at < len(lines):
        said, end, last = "", at, at + 1
        while end < len(lines):
            said = f"{said} {normalised(lines[end])}".strip()
            end += 1
            if said not in BEGINNINGS:
                break
            if said in KNOWN:
                last = end
        yield "\n".join(lines[at:last])
        at = last


def sentences_of(text: str) -> Iterator[str]:
    """Sentences, and the lines of those that no stop ends, in order, without comment marks."""
    for part in SENTENCE_END.split(COMMENT_MARK.sub("", text)):
        if "\n" in part and normalised(part) not in KNOWN:
            yield from unwrapped(part.split("\n"))
        elif part:
            yield part


def find_licences(text: str | None) -> list[Found]:
    """Matches in order, with the number of their first sentence."""
    known = []
    for n, sentence in enumerate(sentences_of(text or "")):
        if name := KNOWN.get(normalised(sentence)):
            known.append((n, name))
        elif stated := STATED.match(sentence):
            known.append((n, stated))
    found, at, names = [], 0, [name for _, name in known]
    while at < len(known):
        if isinstance(names[at], re.Match):
            found.append(Found(" ".join(names[at][1].split()), STATED_RULE, known[at][0]))
            at += 1
            continue
        for rule, (licence, wanted) in enumerate(RULES):
            if tuple(names[at:at + len(wanted)]) == wanted:
                found.append(Found(licence, rule, known[at][0]))
                at += len(wanted)
                break
        else:
            at += 1
    return [f for f, after in zip(found, [*found[1:], None])
            if f.licence != RESERVED or not after or after.licence == RESERVED or after.sentence > f.sentence + 1]


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licences``, an array of licence, rule and first sentence, to every row.

    The array is empty for texts without a known notice, NULL and empty ones
    among them.  Other columns pass through; one called ``licences`` is replaced.
    """
    kind = pa.list_(pa.struct([("licence", pa.string()), ("rule", pa.int32()), ("sentence", pa.int64())]))

    @F.arrow_udf("array<struct<licence string, rule int, sentence long>>")
    def licences(texts: pa.Array) -> pa.Array:
        return pa.array([[f._asdict() for f in find_licences(t.as_py())] for t in texts], kind)

    return docs.withColumn("licences", licences(F.col(text)))
