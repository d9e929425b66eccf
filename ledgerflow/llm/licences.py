"""Licence scan: known licence sentences, then ordered rules over their sequence.

A text's sentences are normalised and mapped to short identifiers; the sequence of these is
held against rules, the most specific first. The whole scan is one expression a row, so it
needs no shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

#: Licences that a file may name by an SPDX identifier alone.
SPDX = ("0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0",
        "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later",
        "MIT", "MPL-2.0", "Unlicense", "Zlib")

#: What stands for a name of up to ``NAME_WORDS`` words in a known sentence.
NAME, NAME_WORDS = "<name>", 15

#: Known sentences by identifier, as their licences write them.
SENTENCES = {
    "mit-short": "Released under the MIT License.",
    "mit-terms": "This project is licensed under the terms of the MIT license.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of <name> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-copy": "You should have received a copy of the GNU General Public License along with this program.",
    "gpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-copy": "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "lgpl21-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "agpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "boost-short": "Distributed under the Boost Software License, Version 1.0.",
    "public-domain": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    **{f"spdx-{licence}": f"SPDX-License-Identifier: {licence}" for licence in SPDX},
}

#: Rules in the order in which they are tried: a licence, and the sentences that must follow one another.
RULES = (
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    ("MIT", "mit-grant mit-notice as-is"),
    ("MIT", "mit-grant mit-notice"),
    ("ISC", "isc-grant"),
    ("Apache-2.0", "apache-grant apache-copy"),
    ("Apache-2.0", "apache-grant"),
    ("GPL-3.0-or-later", "gpl3-grant gpl-copy"),
    ("GPL-3.0-or-later", "gpl3-grant"),
    ("GPL-2.0-or-later", "gpl2-grant gpl-copy"),
    ("GPL-2.0-or-later", "gpl2-grant"),
    ("MIT", "mit-short"),
    ("MIT", "mit-terms"),
    ("Apache-2.0", "apache-short"),
    ("GPL-3.0-only", "gpl3-short"),
    ("CC-BY-4.0", "cc-by-short"),
    ("CC-BY-NC-4.0", "cc-by-nc-short"),
    ("CC-BY-SA-4.0", "cc-by-sa-short"),
    ("CC-BY-4.0", "cc-by-work"),
    ("CC-BY-NC-4.0", "cc-by-nc-work"),
    ("MPL-2.0", "mpl-grant mpl-copy"),
    ("MPL-2.0", "mpl-grant"),
    ("LGPL-2.1-or-later", "lgpl21-grant"),
    ("AGPL-3.0-or-later", "agpl3-grant"),
    ("BSL-1.0", "boost-short"),
    ("Unlicense", "public-domain"),
    ("Zlib", "zlib-grant"),
    *((licence, f"spdx-{licence}") for licence in SPDX),
)

#: Every known sentence has one of these words, so other texts need no closer look.
CUES = ("licen", "copyright", "permi", "software", "distribut")


def normalise(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences in order.

    A known sentence starts where a line or sentence does, ends where one does, and may be
    wrapped over lines, with comment marks or blank lines between its words. Names within known
    sentences are replaced by a word of their own first.
    """
    known = F.create_map(*(F.lit(x) for name, sentence in SENTENCES.items() for x in (normalise(sentence), name)))
    # Of sentences that start alike, the longest counts.
    longest_first = sorted(map(normalise, SENTENCES.values()), key=len, reverse=True)
    pattern = "(?m)^ ?(" + "|".join(longest_first).replace(" ", r"[ \n]+") + ") ?$"
    lines = F.regexp_replace(F.regexp_replace(F.lower(text), r"(?<=[.!?:])\s+", "\n"), r"[^a-z0-9\n]+", " ")
    gap = r"[ \n]+"
    for before, after in (map(normalise, sentence.split(NAME)) for sentence in SENTENCES.values() if NAME in sentence):
        # Five words after the name tell where it ends.
        around = [f"({words.replace(' ', gap)})" for words in (before, " ".join(after.split()[:5]))]
        lines = F.regexp_replace(lines, rf"{around[0]}{gap}(?:[a-z0-9]+{gap}){{0,{NAME_WORDS}}}?{around[1]}", f"$1 {normalise(NAME)} $2")
    return F.transform(F.regexp_extract_all(lines, F.lit(pattern), F.lit(1)), lambda s: F.element_at(known, F.regexp_replace(s, r"[ \n]+", " ")))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Find the licences that each text states: ``doc_id, sentences, licences, unresolved``.

    ``sentences`` are the identifiers found, in order, ``licences`` the distinct licences in
    the order of the rules, and ``unresolved`` counts known sentences that no rule accounts
    for, such as a disclaimer alone. A text without known sentences, an empty or a null text
    has empty lists and 0. Repeated rows are scanned alike; other columns are ignored.
    """
    found = F.when(F.col("text").rlike("(?i)" + "|".join(CUES)), _sentence_ids(F.col("text"))).otherwise(F.array().cast("array<string>"))
    listed = docs.select("doc_id", F.coalesce(found, F.array().cast("array<string>")).alias("sentences"))
    rules = F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit("".join(f" <{name}> " for name in names.split())).alias("names")) for licence, names in RULES))
    start = F.struct(F.array_join(F.transform("sentences", lambda name: F.concat(F.lit(" <"), name, F.lit("> "))), "").alias("rest"),
                     F.array().cast("array<string>").alias("licences"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.instr(state["rest"], rule["names"]) > 0
        # A mark stays where sentences were taken, so that those around it do not become neighbours.
        return F.when(hit, F.struct(F.replace(state["rest"], rule["names"], F.lit(" | ")).alias("rest"), F.array_union(state["licences"], F.array(rule["licence"])).alias("licences"))).otherwise(state)

    matched = listed.withColumn("_state", F.when(F.size("sentences") > 0, F.aggregate(rules, start, apply)))
    return matched.select("doc_id", "sentences", F.coalesce("_state.licences", F.array().cast("array<string>")).alias("licences"),
                          F.coalesce(F.regexp_count("_state.rest", F.lit("<")), F.lit(0)).alias("unresolved"))
