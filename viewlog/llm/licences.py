"""Recognise licences in documents by their sentences, with DataFrame functions only.

Every known licence sentence has an identifier.  A text becomes the sequence
of identifiers of the sentences it holds, and ordered rules turn sequences
into licences; a rule takes its sentences away from the rules after it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier and text of licence sentences, from the licences' published texts and notices.
#: A sentence holds no ``SENTENCE_END``; one that would is listed in parts.
#: ``{}`` stands for words that vary, such as a company's name.
NOTICES = {
    "ApacheUnder": "Licensed under the Apache License, Version 2.0",
    "ApacheLicensed": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "ApacheMayNot": "you may not use this file except in compliance with the License",
    "ApacheCopyAt": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "ApacheAsIs": 'Unless required by applicable law or agreed to in writing, software distributed under the License'
                  ' is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express'
                  ' or implied',
    "ApacheProject": "This project is licensed under the Apache License 2.0{}",
    "MitProject": "This project is licensed under the MIT License{}",
    "MitReleased": "Released under the MIT License",
    "MitLicensed": "Licensed under the MIT License",
    "MitGrant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
                ' associated documentation files (the "Software"), to deal in the Software without restriction,'
                " including without limitation the rights to use, copy, modify, merge, publish, distribute,"
                " sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
                " furnished to do so, subject to the following conditions",
    "MitNotice": "The above copyright notice and this permission notice shall be included in all copies or"
                 " substantial portions of the Software",
    "IscGrant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
                " is hereby granted, provided that the above copyright notice and this permission notice appear in"
                " all copies",
    "IscOlder": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is"
                " hereby granted, provided that the above copyright notice and this permission notice appear in all"
                " copies",
    "ZeroGrant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
                 " is hereby granted",
    "ZlibGrant": "Permission is granted to anyone to use this software for any purpose, including commercial"
                 " applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "BoostUnder": "Distributed under the Boost Software License, Version 1.0",
    "EclipseTerms": "This program and the accompanying materials are made available under the terms of the Eclipse"
                    " Public License {}2.0{}",
    "BsdGrant": "Redistribution and use in source and binary forms, with or without modification, are permitted"
                " provided that the following conditions are met",
    "BsdSource": "Redistributions of source code must retain the above copyright notice, this list of conditions and"
                 " the following disclaimer",
    "BsdBinary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions"
                 " and the following disclaimer in the documentation and/or other materials provided with the"
                 " distribution",
    "BsdNames": "Neither the name of {} may be used to endorse or promote products derived from this software without"
                " specific prior written permission",
    "Gpl2Line": "This work is licensed under the GNU General Public License, version 2",
    "Gpl3Line": "This work is licensed under the GNU General Public License, version 3",
    "MplForm": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CcByLine": "Licensed under CC BY 4.0",
    "CcBySaLine": "Licensed under CC BY-SA 4.0",
    "CcByNcLine": "Licensed under CC BY-NC 4.0",
    "CcByWork": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CcByNcWork": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CcBySaWork": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CcZeroWaive": "To the extent possible under law, {} all copyright and related or neighboring rights to {}",
    "UnlicenseFree": "This is free and unencumbered software released into the public domain",
}
#: Licence and the sentence identifiers that make it, most demanding first.
NOTICE_RULES = [
    ("Apache-2.0", ["ApacheLicensed", "ApacheMayNot", "ApacheCopyAt", "ApacheAsIs"]),
    ("Apache-2.0", ["ApacheLicensed", "ApacheMayNot"]),
    ("Apache-2.0", ["ApacheLicensed"]),
    ("Apache-2.0", ["ApacheUnder"]),
    ("BSD-3-Clause", ["BsdGrant", "BsdSource", "BsdBinary", "BsdNames"]),
    ("BSD-2-Clause", ["BsdGrant", "BsdSource", "BsdBinary"]),
    ("MIT", ["MitGrant", "MitNotice"]),
    ("MIT", ["MitReleased"]),
    ("MIT", ["MitLicensed"]),
    ("MIT", ["MitProject"]),
    ("Apache-2.0", ["ApacheProject"]),
    ("ISC", ["IscGrant"]),
    ("ISC", ["IscOlder"]),
    ("0BSD", ["ZeroGrant"]),
    ("Zlib", ["ZlibGrant"]),
    ("BSL-1.0", ["BoostUnder"]),
    ("EPL-2.0", ["EclipseTerms"]),
    ("GPL-3.0-only", ["Gpl3Line"]),
    ("GPL-2.0-only", ["Gpl2Line"]),
    ("MPL-2.0", ["MplForm"]),
    ("CC-BY-NC-4.0", ["CcByNcLine"]),
    ("CC-BY-NC-4.0", ["CcByNcWork"]),
    ("CC-BY-SA-4.0", ["CcBySaLine"]),
    ("CC-BY-4.0", ["CcByLine"]),
    ("CC-BY-4.0", ["CcByWork"]),
    ("CC-BY-SA-4.0", ["CcBySaWork"]),
    ("CC0-1.0", ["CcZeroWaive"]),
    ("Unlicense", ["UnlicenseFree"]),
]
#: GNU licences: short name, name in notices, and version as notices and as licence names write it.
GNU = [
    ("GPL", "GNU General Public License", "2", "2.0"), ("GPL", "GNU General Public License", "3", "3.0"),
    ("LGPL", "GNU Library General Public License", "2", "2.0"),
    ("LGPL", "GNU Lesser General Public License", "2.1", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3", "3.0"),
    ("AGPL", "GNU Affero General Public License", "3", "3.0"),
]


def gnu_notices() -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """Sentences and rules of the notices that all GNU licences share.

    A notice names the version before or after the publisher, with or without
    "any later version", and as one sentence or as two.
    """
    sentences, rules = {}, []
    for short, name, version, full in GNU:
        grant = "you can redistribute it and/or modify it under the terms of the"
        publisher = "as published by the Free Software Foundation"
        later = f"either version {version} of the License, or (at your option) any later version"
        terms, own = name.replace(" ", "") + "Terms", f"{short}{full}"
        sentences |= {
            terms: f"{grant} {name} {publisher}",
            f"Later{version}": later, f"Version{version}": f"version {version} of the License",
            f"{own}Later": f"{grant} {name} {publisher}, {later}",
            f"{own}Version": f"{grant} {name} {publisher}, version {version} of the License",
            f"{own}Short": f"{grant} {name} {publisher}, version {version}",
            f"{own}Before": f"{grant} {name} version {version} {publisher}",
            f"{own}Only": f"{grant} {name} version {version} only {publisher}",
        }
        rules += [(f"{short}-{full}-or-later", ids) for ids in ([f"{own}Later"], [terms, f"Later{version}"])]
        rules += [(f"{short}-{full}-only", ids) for ids in (
            [f"{own}Version"], [terms, f"Version{version}"], [f"{own}Short"], [f"{own}Before"], [f"{own}Only"])]
    return sentences, rules


def declared_names(licences: set[str]) -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """A sentence and a rule for each licence that a file declares by name alone; older names count too."""
    names = {name: name for name in licences} | {
        name.removesuffix("-only"): name for name in licences if name.endswith("-only")}
    return ({f"Declared:{name}": f"SPDX-License-Identifier: {name}" for name in sorted(names)},
            [(names[name], [f"Declared:{name}"]) for name in sorted(names)])


GNU_NOTICES, GNU_RULES = gnu_notices()
DECLARED, DECLARED_RULES = declared_names({name for name, _ in NOTICE_RULES + GNU_RULES})
SENTENCES = NOTICES | GNU_NOTICES | DECLARED
RULES = NOTICE_RULES + GNU_RULES + DECLARED_RULES
#: Every sentence above holds one of these, so other texts need no splitting.
SIGNAL = r"(?i)licen[sc]e|redistribut|permission|copyright|public domain"
#: Licence names that a file declares, joined by OR, AND and WITH.
DECLARATION = r"(?i)SPDX-License-Identifier:[ \t]*([^\n]+)"
#: Line starts of comments, which interrupt a sentence that runs over lines.
COMMENT = r"(?m)^[ \t]*(?:/?\*+/?|//+|#+|;+|<!--|--|%+)[ \t]*"
#: A line that states who holds the copyright; it often has no full stop before the notice.
HOLDER = r"(?im)^[ \t]*(?:copyright|\(c\)|©)[^\n]*[0-9]{4}[^\n]*$"
#: Ends of sentences and numbered conditions: "Version 2.0", "v. 2.0" and "Films Inc. nor" hold none.
SENTENCE_END = (r"(?<!\bv)(?!(?<=\b(?i:inc|ltd|co|corp))\.\s+[a-z])[.;:!?]+[\"')\]]*(?=\s|$)|,\s*(?=you may not)|\n\s*\n"
                r"|(?m)^\s*(?:\(?[0-9a-z][.)]|[*\-])\s+")


def normalised(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces between."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def identifiers(parts: Column, sentences: dict[str, str]) -> Column:
    """Identifiers of the known ones among ``parts``, in order."""
    fixed = [F.struct(normalised(F.lit(text)), F.lit(name)) for name, text in sentences.items() if "{}" not in text]
    names = F.map_from_entries(F.array(*fixed)) if fixed else F.create_map().cast("map<string,string>")
    varying = {name: [re.sub("[^a-z0-9]+", " ", piece.lower()).strip() for piece in text.split("{}")]
               for name, text in sentences.items() if "{}" in text}

    def name_of(part: Column) -> Column:
        """Fixed sentences first; a varying one is tried only where its first words are there."""
        found = F.element_at(names, part)
        for name, pieces in varying.items():
            pattern = "^" + r"\b.*\b".join(pieces) + "$"
            found = F.coalesce(found, F.when(part.startswith(pieces[0]) & part.rlike(pattern), F.lit(name)))
        return found

    return F.filter(F.transform(F.transform(parts, normalised), name_of), lambda name: name.isNotNull())


def recognise_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                       rules: list[tuple[str, list[str]]] = RULES, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The licences that each document's sentences state.

    Returns a row per row of ``docs``: the id, ``sentence_ids`` in order of
    appearance and ``licences``, each once, sorted.  Sentences are sought
    across lines, since a notice may be wrapped, and then as whole lines,
    since one may follow text without a full stop, and last in the licence
    names that a file declares.  Case, punctuation and comment marks do
    not matter.  Null and empty texts have none.  Other columns are ignored.
    """
    text = F.regexp_replace(F.regexp_replace(F.col(text_col), COMMENT, " "), HOLDER, "$0\n\n")
    text = F.regexp_replace(text, r"(GPL-[0-9.]+)\+", "$1-or-later")
    wrapped = identifiers(F.split(text, SENTENCE_END), sentences)
    lines = identifiers(F.split(text, r"\n"), sentences)
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(DECLARATION)),
                                  lambda stated: F.split(stated, r"(?i)\s+(?:or|and|with)\s+|[()]")))
    declared = identifiers(F.transform(names, lambda name: F.concat(F.lit("SPDX-License-Identifier: "), name)), sentences)
    none = F.array().cast("array<string>")
    # Sentences of a caller may hold no signal word; then every text is split.
    signalled = all(re.search(SIGNAL, sentence) for sentence in sentences.values())
    found = docs.select(F.col(id_col).alias("id"), F.when(
        F.col(text_col).rlike(SIGNAL) if signalled else F.col(text_col).isNotNull(),
        F.struct(wrapped.alias("wrapped"), F.concat(lines, declared).alias("others"))).alias("found"))
    ids = F.concat("found.wrapped", F.array_except("found.others", "found.wrapped"))
    known = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(f" {'  '.join(needed)} ").alias("needed"))
                      for name, needed in rules])
    begin = F.struct(F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" ")).alias("left"), none.alias("licences"))

    def apply(state: Column, rule: Column) -> Column:
        return F.when(F.contains(state["left"], rule["needed"]),
                      F.struct(F.replace(state["left"], rule["needed"], F.lit(" | ")).alias("left"),
                               F.array_append(state["licences"], rule["licence"]).alias("licences"))).otherwise(state)

    licences = F.aggregate(known, begin, apply, lambda state: F.array_sort(F.array_distinct(state["licences"])))
    return (found.select(F.col("id").alias(id_col), F.coalesce(ids, none).alias("sentence_ids"))
            .withColumn("licences", F.when(F.size("sentence_ids") > 0, licences).otherwise(none)))
