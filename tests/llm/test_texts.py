"""Operations on the words of documents, against plain versions and odd rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from viewlog.llm.decontamination import find_passages
from viewlog.llm.licences import recognise_licences
from viewlog.llm.near_duplicates import near_duplicates
from viewlog.llm.packing import cut_documents, pack_documents, packing_patterns
from viewlog.llm.token_counts import count_section_tokens, encoding, token_bytes

DOCS = "doc_id bigint, text string, spans string, bucket string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, texts):
    """Made-up documents, with extra columns whose names the operations also use."""
    return spark.createDataFrame([(n, t, "a", "b") for n, t in enumerate(texts)], DOCS)


def words(seed: int, count: int, kinds: int = 400) -> list[str]:
    return [f"w{n}é" for n in np.random.default_rng(seed).integers(0, kinds, count)]


def test_passages_equal_brute_force(spark):
    items = [" ".join(words(n, 25, 12)) for n in range(20)] + ["Short one", "solo", "", None]
    texts = [" ".join(words(n, 60, 12)) for n in range(40)] + [items[0].upper().replace("É", "é"), "a, SHORT-one!", "", None]
    texts += texts[-4:]
    bench = spark.createDataFrame([(n, t) for n, t in enumerate(items)], "item_id bigint, text string")
    split = lambda t: [w.lower() for w in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    for passes in (10, 1_000_000):
        found = {}
        for r in find_passages(documents(spark, texts), bench, window=4, words_per_pass=passes * 10).collect():
            found[r["doc_id"]] = (r["n_words"], {w for s in r["spans"] for w in range(s["start"], s["end"])}, r["items"])
        for n, text in enumerate(texts):
            own, hit, ids = split(text), set(), set()
            for item, pattern in enumerate(map(split, items)):
                size = min(4, len(pattern))
                windows = {tuple(pattern[k:k + size]) for k in range(len(pattern) - size + 1)} if size else set()
                for k in range(len(own) - size + 1):
                    if tuple(own[k:k + size]) in windows:
                        hit |= set(range(k, k + size))
                        ids.add(str(item))
            assert found[n] == (len(own), hit, sorted(ids))
    assert find_passages(documents(spark, texts).limit(0), bench).count() == 0


def test_packing_holds_every_token_once(spark):
    texts = [" ".join(words(n, 40 * n)) for n in range(30)] + ["", None, "It's ＡΣ 日本 a\x1cb"]
    texts += ["one<|endoftext|>two <|startoftext|> three", "<|endoftext|>", "<|ENDOFTEXT|> <|end|>"] + ["same text"] * 50
    docs = documents(spark, texts)
    rows = pack_documents(docs, length=256, rows_per_part=10).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for n, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[n], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= total / 256 * 1.1 + 1
    assert pack_documents(docs.limit(0)).count() == 0
    assert cut_documents(docs.limit(0)).count() == 0


def test_section_tokens_add_up_to_the_whole_text(spark):
    texts = ["One line.\n\n  Another é日本 line\nlast", "", None, "\n", "x" * 5000]
    rows = count_section_tokens(documents(spark, texts)).collect()
    whole = {r["doc_id"]: r["tokens"] for r in count_section_tokens(documents(spark, texts), separator="\0").collect()}
    for n, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == n), key=lambda r: r["section"])
        if text is None:
            assert not own
            continue
        assert sum(r["tokens"] for r in own) == whole[n]
        assert "".join(text[r["start"]:r["start"] + r["length"]] for r in own) == text


def test_near_copies_equal_brute_force(spark):
    texts = []
    for group in range(12):
        base = words(group, 120)
        for copy in range(group + 1):
            changed = list(base)
            for at in np.random.default_rng(copy).integers(0, 120, copy):
                changed[at] = f"new{copy}"
            texts.append(" ".join(changed))
    texts += ["two words", "Two words", "two words", "", "", None, None, "!!!"]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := WORD.findall((t or "").lower())) else set()
            for t in texts]
    parent = list(range(len(texts)))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in range(len(texts)):
        for b in range(a):
            common = len(sets[a] & sets[b])
            same = texts[a] is not None and texts[a] == texts[b]
            if same or common and common >= 0.8 * len(sets[a] | sets[b]):
                one, two = sorted((root(a), root(b)))
                parent[two] = one
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == {n: root(n) for n in range(len(texts))}
    assert near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_licences(spark):
    notice = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at"""
    texts = [notice, "text without a stop\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.\nLICENSED UNDER"
             " THE MIT LICENSE!", "no licence here", "", None]
    found = [r["licences"] for r in recognise_licences(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [["Apache-2.0"], ["MIT"], ["CC-BY-NC-4.0", "MIT"], [], [], []]


def test_published_licence_headers_wrapped_in_comments(spark):
    gpl = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
    headers = {
        "GPL-3.0-or-later": gpl.format(":", ",", 3),
        "GPL-2.0-or-later": gpl.format(";", ";", 2),
        "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
        "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0""",
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.""",
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
        "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
        "Unlicense": "This is free and unencumbered software released into the public\ndomain.",
    }
    texts = [f"{first}Copyright (C) 2020 A. Author\n{mark}\n{mark}" + header.replace("\n", f"\n{mark}") + f"\n{last}"
             for header in headers.values() for first, mark, last in [("# ", "# ", "import os"), ("/* ", " * ", " */")]]
    found = [r["licences"] for r in recognise_licences(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [[name] for name in headers for _ in range(2)]


GNU_HEADER = """This {} is free software; you can redistribute it and/or
modify it under the terms of the GNU {}
License {}

This is distributed in the hope that it will be useful."""
FOUNDATION = "as published by the Free Software\nFoundation"
STATED = {
    "LGPL-2.1-or-later": GNU_HEADER.format("library", "Lesser General Public", FOUNDATION + "; either\nversion 2.1 of the"
                                           " License, or (at your option) any later version."),
    "AGPL-3.0-or-later": GNU_HEADER.format("program", "Affero General Public", FOUNDATION + ", either version 3 of the\n"
                                           "License, or (at your option) any later version."),
    "GPL-2.0-only": GNU_HEADER.format("program", "General Public", "version 2 " + FOUNDATION + "."),
    "GPL-3.0-only": GNU_HEADER.format("program", "General Public", FOUNDATION + ", version 3 of the License."),
    "LGPL-3.0-only": GNU_HEADER.format("library", "Lesser General Public", FOUNDATION + "; version 3 of the License."),
    "Zlib": """Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "EPL-2.0": """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "CC0-1.0": """To the extent possible under law, the author has waived all copyright
and related or neighboring rights to this work.""",
    "MIT": "This project is licensed under the MIT License - see the [LICENSE](LICENSE.md) file for details.",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

 * Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
 * Neither the name of Example Films Inc. nor the names of its contributors may
   be used to endorse or promote products derived from this software without
   specific prior written permission.""",
}


def test_licences_equal_those_put_into_texts(spark):
    """Notices shuffled among other sentences; each text must state exactly the licences dealt to it."""
    random = np.random.default_rng(5)
    texts, dealt = [], []
    for n in range(60):
        names = [str(name) for name in random.choice(list(STATED), n % 4, replace=False)]
        blocks = [STATED[name] for name in names] + ["The licence of a film is not a permission.", "Copyright 2020 A. Author"]
        random.shuffle(blocks)
        comment = ["", "# ", " * ", "// "][n % 3 if "BSD-3-Clause" in names else n % 4]
        texts.append("\n\n".join(blocks).replace("\n", "\n" + comment))
        dealt.append(sorted(names))
    for name, text in STATED.items():
        texts.append(f"Copyright (c) 2020 Example Films Inc.\n{text}" if len(texts) % 2 else f"(C) 1999 A. Author\n{text}")
        dealt.append([name])
    found = [r["licences"] for r in recognise_licences(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == dealt


def test_declared_licence_names(spark):
    names = {"// SPDX-License-Identifier: GPL-2.0": ["GPL-2.0-only"], "# SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
             "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */": ["Apache-2.0", "MIT"],
             "<!-- SPDX-License-Identifier: LGPL-2.1-only WITH some-exception -->": ["LGPL-2.1-only"],
             "SPDX-License-Identifier: Unheard-Of": [], "SPDX-License-Identifier:": [], "MIT": []}
    found = recognise_licences(documents(spark, [f"import os\n{text}\nx = 1" for text in names])).orderBy("doc_id").collect()
    assert [r["licences"] for r in found] == list(names.values())


def test_own_licence_sentences_on_odd_texts(spark):
    """Sentences of a caller count without any of the usual words; very long and repeated texts and no rows work."""
    own = {"House": "Films of this house may be shown by {} on Sundays", "Free": "Show it"}
    rules = [("House-1", ["House"]), ("Free-1", ["Free"])]
    long = "filler words. " * 150_000 + "Show it!"
    texts = ["Films of this house may be shown by anybody, anywhere on Sundays. Show it.", long, long, "", None, "Show it now"]
    found = recognise_licences(documents(spark, texts), own, rules).orderBy("doc_id").collect()
    assert [r["licences"] for r in found] == [["Free-1", "House-1"], ["Free-1"], ["Free-1"], [], [], []]
    assert recognise_licences(documents(spark, texts).limit(0)).count() == 0


def test_section_tokens_of_long_white_space(spark):
    """Runs too long for the encoder's own rules give the tokens of shorter ones."""
    coder, spaces, sizes = encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for gap in (" " * 20_000, "\n" * 10_001, "\t \n" * 5_000, "\x1c" + " " * 12_000, "　" * 11_000):
        for text in (f"one{gap}two", gap, f"{gap}x", f"one {gap}"):
            assert token_bytes(text, path).tolist() == sizes[coder.encode_to_numpy(text)].tolist()
    long = f"one{' ' * 1_200_000}two\n" + "\n" * 1_200_000
    rows = count_section_tokens(documents(spark, [long])).agg({"length": "sum", "tokens": "sum"}).first()
    assert rows["sum(length)"] == len(long) and rows["sum(tokens)"] > 0


def test_pieces_go_into_the_roomiest_pattern():
    # The least room that fits would put 3 beside 6.
    assert sorted(packing_patterns({6: 1, 5: 1, 3: 1}, 10)) == [((5, 3), 1), ((6,), 1)]
    assert packing_patterns({4: 5}, 10) in ([((4, 4), 2), ((4,), 1)], [((4,), 1), ((4, 4), 2)])
    assert packing_patterns({}, 10) == []
