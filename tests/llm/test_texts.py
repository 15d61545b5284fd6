"""Corpus operators against plain-Python statements of what they find, odd rows included."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import bpe, decontamination, language, licenses, line_spread, near_duplicates, secret_ledger
from tidemark.llm.jobs import tokenizer_file
from tidemark.llm.store import new_path

SCHEMA = "doc_id long, text string, source string, id string, row string, n_words int, key_a string, score double"


def table(spark, texts, sites=None):
    """Documents numbered from 1, with extra columns whose names operators use themselves."""
    rows = [(i, t, sites[i - 1] if sites else "a", "x", "x", 7, "x", 0.5) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def words(n, seed):
    chances = random.Random(seed)
    return [f"w{chances.randrange(5000)}" for _ in range(n)]


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    texts = [None, "", "  \n", "one two", "ONE  two", "one two three", " ".join(words(20_000, 1))]
    for family in range(6):
        base = words(120, 100 + family)
        for copy in range(12):
            chances, changed = random.Random(copy), list(base)
            for _ in range(copy % 5):
                changed[chances.randrange(len(changed))] = f"x{family}-{copy}-{chances.random()}"
            texts.append(" ".join(changed))
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 4)  # several blocks per group
    sets = [shingles(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicates(table(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i + 1, len(s), group[i] + 1, group[i] == i) for i, s in enumerate(sets)}
    left = near_duplicates.without_near_duplicates(table(spark, texts))
    assert left.columns == table(spark, []).columns
    assert {r.doc_id for r in left.collect()} == {g + 1 for g in group}


def test_near_dedup_stage_links_from_four_fifths_on(spark):
    base = words(104, 3)  # 100 shingles, of which changing the last k words changes k
    texts = [" ".join(base), " ".join(base[:-11] + words(11, 4)), " ".join(base[:-12] + words(12, 5))]
    a, b, c = map(shingles, texts)
    assert [round(len(a & x) / len(a | x), 3) for x in (b, c)] == [0.802, 0.786]
    documents = table(spark, texts)
    assert {r.doc_id for r in corpus_pipeline.near_dedup(spark, documents, "").collect()} == {1, 3}
    assert near_duplicates.without_near_duplicates(documents).count() == 3


def test_near_duplicates_of_repeated_and_null_ids(spark):
    rows = [(5, "a b c d e f g"), (5, "a b c d e f g"), (None, "a b c d e f g"), (7, "other words"), (None, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 5), (5, 5), (5, 5), (7, 7)]


def test_one_row_of_each_group_stays(spark):
    same, close = " ".join(words(60, 1)), " ".join(words(60, 1)[:-1] + ["end"])
    rows = [(5, same), (5, same), (5, close), (6, same), (None, "no id here"), (None, "no id here"), (None, "NO id here"),
            (7, None), (7, None), (8, "alone")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in near_duplicates.without_near_duplicates(documents).collect()]
    assert sorted(r[0] or 0 for r in left) == [0, 5, 7, 7, 8]
    assert set(left) <= set(rows)
    assert near_duplicates.near_duplicates(documents).where("kept").count() == len(left)


def test_stages_judge_each_text_under_a_repeated_or_null_id(spark):
    quoted = " ".join(words(30, 1))
    rows = [(1, "first text of five words"), (5, "first text of five words"), (5, "another one"), (5, quoted), (5, None),
            (None, quoted), (None, "another one"), (7, "123 !")]
    documents = spark.createDataFrame(rows, "doc_id int, text string").withColumn("key_a", F.lit("x"))
    bench = spark.createDataFrame([(1, quoted)], "item_id long, text string")

    def left(found):
        assert found.columns == documents.columns
        return {(r.doc_id, r.text) for r in found.collect()}

    assert left(near_duplicates.without_near_duplicates(documents)) == set(rows) - {rows[1], rows[5], rows[6]}
    assert left(decontamination.without_contaminated(documents, bench)) == set(rows) - {rows[3], rows[5]}
    model = language.LanguageModel(["en"], language.Cells(np.zeros(language.BUCKETS + 2, int), np.zeros(0, int)), np.zeros(0), 1.0)
    assert left(language.without_unknown_languages(documents, model)) == set(rows) - {rows[4], rows[7]}


def contaminated(text, items):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    doc, hit, names = re.findall(pattern, lower(text)), set(), set()
    for name, item in items:
        w = re.findall(pattern, lower(item))
        n = min(13, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(doc) - n + 1):
            if tuple(doc[i:i + n]) in windows:
                hit.update(range(i, i + n))
                names.add(str(name))
    return len(doc), len(hit), sorted(names)


def test_contamination_matches_every_window(spark):
    items = [(1, " ".join(words(40, 1))), (2, " ".join(words(13, 2))), (3, "Short item here"), (4, "ça-va"), (5, None),
             (6, " , "), (1, " ".join(words(40, 1))), (10, "w1 " * 30)]
    w = words(40, 1)
    texts = [None, "", "...", " ".join(words(200, 9) + w[5:30] + words(50, 8)), " ".join(w[:12]), " ".join(w[3:16]),
             "x short-ITEM, here. y", "ÇA VA", "ça va", "w1 " * 14, " ".join(words(13, 2)[:12]),
             " ".join(w[20:33] + w[:13]), " ".join(words(30_000, 3) + w[:14])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"])
             for r in decontamination.contamination(table(spark, texts), bench).collect()}
    assert found == {i: contaminated(t, items) for i, t in enumerate(texts, 1)}
    none = decontamination.contamination(table(spark, texts), bench.limit(0))
    assert none.agg(F.sum("n_hit")).first()[0] == 0


def test_spread_lines_go_except_for_the_first(spark):
    sites = [f"s{i}" for i in range(12)]
    texts = [f"own line {i}\n Shared line \n\nnine {'x' if i < 9 else i}" for i in range(12)]
    extra = [None, "", "Shared line", "plain\n"]
    left = {r.doc_id: r.text for r in
            line_spread.without_spread_lines(table(spark, texts + extra, sites + [None, "s1", "s2", "s3"])).collect()}
    expected = {i + 1: t if i == 0 else t.replace(" Shared line \n", "") for i, t in enumerate(texts)}
    assert left == expected | {13: None, 14: "", 16: "plain\n"}  # 15 was nothing but boilerplate


def test_long_passages_go_from_the_second_site_on(spark):
    long, one_site, short = (" ".join(words(n, n)) for n in (51, 52, 50))
    texts = [f"a\n{long}\n{short}", f"b\n{one_site}", f"c\n  {long}\n{short}", f"d\n{one_site}", f"e\n{long}"]
    left = line_spread.without_spread_lines(table(spark, texts, ["s1", "s1", "s2", "s1", None])).collect()
    assert {r.doc_id: r.text for r in left} == {1: texts[0], 2: texts[1], 3: f"c\n{short}", 4: texts[3], 5: "e"}


def test_encoding_equals_the_tokenizers_library(spark):
    chances = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzABC 'éßñÉΣσ汉字🙂\t\n\u0085 İ0123!?.-—́"
    texts = ["".join(chances.choices(letters, k=chances.randrange(80))) for _ in range(300)]
    texts += [None, "", " \n", "<|endoftext|> a<|startoftext|>B", "I'LL don't", "haha" * 3000, "!" * 2000, "ΑΣ"]
    library = Tokenizer.from_file(tokenizer_file())
    both = bpe.encode(table(spark, texts), tokenizer_file(), decoded=True)
    rows = both.collect()
    assert bpe.decode(both.drop("decoded"), tokenizer_file()).collect() == rows
    for row in rows:
        ids = library.encode(texts[row.doc_id - 1] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert len(rows) == len(texts)


# Credentials in these texts are made up for the test.
SECRETS = ["no match", None, "", 'é🙂 password = "abcdef123" token=abc secret=token:abcdefgh', "AKIA" + "Q7" * 9 + " AKIAQ",
           "API_KEY:" + "0123456789abcdef" * 2, "hex " + "ab" * 12 + "\n" + "cd" * 11, "token=aaaaaa " * 500]


def test_secrets_match_their_patterns_and_are_scanned_once(spark):
    versions, ledger = table(spark, SECRETS + SECRETS[3:4]), new_path(spark, "ledger")
    found = {r.doc_id: [(f.kind, f.start, f.end) for f in r.findings]
             for r in secret_ledger.find_secrets(versions, ledger).collect()}
    kinds = list(secret_ledger.RULES)
    for i, text in enumerate(SECRETS + SECRETS[3:4], 1):
        expected = [(m.start(), kinds.index(k), k, m.end()) for k, rule in secret_ledger.RULES.items()
                    for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m.group(rule.group)) >= rule.least]
        assert found[i] == [(k, start, end) for start, _, k, end in sorted(expected)]
    assert secret_ledger.read_ledger(spark, ledger).count() == len({t or "" for t in SECRETS})
    more = secret_ledger.find_secrets(table(spark, SECRETS + ["new text"]), ledger)
    assert more.count() == len(SECRETS) + 1
    assert secret_ledger.read_ledger(spark, ledger).count() == len({t or "" for t in SECRETS}) + 1
    changed = secret_ledger.RULES | {"hex": secret_ledger.Rule(2, "[0-9a-f]{30,}")}
    secret_ledger.find_secrets(table(spark, SECRETS), ledger, changed)
    last = secret_ledger.read_ledger(spark, ledger).where("array_contains(scanned, 'hex@2')").select("scanned").collect()
    assert [r.scanned for r in last] == [["hex@2"]] * len({t or "" for t in SECRETS})


@pytest.mark.parametrize(("text", "expected"), [
    ("Some words.\nReleased under the MIT License.\nMore.", ["MIT"]),
    ("Licensed under the Apache License,\nVersion 2.0. Licensed under CC BY-NC 4.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
    ("GNU General Public License, version 3, or (at your option) any later version.", ["GPL-3.0-or-later"]),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software. The above copyright "
     "notice and this permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT "
     "WARRANTY OF ANY KIND.", ["MIT"]),
    ("// SPDX-License-Identifier: MIT\n// Copyright Example", ["MIT"]),
    ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR EPL-2.0) */", ["GPL-2.0-only", "EPL-2.0"]),
    ("<!-- SPDX-License-Identifier: Apache-2.0-->\nLicensed under the Apache License 2.0.", ["Apache-2.0"]),
    ("Licensed under the MIT license and the Apache License, Version 2.0", ["Apache-2.0", "MIT"]),
    ("Available under MIT or the 3-clause BSD license.", ["MIT", "BSD-3-Clause"]),
    ("Released under the Apache License, v. 2.0, and the MPL v2.0.", ["Apache-2.0", "MPL-2.0"]),
    ("Not released under the MIT License.", []),
    ("It is not licensed under the GNU General Public License version 3, but under the MIT License.", ["MIT"]),
    ("DO NOT EDIT\nReleased under the MIT License", ["MIT"]),
    ("The MIT License is short.", []), ("The commit was released under pressure.", []),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n", ["GPL-3.0"]),
    ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
    ("All rights reserved; no licence.", []), (None, []), ("", []),
])
def test_licenses(spark, text, expected):
    assert licenses.find_licenses(table(spark, [text])).first().licenses == expected


GNU = ("This program is free software{0} you can redistribute it and/or modify\nit under the terms of the GNU {1} as published "
       "by\nthe Free Software Foundation{2} either version {3} of the License, or\n(at your option) any later version.\n\n"
       "This program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied "
       "warranty of\nMERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\nGNU {1} for more details.\n")
BSD = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
       "following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, this\n"
       "   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above "
       "copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n   and/or other "
       "materials provided with the distribution.\n\n{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "
       "\"AS IS\"\nAND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.\n")
NOTICES = {
    "GPL-2.0-or-later": GNU.format(";", "General Public License", ";", "2"),
    "GPL-3.0-or-later": GNU.format(":", "General Public License", ",", "3"),
    "LGPL-2.0-or-later": GNU.format(";", "Library General Public License", ";", "2"),
    "LGPL-2.1-or-later": GNU.format(";", "Lesser General Public License", ";", "2.1"),
    "LGPL-3.0-or-later": GNU.format(":", "Lesser General Public License", ",", "3"),
    "AGPL-3.0-or-later": GNU.format(":", "Affero General Public License", ",", "3"),
    "GPL-2.0-only": "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General "
                    "Public License version 2 as\npublished by the Free Software Foundation.\n",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal\nin the Software without restriction, subject to the following "
           "conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial "
           "portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED. "
           "IN NO EVENT SHALL THE\nAUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER\nLIABILITY.\n",
    "BSD-2-Clause": BSD.format(""),
    "BSD-3-Clause": BSD.format("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to "
                               "endorse or promote products derived from\n   this software without specific prior written "
                               "permission.\n\n"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in compliance "
                  "with the License.\n",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
               "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.\n",
}


def test_whole_licence_texts_state_their_version_alone(spark):
    """Their headings, with the other licence that some mention and the sample notice at their end."""
    other = "They refer to the ordinary GNU General Public License, version 2, instead of to this License.\n\n"
    texts = {
        "GPL-2.0": f"GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n{NOTICES['GPL-2.0-or-later']}",
        "GPL-3.0": f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\n{NOTICES['GPL-3.0-or-later']}",
        "AGPL-3.0": f"GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n\n{NOTICES['AGPL-3.0-or-later']}",
        "LGPL-2.1": f"GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999\n\n{other}{NOTICES['LGPL-2.1-or-later']}",
    }
    found = licenses.find_licenses(table(spark, list(texts.values()))).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [[name] for name in texts]


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
def test_standard_notices_plain_and_in_comments(spark, mark):
    texts = [re.sub("^", mark, notice, flags=re.M) for notice in NOTICES.values()]
    found = licenses.find_licenses(table(spark, [*texts, texts[0] * 2])).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [[name] for name in [*NOTICES, next(iter(NOTICES))]]
    assert not any(r.unmatched for r in found)


def test_empty_tables(spark):
    empty, bench = table(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert decontamination.contamination(empty, bench).count() == 0
    assert line_spread.without_spread_lines(empty).count() == 0
    assert bpe.encode(empty, tokenizer_file()).count() == 0
    assert secret_ledger.find_secrets(empty, new_path(spark, "ledger")).count() == 0
    assert licenses.find_licenses(empty).count() == 0
