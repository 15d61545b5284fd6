"""Licences that texts state, recognised sentence by sentence.

Every sentence is normalised and mapped to the identifiers of the known
licence sentences that it contains; in a comment block several may run
together.  The identifiers of a text, in order, are matched against ordered
rules: a licence is a sequence of sentences, and longer sequences come before
those they contain.  Licences that are only named count where the sentence says
that something is licensed under them.  SPDX lines name theirs directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _version(name: str, number: str, later: bool = False) -> str:
    """How notices put a version of the GNU licence ``name``, alone or with all later ones."""
    only = f"{name}( as published by the free software foundation)?( either)? (version |v){number}( of the license)?"
    return f"{only} or (at your option )?(any )?later" if later else only


def _title(name: str, rest: str) -> str:
    """The heading of the whole text of a GNU licence: name, version and date."""
    return f"gnu {name} version {rest}"


#: Known licence sentences: identifier, and what a normalised sentence contains.  Where several fit at one place, the
#: first counts.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "notice-kept": "above copyright notice and this permission notice shall be included in all copies",
    "mit-no-warranty": "software is provided as is without warranty of any kind",
    "mit-no-liability": "in no event shall the authors or copyright holders be liable for any claim",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee",
    "bsd-redistribution": "redistribution and use in source and binary forms with or without modification are permitted",
    "source-notice": "redistributions of source code must retain the above copyright notice",
    "binary-notice": "redistributions in binary form must reproduce the above copyright notice",
    "no-endorsement": "may be used to endorse or promote products derived from this software",
    "bsd-no-warranty": "this software is provided by the copyright holders and contributors as is",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "lgpl-2-title": _title("library general public license", "2 june 1991"),
    "lgpl-2-1-title": _title("lesser general public license", "2 1 february 1999"),
    "lgpl-3-title": _title("lesser general public license", "3 29 june 2007"),
    "agpl-3-title": _title("affero general public license", "3 19 november 2007"),
    "gpl-2-title": _title("general public license", "2 june 1991"),
    "gpl-3-title": _title("general public license", "3 29 june 2007"),
    "apache-2-title": "apache license version 2 0 january 2004",
    "lgpl-2-or-later": _version("(library|lesser) general public license", "2( 0)?", later=True),
    "lgpl-2-1-or-later": _version("lesser general public license", "2 1", later=True),
    "lgpl-3-or-later": _version("lesser general public license", "3( 0)?", later=True),
    "agpl-3-or-later": _version("affero general public license", "3( 0)?", later=True),
    "gpl-2-or-later": _version("general public license", "2( 0)?", later=True),
    "gpl-3-or-later": _version("general public license", "3( 0)?", later=True),
    "lgpl-2-1-named": _version("lesser general public license", "2 1"),
    "lgpl-2-named": _version("(library|lesser) general public license", "2"),
    "lgpl-3-named": _version("lesser general public license", "3"),
    "agpl-3-named": _version("affero general public license", "3"),
    "gpl-2-named": _version("general public license", "2"),
    "gpl-3-named": _version("general public license", "3"),
    "mpl-2-named": "subject to the terms of the mozilla public license v(ersion)? ?2 0",
    "cc0-named": "(cc0 1 0|creative commons zero)",
}
#: Names of licences, which count only in a sentence that grants something under them.
NAMES = {
    "apache-2-named": r"apache( software)?( license)? (v |version )?v?2( 0)?\b",
    "mpl-2-named": r"(mozilla public license|mpl) (v |version )?v?2( 0)?\b",
    "mit-named": r"mit license\b|(under|or|and) (the )?mit\b( license\b)?",
    "bsd-3-named": r"bsd 3 clause\b|(3|three) clause bsd\b",
    "bsd-2-named": r"bsd 2 clause\b|(2|two) clause bsd\b",
    "bsd-named": r"bsd license\b",
    "isc-named": r"isc license\b",
    "cc-by-nc-sa-4-named": "(cc by nc sa|creative commons attribution noncommercial sharealike) 4 0",
    "cc-by-nc-4-named": "(cc by nc|creative commons attribution noncommercial) 4 0",
    "cc-by-sa-4-named": "(cc by sa|creative commons attribution sharealike) 4 0",
    "cc-by-4-named": "(cc by|creative commons attribution) 4 0",
}
_GRANTED = "(licensed|released|distributed|available|published|offered|covered)"
#: What makes a sentence a grant, and the part of one that denies it.
_GRANT = rf"\b({_GRANTED}|but|instead|licenses this (file|work|software) to you)( [a-z]+)? under\b"
_DENIAL = (rf"\b(not|never|no longer|isn t|aren t)( be| been| being| yet)* {_GRANTED}( [a-z]+)? under\b"
           rf".*?(?= but\b| instead\b| {_GRANTED}\b|$)")
_SPDX_ID = "[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
#: An SPDX line; the group holds its expression.
_SPDX = rf"SPDX-License-Identifier:[ \t]*(\(*{_SPDX_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{_SPDX_ID}\)*)*)"
#: Ordered licence rules: sequences of sentence identifiers, and the licence they state.
RULES = [
    ("bsd-redistribution source-notice binary-notice no-endorsement bsd-no-warranty", "BSD-3-Clause"),
    ("bsd-redistribution source-notice binary-notice bsd-no-warranty", "BSD-2-Clause"),
    ("mit-grant notice-kept mit-no-warranty mit-no-liability", "MIT"),
    ("mit-grant notice-kept mit-no-warranty", "MIT"),
    ("isc-grant", "ISC"),
    ("unlicense-grant mit-no-warranty", "Unlicense"),
    ("unlicense-grant", "Unlicense"),
    # Whole texts end with a sample notice, and two of them mention another licence.
    ("lgpl-2-title gpl-2-named lgpl-2-or-later", "LGPL-2.0"),
    ("lgpl-2-1-title gpl-2-named lgpl-2-1-or-later", "LGPL-2.1"),
    ("agpl-3-title agpl-3-or-later", "AGPL-3.0"),
    ("gpl-2-title gpl-2-or-later", "GPL-2.0"),
    ("gpl-3-title gpl-3-or-later", "GPL-3.0"),
    ("lgpl-2-title", "LGPL-2.0"),
    ("lgpl-2-1-title", "LGPL-2.1"),
    ("lgpl-3-title", "LGPL-3.0"),
    ("agpl-3-title", "AGPL-3.0"),
    ("gpl-2-title", "GPL-2.0"),
    ("gpl-3-title", "GPL-3.0"),
    ("apache-2-title", "Apache-2.0"),
    ("lgpl-2-or-later", "LGPL-2.0-or-later"),
    ("lgpl-2-1-or-later", "LGPL-2.1-or-later"),
    ("lgpl-3-or-later", "LGPL-3.0-or-later"),
    ("agpl-3-or-later", "AGPL-3.0-or-later"),
    ("gpl-2-or-later", "GPL-2.0-or-later"),
    ("gpl-3-or-later", "GPL-3.0-or-later"),
    ("lgpl-2-1-named", "LGPL-2.1-only"),
    ("lgpl-2-named", "LGPL-2.0-only"),
    ("lgpl-3-named", "LGPL-3.0-only"),
    ("agpl-3-named", "AGPL-3.0-only"),
    ("gpl-2-named", "GPL-2.0-only"),
    ("gpl-3-named", "GPL-3.0-only"),
    ("apache-2-named", "Apache-2.0"),
    ("mpl-2-named", "MPL-2.0"),
    ("mit-named", "MIT"),
    ("bsd-3-named", "BSD-3-Clause"),
    ("bsd-2-named", "BSD-2-Clause"),
    ("bsd-named", "BSD"),
    ("isc-named", "ISC"),
    ("cc-by-nc-sa-4-named", "CC-BY-NC-SA-4.0"),
    ("cc-by-nc-4-named", "CC-BY-NC-4.0"),
    ("cc-by-sa-4-named", "CC-BY-SA-4.0"),
    ("cc-by-4-named", "CC-BY-4.0"),
    ("cc0-named", "CC0-1.0"),
]
#: A sentence without any of these is not about licences.
_TOPIC = "(?i)licen[sc]e|released|available under|permi|redistribut|warrant|liable|endorse|software|creative commons|cc0|cc[ -]by"


def _known(sentence: Column, patterns: dict[str, str]) -> Column:
    """Identifiers of all ``patterns`` in a normalised sentence, in order of position."""
    found = F.regexp_extract_all(sentence, F.lit("|".join(f"(?:{p})" for p in patterns.values())), F.lit(0))
    return F.transform(found, lambda part: F.coalesce(
        *[F.when(F.rlike(part, F.lit(f"^(?:{pattern})$")), F.lit(name)) for name, pattern in patterns.items()]))


def _sentence_ids(sentence: Column) -> Column:
    """Identifiers of the known sentences and names in ``sentence``; those of SPDX lines, like ``spdx-MIT``, come first."""
    expressions = F.array_join(F.regexp_extract_all(sentence, F.lit(_SPDX), F.lit(1)), " OR ")
    spdx = F.regexp_extract_all(F.regexp_replace(expressions, rf"\bWITH\s+{_SPDX_ID}", ""), F.lit(_SPDX_ID), F.lit(0))
    spdx = F.transform(F.filter(spdx, lambda name: ~name.isin("AND", "OR")), lambda name: F.concat(F.lit("spdx-"), name))
    normal = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    stated = F.regexp_replace(normal, _DENIAL, " ")
    return F.concat(spdx, F.when(F.rlike(stated, F.lit(_GRANT)), _known(stated, SENTENCES | NAMES))
                    .otherwise(_known(stated, SENTENCES)))


def _applied(sequence: Column) -> Column:
    """Rules applied in order to a text like ``|a||b|``; each takes the sentences it matches out."""
    rules = F.array(*[F.struct(F.lit(f"|{ids.replace(' ', '||')}|").alias("ids"), F.lit(name).alias("name"))
                      for ids, name in RULES])

    def step(state: Column, rule: Column) -> Column:
        fits = F.contains(state["rest"], rule["ids"])
        return F.struct(
            F.when(fits, F.replace(state["rest"], rule["ids"], F.lit("|"))).otherwise(state["rest"]).alias("rest"),
            F.when(fits, F.array_append(state["licenses"], rule["name"])).otherwise(state["licenses"]).alias("licenses"))

    return F.aggregate(rules, F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("licenses")), step)


def find_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences stated in each document.

    Returns per row its id, ``sentences`` (identifiers of the licence
    sentences, in order), ``licenses`` (distinct, in the order of the rules)
    and ``unmatched`` (identifiers that no rule took up, which hint at a
    changed licence text).  Licences that SPDX lines name come last, as written
    there and without exceptions.  The whole text of a GNU licence states its
    version alone (``GPL-3.0``): only a notice says whether later ones count.
    Null and empty texts state none, and an empty table gives an empty one.
    Repeated rows stay, each with its licences.  Texts of any length are read
    whole.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    parts = F.filter(F.split(text, r"(?<!\b[vV])[.!?]+(?=\s|$)|\n\s*\n", -1), lambda s: F.rlike(s, F.lit(_TOPIC)))
    found = documents.select(F.col(id_col), F.flatten(F.transform(parts, _sentence_ids)).alias("sentences"))
    # The bar left for a sentence that is taken out keeps its neighbours apart.
    state = _applied(F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")))
    found = found.withColumn("state", state).withColumn("left", F.filter(F.split("state.rest", r"\|"), lambda s: s != ""))
    named = F.transform(F.filter("left", lambda s: F.startswith(s, F.lit("spdx-"))), lambda s: F.substring(s, 6, F.length(s)))
    return found.select(
        id_col, "sentences", F.array_distinct(F.concat("state.licenses", named)).alias("licenses"),
        F.filter("left", lambda s: ~F.startswith(s, F.lit("spdx-"))).alias("unmatched"))
