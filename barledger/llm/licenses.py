"""Licence notices in text, by ordered signature rules in plain Spark functions.

A text becomes a string in which every word stands between two spaces. Key words
decide which rules are worth trying; rules are regular expressions over whole
words. Of overlapping detections the one that contains the others stays, and of
equal ones that of the earlier rule.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that are always reported, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licence families: label, key word, name and versions. ?word is optional.
FAMILIES = """
apache | apache | apache ?software licen[cs]e | 2.0 1.1 1.0
gpl | gnu | gnu general public licen[cs]e | 3.0 2.0 1.0 3 2 1
lgpl | lesser | gnu lesser general public licen[cs]e | 3.0 2.1 3 2
lgpl | library | gnu library general public licen[cs]e | 2.0 2
agpl | affero | ?gnu affero general public licen[cs]e | 3.0 1.0 3 1
gfdl | documentation | gnu free documentation licen[cs]e | 1.3 1.2 1.1
mpl | mozilla | mozilla public licen[cs]e | 2.0 1.1 1.0
epl | eclipse | eclipse public licen[cs]e | 2.0 1.0
cpl | common | common public licen[cs]e | 1.0
cddl | distribution | common development and distribution licen[cs]e | 1.1 1.0
eupl | european | european union public licen[cs]e | 1.2 1.1 1.0
osl | open | open software licen[cs]e | 3.0 2.1 2.0 1.1 1.0
afl | academic | academic free licen[cs]e | 3.0 2.1 2.0 1.2 1.1
artistic | artistic | ?perl artistic licen[cs]e | 2.0 1.0
boost | boost | boost software licen[cs]e | 1.0
python | python | python ?software ?foundation licen[cs]e | 2.0 2
php | php | php licen[cs]e | 3.01 3.0
ofl | sil | sil open font licen[cs]e | 1.1 1.0
ecl | educational | educational community licen[cs]e | 2.0 1.0
ms-pl | microsoft | microsoft public licen[cs]e | 1.0
ms-rl | microsoft | microsoft reciprocal licen[cs]e | 1.0
apsl | apple | apple public source licen[cs]e | 2.0 1.2 1.0
ibm-pl | ibm | ibm public licen[cs]e | 1.0
lppl | latex | latex project public licen[cs]e | 1.3 1.2 1.1 1.0
zpl | zope | zope public licen[cs]e | 2.1 2.0 1.1
cecill | cecill | cecill ?free ?software licen[cs]e ?agreement | 2.1 2.0 1.1 1.0
odbl | database | open database licen[cs]e | 1.0
odc-by | data | open data commons attribution licen[cs]e | 1.0
cc-by | creative | creative commons attribution ?international ?licen[cs]e | 4.0 3.0 2.5 2.0 1.0
cc-by-sa | creative | creative commons attribution share ?alike | 4.0 3.0 2.5 2.0 1.0
cc-by-sa | creative | creative commons attribution sharealike | 4.0 3.0 2.5 2.0 1.0
cc-by-nc | creative | creative commons attribution non ?commercial | 4.0 3.0 2.5 2.0 1.0
cc-by-nc | creative | creative commons attribution noncommercial | 4.0 3.0 2.5 2.0 1.0
cc-by-nd | creative | creative commons attribution no ?derivatives | 4.0 3.0 2.5 2.0 1.0
cc0 | creative | creative commons zero | 1.0
cc-by | cc | cc by | 4.0 3.0 2.5 2.0 1.0
cc-by-sa | cc | cc by sa | 4.0 3.0 2.5 2.0 1.0
cc-by-nc | cc | cc by nc | 4.0 3.0 2.5 2.0 1.0
cc-by-nd | cc | cc by nd | 4.0 3.0 2.5 2.0 1.0
cc-by-nc-sa | cc | cc by nc sa | 4.0 3.0 2.5 2.0 1.0
cc-by-nc-nd | cc | cc by nc nd | 4.0 3.0 2.5 2.0 1.0
"""

# Sentences from licence texts and notices: label, key word and words.
SENTENCES = """
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
mit | mit | (?:the|under|expat) ?the mit licen[cs]e
mit | mit | mit licen[cs]ed?
mit | noninfringement | merchantability fitness for a particular purpose and noninfringement
x11 | x11 | x11 licen[cs]e
isc | isc | isc licen[cs]e
isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd | redistribution | redistribution and use in source and binary forms with or without modification
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software
bsd-2-clause | bsd | (?:2|two|simplified) ?clause bsd ?licen[cs]e
bsd-3-clause | bsd | (?:3|three|new|revised|modified) ?clause bsd ?licen[cs]e
bsd-2-clause | bsd | bsd (?:2|two) clause
bsd-3-clause | bsd | bsd (?:3|three) clause
bsd | bsd | bsd ?style licen[cs]ed?
zlib | warranty | this software is provided as is without any express or implied warranty
zlib | zlib | zlib ?libpng licen[cs]e
unlicense | unencumbered | this is free and unencumbered software released into the public domain
unlicense | unlicense | the unlicense
public-domain | domain | (?:in|into|to) the public domain
public-domain | domain | public domain dedication
wtfpl | fuck | do what the fuck you want to public licen[cs]e
wtfpl | wtfpl | wtfpl
beerware | beer | beer ?ware licen[cs]e
beerware | beerware | beerware licen[cs]e
apache | apache | licen[cs]ed under the apache licen[cs]e
apache | apache | licen[cs]ed to the apache software foundation
apache-2.0 | apache | www apache org licenses license 2 0
gpl | gpl | (?:under|the) ?the ?gnu gpl
gpl | gpl | gpl v?[123]
lgpl | lgpl | lgpl ?v?[23]?
agpl | agpl | agpl ?v?3?
gpl | gnu | redistribute it and or modify it under the terms of the gnu general public licen[cs]e
gpl | gnu | you should have received a copy of the gnu general public licen[cs]e
lgpl | gnu | you should have received a copy of the gnu lesser general public licen[cs]e
mpl | mozilla | subject to the terms of the mozilla public licen[cs]e
cc | creative | licen[cs]ed under a creative commons
cc-by | creativecommons | creativecommons org licenses by
cc-by-sa | creativecommons | creativecommons org licenses by sa
cc-by-nc | creativecommons | creativecommons org licenses by nc
cc0 | creativecommons | creativecommons org publicdomain zero
cc0 | cc0 | cc0 ?1 ?0
reserved | rights | all rights reserved
reserved | rights | some rights reserved
copyright | copyright | copyright ?c [12][0-9]{3}
copyright | copyrighted | copyrighted (?:material|work|software)
proprietary | confidential | proprietary and confidential
proprietary | proprietary | proprietary licen[cs]e
proprietary | unauthorized | unauthorized (?:copying|reproduction|distribution)
proprietary | prohibited | (?:copying|reproduction|redistribution) is (?:strictly )?prohibited
no-commercial | commercial | (?:non|no) commercial use
no-commercial | commercial | for personal and non commercial use
no-commercial | noncommercial | noncommercial use only
permission | permission | reproduced with permission
permission | permission | used (?:by|with) permission
permission | permission | without ?the ?prior written permission
eula | user | end user licen[cs]e agreement
terms | terms | subject to the (?:following )?terms and conditions
openssl | openssl | openssl licen[cs]e
ruby | ruby | ruby licen[cs]e
vim | vim | vim licen[cs]e
json | evil | shall be used for good not evil
postgresql | postgresql | postgresql licen[cs]e
ncsa | ncsa | ncsa open source licen[cs]e
w3c | w3c | w3c software ?notice ?and licen[cs]e
blueoak | oak | blue oak model licen[cs]e
sspl | server | server side public licen[cs]e
busl | business | business source licen[cs]e
elastic | elastic | elastic licen[cs]e
commons-clause | clause | commons clause licen[cs]e
fair | fair | fair licen[cs]e
"""

# Short names written as one word with their version, such as GPLv3 and LGPL2.
JOINED = {"gpl": "123", "lgpl": "23", "agpl": "13"}

# Names without a version, or with one in the name itself, as they follow SPDX-License-Identifier.
SPDX_NAMES = """
mit mit-0 x11 isc 0bsd bsd-1-clause bsd-2-clause bsd-3-clause bsd-4-clause zlib unlicense wtfpl beerware openssl ruby vim json
postgresql ncsa w3c fair curl hpnd ftl icu libpng ijg bzip2-1.0.6 psf-2.0 sspl-1.0 busl-1.1 elastic-2.0 blueoak-1.0.0
"""


def phrase(words: str) -> str:
    """Regular expression for words in a spaced text; ``?word`` is optional."""
    parts = words.replace("(?:strictly )?", "?strictly ").replace("(?:following )?", "?following ").split()
    return "".join(f"(?: {w[1:]} )?" if w[0] == "?" else f" {w} " for w in parts)


def signature_rules() -> list[tuple[str, str, str, float]]:
    """Rules in order of priority: key word, expression, label, confidence.

    Names with a version come first, then sentences, then names alone.
    """
    rows = lambda table, fields: [[x.strip() for x in line.split("|", fields - 1)] for line in table.strip().splitlines()]
    versioned, named = [], []
    for label, key, name, versions in rows(FAMILIES, 4):
        for version in versions.split():
            number = " ".join(version.split("."))
            exact = f"{label}-{version}"
            versioned.append((key, phrase(f"{name} ?version v?{number} or ?any ?at ?your ?option later"), f"{exact}-or-later", 1.0))
            versioned.append((key, phrase(f"{name} ?version v?{number}"), exact, 1.0))
            if key != "cc":
                spdx = " ".join(label.split("-"))
                versioned.append(("spdx", phrase(f"spdx license identifier {spdx} {number}"), exact, 1.0))
        named.append((key, phrase(name), label, 0.8))
    joined = [(word, phrase(word), label, 0.9) for label, versions in JOINED.items() for v in versions
              for word in (f"{label}v{v}", f"{label}{v}")]
    spdx = [("spdx", phrase("spdx license identifier " + " ".join(re.split("[-.]", name))), name, 1.0)
            for name in SPDX_NAMES.split()]
    sentences = [(key, phrase(words), label, 0.9) for label, key, words in rows(SENTENCES, 3)]
    return list(dict.fromkeys(versioned + spdx + sentences + joined + named))


def spaced_words(text: Column) -> Column:
    """The words of a text, each between two spaces; A-Z lower-cased.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
    """
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.btrim(F.regexp_replace(lowered, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", "  "))
    return F.when(words == "", words).otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def _detections(spaced: Column, rule: Column) -> Column:
    """Start, end, rank, label and confidence of every match of one rule.

    Matches end at the running sum of the gaps between them and their lengths.
    Doubling steps form the sum, so time is near linear in the number of matches.
    """
    between = F.transform(F.split(spaced, rule["pattern"], -1), lambda x: F.length(x))
    lengths = F.transform(F.regexp_extract_all(spaced, rule["pattern"], F.lit(0)), lambda x: F.length(x))
    steps = F.zip_with(F.slice(between, 1, F.size(lengths)), lengths, lambda gap, size: gap + size)
    doublings = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(lengths) + F.lit(1))).cast("int")),
                            lambda k: F.pow(F.lit(2.0), k).cast("int"))
    ends = F.aggregate(doublings, steps, lambda sums, back: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - back), F.lit(0))))
    return F.zip_with(ends, lengths, lambda end, size: F.struct(
        (end - size).alias("start"), (-end).alias("below"), rule["rank"].alias("rank"), rule["label"].alias("label"),
        rule["confidence"].alias("confidence")))


def licence_labels(spaced: Column) -> Column:
    """Struct of ``labels`` (distinct) and ``confidence`` (highest) of the detections that stay."""
    by_key: dict[str, list[Column]] = {}
    for rank, (key, pattern, label, confidence) in enumerate(signature_rules()):
        by_key.setdefault(key, []).append(F.struct(
            F.lit(pattern).alias("pattern"), F.lit(label).alias("label"), F.lit(confidence).alias("confidence"),
            F.lit(rank).alias("rank")))
    rules = F.create_map(*[x for key, some in by_key.items() for x in (F.lit(key), F.array(*some))])
    present = F.array_intersect(F.split(F.btrim(spaced), "  "), F.array(*map(F.lit, by_key)))
    tried = F.flatten(F.transform(present, lambda key: rules[key]))
    # By start, longest first: a detection is contained in an earlier one if it ends no later.
    ordered = F.array_sort(F.flatten(F.transform(tried, lambda r: _detections(spaced, r))))
    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("confidence"))
    return F.aggregate(ordered, none, lambda s, d: F.when(-d["below"] > s["end"], F.struct(
        (-d["below"]).alias("end"), F.array_union(s["labels"], F.array(d["label"])).alias("labels"),
        F.greatest(s["confidence"], d["confidence"]).alias("confidence"))).otherwise(s))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document.

    One row per document: ``doc_id``, ``n_words``, ``n_base`` (places of all base
    phrases), ``first_word`` and ``last_word`` (their smallest and largest first
    word, counted from 0, null without any), ``base_labels``, ``labels`` (those of
    the rules too; both sorted and joined by commas) and ``score`` (confidence of
    the surest detection, 0 without any). Null texts count as empty; repeated rows
    repeat their result; other columns are ignored.
    """
    words = docs.select(F.col(id_col).alias("doc_id"), spaced_words(F.col(text_col)).alias("_t"))
    count = lambda text: ((F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))) / 2).cast("long")
    marks = {label: "".join(f" {w} " for w in p.split()) for p, label in BASE_PHRASES.items()}
    has = {label: F.contains("_t", F.lit(m)) for label, m in marks.items()}
    places = sum(((F.length("_t") - F.length(F.replace("_t", F.lit(m), F.lit("")))) / len(m)).cast("long")
                 for m in marks.values())
    # What stands before the first and after the last place of a phrase; nulls drop out of least and greatest.
    first = F.least(*[F.when(has[k], count(F.substring_index("_t", m, 1))) for k, m in marks.items()])
    last = F.greatest(*[F.when(has[k], count(F.col("_t")) - count(F.substring_index("_t", m, -1)) - m.count(" ") // 2)
                        for k, m in marks.items()])
    base = F.array_compact(F.array(*[F.when(h, F.lit(k)) for k, h in has.items()]))
    found = words.select("doc_id", count(F.col("_t")).alias("n_words"), places.alias("n_base"), first.alias("first_word"),
                         last.alias("last_word"), base.alias("_base"), licence_labels(F.col("_t")).alias("_rules"))
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.concat_ws(",", F.array_sort("_base")).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.array_union("_base", "_rules.labels"))).alias("labels"),
        F.greatest("_rules.confidence", F.when(F.size("_base") > 0, 0.8).otherwise(0.0)).alias("score"))
