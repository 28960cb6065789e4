"""Find licence statements with ordered signature rules.

A rule is a regular expression over normalised words (letters, digits and non-ASCII characters,
A-Z in lower case), a label, a priority and a confidence. The rules are written as licence names
and the statements in which names occur, and every name is combined with every statement.

Three gates keep the expressions away from most text: a document must hold one of a few keywords;
a position must hold the first word of a rule; and only rules with that first word are tried
there. Short names such as MIT count only where a statement says that they mean a licence, and some
licences are also known by words of their own text. Where detections overlap, one that lies inside another is dropped, and of two over the same
words the one with the higher priority stays. All steps are column expressions on one row.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import once

NOT_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = "array<struct<label:string,priority:int,confidence:double,pattern:string>>"

# Every rule and phrase below holds one of these; a space stands for the start of a word.
KEYWORDS = (
    "licen", "cc by", "cc attribution", "cc0", "creative commons", "gpl", "public domain", " gfdl", " mpl", " epl", " eupl", " cddl",
    "permission is hereby granted", "permission to use copy modify", "redistribution and use in source", "neither the name of",
    "unencumbered software", "altered source versions",
)

# Phrases that are reported with their places whatever else covers them.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

LICENSE = "licen[sc]e"
# What stands between a name and its version: "GPL 3", "GPL v3", "GPL version 3", "GPLv3" or "GPL3".
VERSION = "(?: (?:v|version )?|v?)"

# Licence names without versions: label and pattern of the name.
PLAIN_NAMES = {
    "mit": f"(?:mit|expat) {LICENSE}", "isc": f"isc {LICENSE}", "zlib": f"zlib(?: libpng)? {LICENSE}",
    "boost": f"boost software {LICENSE}", "unlicense": "unlicense", "wtfpl": f"do what the fuck you want to public {LICENSE}",
    "artistic": f"artistic {LICENSE}", "ofl": f"(?:sil )?open font {LICENSE}", "postgresql": f"postgresql {LICENSE}",
    "python": f"python software foundation {LICENSE}", "php": f"php {LICENSE}", "ruby": f"ruby {LICENSE}",
    "openssl": f"openssl {LICENSE}", "ms-pl": f"microsoft public {LICENSE}", "ms-rl": f"microsoft reciprocal {LICENSE}",
    "upl": f"universal permissive {LICENSE}", "ncsa": f"(?:university of illinois )?ncsa open source {LICENSE}",
    "beerware": f"beer ?ware {LICENSE}", "public-domain": "public domain", "odbl": f"open database {LICENSE}",
    "odc-by": f"open data commons attribution {LICENSE}", "ogl": f"open government {LICENSE}", "sspl": f"server side public {LICENSE}",
    "elastic": f"elastic {LICENSE}", "busl": f"business source {LICENSE}", "proprietary": f"proprietary {LICENSE}",
    "bsd-2": f"(?:simplified|2 clause|freebsd) bsd {LICENSE}", "bsd-3": f"(?:new|revised|modified|3 clause) bsd {LICENSE}",
    "bsd-4": f"(?:original|4 clause) bsd {LICENSE}", "bsd": f"bsd {LICENSE}",
}

# Families whose names end in a version: label, name and the versions in use.
VERSIONED_NAMES = (
    ("gpl", f"(?:gnu )?(?:gpl|general public {LICENSE})", ("1", "2", "3")),
    ("lgpl", f"(?:gnu )?(?:lgpl|(?:lesser|library) general public {LICENSE})", ("2", "2.1", "3")),
    ("agpl", f"(?:gnu )?(?:agpl|affero general public {LICENSE})", ("1", "3")),
    ("gfdl", f"(?:gnu )?(?:gfdl|free documentation {LICENSE})", ("1.1", "1.2", "1.3")),
    ("apache", f"apache(?: software)? {LICENSE}", ("1.0", "1.1", "2")),
    ("mpl", f"(?:mpl|mozilla public {LICENSE})", ("1.0", "1.1", "2")),
    ("epl", f"(?:epl|eclipse public {LICENSE})", ("1", "2")),
    ("eupl", f"(?:eupl|european union public {LICENSE})", ("1.1", "1.2")),
    ("cddl", f"(?:cddl|common development and distribution {LICENSE})", ("1.0", "1.1")),
)
CC_PARTS = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?"}
CC_KINDS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Statements around a name, most telling first: pattern before the name and confidence.
UNDER = "under (?:the |a )?(?:terms of (?:the )?)?"
STATEMENTS = (
    ("spdx license identifier ", 1.0),
    (f"(?:licensed|released|distributed|published|available) {UNDER}", 1.0),
    ("", 0.8),
)


# Identifiers of the official list as they read in words, beside those that the names above cover.
IDENTIFIERS = {
    "mit": "mit(?: 0)?", "isc": "isc", "zlib": "zlib", "boost": "bsl 1 0", "unlicense": "unlicense", "wtfpl": "wtfpl", "artistic": "artistic (?:1|2) 0",
    "ofl": "ofl 1 1", "postgresql": "postgresql", "python": "(?:psf|python) 2 0", "php": "php 3 01", "ruby": "ruby", "openssl": "openssl", "ms-pl": "ms pl",
    "ms-rl": "ms rl", "upl": "upl 1 0", "ncsa": "ncsa", "beerware": "beerware", "odbl": "odbl 1 0", "odc-by": "odc by 1 0", "sspl": "sspl 1 0",
    "elastic": "elastic 2 0", "busl": "busl 1 1", "bsd-2": "bsd 2 clause", "bsd-3": "bsd 3 clause", "bsd-4": "bsd 4 clause", "bsd": "0bsd",
    "apache-2": "apache 2 0", "apache-1.1": "apache 1 1", "apache-1.0": "apache 1 0",
}
# Short names in use where a text says that something is licensed.
SHORT_NAMES = {
    "mit": "(?:mit|expat)", "isc": "isc", "zlib": "zlib", "apache-2": f"apache{VERSION}2(?: 0)?", "apache": "apache",
    "bsd-2": "(?:bsd 2 clause|2 clause bsd)", "bsd-3": "(?:bsd 3 clause|3 clause bsd)", "bsd": "bsd",
}
# Words of the licence texts themselves.
TEXTS = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated",
    "isc": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-3": "neither the name of (?:the )?(?:copyright holder|author|university|organization|owner) nor the names of",
    "unlicense": "unencumbered software released into the public domain",
    "zlib": "altered source versions must be plainly marked as such",
}


class Rule(NamedTuple):
    label: str
    priority: int
    confidence: float
    pattern: str


def license_names() -> list[tuple[str, str]]:
    """Label and word pattern of every known licence, names with a version before those without."""
    words = lambda version: version.replace(".", " ")
    found = [
        (f"{label}-{v}", f"{name}{VERSION}{words(v)}(?: 0)?") for label, name, versions in VERSIONED_NAMES for v in versions[::-1]
    ]
    for kind in CC_KINDS[::-1]:
        short, long = kind.replace("-", " "), " ".join(CC_PARTS[p] for p in kind.split("-"))
        name = f"(?:cc|creative commons) (?:{short}|{long})(?: {LICENSE})?"
        found += [(f"cc-{kind}-{v}", f"{name}{VERSION}{words(v)}") for v in CC_VERSIONS] + [(f"cc-{kind}", name)]
    found += [("cc0", "cc0(?: 1 0)?|creative commons zero")]
    found += [(label, name) for label, name, _ in VERSIONED_NAMES]
    return found + list(PLAIN_NAMES.items())


def spellings(pattern: str) -> list[str]:
    """Every text that a pattern of letters, groups, choices and optional parts matches."""

    def choices(at: int) -> tuple[list[str], int]:
        done, open_ = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, open_, at = done + open_, [""], at + 1
                continue
            if pattern.startswith("(?:", at):
                part, at = choices(at + 3)
                at += 1
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                part, at = list(pattern[at + 1 : end]), end + 1
            else:
                part, at = [pattern[at]], at + 1
            if pattern.startswith("?", at):
                part, at = ["", *part], at + 1
            open_ = [a + b for a in open_ for b in part]
        return done + open_, at

    return choices(0)[0]


def _most_words(patterns: Iterable[str]) -> int:
    return max(len(text.split()) for pattern in patterns for text in spellings(pattern))


def _signatures() -> list[tuple[str, float, str, str]]:
    """Pattern before the name, confidence, label and pattern of the name of every rule, in order of priority."""
    found = [(start, sure, label, name) for start, sure in STATEMENTS for label, name in license_names()]
    found += [(STATEMENTS[0][0], 1.0, label, name) for label, name in IDENTIFIERS.items()]
    found += [(STATEMENTS[1][0], 1.0, label, name) for label, name in SHORT_NAMES.items()]
    found += [("", 0.9, label, f"{name} licensed") for label, name in SHORT_NAMES.items()]
    return found + [("", 1.0, label, words) for label, words in TEXTS.items()]


def signature_rules() -> list[Rule]:
    """All rules in order of priority."""
    return [Rule(label, k, sure, f"^{start}(?:{name}) ") for k, (start, sure, label, name) in enumerate(_signatures())]


def _rules_by_first_word(rules: list[Rule]) -> dict[str, list[Rule]]:
    """The rules to try at each word: those of which a spelling starts with it."""
    found: dict[str, list[Rule]] = {}
    for rule, (start, _, _, name) in zip(rules, _signatures(), strict=True):
        for word in sorted({text.split()[0] for text in spellings(start or name)}):
            found.setdefault(word, []).append(rule)
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with the licence statements of each text.

    Added (an input column of the same name is replaced): ``n_words``; ``phrase_places``, the
    places of the fixed phrases as structs of ``at`` (word number) and ``label``;
    ``detections``, the distinct labels that rules found; and ``score``, the highest confidence.
    Null and blank texts have no words and no detections. Ties between rules over the same words
    go to the rule listed first.
    """
    rules = signature_rules()
    signatures = _signatures()
    window_words = _most_words(start for start, *_ in signatures) + _most_words(name for *_, name in signatures)
    by_word = _rules_by_first_word(rules)
    listed = json.dumps({word: [rule._asdict() for rule in own] for word, own in by_word.items()})
    table = F.from_json(F.lit(listed), f"map<string,{RULES}>")
    firsts = sorted({*by_word, *(p.split()[0] for p in PHRASES)})

    plain = F.trim(F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), NOT_WORDS, " "))
    parts = docs.withColumn("_plain", once(plain))
    spaces = F.length("_plain") - F.length(F.replace("_plain", F.lit(" "), F.lit("")))
    low = F.lower(F.concat(F.lit(" "), "_plain"))
    gate = F.contains(low, F.lit(KEYWORDS[0]))
    for word in KEYWORDS[1:]:
        gate = gate | F.contains(low, F.lit(word))
    # "Released under the BSD" has none of the keywords.
    gate = gate | low.rlike(f"{UNDER}(?:{'|'.join(SHORT_NAMES.values())})")
    words = F.split(F.translate("_plain", UPPER, LOWER), " ")
    parts = parts.withColumns({
        "n_words": F.when(F.col("_plain") == "", 0).otherwise(spaces + 1).cast("long"),
        "_words": once(F.when(gate, words).otherwise(F.array().cast("array<string>"))),
    })
    numbered = F.transform("_words", lambda w, i: F.struct(w.alias("w"), i.alias("at")))
    window = lambda x: F.concat(F.array_join(F.slice("_words", x["at"] + 1, window_words), " "), F.lit(" "))
    parts = parts.withColumn("_starts", once(F.transform(
        F.filter(numbered, lambda x: x["w"].isin(firsts)), lambda x: F.struct(x["w"].alias("w"), x["at"].alias("at"), window(x).alias("near"))
    )))

    def phrase(x: Column) -> Column:
        label = F.lit(None).cast("string")
        for text, name in PHRASES.items():
            label = F.when(F.startswith(x["near"], F.lit(text + " ")), name).otherwise(label)
        return label

    def detections(x: Column) -> Column:
        own = F.coalesce(F.try_element_at(table, x["w"]), F.array().cast(RULES))
        fitting = F.filter(own, lambda r: F.rlike(x["near"], r["pattern"]))
        length = lambda r: F.size(F.split(F.regexp_substr(x["near"], r["pattern"]), " ")) - 1
        return F.transform(fitting, lambda r: F.struct(
            x["at"].alias("at"), (-(x["at"] + length(r))).alias("minus_end"), r["priority"].alias("priority"), r["label"].alias("label"), r["confidence"].alias("sure")
        ))

    parts = parts.withColumns({
        "phrase_places": once(F.filter(
            F.transform("_starts", lambda x: F.struct(x["at"].cast("long").alias("at"), phrase(x).alias("label"))), lambda p: p["label"].isNotNull()
        )),
        "_found": once(F.sort_array(F.flatten(F.transform("_starts", detections)))),
    })
    none = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    # In order of start, longest first: a detection that ends within the reach of an earlier one lies inside it.
    outside = lambda seen, d: -d["minus_end"] > seen["reach"]
    kept = F.aggregate("_found", none, lambda seen, d: F.when(outside(seen, d), F.struct(
        (-d["minus_end"]).alias("reach"), F.array_union(seen["labels"], F.array(d["label"])).alias("labels"), F.greatest(seen["score"], d["sure"]).alias("score")
    )).otherwise(seen))
    parts = parts.withColumn("_kept", once(kept))
    return parts.withColumns({
        "detections": F.array_sort("_kept.labels"),
        "score": F.greatest(F.col("_kept.score"), F.when(F.size("phrase_places") > 0, 0.9).otherwise(0.0)),
    }).drop("_plain", "_words", "_starts", "_found", "_kept")
