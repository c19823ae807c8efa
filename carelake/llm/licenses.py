"""License detection with ordered signature rules, in column expressions only.

A text is reduced to its lower-case words, separated by single blanks. The
signature rules combine the license names below with the ways in which a notice
refers to a license; each combination is one regular expression over the words.
A rule is tried only where its keyword occurs. Of the places found, one that
lies within another is dropped, and of two rules for the same place the earlier
one wins.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.matches import matches

#: Everything between words: ASCII other than digits and a-z.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that always count, wherever their words stand in a row.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keyword (a word of every match), and name as it reads without punctuation.
LICENSES = [
    ("mit", "mit", "mit(?: expat)?"),
    ("mit", "expat", "expat(?: mit)?"),
    ("mit-0", "mit", "mit no attribution|mit 0"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version| v)? v?1 1"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version| v)? v?2(?: 0)?"),
    ("bsd-2-clause", "bsd", "(?:simplified|2 clause|two clause|freebsd) bsd|bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd|bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:original|4 clause|four clause) bsd|bsd 4 clause"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost-1", "boost", "boost(?: software)?(?: license)?(?: version| v)?(?: v?1(?: 0)?)?"),
    ("gpl-1", "general", "(?:gnu )?general public(?: license)?(?: version| v)? v?1(?: 0)?"),
    ("gpl-2", "general", "(?:gnu )?general public(?: license)?(?: version| v)? v?2(?: 0)?"),
    ("gpl-3", "general", "(?:gnu )?general public(?: license)?(?: version| v)? v?3(?: 0)?"),
    ("gpl", "general", "(?:gnu )?general public"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version| v)? v?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version| v)? v?3(?: 0)?"),
    ("gpl-2", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3", "gplv3", "(?:gnu )?gplv3"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public(?: license)?(?: version| v)? v?2 1"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public(?: license)?(?: version| v)? v?3(?: 0)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl-2", "library", "(?:gnu )?library general public(?: license)?(?: version| v)?(?: v?2(?: 0)?)?"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version| v)? v?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl(?: version| v)? v?3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "(?:gnu )?lgplv2 1"),
    ("lgpl-3", "lgplv3", "(?:gnu )?lgplv3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl-3", "affero", "(?:gnu )?affero general public(?: license)?(?: version| v)?(?: v?3(?: 0)?)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: version| v)?(?: v?3(?: 0)?)?"),
    ("agpl-3", "agplv3", "(?:gnu )?agplv3(?: 0)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation(?: license)?(?: version| v)?(?: v?1(?: [123])?)?"),
    ("mpl-1.1", "mozilla", "mozilla public(?: license)?(?: version| v)? v?1 1"),
    ("mpl-1", "mozilla", "mozilla public(?: license)?(?: version| v)? v?1(?: 0)?"),
    ("mpl-2", "mozilla", "mozilla public(?: license)?(?: version| v)?(?: v?2(?: 0)?)?"),
    ("mpl-1.1", "mpl", "mpl(?: version| v)? v?1 1"),
    ("mpl-1", "mpl", "mpl(?: version| v)? v?1(?: 0)?"),
    ("mpl-2", "mpl", "mpl(?: version| v)?(?: v?2(?: 0)?)?"),
    ("epl-1", "eclipse", "eclipse public(?: license)?(?: version| v)? v?1(?: 0)?"),
    ("epl-2", "eclipse", "eclipse public(?: license)?(?: version| v)?(?: v?2(?: 0)?)?"),
    ("cddl-1", "common", "common development and distribution(?: license)?(?: version| v)?(?: v?1 [01])?"),
    ("cpl-1", "common", "common public(?: license)?(?: version| v)?(?: v?1(?: 0)?)?"),
    ("eupl", "european", "european union public(?: licence)?(?: version| v)?(?: v?1 [012])?"),
    ("artistic-2", "artistic", "artistic(?: license)?(?: version| v)? v?2(?: 0)?"),
    ("artistic-1", "artistic", "artistic(?: license)?(?: version| v)?(?: v?1(?: 0)?)?"),
    ("python-2", "python", "python(?: software foundation)?(?: license)?(?: version| v)?(?: v?2(?: 0)?)?"),
    ("php-3", "php", "php(?: license)?(?: version| v)?(?: v?3(?: 01?)?)?"),
    ("ofl-1.1", "font", "(?:sil )?open font(?: license)?(?: version| v)?(?: v?1 1)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("odbl-1", "database", "open (?:data commons open )?database(?: license)?(?: version| v)?(?: v?1(?: 0)?)?"),
    ("odc-by-1", "commons", "open data commons attribution(?: license)?(?: version| v)?(?: v?1(?: 0)?)?"),
    ("cc0-1", "cc0", "cc0(?: 1(?: 0)?)?(?: universal)?"),
    ("cc-by", "cc", "cc by(?: [1234] [05])?"),
    ("cc-by-sa", "cc", "cc by sa(?: [1234] [05])?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1234] [05])?"),
    ("cc-by-nc", "cc", "cc by nc(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1234] [05])?"),
    ("cc-by", "creative", "creative commons attribution(?: [1234] [05])?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: [1234] [05])?"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(?:ative)?s(?: [1234] [05])?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: [1234] [05])?"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike(?: [1234] [05])?"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1234] [05])?"),
]

#: How a notice refers to a license, surest first, with the confidence of a match.
NOTICES = [
    ("spdx license identifier (?:{})(?: only| or later)?", 1.0),
    ("(?:licensed|released|distributed|published|available|provided|issued) under (?:the )?(?:terms of )?(?:the )?(?:{})(?: international| unported)?(?: licen[sc]e)?", 0.95),
    ("(?:subject to|governed by|covered by|under) the (?:terms of the )?(?:{}) licen[sc]e", 0.9),
    ("licen[sc]e (?:is )?(?:the )?(?:{})(?: licen[sc]e)?", 0.7),
    ("(?:{}) licen[sc]e", 0.6),
]

#: Sentences that open or mark the license texts themselves: label, keyword, wording.
TEXTS = [
    ("boost-1", "organization", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd-3-clause", "neither", "neither the name of .{1,200}? may be used to endorse or promote products derived from this software"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "altered", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("gpl", "redistribute", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
]

#: Parts of words without which no rule can match.
_HINTS = ("licen", " under ", "governed by", "covered by", "subject to", "permission", "redistribut", "endorse", "altered source", "unencumbered")


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority: label, keyword, regular expression, confidence."""
    texts = [(label, keyword, wording, 0.95) for label, keyword, wording in TEXTS]
    notices = [(label, keyword, _notice_of(notice, name), sure) for notice, sure in NOTICES for label, keyword, name in LICENSES]
    return [(label, keyword, f"(?<= ){pattern}(?= )", sure) for label, keyword, pattern, sure in texts + notices]


def _notice_of(notice: str, name: str) -> str:
    """The notice for a name; a last word "license" may also stand within the name, before the version."""
    last = "(?:{}) licen[sc]e"
    if notice.endswith(last) and "(?: license)?" in name:
        return notice.removesuffix(last) + f"(?:{last.format(name)}|{name.replace('(?: license)?', ' license')})"
    return notice.format(name)


def _blanks(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_labels(line: Column) -> Column:
    """Labels and best confidence of the places in ``line`` that no other place covers."""
    rules = F.array(*(
        F.struct(F.lit(i).alias("rank"), F.lit(label).alias("label"), F.lit(f" {word} ").alias("word"), F.lit(pattern).alias("pattern"), F.lit(sure).alias("sure"))
        for i, (label, word, pattern, sure) in enumerate(signature_rules())
    ))
    # In order of start, longest first: a place is covered if an earlier one reaches as far.
    place = lambda r, start, hit: F.struct(start.alias("start"), (-start - F.length(hit)).alias("back"), r["rank"].alias("rank"), r.label.alias("label"), r.sure.alias("sure"))
    of_rule = lambda r: matches(line, r.pattern, lambda hits, gaps, starts: F.transform(starts, lambda start, i: place(r, start, hits[i])))
    places = F.transform(F.filter(rules, lambda r: F.contains(line, r.word)), lambda r: F.coalesce(of_rule(r), F.array()))
    nothing = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("sure"))
    wider = lambda a, p: F.struct((-p.back).alias("reach"), F.array_union(a.labels, F.array(p.label)).alias("labels"), F.greatest(a.sure, p.sure).alias("sure"))
    return F.aggregate(F.array_sort(F.flatten(places)), nothing, lambda a, p: F.when(-p.back <= a.reach, a).otherwise(wider(a, p)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Returns doc_id, n_words, n_base (places of the fixed phrases), first_word
    and last_word (where the first and last of them start; null without any),
    base_labels, labels (those of the rules too) and score, the confidence of
    the surest match. A null or empty text has no words, empty labels and
    score 0. Rows are independent of each other.
    """
    words = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.trim(F.regexp_replace(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), _GAP, " ")).alias("words"))
    lines = words.select("doc_id", F.when(F.col("words") == "", 0).otherwise(_blanks(F.col("words")) + 1).cast("long").alias("n_words"), F.concat(F.lit(" "), "words", F.lit(" ")).alias("line"))
    line = F.col("line")
    found = []
    for phrase in PHRASES:
        gaps = F.split(line, f"(?<= ){re.escape(phrase).replace(chr(92) + ' ', ' ')}(?= )", -1)
        last = _blanks(line) - _blanks(F.element_at(gaps, -1)) - phrase.count(" ") - 1
        found.append(F.when(F.contains(line, F.lit(f" {phrase} ")), F.struct((F.size(gaps) - 1).alias("n"), (_blanks(gaps[0]) - 1).alias("first"), last.alias("last"), F.lit(PHRASES[phrase]).alias("label"))))
    hinted = " or ".join(f"instr(line, '{h}') > 0" for h in _HINTS)
    return (
        lines.withColumn("base", F.filter(F.array(*found), lambda x: x.isNotNull()))
        .withColumn("rules", F.when(F.expr(hinted), _rule_labels(line)))
        .select(
            "doc_id",
            "n_words",
            F.aggregate("base", F.lit(0).cast("long"), lambda n, x: n + x.n).alias("n_base"),
            F.array_min(F.transform("base", lambda x: x["first"])).cast("long").alias("first_word"),
            F.array_max(F.transform("base", lambda x: x["last"])).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.array_distinct(F.transform("base", lambda x: x.label))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.array_union(F.transform("base", lambda x: x.label), F.coalesce("rules.labels", F.array().cast("array<string>")))), ",").alias("labels"),
            F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("rules.sure", F.lit(0.0))).alias("score"),
        )
    )


def license_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in the documents table."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
