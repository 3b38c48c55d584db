"""Find each file's licence: from its own notice, else from the nearest licence file above it.

Notices, headers and licence texts are compared with templates by the cosine of sparse TF-IDF vectors.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.llm.repeated_lines import lower_ascii
from pitchline.llm.tables import saved


class Template(NamedTuple):
    """A wording of a licence. What matches must hold all terms of ``names``, such as the version."""

    license: str
    names: str
    text: str
    #: Other licences have this wording too, so it counts only in files where nothing else matches.
    shared: bool = False


def _gnu(letters: str, kind: str, versions: dict[str, str]) -> list[Template]:
    """Notice, title and standard header of a GNU licence in each of its versions."""
    full = f"GNU {kind} General Public License"
    return [
        Template(f"{letters}-{version}", f"{full} {version}", text)
        for version, date in versions.items()
        for text in (
            f"Licensed under the {full} version {version}",
            f"{full} version {version} or later",
            f"{full} version {version}, {date}",
            f"under the terms of the {full} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version",
            f"under the terms of the {full} version {version} as published by the Free Software Foundation",
        )
    ]


#: Short notices, SPDX identifiers, standard headers, and titles or first sentences of licence texts.
TEMPLATES = [
    *(Template(f"Apache-{v}", f"license apache {v}", f"Licensed under the Apache License, Version {v}{more}") for v in ("1.0", "1.1", "2.0") for more in ("", ", January 2004")),
    Template("Artistic-1.0", "license artistic", "The Artistic License"),
    Template("BSD-2-Clause", "license bsd 2", "BSD 2-Clause License"),
    Template("BSD-2-Clause", "license bsd simplified", "Simplified BSD License"),
    Template("BSD-2-Clause", "redistribution source binary", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", shared=True),
    Template("BSD-3-Clause", "license bsd 3", "BSD 3-Clause License"),
    Template("BSD-3-Clause", "license bsd style", "Use of this source code is governed by a BSD-style license"),
    Template("BSD-3-Clause", "permission endorse promote", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    *(
        Template(f"CC-{kind}-{v}", f"license cc {kind} {v}", f"Licensed under CC {kind} {v}")
        for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
    ),
    Template("CC0-1.0", "license cc0 1.0", "CC0 1.0 license"),
    *(Template(f"GFDL-{v}", f"free documentation license {v}", f"GNU Free Documentation License Version {v}, {date}") for v, date in (("1.2", "November 2002"), ("1.3", "3 November 2008"))),
    *_gnu("GPL", "", {"1.0": "February 1989", "2.0": "June 1991", "3.0": "29 June 2007"}),
    *_gnu("LGPL", "Lesser", {"2.1": "February 1999", "3.0": "29 June 2007"}),
    *_gnu("LGPL", "Library", {"2.0": "June 1991"}),
    *_gnu("AGPL", "Affero", {"3.0": "19 November 2007"}),
    Template("ISC", "license isc", "ISC License"),
    Template("ISC", "permission granted fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("MIT", "license mit", "MIT License"),
    Template("MIT", "license mit", "Released under the MIT License"),
    Template("MIT", "permission granted charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    *(
        Template(f"MPL-{v}", f"license {name} {v}", text)
        for v in ("1.1", "2.0")
        for name, text in (
            ("mpl", f"MPL {v} license"),
            ("mozilla", f"Mozilla Public License version {v}"),
            ("mozilla", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}"),
        )
    ),
]
#: What every wording has one of in its raw text, and what that becomes once spellings are equal.
_SIGNS = {"licen": "license", "gpl": "license", "permission": "permission", "redistribution": "redistribution"}
#: Characters that part terms, and words too common to count as terms.
_MARKS = "\t\r,;:()\"/*#-<>[]{}'`=_!|"
_COMMON = "a an and are as at by for in is it of on or that the this to under use version with identifier spdx".split()
#: Spellings made equal: licence and licensed, GPLv3 and its full name, v. 2.0 and version 2.
_SPELLINGS = [
    (r"\blicen[cs][a-z]*", "license"),
    (r"\bgpl", "gnu general public license "),
    (r"\blgpl", "gnu lesser general public license "),
    (r"\bagpl", "gnu affero general public license "),
    (r"\bv(ersion)?[. ]*(?=[0-9])", " "),
    (r"([0-9])\.0(?!\.?[0-9])", r"\1"),
]


def _terms(text: str) -> list[str]:
    """Terms of a template, each once."""
    plain = text.lower().translate(dict.fromkeys(map(ord, _MARKS), " "))
    for found, put in _SPELLINGS:
        plain = re.sub(found, put, plain)
    return [t for t in dict.fromkeys(plain.split()) if t not in _COMMON]


def scan_licenses(files: DataFrame, templates: Sequence[Template] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """Give every file a licence.

    ``files`` needs ``path`` (with ``/`` between directories) and ``text``; other columns are ignored. Every line or
    sentence of a file may be its notice, alone or with its neighbours; the best match of at least ``least`` counts, ties by name. A file called LICENSE,
    LICENCE or COPYING (with any ending) also speaks for its directory and all below that have no nearer one.
    Returns for each row ``path``, ``license`` (null if none), ``found_in`` (the file or the licence file that names it) and
    ``score``. Null and empty texts have no notice of their own; a null path inherits nothing. Rows that share a path each keep their own notice. Where a directory has
    several licence files, the best match speaks for it.
    """
    files = files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    # Paths may be null or repeated, so a notice belongs to the path and text that it was found in.
    files = files.withColumn("file", F.xxhash64(F.col("path").isNull(), "path", "text"))
    own = saved(files.select("path", "file").join(_best_notices(files, templates, least), "file", "left").drop("file"))
    directory = F.regexp_extract("path", r"\A(.*)/[^/]*\z", 1)
    named = F.col("path").rlike(r"(?i)(\A|/)(licen[sc]e|copying)(\.[^/]*)?\z")
    spoken = (
        own.filter(named & F.col("own").isNotNull())
        .groupBy(directory.alias("above"))
        .agg(F.max(F.struct(F.col("own.score").alias("score"), F.col("own.license").alias("license"), F.col("path").alias("found_in"))).alias("above_own"))
    )
    steps = F.split(directory, "/", -1)
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    nearest = (
        own.filter("own is null and path is not null")
        .select(directory.alias("directory"))
        .distinct()
        .withColumn("path", F.concat("directory", F.lit("/")))
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(spoken, "above")
        .groupBy("directory")
        .agg(F.max_by("above_own", F.length("above")).alias("inherited"))
    )
    best = lambda field, mine: F.when(F.col("own").isNotNull(), mine).otherwise(F.col(f"inherited.{field}"))
    return own.withColumn("directory", directory).join(nearest, "directory", "left").select(
        "path",
        best("license", F.col("own.license")).alias("license"),
        best("found_in", F.col("path")).alias("found_in"),
        best("score", F.col("own.score")).alias("score"),
    )


def _blocks(files: DataFrame) -> DataFrame:
    """``file`` and ``terms`` of each line or sentence with a licence word, alone and with up to three neighbours."""
    text = lower_ascii(F.col("text"))
    plain = F.replace(F.translate(F.concat(text, F.lit(" ")), _MARKS, " " * len(_MARKS)), F.lit("\n"), F.lit(" \n "))
    for found, put in _SPELLINGS:
        plain = F.regexp_replace(plain, found, put.replace("\\", "$"))
    signs = sorted(set(_SIGNS.values()))
    told = lambda part: reduce(Column.__or__, (part.contains(sign) for sign in signs))
    joined = lambda first, count: F.array_join(F.slice("parts", first, F.lit(count)), " ")
    around = lambda at: F.array(*(joined(at, n) for n in (1, 2, 3, 4)), *(joined(F.greatest(at - 1, F.lit(1)), n) for n in (2, 3, 4)))
    return (
        files.filter(reduce(Column.__or__, (text.contains(sign) for sign in _SIGNS)))
        .select("file", F.filter(F.split(plain, r"\n|\. "), lambda part: F.trim(part) != "").alias("parts"))
        .filter(F.size("parts") > 0)
        .select("file", F.filter(F.sequence(F.lit(1), F.size("parts")), lambda at: told(F.get("parts", at - 1))).alias("places"), "parts")
        .select("file", F.explode(F.array_distinct(F.flatten(F.transform("places", around)))).alias("block"))
        .select("file", F.array_except(F.split("block", " +"), F.lit(["", *_COMMON])).alias("terms"))
    )


def _best_notices(files: DataFrame, templates: Sequence[Template], least: float) -> DataFrame:
    """For each ``file`` with a notice, ``own``: the template (``score``, ``license``) most like one of its blocks.

    Terms weigh by how few blocks of all files have them. Terms of no template count as one term there: each is rare, but
    nearly every block has some, and the name of a project must not outweigh that of its licence.
    """
    blocks = _blocks(files)
    terms = [_terms(t.text) for t in templates]
    known = sorted(set().union(*terms))
    other, every = "", "\n"
    seen = F.concat(
        F.array_intersect("terms", F.lit(known)),
        F.when(F.size(F.array_except("terms", F.lit(known))) > 0, F.lit([other, every])).otherwise(F.lit([every])),
    )
    count = dict(blocks.select(F.explode(seen).alias("term")).groupBy("term").count().collect())
    square = {t: (1 + math.log((1 + count.get(every, 0)) / (1 + count.get(t, 0)))) ** 2 for t in [other, *known]}
    squares = F.map_from_arrays(F.lit(known), F.lit([square[t] for t in known]))
    total = lambda some: F.aggregate(some, F.lit(0.0), lambda sum_, t: sum_ + squares[t])
    norm = total(F.array_intersect("terms", F.lit(known))) + F.size(F.array_except("terms", F.lit(known))) * square[other]
    matches = F.array(*(
        F.when(
            F.size(F.array_except(F.lit(_terms(t.names)), "terms")) == 0,
            F.struct(
                F.lit(t.shared).alias("shared"),
                (-total(F.array_intersect("terms", F.lit(own))) / F.sqrt(F.col("norm") * sum(square[x] for x in own))).alias("far"),
                F.lit(t.license).alias("license"),
            ),
        )
        for t, own in zip(templates, terms, strict=True)
    ))
    return (
        blocks.withColumn("norm", norm)
        .select("file", F.array_min(F.filter(matches, lambda m: m["far"] <= -least)).alias("best"))
        .filter("best is not null")
        .groupBy("file")
        .agg(F.min("best").alias("best"))
        .select("file", F.struct((-F.col("best.far")).alias("score"), F.col("best.license").alias("license")).alias("own"))
    )
