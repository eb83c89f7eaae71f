"""License notices in documents, found by MinHash over text windows and confirmed exactly.

Everything here is DataFrame functions. Words are runs of letters and digits in lower case,
and a shingle is a pair of neighbouring words.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotplan.llm.batches import documents

REDISTRIBUTION = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met")
CONDITIONS = (f"{REDISTRIBUTION}: Redistributions of source code must retain the above copyright notice, this list of "
              "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
              "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
              "provided with the")
PERMISSION = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
              "associated documentation files")
DEALINGS = ("without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is")


def gnu_notices() -> list[tuple[str, str]]:
    """Notices of each GNU license and version, and of the license alone."""
    notices = []
    for family, name, versions in (("GPL", "General", ("2", "3")), ("AGPL", "Affero General", ("3",)),
                                   ("LGPL", "Lesser General", ("2.1", "3")), ("LGPL", "Library General", ("2",))):
        short = f"This work is licensed under the [GNU {name} Public License"
        long = (f"This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {name} "
                "Public License as published by the Free Software Foundation")
        notices += [(family, f"{short}]"), (family, f"{long}]")]
        for version in versions:
            license = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            notices += [(license, f"{short}{wording}{version}]") for wording in (", version ", " v", " ")]
            notices += [(license, f"{long}, {either}version {version}] of the License") for either in ("either ", "")]
    return notices


def creative_commons_notices() -> list[tuple[str, str]]:
    notices = []
    for version, scope, fixed in (("4", "International", "NoDerivatives"), ("3", "Unported", "NoDerivs")):
        names = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": fixed}
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
            name = "-".join(names[term] for term in terms.split("-"))
            notices += [(f"CC-{terms}-{version}.0", f"This work is licensed under a Creative Commons [{name} {version}].0 {scope} License"),
                        (f"CC-{terms}-{version}.0", f"Licensed under CC [{terms} {version}].0")]
    return notices


# Notices by which works name their license: SPDX identifier and wording. Words in brackets
# tell a license from those with nearly the same wording. Where a text doesn't tell which
# license of a family it means, the family's name stands for it.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, [Version 2].0"),
    ("Apache-1.1", f"{CONDITIONS} distribution. The [end-user documentation included with the redistribution], if any, must "
                   "include the following acknowledgment: This product includes software developed by the Apache Software Foundation"),
    ("BSD", REDISTRIBUTION),
    ("BSD-2-Clause", f"{CONDITIONS} [distribution. This software is provided] by the copyright holders"),
    *(("BSD-3-Clause", f"{CONDITIONS} {start} the name] of the copyright holder nor the names of its contributors may be used to "
                       "endorse or promote products derived from this software without specific prior written permission")
      for start in ("distribution. [3. Neither", "[distribution. Neither")),
    ("BSD-4-Clause", f"{CONDITIONS} distribution. [All advertising materials mentioning features] or use of this software must "
                     "display the following acknowledgement: This product includes software developed by"),
    *creative_commons_notices(),
    ("CC0-1.0", "Licensed under [CC0 1].0"),
    *gnu_notices(),
    ("MIT", "Released under the MIT License"),
    ("MIT", PERMISSION),
    ("MIT-0", f"{PERMISSION} (the Software), to deal in the Software {DEALINGS} [furnished to do so. The software is provided]"),
    ("NCSA", f"{PERMISSION} (the Software), to [deal with the Software] {DEALINGS} furnished to do so"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version [1.1]"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. [2.0]"),
]
# Windows of 7 shingles start at every 4th one, so a notice of five words or more shares at
# least half its shingles with some window. Ten bands of one minimum then miss one in 1000.
WINDOW = 7
STRIDE = 4
BANDS = 10
LEAST_CONTAINED = 0.8
FILTER_BITS = 17


def settled(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row.

    The optimizer copies a plain column's expression into filters that use it, and texts would
    be split again for each copy. It leaves the output of a generator alone.
    """
    return frame.select("*", F.explode(F.array(value)).alias(name))


def with_shingles(frame: DataFrame, text: str) -> DataFrame:
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    hashed = settled(frame, "hashes", F.transform(words, lambda word: F.xxhash64(word)))
    pairs = F.zip_with("hashes", F.slice("hashes", 2, F.greatest(F.size("hashes"), F.lit(1))), lambda a, b: F.struct(a, b))
    pairs = F.slice(pairs, 1, F.greatest(F.size("hashes") - 1, F.lit(0)))
    return settled(hashed, "shingles", F.transform(pairs, lambda pair: F.xxhash64(pair))).drop("hashes")


def with_windows(frame: DataFrame, stride: int, wanted: Callable[[Column], Column]) -> DataFrame:
    """Add a row for each window and band whose key is wanted: ``at`` (from 1) and ``key``.

    The key is the least of the window's shingles under the band's own order.
    """
    ordered = F.array(*(F.transform("shingles", lambda x: F.xxhash64(x, F.lit(band))) for band in range(BANDS)))
    last = F.greatest(F.size("shingles") - (WINDOW - 1 if stride == 1 else 0), F.lit(1))
    keys = lambda band: F.transform(F.sequence(F.lit(1), last, F.lit(stride)), lambda at: F.struct(
        at.alias("at"), F.array_min(F.slice(F.get("ordered", F.lit(band)), at, F.lit(WINDOW))).alias("key")))
    found = F.flatten(F.array(*(F.filter(keys(band), lambda x: x["key"].isNotNull() & wanted(x["key"])) for band in range(BANDS))))
    return (settled(settled(frame, "ordered", ordered), "windows", found).drop("ordered")
            .select("*", F.inline("windows")).drop("windows"))


def known_notices(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``key`` and ``notices``: each key of a notice's windows, with all notices to look for there.

    A notice is its number, license, shingles, the shingles of its words in brackets, and the
    numbers of the vaguer notices that it includes.
    """
    rows = [(i, notice, "".join(re.findall(r"\[(.*?)\]", notice))) for i, (_, notice) in enumerate(notices)]
    known = spark.createDataFrame(rows, "number int, notice string, telling string").coalesce(1)
    known = with_shingles(with_shingles(known, "telling").withColumnRenamed("shingles", "told"), "notice")
    known = known.select("number", "told", F.array_distinct("shingles").alias("whole"), "shingles")
    found = known.drop("shingles").collect()
    whole = {row.number: set(row.whole) for row in found}
    included = {a: [b for b in whole if notices[a][0] != notices[b][0] and whole[b] < whole[a]] for a in whole}
    structs = {row.number: (row.number, notices[row.number][0], row.whole, row.told, included[row.number]) for row in found}
    at_key: dict[int, set[int]] = {}
    for row in with_windows(known, 1, lambda key: F.lit(True)).select("number", "key").collect():
        at_key.setdefault(row.key, set()).update([row.number, *(a for a in whole if row.number in included[a])])
    return spark.createDataFrame(
        [(key, [structs[i] for i in sorted(numbers)]) for key, numbers in at_key.items()],
        "key long, notices array<struct<number: int, license: string, whole: array<long>, telling: array<long>, included: array<int>>>")


def find_notices(docs: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """``doc_id``, ``license``, ``contained`` and ``word`` for each license a text names.

    ``notices`` pairs a license with a wording of at least five words, and is small: its keys
    are sent to every task. Two or more words of a wording can stand in brackets; a text must
    have them in this order with no others between. A notice whose wording is part of a longer
    one of another license counts only where the longer one isn't found. ``contained`` is the
    largest share of a notice's shingles found around one place, 0.8 or more, and ``word`` is
    where the first such place begins, from 0. Texts without a notice, missing ones included,
    have no row. Rows that repeat an id count as one document. Other columns are ignored.
    """
    keys = known_notices(docs.sparkSession, notices)
    bit = lambda key: key.bitwiseAND((1 << FILTER_BITS) - 1)
    used = {row.bit for row in keys.select(bit(F.col("key")).alias("bit")).collect()}
    places = [sum(1 << i for i in range(32) if 32 * place + i in used) for place in range((1 << FILTER_BITS) // 32)]
    bitmap = F.split(F.lit(",".join(map(str, places))), ",").cast("array<bigint>")
    known_key = lambda key: F.getbit(F.get(bitmap, F.shiftright(bit(key), 5).cast("int")), key.bitwiseAND(31).cast("int")) == 1

    own = with_shingles(docs.select(F.col("doc_id").cast("long"), "text"), "text").drop("text")
    windows = with_windows(own, STRIDE, known_key).withColumnRenamed("key", "found")
    start = lambda notice: F.greatest(F.col("at") - F.size(notice["whole"]), F.lit(1))
    around = lambda notice: F.slice("shingles", start(notice), 2 * F.size(notice["whole"]) + WINDOW)
    inside = lambda notice: F.size(F.array_intersect(notice["whole"], around(notice))) / F.size(notice["whole"])
    told = lambda notice: (F.size(notice["telling"]) == 0) | F.exists(
        F.sequence(start(notice), start(notice) + 2 * F.size(notice["whole"]) + WINDOW),
        lambda at: F.slice("shingles", at, F.size(notice["telling"])) == notice["telling"])
    first = lambda notice: F.array_min(F.transform(F.array_intersect(around(notice), notice["whole"]),
                                                   lambda x: F.array_position(around(notice), x)))
    hits = windows.join(F.broadcast(keys), F.col("found") == F.col("key"))
    hits = settled(hits, "here", F.filter("notices", lambda x: (inside(x) >= LEAST_CONTAINED) & told(x))).where(F.size("here") > 0)
    vaguer = F.flatten(F.transform("here", lambda x: x["included"]))
    named = F.transform(F.filter("here", lambda x: ~F.array_contains(vaguer, x["number"])), lambda x: F.struct(
        x["license"].alias("license"), inside(x).alias("contained"), (start(x) + first(x) - 2).cast("long").alias("word")))
    return (hits.select("doc_id", F.inline(named))
            .groupBy("doc_id", "license").agg(F.max("contained").alias("contained"), F.min("word").alias("word")))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names."""
    return find_notices(documents(spark, folder), NOTICES)
