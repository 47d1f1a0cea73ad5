"""Licence notices in texts, found by MinHash and confirmed by their words.

A text is read in overlapping windows, sized for each group of notices of
similar length.  A window that holds enough of a notice shares a band of
MinHash values with it almost surely; the notices retrieved are then checked
for the share of their five-word shingles that the window contains.  Where
similar notices are found in one place, the one that fits best is meant.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS, CONTAINED, CERTAINTY = 5, 0.8, 0.999
#: Public licence notices, by licence identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
            "of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("LGPL", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
             "published by the Free Software Foundation"),
    ("AGPL", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
             "published by the Free Software Foundation"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]


def _shingles(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(dict.fromkeys(" ".join(words[i:i + WORDS]) for i in range(len(words) - WORDS + 1)))


def _rare_words(shingles: list[str]) -> list[str]:
    """Longest words of a notice, as few as every window that holds
    ``CONTAINED`` of its shingles must hold one of."""
    chosen: list[str] = []
    for word in sorted({w for s in shingles for w in s.split()}, key=lambda w: (-len(w), w)):
        chosen.append(word)
        if sum(not set(chosen) & set(s.split()) for s in shingles) < CONTAINED * len(shingles):
            break
    return chosen


def _families(notices: list[list[str]]) -> list[int]:
    """A number for each notice, the same for notices that share half of the
    shingles of the shorter one."""
    family = list(range(len(notices)))
    for i, a in enumerate(notices):
        for j, b in enumerate(notices[:i]):
            if 2 * len(set(a) & set(b)) >= min(len(a), len(b)):
                family = [family[j] if f == family[i] else f for f in family]
    return family


def _classes(notices) -> list[dict]:
    """Notices grouped by length, with the windows and bands that find them."""
    groups: list[list] = []
    for name, shingles in sorted(((n, _shingles(t)) for n, t in notices), key=lambda x: (len(x[1]), x[1])):
        if not shingles:
            raise ValueError(f"a notice of {name} has under {WORDS} words")
        if not groups or len(shingles) > max(1.25 * len(groups[-1][0][1]), 1):
            groups.append([])
        groups[-1].append((name, shingles))
    found = []
    for number, group in enumerate(groups):
        least, most = len(group[0][1]), len(group[-1][1])
        size, stride = math.ceil(1.5 * most) + 1, max(1, most // 2)
        likeness = CONTAINED * least / (size + (1 - CONTAINED) * least)
        found.append({"number": number, "notices": group, "size": size, "stride": stride,
                      "bands": math.ceil(math.log(1 - CERTAINTY) / math.log(1 - likeness ** 2)),
                      "rare": sorted({w for _, s in group for w in _rare_words(s)})})
    return found


def _bands(shingles: Column, number: Column, bands: Column) -> Column:
    """One key for each band of two MinHash values."""
    least = lambda seed: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, seed)))
    return F.transform(F.sequence(F.lit(1), bands), lambda b: F.xxhash64(number, b, least(b), least(-b)))


def find_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices=None) -> DataFrame:
    """Licence notices that texts contain.

    Returns one row for each document and licence: id_col, license,
    containment (the largest share of a notice's shingles in one window, 0.8
    or more), first_word (number of the window's first word, from 0) and
    windows.  Of similar notices found within a window's length of each other,
    only those that fit best count.  Case and punctuation do not count.  Texts that are null, empty
    or under five words hold nothing; repeated ids are summed up as one.
    """
    spark: SparkSession = docs.sparkSession
    classes = _classes(notices or NOTICES)
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    rare = "|".join(sorted({w for c in classes for w in c["rare"]}))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .where(F.col("text").rlike(f"(?i){rare}")).select("id", words.alias("words"))
            .where(F.size("words") >= WORDS))
    kinds = F.array(*[F.struct(
        F.lit(c["number"]).alias("number"), F.lit(c["size"]).alias("size"), F.lit(c["stride"]).alias("stride"),
        F.lit(c["bands"]).alias("bands"), F.array(*map(F.lit, c["rare"])).alias("rare")) for c in classes])
    windows = rows.select("id", "words", F.explode(kinds).alias("kind")).select(
        "id", "words", "kind", F.explode(F.sequence(F.lit(0), F.size("words") - WORDS, F.col("kind.stride"))).alias("at"))
    windows = windows.select("id", "kind", "at", F.slice("words", F.col("at") + 1, F.col("kind.size") + WORDS - 1).alias("words"))
    windows = windows.where(F.arrays_overlap("words", "kind.rare"))
    shingles = F.transform(F.sequence(F.lit(1), F.size("words") - WORDS + 1),
                           lambda i: F.array_join(F.slice("words", i, WORDS), " "))
    windows = windows.select("id", "at", "kind.number", "kind.bands", shingles.alias("shingles"))
    keyed = windows.select("*", F.explode(_bands(F.col("shingles"), F.col("number"), F.col("bands"))).alias("key"))

    templates = [(name, s, c["number"], c["bands"]) for c in classes for name, s in c["notices"]]
    templates = spark.createDataFrame(
        [(*t, f) for t, f in zip(templates, _families([t[1] for t in templates]))],
        "license string, notice array<string>, number int, bands int, family int")
    templates = templates.select("license", "notice", "family", F.explode(
        _bands(F.col("notice"), F.col("number"), F.col("bands"))).alias("key"))
    share = F.size(F.array_intersect("notice", "shingles")) / F.size("notice")
    found = keyed.join(F.broadcast(templates), "key").select("id", "license", "family", "at", share.alias("share"))
    reach = max(c["size"] for c in classes)
    near = Window.partitionBy("id", "family").orderBy("at").rangeBetween(-reach, reach)
    found = found.where(F.col("share") >= CONTAINED).withColumn("best", F.max("share").over(near))
    return (found.where("share = best").groupBy("id", "license")
            .agg(F.max("share").alias("containment"), F.min("at").cast("bigint").alias("first_word"),
                 F.count_distinct("at").alias("windows"))
            .withColumnRenamed("id", id_col))
