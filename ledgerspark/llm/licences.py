"""Licence notices in documents, found by a trained classifier of their passages.

A multinomial logistic regression over word pairs and triples tells the licence
families, statements of other licences and ordinary text apart. How sure it must
be that a passage states a licence is set on ordinary text held out of the fit.
A family counts only if the wording of its notices occurs in the passage; other
statements are reported as unknown. Training and scoring use Spark's own
expressions and estimators.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, functions as F

from ledgerspark.llm.common import let, stored

#: Notices by which works state their licence, by family.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Released under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Released under the BSD License.", "Licensed under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.", "This work is licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-4.0"),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC-SA 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 2.", "SPDX-License-Identifier: GPL-3.0-or-later"),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-only"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "Released under the MIT License.", "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"),
}
UNKNOWN = "unknown"
#: Statements of licences outside these families, and of reserved rights.
NOTICES[UNKNOWN] = (
    "All rights reserved.", "No part of this work may be reproduced without the prior written permission of the publisher.",
    "This software is proprietary and confidential.", "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    "This is free and unencumbered software released into the public domain.", "Released under the Unlicense.",
    "This work is dedicated to the public domain under CC0 1.0 Universal.", "SPDX-License-Identifier: CC0-1.0",
    "Released under the ISC License.", "SPDX-License-Identifier: ISC",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "Licensed under the Eclipse Public License, version 2.0.", "Released under the Boost Software License, Version 1.0.",
    "Licensed under the European Union Public Licence.", "Released under the zlib License.", "Licensed under the Artistic License 2.0.")
#: How statements begin whatever the licence's name, to learn those of licences not listed.
OPENINGS = ("Licensed under the", "Released under the", "This work is licensed under the")
#: A statement that names any licence.
STATEMENT = r"(?i)\b(licen[sc]ed|released|distributed|available|published|provided) under (\S+ ){1,8}licen[sc]e\b"
FAMILIES = sorted(NOTICES)
OTHER = len(FAMILIES)  # the class of ordinary text


def _tokens(text: Column) -> Column:
    """Words in lower case, without signs around them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.+-]+|[.-]+(?![\p{L}\p{N}])"), lambda w: w != "")


def _words(notice: str) -> list[str]:
    """The words of a notice by the same rule."""
    return [w for w in re.split(r"[^\w.+-]+|[.-]+(?!\w)", notice.lower()) if w]


def _constant(texts: list[str]) -> Column:
    """An array of ``texts`` from one literal, which is worked out when the plan is made."""
    return F.split(F.lit("\n".join(texts)), "\n")


def _grams(text: Column) -> Column:
    """Word pairs and triples of ``text``."""
    def run(words: Column, more: int) -> Column:
        return F.transform(F.slice(words, 1, F.greatest(F.lit(0), F.size(words) - more)),
                           lambda w, i: F.concat_ws(" ", w, *(F.get(words, i + k) for k in range(1, more + 1))))
    return let(_tokens(text), lambda words: F.concat(run(words, 1), run(words, 2)))


def _overlap(own: Column, family: str) -> Column:
    """Share of a passage's word groups that the family's notices have or, if larger, of one notice's that it has."""
    notices = [{" ".join(words[i:i + n]) for n in (2, 3) for i in range(len(words) - n + 1)} for words in map(_words, NOTICES[family])]
    found = lambda grams: F.size(F.array_intersect(own, _constant(sorted(grams))))
    return F.greatest(found(set().union(*notices)) / F.size(own), *(found(grams) / len(grams) for grams in notices))


def passages(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row, id, passage, text``: every text cut at line ends and between sentences, numbered from 0."""
    cuts = F.split(F.col(text_col), r"\R+|(?<=[.;:!?]) +(?=\p{Lu})")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col))
    return rows.select("row", "id", F.posexplode(cuts).alias("passage", "text"))


@dataclass
class Classifier:
    weights: list[tuple]  # (gram, weight in each class) for the word pairs and triples of all notices
    intercepts: list[float]
    least: float = 0.5  # probability of any licence from which a passage counts as a notice


def train(docs: DataFrame, background: int = 2000, false_alarms: float = 0.0001, id_col: str = "doc_id",
          text_col: str = "text") -> Classifier:
    """Fit on the notices and, as ordinary text, on the passages of about ``background`` documents.

    Notices are also cut short, as they stand in documents. Passages that share
    wording with a notice, or hold one, may state a licence and are left out. A third of the ordinary
    ones is held out, and ``false_alarms`` of it may pass as a notice.
    """
    spark = docs.sparkSession
    known = [(opening, float(FAMILIES.index(UNKNOWN))) for opening in OPENINGS]
    for label, family in enumerate(FAMILIES):
        for notice in NOTICES[family]:
            words = notice.split()
            known += [(" ".join(words[a:b]), float(label)) for a in range(0, len(words), 6)
                      for b in {len(words), min(len(words), a + 12), min(len(words), a + 25)} if b - a >= min(5, len(words))]
    grams = sorted({" ".join(words[i:i + n]) for own in NOTICES.values() for words in map(_words, own)
                    for n in (2, 3) for i in range(len(words) - n + 1)})
    part = int(2**31 * min(1.0, background / max(1, docs.count())))
    sample = passages(docs.where(F.pmod(F.xxhash64(id_col), F.lit(2**31)) < part), id_col, text_col)
    shared = F.size(F.array_intersect("grams", _constant(grams)))
    ordinary = stored(sample.select("row", "id", "passage", "text", F.inline(F.array(F.struct(_grams(F.col("text")).alias("grams")))))
                      .where((shared <= 0.3 * F.size("grams")) & ~F.col("text").rlike(STATEMENT))
                      .where((shared == 0) | (F.greatest(*(_overlap(F.col("grams"), f) for f in FAMILIES)) < 0.6)), "ordinary-passages")
    held = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    count = max(1, ordinary.count())
    rows = (spark.createDataFrame([*known, ("", float(OTHER))], "text string, label double")
            .select(_grams(F.col("text")).alias("grams"), "label", F.lit(max(1.0, 0.02 * count / len(known))).alias("weight"))
            .unionByName(ordinary.where(~held).select("grams", F.lit(float(OTHER)).alias("label"), F.lit(1.0).alias("weight"))))
    features = CountVectorizerModel.from_vocabulary(grams, inputCol="grams", outputCol="features")
    fit = LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-5, maxIter=40)
    model = fit.fit(stored(features.transform(rows).select("features", "label", "weight").coalesce(8), "licence-examples"))
    matrix = model.coefficientMatrix.toArray().T.tolist()
    found = Classifier([(g, w) for g, w in zip(grams, matrix)], model.interceptVector.toArray().tolist())
    sure = _classify(ordinary.where(held).drop("grams"), found)
    highest = sorted((r[0] for r in sure.orderBy(F.desc("stated")).limit(1 + int(count / 3 * false_alarms))
                      .select("stated").collect()), reverse=True)
    found.least = max(0.5, highest[-1] if len(highest) > count / 3 * false_alarms else 0.5)
    return found


def _classify(cut: DataFrame, classifier: Classifier) -> DataFrame:
    """The passages that share a word pair with a notice, with their likeliest family and its probability.

    ``stated`` is the probability that the passage states any licence.

    All others hold nothing but ordinary text to the classifier.
    """
    classes = range(OTHER + 1)
    weights = cut.sparkSession.createDataFrame(classifier.weights, "gram string, w array<double>")
    grams = cut.select("row", "id", "passage", "text", F.explode(_grams(F.col("text"))).alias("gram"))
    sums = (grams.join(F.broadcast(weights), "gram").groupBy("row", "passage")  # a row for each word group of NOTICES
            .agg(F.first("id").alias("id"), F.first("text").alias("text"), *(F.sum(F.get("w", F.lit(k))).alias(f"_{k}") for k in classes)))
    odds = F.array(*(F.exp(F.least(F.lit(500.0), F.col(f"_{k}") + classifier.intercepts[k])) for k in classes))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    best = F.array_max(F.slice("odds", 1, OTHER))
    return sums.select("id", "passage", "text", odds.alias("odds")).select(
        "id", "passage", "text", (best / total).alias("probability"),
        (1 - F.get("odds", F.lit(OTHER)) / total).alias("stated"),
        F.get(F.array(*map(F.lit, FAMILIES)), (F.array_position("odds", best) - 1).cast("int")).alias("licence"))


def scan(docs: DataFrame, classifier: Classifier, least_overlap: float = 0.6, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """``id_col, passage, licence, probability, overlap, text``: every passage that states a licence.

    ``overlap`` is the share of the passage's word pairs and triples that occur
    in the family's notices or, if larger, the share of one notice's that occur
    in the passage. Where it is below ``least_overlap`` for the likeliest family,
    the passage is ``unknown`` if it names a licence or has the wording of other
    statements, and no notice otherwise. Null and empty texts hold no passage.
    Repeated rows are each reported.
    """
    sure = (_classify(passages(docs, id_col, text_col), classifier).where(F.col("stated") >= classifier.least)
            .select("*", F.inline(F.array(F.struct(F.array_distinct(_grams(F.col("text"))).alias("grams"))))))
    likeliest = F.lit(0.0)
    for family in FAMILIES:
        if family != UNKNOWN:
            likeliest = F.when(F.col("licence") == family, _overlap(F.col("grams"), family)).otherwise(likeliest)
    other = F.when(F.col("text").rlike(STATEMENT), 1.0).otherwise(_overlap(F.col("grams"), UNKNOWN))
    judged = sure.withColumn("family", likeliest).withColumn("known", F.col("family") >= least_overlap)
    pick = lambda known, unknown: F.when(F.col("known"), known).otherwise(unknown)
    return judged.select(
        F.col("id").alias(id_col), "passage", pick(F.col("licence"), F.lit(UNKNOWN)).alias("licence"),
        pick(F.col("probability"), F.col("stated")).alias("probability"), pick(F.col("family"), other).alias("overlap"), "text",
    ).where(F.col("overlap") >= least_overlap)
