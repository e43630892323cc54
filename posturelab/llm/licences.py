"""Finds licence notices with a trained paragraph classifier.

A logistic regression over hashed word n-grams tells the licence families apart.  It is trained on
notices of each family, whole and in part, and on paragraphs of the corpus itself as the class
``unknown``.  A prediction counts only if its probability passes a cutoff, which is set so that hardly any of the
paragraphs held back from training would pass it, and if the passage holds enough of a notice of that family, word for
word.  All steps are DataFrame operations that run in the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from posturelab.workspace import stage

#: Opening words and usual notices of the licence families.
NOTICES = [
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation."),
    ("agpl", "Licensed under the GNU Affero General Public License, version 3."),
    ("agpl", "SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("bsd", "SPDX-License-Identifier: BSD-3-Clause"),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("boost", "SPDX-License-Identifier: BSL-1.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("cc0", "Released under CC0 1.0 Universal."),
    ("cc0", "SPDX-License-Identifier: CC0-1.0"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("epl", "Released under the Eclipse Public License, version 2.0."),
    ("epl", "SPDX-License-Identifier: EPL-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("gpl", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("isc", "Released under the ISC License."),
    ("isc", "SPDX-License-Identifier: ISC"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl", "Released under the Mozilla Public License, version 2.0."),
    ("proprietary", "All rights reserved."),
    ("proprietary", "All rights reserved. No part of this publication may be reproduced, distributed, or transmitted in any form without prior written permission."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("unlicense", "SPDX-License-Identifier: Unlicense"),
]
FAMILIES = ("unknown", *sorted({family for family, _ in NOTICES}))
FEATURES = 1 << 13
#: Words of the notices that any text may hold.
COMMON = frozenset("a and any are as by can code copy except following for form free in is it may no not of or part person prior that the this to under use with without written you".split())


def _words(paragraph: Column) -> Column:
    """Words in lower case: letters and digits, with the dots, dashes and plus signs inside them."""
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+(?:[.+-][\p{L}\p{N}]+)*"), F.lit(0))


def _grams(words: Column) -> Column:
    """Single words and pairs of neighbours."""
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``paragraph`` (its number from 0) and ``words`` of every paragraph that holds a word.

    A paragraph goes on over line breaks, up to an empty line.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(F.col("text").cast("string"), r"\n\s*\n")).alias("paragraph", "line"))
    # Behind a generator, the words are found once and not again for each filter on them.
    once = F.explode(F.array(_words(F.col("line")))).alias("words")
    return lines.select("doc_id", "paragraph", once).where(F.size("words") > 0)


def _featured(rows: DataFrame) -> DataFrame:
    hashing = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(rows.withColumn("grams", _grams(F.col("words"))))


def _notices(spark: SparkSession) -> DataFrame:
    rows = ", ".join(f"('{family}', '{text}')" for family, text in NOTICES)
    return spark.sql(f"select * from values {rows} as t(family, notice)").select("family", _words(F.col("notice")).alias("words"))


@dataclass(frozen=True)
class Classifier:
    """The trained model, and the probability from which on it is believed."""

    model: LogisticRegressionModel
    cutoff: float

    def classify(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the likeliest ``family`` of their ``words`` and its ``probability``."""
        place = F.col("prediction").cast("int") + 1
        return self.model.transform(_featured(rows)).select(
            *rows.columns, F.element_at(F.array(*map(F.lit, FAMILIES)), place).alias("family"),
            F.element_at(vector_to_array("probability"), place).alias("probability"),
        )


def _cutoff(model: LogisticRegressionModel, held_back: DataFrame, mistaken: float, words: int = 12) -> float:
    """The probability that a share ``mistaken`` of the paragraphs, in pieces as long as a notice, reach for some family."""
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(words))
    pieces = held_back.select(F.explode(F.transform(starts, lambda i: F.slice("words", i, words))).alias("words"))
    of_families = F.slice(vector_to_array("probability"), 2, len(FAMILIES) - 1)
    scores = model.transform(_featured(pieces)).select(F.array_max(of_families).alias("score"))
    return max(0.5, scores.agg(F.percentile("score", 1 - mistaken)).first()[0] or 0.0)


def fit(docs: DataFrame, sample: int = 500, mistaken: float = 0.001) -> Classifier:
    """Trains the classifier on the notices and on paragraphs of at most ``sample`` documents.

    Paragraphs that hold a word naming a licence, or reserve rights, are no examples of ``unknown``.  Those of every third
    document are held back, to find the cutoff that at most a share ``mistaken`` of them would pass; it is at least a half.
    """
    spark = docs.sparkSession
    notices = _notices(spark)
    # Each notice also appears without its first or last words, as when a line is broken or goes on.
    size = F.size("words")
    cut = F.explode(F.array(*[F.struct(F.lit(a).alias("skip"), F.lit(b).alias("drop")) for a in (0, 1, 2) for b in (0, 1, 3)]))
    known = notices.select("family", "words", cut.alias("c")).where(size - F.col("c.skip") - F.col("c.drop") >= 3).select(
        F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")).cast("double").alias("place"),
        F.slice("words", F.col("c.skip") + 1, size - F.col("c.skip") - F.col("c.drop")).alias("words"),
    )
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi")
    other = paragraphs(texts).where("not concat_ws(' ', words) rlike 'licen[cs]|copyright|permission|redistribut|rights reserved'")
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    unknown = other.where(~held_back).select(F.lit(1.0).alias("place"), "words")
    common = F.transform(F.array(*[F.lit(w) for w in ("the of and a this", "under the terms", "in any form", "version", "free", "public work")]), lambda x: F.split(x, " "))
    plain = spark.range(1).select(F.lit(1.0).alias("place"), F.explode(common).alias("words"))
    rows = stage(_featured(known.union(unknown).union(plain)).select((F.col("place") - 1).alias("label"), "features"), "paragraphs")
    counts = rows.groupBy("label").count()
    # Every class weighs the same in all, however many paragraphs it has.
    weighed = rows.join(F.broadcast(counts), "label").withColumn("weight", 1 / F.col("count")).repartition(2).cache()
    learner = LogisticRegression(weightCol="weight", regParam=2e-4, elasticNetParam=0.5, maxIter=25, family="multinomial", standardization=False)
    model = learner.fit(weighed)
    weighed.unpersist()
    return Classifier(model, _cutoff(model, other.where(held_back), mistaken))


def _plain_words(notice: str) -> list[str]:
    return re.findall(r"[^\W_]+(?:[.+-][^\W_]+)*", notice.lower())


def anchors(matching: float) -> list[tuple[str, int, int, int]]:
    """Words of which every passage that matches a notice by the share ``matching`` holds at least one.

    Each comes with the number of its notice, its place there from 0, and the notice's number of words.  A word
    that a passage lacks costs the match itself and at least half a word pair.  So only a certain
    number of a notice's words can be missing, and of any one more at least one is there.  Long words that
    are not common are taken, as few other passages hold them.
    """
    out = []
    for number, (_, notice) in enumerate(NOTICES):
        words = _plain_words(notice)
        grams = len(set(words)) + len(set(zip(words, words[1:])))
        missing = int((1 - matching) * grams / 1.5)
        chosen = sorted(set(words), key=lambda w: (w in COMMON, -len(w), w))[: missing + 1]
        out += [(word, number, place, len(words)) for place, word in enumerate(words) if word in chosen]
    return out


def passages(docs: DataFrame, matching: float) -> DataFrame:
    """Passages that may be a notice: ``doc_id``, ``paragraph``, ``notice`` (its number), ``words`` and ``around``.

    A passage is laid so that an anchor has the same place in it as in the notice, and is as long as the notice,
    wherever the paragraph's lines break and whatever else it says.  ``around`` goes on for a quarter of that length on
    both sides, for notices with words put in.
    """
    known = anchors(matching)
    names = sorted({word for word, *_ in known})
    reach = max(size + size // 4 for *_, size in known)
    possible = paragraphs(docs).where(F.arrays_overlap("words", F.array(*map(F.lit, names))))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(names), i)), lambda i: i.isNotNull())
    near = F.transform(places, lambda i: F.struct(
        F.element_at("words", i + 1).alias("word"), F.least(i, F.lit(reach)).alias("before"),
        F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach + 1)).alias("near"),
    ))
    hits = possible.select("doc_id", "paragraph", F.inline(near))
    rows = ", ".join(f"('{word}', {number}, {place}, {size})" for word, number, place, size in known)
    table = docs.sparkSession.sql(f"select * from values {rows} as t(word, notice, place, size)")

    def cut(slack: Column) -> Column:
        begin = F.col("before") - F.col("place") - slack
        end = F.col("before") - F.col("place") + F.col("size") + slack
        begin = F.greatest(begin, F.lit(0))
        return F.slice("near", begin + 1, end - begin)

    return hits.join(F.broadcast(table), "word").select(
        "doc_id", "paragraph", "notice", cut(F.lit(0)).alias("words"), cut(F.floor(F.col("size") / 4).cast("int")).alias("around")
    )


def scan(docs: DataFrame, classifier: Classifier, matching: float = 0.6) -> DataFrame:
    """Licence notices of the documents: ``doc_id``, ``paragraph``, ``family``, ``probability`` and ``match``.

    There is one row for each family that a paragraph names.  Passages are classified first; a family that reaches the
    classifier's cutoff is then confirmed by its notices.  ``match`` is the share of a notice's words and word pairs that
    the passage holds, and must be at least ``matching``.  Null and empty texts have no paragraphs.
    """
    templates = ", ".join(f"({number}, '{family}', '{text}')" for number, (family, text) in enumerate(NOTICES))
    notices = docs.sparkSession.sql(f"select * from values {templates} as t(notice, family, text)").select(
        "notice", "family", F.array_distinct(_grams(_words(F.col("text")))).alias("wanted")
    )
    named = classifier.classify(passages(docs, matching)).where(F.col("probability") >= classifier.cutoff)
    share = F.size(F.array_intersect("wanted", _grams(F.col("around")))) / F.size("wanted")
    confirmed = named.join(F.broadcast(notices), ["notice", "family"]).withColumn("match", share).where(F.col("match") >= matching)
    return confirmed.groupBy("doc_id", "paragraph", "family").agg(
        F.max("probability").alias("probability"), F.max("match").alias("match")
    )


def by_document(docs: DataFrame, found: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``families`` (sorted, empty if none), ``n_notices`` and the least ``probability``."""
    own = found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set("family")).alias("families"), F.count("*").alias("n_notices"), F.min("probability").alias("probability")
    )
    return docs.select("doc_id").join(own, "doc_id", "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "probability",
    )
