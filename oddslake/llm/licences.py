"""Finding licence notices with a trained paragraph classifier.

A sparse logistic regression over word n-grams names the licence family of a
paragraph: a line of text, with the lines it was wrapped into.  It is trained on word windows cut from the notice
texts below, with ordinary paragraphs and notices of no listed licence as the
class ``unknown``.  The least accepted probability is calibrated on held-out
windows.  A prediction counts only when the paragraph also shares enough word
pairs with one of the family's notices.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.llm.tables import documents, text_or_empty

# Notice texts of public licences, as they appear in works under them.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "This project is licensed under the terms of the MIT license."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("agpl", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc0", "Released under CC0 1.0 Universal."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("unknown", "All rights reserved. This software is proprietary and confidential."),
    ("unknown", "Licensed under the terms of the customer agreement."),
    ("unknown", "Use of this product requires a valid license key."),
    ("unknown", "A driving licence is required for this position."),
    ("unknown", "Copyright by the authors. No part may be reproduced without written permission."),
]
# How a licence is named in a tag, by identifier or by name.
TAGS = [
    ("mit", ["MIT"]),
    ("apache", ["Apache-2.0", "Apache 2.0"]),
    ("gpl", ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "GPL-2.0", "GPL-3.0", "GPLv2", "GPLv3", "GPL"]),
    ("lgpl", ["LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "LGPL-2.1", "LGPL-3.0", "LGPLv3", "LGPL"]),
    ("agpl", ["AGPL-3.0-only", "AGPL-3.0-or-later", "AGPL-3.0", "AGPLv3", "AGPL"]),
    ("bsd", ["BSD-2-Clause", "BSD-3-Clause", "BSD"]),
    ("mpl", ["MPL-2.0", "MPL 2.0", "MPL"]),
    ("isc", ["ISC"]),
    ("cc-by", ["CC-BY-4.0", "CC BY 4.0", "CC-BY-3.0"]),
    ("cc-by-sa", ["CC-BY-SA-4.0", "CC BY-SA 4.0", "CC-BY-SA-3.0"]),
    ("cc-by-nc", ["CC-BY-NC-4.0", "CC BY-NC 4.0", "CC-BY-NC-3.0"]),
    ("cc0", ["CC0-1.0", "CC0 1.0", "CC0"]),
    ("unlicense", ["Unlicense"]),
]
NOTICES += [(family, f"{tag}: {name}") for family, names in TAGS for name in names for tag in ("SPDX-License-Identifier", "License")]
# A licence notice holds one of these word beginnings.
ANCHORS = r"(?i)licen[cs]e|copyright|permission|redistribut|public domain|creative commons|\bCC0\b|\bCC.BY"
# A line of a usual width that ends within a sentence goes on in the next one.
WRAPPED = r"(?m)^([^\n]{40,100}(?<![.:!?\s]))[ \t\r]*\n(?=[^\n]*[\p{L}\p{N}])"
# Ordinary paragraphs in the training sample.
ORDINARY_SAMPLE = 2000
# Least share of held-out predictions above the accepted probability that are right.
PRECISION = 0.98
# Least share of word pairs in common with a notice, of the shorter text's.
SHARED_PAIRS = 0.5


def words_of(text: Column) -> Column:
    """Lower-case words and version numbers, without outer punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def pairs_of(words: Column) -> Column:
    """Distinct neighbouring word pairs; none for fewer than two words."""
    pair = lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))
    return F.array_distinct(F.slice(F.transform(words, pair), F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))))


def training_windows(docs: DataFrame) -> DataFrame:
    """Labelled word windows: family, words, held_out.

    Each notice gives all its windows of at least five words (or the whole
    notice, if shorter) that reach to its end or hold twelve words.  Windows
    that stand in notices of several families say nothing and are left out.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame(NOTICES, "family string, text string").select("family", words_of(F.col("text")).alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - 4, F.lit(1)))
    cut = notices.select("family", "all", F.explode(starts).alias("from")).select("family", F.slice("all", F.col("from"), F.lit(12)).alias("words"))
    cut = cut.groupBy("words").agg(F.min("family").alias("family"), F.max("family").alias("last")).where("family = last").select("family", "words")
    whole = notices.select("family", F.col("all").alias("words"))
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(ORDINARY_SAMPLE)
    lines = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.get(F.split("text", "\n"), F.lit(0)).alias("text"))
    ordinary = lines.where(~F.col("text").rlike(ANCHORS)).select(F.lit("unknown"), F.slice(words_of(F.col("text")), 1, 40))
    rows = whole.withColumn("held_out", F.lit(False)).union(cut.union(ordinary).withColumn("held_out", F.pmod(F.xxhash64("words"), F.lit(5)) == 0))
    return rows.withColumn("terms", F.concat("words", pairs_of(F.col("words"))))


def train(docs: DataFrame) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its families by class number, and the least accepted
    probability."""
    families = sorted({family for family, _ in NOTICES})
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    windows = training_windows(docs).withColumn("label", number.cast("double")).repartition(4).cache()
    learner = LogisticRegression(family="multinomial", regParam=0.001, maxIter=40)
    model = Pipeline(stages=[CountVectorizer(inputCol="terms", outputCol="features", binary=True), learner]).fit(windows.where("not held_out"))
    held = model.transform(windows.where("held_out")).select(F.array_max(vector_to_array("probability")).alias("p"), (F.col("prediction") == F.col("label")).alias("right"))
    levels = [x / 20 for x in range(6, 20)]
    right = held.agg(*[F.avg(F.when(F.col("p") >= x, F.col("right").cast("double"))) for x in levels]).first()
    windows.unpersist()
    return model, families, next((x for x, share in zip(levels, right) if share is not None and share >= PRECISION), levels[-1])


def find_notices(docs: DataFrame) -> DataFrame:
    """One row per licence notice: doc_id, line (from 0; wrapped lines count as
    one), family, probability, shared (share of word pairs in common with the
    nearest notice).

    Paragraphs of no listed family are left out, as are null and empty texts.
    Rows that stand in the table several times give their notices once.
    """
    docs = docs.select("doc_id", text_or_empty().alias("text"))
    model, families, least = train(docs)
    lines = docs.where(F.col("text").rlike(ANCHORS)).select("doc_id", F.posexplode(F.split(F.regexp_replace("text", WRAPPED, "$1 "), "\n")).alias("line", "text"))
    lines = lines.where(F.col("text").rlike(ANCHORS)).withColumn("words", words_of(F.col("text")))
    pairs = pairs_of(F.col("words"))
    judged = model.transform(lines.withColumn("pairs", pairs).withColumn("terms", F.concat("words", "pairs")))
    family = F.get(F.array(*map(F.lit, families)), F.col("prediction").cast("int"))
    judged = judged.select("doc_id", "line", "pairs", family.alias("family"), F.array_max(vector_to_array("probability")).alias("probability"))
    notices = docs.sparkSession.createDataFrame(NOTICES, "family string, text string")
    notices = notices.groupBy("family").agg(F.collect_list(pairs_of(words_of(F.col("text")))).alias("notices"))
    common = lambda n: F.size(F.array_intersect("pairs", n)) / F.greatest(F.least(F.size("pairs"), F.size(n)), F.lit(1))
    judged = judged.where((F.col("family") != "unknown") & (F.col("probability") >= least)).join(F.broadcast(notices), "family")
    judged = judged.withColumn("shared", F.array_max(F.transform("notices", common)))
    return judged.where(F.col("shared") >= SHARED_PAIRS).select("doc_id", "line", "family", "probability", "shared").distinct()


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """One row per document: doc_id, licence (family of its first notice, or
    null), licences (all families, sorted), n_notices."""
    docs = documents(spark, root)
    found = find_notices(docs).groupBy("doc_id").agg(
        F.min_by("family", "line").alias("licence"), F.array_sort(F.collect_set("family")).alias("licences"), F.count("*").alias("n_notices")
    )
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "licence", F.coalesce("licences", none).alias("licences"), F.coalesce("n_notices", F.lit(0)).alias("n_notices")
    )
