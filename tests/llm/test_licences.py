from pyspark.sql import functions as F

from oddslake.llm import licences
from tests.llm.plain import ODD, frame, story

PROSE = [" ".join(story(i, 40)) for i in range(120)]
KNOWN = [
    ("Released under the MIT License.", "mit"),
    ("Licensed under the Apache License, Version 2.0.", "apache"),
    ("This work is licensed under the GNU General Public License, version 3.", "gpl"),
    ("Licensed under CC BY-NC 4.0.", "cc-by-nc"),
    ("This tool is released under the MIT license", "mit"),
    ("The code is licensed under the Apache License, version 2.0", "apache"),
]
OTHER = ["Her driving license was lost last week.", "All rights reserved by the publisher, copyright 2020.", "He asked for permission to leave the room."]


def test_names_families_and_leaves_other_text_alone(spark):
    texts = [f"{p}\n{k}\n{p}" for p, (k, _) in zip(PROSE, KNOWN)] + OTHER + ODD + PROSE
    docs = frame(spark, texts).withColumn("family", F.lit("x")).withColumn("words", F.lit(1))
    rows = licences.find_notices(docs).collect()
    assert {(r["doc_id"], r["line"], r["family"]) for r in rows} == {(i, 1, f) for i, (_, f) in enumerate(KNOWN)}


def test_empty_table(spark, tmp_path):
    frame(spark, ["a"]).where("false").write.parquet(str(tmp_path / "documents.parquet"))
    assert licences.document_licences(spark, str(tmp_path)).count() == 0


def test_short_tags_are_notices(spark):
    tags = [(f"{tag}: {name}", family) for family, names in licences.TAGS for name in names for tag in ("# SPDX-License-Identifier", "License")]
    other = ["License: see the customer agreement", "License: none"]
    texts = [t for t, _ in tags] + other + PROSE
    rows = licences.find_notices(frame(spark, texts)).collect()
    assert {(r["doc_id"], r["family"]) for r in rows} == {(i, f) for i, (_, f) in enumerate(tags)}


# Headers as they stand in source files, with the comment marks of several
# languages and wording that differs from the notices the model learns from.
HEADERS = {
    "lgpl": """ * FooLib is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 3 of the License, or (at your option) any later version.""",
    "agpl": """# Foo is free software: you can redistribute it and/or modify
# it under the terms of the GNU Affero General Public License as
# published by the Free Software Foundation, either version 3 of the
# License, or (at your option) any later version.""",
    "gpl": """// Foo is free software; you can redistribute it and/or modify it
// under the terms of the GNU General Public License as published by
// the Free Software Foundation; either version 2, or any later version.""",
    "mpl": """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */""",
    "apache": """# Licensed under the Apache License, Version 2.0 (the "License"); you may
# not use this file except in compliance with the License. You may obtain
# a copy of the License at""",
}


def test_wrapped_headers_are_one_paragraph_and_repeated_rows_count_once(spark, tmp_path):
    docs = frame(spark, [f"{PROSE[0]}\n\n{h}\n\n{PROSE[1]}" for h in HEADERS.values()] + PROSE)
    docs.union(docs).write.parquet(str(tmp_path / "documents.parquet"))
    rows = licences.document_licences(spark, str(tmp_path)).where("n_notices > 0").collect()
    found = sorted((r["doc_id"], tuple(r["licences"]), r["n_notices"]) for r in rows)
    assert found == sorted([(i, (f,), 1) for i, f in enumerate(HEADERS)] * 2)
