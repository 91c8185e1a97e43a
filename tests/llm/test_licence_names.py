import re

from oddslake.llm import licence_names
from tests.llm.plain import ODD, frame, lower, story


def plain_names(text):
    """Whole successive words, compared one by one."""
    found = [w.replace("licence", "license") if w == "licence" else w for w in re.findall(r"[^\W_]+", lower(text))]
    has = lambda phrase: any(found[i : i + len(phrase)] == phrase for i in range(len(found)))
    return {name for name, phrases in licence_names.PHRASES.items() if any(has(p.split()) for p in phrases)}


TEXTS = ODD + [
    "This file is under the MIT\n# Licence.",
    "SPDX-License-Identifier: MIT",
    "permit license, MITlicense, mit licenses, gplv4, xGPL and é_gplé",
    "the GNU Lesser\n General  Public -- License (LGPL), not GPL",
    " ".join([*story(1, 200), "CC-BY-SA", *story(2, 200), "Apache-2.0"]),
    "CC0. All RIGHTS reserved",
    "redistribution and use, in source and binary forms",
    "Mozilla Public\r\n\r\nLicense, mpl 2.0; agpl_gpl",
]


def test_names_equal_a_word_by_word_search(spark):
    docs = frame(spark, TEXTS)
    rows = licence_names.mentioned_licences(docs.union(docs)).collect()
    assert len(rows) == len(set(rows))
    assert {(r["doc_id"], r["licence"]) for r in rows} == {(i, n) for i, t in enumerate(TEXTS) for n in plain_names(t)}
    assert licence_names.mentioned_licences(docs.where("false")).count() == 0
