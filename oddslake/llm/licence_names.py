"""Naming the licences that texts mention, by fixed phrases.

Phrases are found anywhere, also across line breaks and punctuation, as whole
successive words of letters and digits.  Mere mentions count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.llm.tables import documents

PHRASES = {
    "mit": ["mit license", "license identifier mit", "permission is hereby granted free of charge"],
    "apache": ["apache license", "apache 2 0"],
    "bsd": ["bsd license", "bsd 2 clause", "bsd 3 clause", "redistribution and use in source and binary forms"],
    "gpl": ["gnu general public license", "gpl", "gplv2", "gplv3"],
    "lgpl": ["gnu lesser general public license", "lgpl"],
    "agpl": ["gnu affero general public license", "agpl"],
    "mpl": ["mozilla public license", "mpl 2 0"],
    "cc": ["creative commons", "cc by", "cc0"],
    "reserved": ["all rights reserved"],
}
WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def pattern(phrases: list[str]) -> str:
    """A regular expression for any of the phrases, in either case of A-Z."""
    between = WORD_CHARACTER.replace("[", "[^") + "++"
    any_of = "|".join(p.replace("license", "licen[cs]e").replace(" ", between) for p in phrases)
    return f"(?i)(?<!{WORD_CHARACTER})(?:{any_of})(?!{WORD_CHARACTER})"


def mentioned_licences(docs: DataFrame) -> DataFrame:
    """One row per document and licence it mentions: doc_id, licence.

    Null and empty texts give no rows; rows that stand in the table several
    times give the same ones once.
    """
    some = docs.select("doc_id", "text").where(F.col("text").rlike(pattern([p for phrases in PHRASES.values() for p in phrases])))
    named = [F.when(F.col("text").rlike(pattern(phrases)), F.lit(name)) for name, phrases in PHRASES.items()]
    return some.select("doc_id", F.explode(F.array_compact(F.array(*named))).alias("licence")).distinct()


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document mentions, so that texts under unwanted
    terms can be found."""
    return mentioned_licences(documents(spark, root))
