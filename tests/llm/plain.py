"""Plain Python versions of what the document queries return, for comparison
on small tables, and the small document table the tests share."""

from __future__ import annotations

import hashlib
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def frame(spark, texts, sources=None):
    """Documents numbered from 0, spread over several partitions."""
    rows = [(i, t, None, sources[i] if sources else f"host{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def story(seed: int, n: int) -> list[str]:
    """Made-up prose: ``n`` words that follow from the seed."""
    return ["w" + sha(f"{seed}:{i}")[:5] for i in range(n)]


# Made-up odd texts: null, empty, white space only, repeats, other scripts,
# control characters, one very long word and one very long text.
ODD = [None, "", "  \n\t ", "one", "one", "a b c d", "É à ß 漢字   🙂 x y", "x" * 50_000, "the same line\n" * 300, "a\x0bb\x0cc\rd", "one two three four five\n\none two three four five", " ".join(story(9, 30_000))]
