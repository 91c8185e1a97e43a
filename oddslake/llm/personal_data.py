"""Finding personal data, also when it is disguised.

Emails, IP addresses, payment cards and phone numbers are found in each text
as it stands.  A second pass undoes disguises first: look-alike letters and
digits of other scripts, invisible characters, spelled digits, and "at" and
"dot" in place of the signs.  Each step keeps, for every character of its
output, the source position it came from, so spans found in the plain text
point into the original one.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.llm.tables import documents

KINDS = ["email", "ip", "card", "phone"]

# Local part, "@" and domain.  The search goes from one "@" to the next, so
# that long words without one cost nothing.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Greek and Cyrillic letters that look like Latin ones.
LOOKALIKES = str.maketrans("АВЕКМНОРСТУХаеорсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ", "ABEKMHOPCTYXaeopcyxijsdhqwABEZHIKMNOPTYXovp")
# Characters without a width, which can hide inside a word.
INVISIBLE = "­​‌‍⁠﻿"
# Digits in English, German, French and Spanish.
DIGIT_WORDS = [
    ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"],
    ["null", "eins", "zwei", "drei", "vier", "fünf", "sechs", "sieben", "acht", "neun"],
    ["zéro", "un", "deux", "trois", "quatre", "cinq", "six", "sept", "huit", "neuf"],
    ["cero", "uno", "dos", "tres", "cuatro", "cinco", "seis", "siete", "ocho", "nueve"],
]
DIGITS = {word: str(i) for words in DIGIT_WORDS for i, word in enumerate(words)}
SPELLED = "|".join(sorted(DIGITS, key=len, reverse=True))
# Seven spelled digits or more in a row, with an optional "plus" before them.
NUMBER = re.compile(rf"\b(?:(plus)[ ,-]+)?((?:{SPELLED})(?:[ ,-]+(?:{SPELLED})){{6,}})\b", re.I)
AT = r"[ ]?[(\[{<][ ]?(?:at|@)[ ]?[)\]}>][ ]?"
DOT = r"[ ]?[(\[{<][ ]?(?:dot|punkt|point|punto|\.)[ ]?[)\]}>][ ]?"
SIGN = re.compile(rf"(?P<at>{AT})|(?P<dot>{DOT})", re.I)
# Spoken signs count only before one of these endings, as in "at host dot com".
ENDING = re.compile(r"(?:com|org|net|edu|gov|info|io|co|eu|uk|us|de|fr|es)\b", re.I)
NAMES = re.compile(r"(?<![A-Za-z0-9-])[A-Za-z0-9-]++(?: dot [A-Za-z0-9-]++)+", re.I)
SPOKEN_DOT = re.compile(" dot ", re.I)
UNUSUAL = re.compile(r"[­Ͱ-ӿԀ-ԯ٠-٩۰-۹०-९​-‍⁠﻿！-～]")
HINTS = re.compile(r"[(\[{<] ?(?:at|dot|@|\.|punkt|point|punto) ?[)\]}>]| dot ", re.I)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, begin = 0, 0
    for m in DOMAIN.finditer(text):
        at = m.start()
        begin = at
        while begin > done and NOT_LOCAL.match(text, begin - 1) is None:
            begin -= 1
        if begin < at:
            yield begin, m.end()
        done = m.end() if begin < at else max(done, at)


def find(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind: leftmost, not overlapping, checked."""
    found: dict[str, list[tuple[int, int]]] = {"email": list(emails(text)) if "@" in text else []}
    found["ip"] = [m.span() for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    cards = ((m.span(), re.sub("[ -]", "", m[0])) for m in CARD.finditer(text) if m.end() - m.start() >= 13)
    found["card"] = [span for span, digits in cards if 13 <= len(digits) <= 19 and luhn(digits)]
    phones = ((m.span(), sum(c.isdigit() for c in m[0])) for m in PHONE.finditer(text)) if "+" in text else ()
    found["phone"] = [span for span, n in phones if 9 <= n <= 15]
    return found


class Disguised:
    """A text under rewriting, with the source span of every character."""

    def __init__(self, text: str):
        self.text, self.begin, self.end = text, range(len(text)), range(1, len(text) + 1)

    def rewrite(self, matches: Iterator[tuple[int, int, str]]) -> None:
        """Put a string in place of each span; all its characters stand for
        the span as a whole."""
        pieces, begin, end, at = [], [], [], 0
        for start, stop, new in matches:
            pieces += [self.text[at:start], new]
            begin += [*self.begin[at:start], *[self.begin[start]] * len(new)]
            end += [*self.end[at:start], *[self.end[stop - 1]] * len(new)]
            at = stop
        if at:
            self.text = "".join([*pieces, self.text[at:]])
            self.begin, self.end = [*begin, *self.begin[at:]], [*end, *self.end[at:]]


def plain_character(c: str) -> str:
    if "！" <= c <= "～":  # full-width forms
        return chr(ord(c) - 0xFEE0)
    if c in INVISIBLE:
        return ""
    digit = unicodedata.decimal(c, None)
    return str(digit) if digit is not None else c.translate(LOOKALIKES)


def spoken_signs(text: str) -> Iterator[tuple[int, int, str]]:
    """The places of " at " and " dot " in spoken host names.

    A chain of names is read once: its signs count up to the last name that
    is an ending.
    """
    for chain in NAMES.finditer(text):
        dots = [m.span() for m in SPOKEN_DOT.finditer(text, *chain.span())]
        while dots and not ENDING.match(text, dots[-1][1]):
            dots.pop()
        start = chain.start() - 4
        if dots and start > 0 and text[start : start + 4].lower() == " at " and text[start - 1].isascii() and text[start - 1].isalnum():
            yield start, start + 4, "@"
        yield from ((a, b, ".") for a, b in dots if text[a - 1] != "-")


def undisguise(text: str) -> Disguised | None:
    """The text without disguises, or None when it has none."""
    low = text.lower()
    spelled = sum(word in low for word in DIGITS) and NUMBER.search(text)
    if not (UNUSUAL.search(text) or HINTS.search(text) or spelled):
        return None
    plain = Disguised(text)
    plain.rewrite((m.start(), m.end(), plain_character(m[0])) for m in UNUSUAL.finditer(plain.text))
    plain.rewrite((m.start(), m.end(), "+" * bool(m[1]) + "".join(DIGITS[w.lower()] for w in re.findall(SPELLED, m[2], re.I))) for m in NUMBER.finditer(plain.text))
    plain.rewrite((m.start(), m.end(), "@" if m["at"] else ".") for m in SIGN.finditer(plain.text))
    plain.rewrite(spoken_signs(plain.text))
    return plain


def all_spans(text: str) -> tuple[dict, dict]:
    """The spans found as the text stands, and those with the disguised ones
    added that do not lie within one of them."""
    base = find(text)
    every = {kind: list(spans) for kind, spans in base.items()}
    plain = undisguise(text)
    if plain and plain.text != text:
        for kind, spans in find(plain.text).items():
            taken, k = base[kind], 0
            for start, end in spans:
                a, b = plain.begin[start], plain.end[end - 1]
                while k < len(taken) and taken[k][1] <= a:
                    k += 1
                if k == len(taken) or a < taken[k][0] or b > taken[k][1]:
                    every[kind].append((a, b))
            every[kind].sort()
    return base, every


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, base and spans, each an array of
    (kind, start, end) by kind, then start.

    Positions count code points; the end is exclusive.  Null and empty texts
    have no spans; other columns are ignored.  Rows that stand in the table
    several times are each returned.  Time grows with a text's length alone.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = lambda found: [{"kind": k, "start": a, "end": b} for k in KINDS for a, b in found[k]]
        for batch in batches:
            both = [all_spans(text.as_py() or "") for text in batch.column(1)]
            arrays = [pa.array([listed(x[i]) for x in both], span) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", "base", "spans"])

    kind = "array<struct<kind:string,start:long,end:long>>"
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, base {kind}, spans {kind}")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of all documents: counts, and the places as text."""
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(documents(spark, root)).select("doc_id", *map(count, KINDS), F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))
