"""All addresses and numbers in these texts are made up for the tests."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddslake.llm import personal_data as pd
from tests.llm.plain import ODD, frame, sha


def plain_find(text):
    mail = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    card = []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        total = sum(x if i % 2 == 0 else (2 * x if x < 5 else 2 * x - 9) for i, x in enumerate(reversed(d)))
        if 13 <= len(d) <= 19 and total % 10 == 0:
            card.append(m.span())
    phone = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return {"email": mail, "ip": ip, "card": card, "phone": phone}


PARTS = ["a@b.c", "x", "@", ".", "1", "255", "256", "007.", "+1 (555) 010-2233", "4111 1111 1111 1111", "4111-1111-1111-1112", " ", "-", "%", "+", "a.b@c", ".d", "é", "12345678901234567890", "0"]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=12).map("".join))
def test_base_spans_equal_plain_patterns(text):
    assert pd.find(text) == plain_find(text)


def test_disguised_data_maps_back_to_the_source():
    cases = [
        ("write to jane (at) example [dot] com today", "email", "jane (at) example [dot] com"),
        ("write to jane at example dot org today", "email", "jane at example dot org"),
        ("mail: jаne@exаmple.com", "email", "jаne@exаmple.com"),
        ("mail: ja​ne@example.com!", "email", "ja​ne@example.com"),
        ("ring plus one five five five zero one zero two two three three now", "phone", "plus one five five five zero one zero two two three three"),
        ("server １９２.１６８.０.１ is down", "ip", "１９２.１６８.０.１"),
        ("pay with four one one one one one one one one one one one one one one one please", "card", "four" + " one" * 15),
    ]
    for text, kind, part in cases:
        base, every = pd.all_spans(text)
        assert [text[a:b] for a, b in every[kind] if (a, b) not in base[kind]] == [part], text
    for clean in ["Look at the dot on the map.", "Meet at noon. One two three.", "Страница 12", "see README.md at once", "f(.) and x[.]"]:
        assert not any(pd.all_spans(clean)[1].values()), clean


def test_documents(spark, tmp_path):
    texts = ODD + ["🙂 a@b.co, 10.0.0.1 and +1 555 010 2233", "a@b.co jane (at) example (dot) com", "a" * 200_000 + "@x", "1" * 100_000, "@" * 50_000]
    frame(spark, texts).withColumn("spans", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = pd.personal_data(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        found = plain_find(texts[r["doc_id"]] or "") if len(texts[r["doc_id"]] or "") < 90_000 else dict.fromkeys(pd.KINDS, [])
        base = [f"{k}:{a}:{b}" for k in pd.KINDS for a, b in found[k]]
        assert r["base_sha256"] == sha(",".join(base)) and set(base) <= {*r["spans"].split(","), ""}
        assert [r[f"n_{k}"] for k in pd.KINDS] == [len(found[k]) for k in pd.KINDS]


def test_time_grows_with_length_only(spark):
    """Megabytes of text made up to mislead the patterns."""
    parts = ["x dot ", "x at ", "one ", "+1 (", "a@b.", "1.", "(at ", "one-", "a"]
    docs = frame(spark, [part * (1_000_000 // len(part)) for part in parts])
    started = time.monotonic()
    assert pd.find_personal_data(docs).count() == len(parts) and time.monotonic() - started < 60
    assert pd.find_personal_data(docs.where("false")).count() == 0
