import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oddslake.llm import byte_pairs
from tests.llm.plain import ODD, frame, sha

RANKS = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))
CODER = byte_pairs.BytePairs(RANKS)
OTHER = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("aehinort '.\n0") | st.text("ab"))
def test_same_tokens_as_another_encoder(text):
    ids = CODER.encode(text)
    assert ids == OTHER.encode_ordinary(text) and CODER.decode(ids) == text.encode()


@settings(max_examples=100, deadline=None)
@given(st.binary(min_size=1, max_size=40), st.binary(max_size=20), st.integers(0, 40))
def test_appends_and_edits_equal_fresh_encoding(data, added, at):
    last = CODER.extend(data, [])
    assert CODER.extend(data + added, list(last)) == CODER.extend(data + added, [])
    new = data[:at] + added + data[at:]
    assert CODER.edit(data, last, new) == CODER.extend(new, [])


@pytest.mark.parametrize("texts", [ODD + ["<|endoftext|> don't", "a" * 3000]])
def test_documents(spark, texts):
    docs = frame(spark, texts).withColumn("ids", F.lit("x"))
    rows = byte_pairs.digests(byte_pairs.encode_documents(docs)).collect()
    ids = [OTHER.encode_ordinary(t or "") for t in texts]
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == {i: (len(x), sha(" ".join(map(str, x))), sha(texts[i] or "")) for i, x in enumerate(ids)}
    assert byte_pairs.encode_documents(docs.where("false")).count() == 0
