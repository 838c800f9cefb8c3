import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fragility.llm.byte_bpe import PATTERN, ByteBPE, read_ranks, tokenize

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe():
    return ByteBPE(read_ranks(RANKS))


@pytest.fixture(scope="module")
def public():
    return tiktoken.Encoding("public", pat_str=PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


ODD = [
    "", None, " ", "a", "It's  they'll\n\n\tgo  ", "x" * 5000, "ab" * 3000 + "c", "aaa" * 100, "naïve Straße 日本語のテキスト" * 30, "\x1c\x1d \x85 　 x",
    "<|endoftext|> 12345678901234567890", "🙂🙂👩‍👩‍👧" * 9, "​﻿  end", "ǅ ª ² ½ ٣ ́é", "word " * 20000,
]


def both(bpe, public, texts):
    ids, starts = bpe.encode(texts)
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == public.encode_ordinary(text or "")
        assert bpe.decode(ids[a:b]) == (text or "").encode()


def test_odd_texts_equal_the_public_library(bpe, public):
    both(bpe, public, ODD)


@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=60), max_size=20))
@settings(max_examples=200, deadline=None)
def test_any_text_equals_the_public_library(bpe, public, texts):
    both(bpe, public, texts)


def test_long_random_words_equal_the_public_library(bpe, public):
    rng = np.random.default_rng(3)
    both(bpe, public, ["".join(rng.choice(list("etaoinshr"), n)) for n in (200, 255, 256, 257, 258, 3000)])


def test_table(spark):
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(ODD)] + [(None, "a", None)], "doc_id long, text string, token_ids array<int>")
    rows = tokenize(docs, RANKS, decode=True).collect()
    assert sorted(bytes(r.decoded) for r in rows) == sorted([(t or "").encode() for t in ODD] + [b"a"])
    assert tokenize(docs.limit(0), RANKS).count() == 0
