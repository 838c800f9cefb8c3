import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fragility.llm.token_alignment import align_tokens, merge_cuts, overlaps

DOCS = "doc_id long, text string, slice long, told int"
FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@given(st.lists(st.integers(1, 3), min_size=1, max_size=60), st.lists(st.integers(1, 3), max_size=60), st.integers(1, 9))
@settings(max_examples=300, deadline=None)
def test_overlaps_whatever_the_cuts(a, b, work):
    if sum(b) < sum(a):
        b = [*b, sum(a) - sum(b)]
    if sum(a) < sum(b):
        a = [*a, sum(b) - sum(a)]
    ends_a, ends_b = np.cumsum(a), np.cumsum(b)
    assert all(a1 - a0 + b1 - b0 <= work for a0, a1, b0, b1 in merge_cuts(ends_a, ends_b, work))
    left, right, last_a, last_b = overlaps(ends_a, ends_b, work)
    byte_a, byte_b = np.repeat(np.arange(len(a)), a), np.repeat(np.arange(len(b)), b)
    assert sorted(zip(left, right)) == sorted(set(zip(byte_a, byte_b)))
    assert ends_a[last_a].tolist() == ends_b[last_b].tolist() == sorted(set(ends_a) & set(ends_b))


def slow(texts):
    """The same from the tokenizers' own libraries, byte by byte."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    found = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {f" {text}".encode()}:
            found.append(([], [], [], ""))
            continue
        of_a, of_b = ([i for i, t in enumerate(x) for _ in t] for x in (bytes_a, bytes_b))
        links = sorted(set(zip(of_a, of_b)))
        groups, start_a, start_b = [], 0, 0
        for at in range(len(of_a)):
            if at + 1 == len(of_a) or (of_a[at] != of_a[at + 1] and of_b[at] != of_b[at + 1]):
                groups.append(",".join(map(str, a[start_a : of_a[at] + 1])) + "|" + ",".join(map(str, b[start_b : of_b[at] + 1])))
                start_a, start_b = of_a[at] + 1, of_b[at] + 1
        found.append((a, b, [(a[i], b[j]) for i, j in links], ";".join(groups)))
    counts, most = Counter(), defaultdict(int)
    for _, _, links, _ in found:
        counts.update(set(links))
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [
        (i, len(a), len(b), text.count("|"), len(links), hashlib.sha256(text.encode()).hexdigest() if a else "",
         sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))
        for i, (a, b, links, text) in enumerate(found)
    ]


def test_alignment_equals_the_tokenizers_own_libraries(spark):
    rng = np.random.default_rng(3)
    parts = ["the ", "tokens", " alignment", "é", "中文", " 42", "\n\n", "  ", "'s", "<|endoftext|>", "</s>", "😀", ".", " ", "ening", "Straße "]
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(1, 30, 80)]
    texts += [None, "", " ", "a ▁ b", "x" * 3000, "\0", "the tokens " * 3000] + [texts[0]] * 5
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], DOCS).repartition(4)
    assert sorted(map(tuple, align_tokens(docs, *FILES).collect())) == slow(texts)


def test_rows_without_id_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 0, 0), (None, "a b", 0, 0), (1, None, 0, 0)], DOCS)
    assert sorted((r.n_links, r.n_best, r.count_sum) for r in align_tokens(docs, *FILES).collect()) == [(0, 0, 0), (2, 2, 4), (2, 2, 4)]
    assert align_tokens(docs.limit(0), *FILES).count() == 0
    assert align_tokens(docs.where("text is null"), *FILES).count() == 1
