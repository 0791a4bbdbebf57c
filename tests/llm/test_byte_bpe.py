from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from dimflow.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.default_ranks()


@pytest.fixture(scope="module")
def judge(ranks):
    return tiktoken.Encoding("test", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks=byte_bpe._tokenizer(ranks).pieces)


def made_up_texts() -> list[str]:
    """Invented strings of what the split pattern tells apart."""
    rng = random.Random(9)
    parts = ["'s", "'ll", "'re", "'", " ", "  ", "\n", "\t", " ", "　", "a", "the", "don't", "é", "ß", "日本", "12",
             "½", "!", "...", "😀", "́", "l", "r", "v", "'d've", "\x85", "\x1c", "_", "Zunge", "<|endoftext|>"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(6000)]


def test_perfect_hash_is_minimal(ranks):
    t = byte_bpe._tokenizer(ranks)
    assert len(t.slot_id) == len(t.pieces) and len(set(t.slot_id.tolist())) == len(t.pieces)


def test_ids_equal_the_library_s(ranks, judge):
    texts = made_up_texts()
    data = [t.encode() for t in texts]
    ids, ends = byte_bpe.encode_slice(byte_bpe._tokenizer(ranks), np.frombuffer(b"".join(data), np.uint8),
                                      np.append(0, np.cumsum([len(t) for t in data])))
    for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == judge.encode_ordinary(text), repr(text)


def test_round_trip_of_odd_rows(spark, ranks, judge):
    rows = [(1, None), (2, ""), (None, "two words"), (4, "tooth " * 150_000), (4, "x" * 50_000), (5, " \n ")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    got = byte_bpe.digests(byte_bpe.encode(docs, ranks, ["doc_id"]), ranks).collect()
    want = []
    for doc_id, text in rows:
        ids = judge.encode_ordinary(text or "")
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert byte_bpe.encode(docs.limit(0), ranks, ["doc_id"]).count() == 0
