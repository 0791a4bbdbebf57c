from __future__ import annotations

import random

import numpy as np
import pytest

from dimflow.llm import anchors, passages, substrings


@pytest.fixture(scope="module")
def rows():
    """Invented documents that share passages, repeat themselves, or are copies."""
    rng = random.Random(8)
    vocabulary = [f"w{k}é" if k % 5 == 0 else f"word{k}" for k in range(200)]

    def prose(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n"]) for _ in range(n))

    shared = [prose(n) for n in (25, 40, 90)]
    texts = [prose(rng.randrange(5, 80)) + rng.choice(shared) + prose(rng.randrange(60)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[7].replace("word1", "term1"), "same word " * 300, "same word " * 41, "", " ", None]
    texts += [shared[2][:199], shared[2][5:210], prose(30) * 3, "x" * 5000]
    # Short phrases, each over and over in one document and in no other.
    texts += [prose(7) * 20, "alone " * 308]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize("crowded", [2, passages.CROWDED])
def test_later_passages_go(spark, rows, crowded):
    seen, want = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        found = (text or "").encode().split()
        gone = [False] * len(found)
        for k in range(len(found) - 19):
            window = tuple(found[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        want[doc_id] = (len(found), sum(gone), b" ".join(w for w, g in zip(found, gone, strict=True) if not g))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in passages.remove_repeats(docs, crowded=crowded).collect()}
    assert got == want


@pytest.mark.parametrize("crowded", [2, substrings.CROWDED])
def test_repeated_strings_go_everywhere(spark, rows, crowded):
    counts, want = {}, {}
    for _, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 199):
            counts[data[k:k + 200]] = counts.get(data[k:k + 200], 0) + 1
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 199):
            if counts[data[k:k + 200]] > 1:
                gone[k:k + 200] = [True] * 200
        spans = sum(g and not p for g, p in zip(gone, [False, *gone], strict=False))
        want[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    found = substrings.remove_repeats(docs, crowded=crowded).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found}
    assert got == want


def test_no_group_grows_with_a_common_line(spark):
    rng = random.Random(5)
    line = " ".join(f"licence{k}" for k in range(12))

    def prose() -> str:
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(40))

    docs = spark.createDataFrame([(k, f"{prose()} {line} {prose()}") for k in range(400)], "doc_id long, text string")
    shared = substrings._shared_filters(docs, substrings.LENGTH, 50)
    for found in (passages.compared_windows(docs, crowded=50), substrings.compared_phrases(docs, shared)):
        sizes = [r["count"] for r in found.groupBy("group").count().collect()]
        assert len(sizes) > 400 and max(sizes) <= 50


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 200), (None, None), (4, "a b " * 200), (4, "a b " * 200)],
                                 "doc_id long, text string")
    for module in (passages, substrings):
        assert module.remove_repeats(docs).count() == 4
        assert module.remove_repeats(docs.limit(0)).count() == 0


def test_anchor_filter_passes_recurring_anchors_and_few_others(spark):
    # Small hashes, as anchors are; every other one is at two places.
    values = np.arange(1, 60_001, dtype=np.uint64) << np.uint64(20)
    docs = spark.createDataFrame([("one text",)], "text string")
    found = anchors.recurring_filter(docs, lambda data, offsets: np.append(values, values[::2]), 1 << 10)
    assert anchors.is_in(found[0], values[::2]).all()
    assert anchors.is_in(found[0], values[1::2]).mean() < 0.03
    assert not anchors.is_in(found[1], values).any()
