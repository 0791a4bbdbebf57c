from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from dimflow.llm import language_model


def made_up_texts(n: int, seed: int) -> list[str]:
    """Invented texts in which a word often decides the next."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        word, text = rng.randrange(50), []
        for _ in range(40):
            text.append(f"W{word}")
            word = (word * 7 + 3) % 50 if rng.random() < 0.7 else rng.randrange(50)
        out.append(" ".join(text))
    return out


def test_scores_of_unseen_texts(spark, monkeypatch):
    seen, unseen = made_up_texts(400, 1), [*made_up_texts(50, 2), "", None, "w1 never seen", "w1 " * 300_000]
    train = spark.createDataFrame([(k, t) for k, t in enumerate(seen)], "doc_id long, text string")
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(unseen)], "doc_id long, text string, score string")
    monkeypatch.setattr(language_model, "HEAD", 30)  # the other words take the join
    model, counts = language_model.train(train)
    counted = Counter(w for t in seen for w in [*t.lower().split(), None])
    total, different = counted.total(), len(counted)
    assert (model.tokens, model.different) == (total, different)
    scores = model.context @ model.target.T + model.bias - model.total[:, None]
    assert np.allclose(np.exp(scores).sum(1), 1, atol=1e-3)
    got = {r.doc_id: r for r in language_model.score(docs, model, counts, ["doc_id"]).collect()}
    for k, text in enumerate(unseen):
        found = [*(text or "").lower().split(), None]
        assert (got[k].n_tokens, got[k].n_known) == (len(found), sum(counted[w] > 0 for w in found))
        base = sum(math.log10((counted[w] + 1) / (total + different + 1)) for w in found)
        assert got[k].base_score == pytest.approx(base, rel=1e-9)
    assert sum(got[k].score for k in range(50)) > sum(got[k].base_score for k in range(50)) + 50 * 40 * 0.3


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    model, counts = language_model.train(docs.limit(0))
    got = language_model.score(docs, model, counts, ["doc_id"]).collect()
    assert sorted(r.n_tokens for r in got) == [1, 3] and all(r.n_known == 0 and r.score < 0 for r in got)
    assert language_model.score(docs.limit(0), model, counts, ["doc_id"]).count() == 0


def test_rare_words_are_scored_by_their_context(spark, monkeypatch):
    """Two made-up languages with endings of their own: a rare word fits its own language better."""
    monkeypatch.setattr(language_model, "named_words", lambda tokens: 20)
    rng = random.Random(3)
    texts = [" ".join(f"{'x' * rng.randrange(9)}{int(rng.paretovariate(0.5)) % 5000}{tail}" for _ in range(40))
             for tail in ("ung", "tion") * 300]
    model, counts = language_model.train(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rare = {tail: next(w for t in texts for w in t.split() if w.endswith(tail) and len(w) > 12) for tail in ("ung", "tion")}
    asked = [f"1ung 2ung {rare['ung']}", f"1ung 2ung {rare['tion']}", f"1tion 2tion {rare['tion']}", f"1tion 2tion {rare['ung']}"]
    got = language_model.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model, counts, ["doc_id"])
    score = {r.doc_id: r.score for r in got.collect()}
    # Each word and each beginning stands on both sides, so only what context adds is left.
    assert score[0] + score[2] > score[1] + score[3] + 1


def test_more_text_scores_better(spark):
    unseen = spark.createDataFrame(list(enumerate(made_up_texts(60, 9))), "doc_id long, text string")
    sums = []
    for n in (20, 2000):
        model, counts = language_model.train(
            spark.createDataFrame(list(enumerate(made_up_texts(n, 8))), "doc_id long, text string"))
        sums.append(language_model.score(unseen, model, counts, ["doc_id"]).agg({"score": "sum"}).first()[0])
    assert sums[1] > sums[0] + 60
    assert language_model.named_words(10**6) < language_model.named_words(10**8) < language_model.named_words(10**10)
