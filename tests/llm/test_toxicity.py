from __future__ import annotations

import random

import pytest

from dimflow.llm import toxicity

DOC = "doc_id long, text string"


def made_up_corpus(n: int, seed: int):
    """Invented sentences; the word 'vile' marks the toxic ones."""
    rng = random.Random(seed)
    plain = [f"word{k}" for k in range(60)]
    rows = []
    for k in range(n):
        text = [rng.choice(plain) for _ in range(30)]
        if k % 4 == 0:
            text[rng.randrange(30)] = "Vile!"
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up_corpus(2000, 1)
    docs = spark.createDataFrame([r[:2] for r in rows], DOC)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)],
                                   "doc_id long, label int")
    return toxicity.train(docs, labels)


def test_unseen_texts_are_told_apart(spark, model):
    rows = made_up_corpus(200, 2)
    docs = spark.createDataFrame([r[:2] for r in rows], DOC)
    got = {r.doc_id: r.toxicity for r in toxicity.score(docs, model, ["doc_id"]).collect()}
    assert sum((got[k] >= 0.5) == bool(toxic) for k, _, toxic in rows) >= 190
    assert len(model.features) < 200


def test_odd_rows_are_scored(spark, model):
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (None, "vile", None), (4, "word1 " * 300_000 + "vile", "y"), (4, "vile", "y")],
        "doc_id long, text string, toxicity string")
    got = toxicity.score(docs, model, ["doc_id", "toxicity"], "score").collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in got if r.doc_id in (1, 2)} == {min(r.score for r in got)}
    assert toxicity.score(docs.limit(0), model, ["doc_id"]).count() == 0


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "vile")], DOC)
    untrained = toxicity.train(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert toxicity.score(docs, untrained, ["doc_id"]).first().toxicity == 0
