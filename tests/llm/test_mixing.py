from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dimflow.llm import mixing

TARGETS = {"good": 0.9, "poor": 0.1}


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts: plain words, and words with symbols in a third of the rows."""
    rows = [(k, ("plain words here now " if k % 3 else "## $$ %% && ") * (5 + k % 7), "src", 0) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, rate int")
    labels = spark.createDataFrame([(k, "good" if k % 3 else "poor") for k in range(0, 300, 2)] + [(None, "good"), (4, None)],
                                   "doc_id long, domain string")
    return docs, labels


def test_expected_tokens_meet_the_targets(corpus):
    docs, labels = corpus
    mix = mixing.fit_mix(docs, labels, TARGETS)
    p, n = F.col("posterior"), F.col("tokens") * F.col("rate")
    good, poor, least = mixing.with_rates(docs, mix).agg(F.sum(n * p[0]), F.sum(n * p[1]), F.min("rate")).first()
    assert least >= 0
    assert good / (good + poor) == pytest.approx(0.9, abs=0.002)


def test_drawing_keeps_likely_good_documents_once(corpus):
    docs, labels = corpus
    mix = mixing.fit_mix(docs, labels, TARGETS, keep_from=0.5, repeat=False)
    drawn = mixing.draw(docs, mix)
    assert drawn.columns == docs.columns
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == len(set(ids))
    assert {k for k in range(300) if k % 3} <= set(ids)
    assert sum(k % 3 == 0 for k in ids) < 60


def test_odd_rows_have_rates(spark, corpus):
    docs, labels = corpus
    mix = mixing.fit_mix(docs, labels, TARGETS)
    odd = spark.createDataFrame([(1, None), (None, ""), (3, "a\n" * 100_000), (3, "x")], "doc_id long, text string")
    assert all(r.rate >= 0 and abs(sum(r.posterior) - 1) < 1e-9 for r in mixing.with_rates(odd, mix).collect())
    empty = mixing.fit_mix(docs.limit(0), labels, TARGETS)
    assert {r.rate for r in mixing.with_rates(odd, empty).collect()} == {1.0}
