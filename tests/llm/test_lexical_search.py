from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from dimflow.llm import lexical_search


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs: list[tuple], items: list[tuple], top: int = 10) -> list[tuple]:
    """Every item against every document, term by term."""
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in counts:
            score = 0
            for t in terms(text):
                if c[t]:
                    m = 100 - 75 + 75 * c.total() * n_docs // n_terms
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += weight * (1000000000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts(n: int, seed: int, longest: int) -> list[str]:
    """Invented texts in three vocabularies, a few common words and many rare ones."""
    rng = random.Random(seed)
    return [" ".join(f"{'abc'[k % 3]}{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.randrange(longest)))
            for k in range(n)]


def found(docs, items, **options) -> list[tuple]:
    return sorted(tuple(r) for r in lexical_search.search(docs, items, **options).collect())


@pytest.mark.parametrize("cells", [1 << 23, 3000])
def test_equals_a_plain_search(spark, monkeypatch, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", cells)
    monkeypatch.setattr(lexical_search, "GROUP_CELLS", 1 << 16)
    texts = made_up_texts(600, 1, 80)
    docs = list(enumerate([*texts, *texts[:40], *[texts[7]] * 30, None, "", " . ", "É B2 é " * 30_000]))
    items = list(enumerate([*made_up_texts(60, 2, 30), texts[7], "B2, b2; É", "unknown", None, ""]))
    got = found(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                spark.createDataFrame(items, "item_id long, text string"))
    assert got == plain_search(docs, items)


def test_most_pairs_are_pruned():
    """Documents of another vocabulary are dropped in whole nodes, not one by one."""
    import numpy as np

    offered = []

    class Counting(lexical_search.Best):
        def offer(self, items, scores, docs):
            offered.append(scores.size)
            super().offer(items, scores, docs)

    rng = np.random.default_rng(3)
    rows = np.zeros((1024, 64))
    rows[:512, :32], rows[512:, 32:] = rng.integers(0, 9, (512, 32)), rng.integers(0, 9, (512, 32))
    items = rows[[1, 5, 9, 13, 17, 21, 25, 29, *range(600, 608)]]
    item_tree, doc_tree = (lexical_search.Tree.over(r, lexical_search._edges(len(r), n)) for r, n in ((items, 8), (rows, 32)))
    best = Counting(16, 10)
    lexical_search.search_trees(item_tree, doc_tree, np.arange(1024), best)
    assert sum(offered) <= 16 * 1024 // 2
    assert (best.scores == -np.sort(-(items @ rows.T), axis=1)[:, :10]).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b", 1, 2), (3, "a b", 1, 2), (3, "a b", 1, 2), (4, None, 1, 2)],
                                 "doc_id long, text string, score long, terms long")
    items = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (None, "b", 5)], "item_id long, text string, rank int")
    got = lexical_search.search(docs, items).collect()
    assert [r.item_id for r in got].count(1) == 6 and [r.item_id for r in got].count(None) == 3
    assert {(r["rank"], r.doc_id) for r in got} == {(1, 3), (2, 3), (3, None)}
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_job_searches_the_given_tables(spark, tmp_path):
    docs, items = list(enumerate(made_up_texts(100, 3, 60))), list(enumerate(made_up_texts(9, 4, 20)))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(tuple(r) for r in lexical_search.benchmark_matches(spark, str(tmp_path)).collect()) == \
        plain_search(docs, items)
