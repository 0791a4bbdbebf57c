from __future__ import annotations

import numpy as np

from dimflow.llm import embeddings


def test_links_and_classes_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24)) * np.linspace(3, 0.2, 24)
    x = np.concatenate([centres[rng.integers(0, 40, 500)] + 0.25 * rng.normal(size=(500, 24)), centres[[0] * 30]])
    x = np.concatenate([x, rng.normal(size=(200, 24))]).astype(np.float32)
    rows = [(k * 3, v.tolist(), int(k % 3)) for k, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 24, [nan] * 24, [inf] + [1.0] * 23, [None] + [1.0] * 23, [1.0, 2.0]]
    rows += [(9000 + k, v, 0) for k, v in enumerate(odd)] + [(9100, rows[0][1], None), (9101, [2.0, 4.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")

    near = {i: set() for i, _, _ in rows}
    good = [(i, np.asarray(v, float), k) for i, v, k in rows
            if k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for n, (i, a, k) in enumerate(good):
        for j, b, m in good[n + 1:]:
            if k == m and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93:
                near[i].add(j)
                near[j].add(i)
    want = {}
    for i in sorted(near):
        if i not in want:
            stack = [i]
            while stack:
                n = stack.pop()
                if n not in want:
                    want[n] = i
                    stack += near[n]
    assert sum(map(len, near.values())) > 1000
    for chunk in (embeddings.CHUNK, 50):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(df, chunk=chunk).collect()}
        assert got == {i: (len(near[i]), want[i], want[i] == i) for i in near}


def test_empty_table_and_repeated_ids(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (2, [0.0, 1.0], 1)],
                               "vec_id long, embedding array<float>, label int")
    got = sorted(str(tuple(r)) for r in embeddings.near_vectors(df).collect())
    assert got == sorted(map(str, [(1, 2, 1, True), (1, 2, 1, True), (None, 2, 1, False), (2, 0, 2, True)]))
    assert embeddings.near_vectors(df.limit(0)).count() == 0
