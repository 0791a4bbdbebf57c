from __future__ import annotations

import random

import numpy as np
import xxhash

from dimflow.llm import simhash
from dimflow.llm.components import connected_components


def plain_fingerprint(text: str | None, shingle: int = 3) -> int:
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    pieces = [b" ".join(found[i:i + shingle]) for i in range(max(1, len(found) - shingle + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in pieces]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    above = {n: n for n in nodes}

    def root(n):
        while above[n] != n:
            n = above[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        above[b] = a
    return {n: root(n) for n in nodes}


def test_components_of_random_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(k, k + 1) for k in range(500, 560)]
    want = plain_components(links, {n for link in links for n in link})
    linked = {n for link in links if link[0] != link[1] for n in link}
    got = connected_components(spark.createDataFrame(links + [(None, 1)], "x long, y long")).collect()
    got = {r.node: r.component for r in got}
    assert {n: got.get(n, n) for n in linked} == {n: want[n] for n in linked}


def test_every_near_pair_is_linked(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(-2**63, 2**63 - 1, 60)
    prints = set(centres.tolist())
    for c in centres.tolist():
        for flips in (1, 2, 3, 4, 3):
            for k in rng.choice(64, flips, replace=False):
                c ^= -2**63 if k == 63 else 1 << int(k)
            prints.add(c)
    for _ in range(900):  # one crowded ball
        a, b = (int(k) for k in rng.choice(63, 2, replace=False))
        prints.add(int(centres[0]) ^ (1 << a) ^ (1 << b))
    prints = sorted(prints)
    near = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) % 2**64).bit_count() <= 3]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for chunk in (simhash.CHUNK, 100):
        got = [(r.a, r.b) for r in simhash.fingerprint_links(df, chunk=chunk).collect()]
        assert plain_components(got, prints) == plain_components(near, prints)


def test_fingerprints_and_classes_of_odd_rows(spark):
    text = "The quick brown fox jumps over the lazy dog and runs far away from the old red barn " * 6
    rows = [(7, text), (3, text), (3, text), (9, text.upper()), (1, None), (2, ""), (4, " \t\n"), (5, "one\x0btwo"),
            (6, "a b c"), (8, "café Été x y"), (None, text), (10, "long " * 200_000 + "end")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = simhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.fingerprint % 2**64) for r in got) == sorted(
        (i or 0, plain_fingerprint(t)) for i, t in rows)
    classes = {r.doc_id: r.component_id for r in got}
    assert {classes[i] for i in (3, 7, 9, None)} == {3}
    assert {classes[i] for i in (1, 2, 4)} == {1}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_class_stays(spark):
    text = "The quick brown fox jumps over the lazy dog and runs far away from the old red barn " * 6
    rows = [(7, text), (3, text), (3, text), (None, text), (1, None), (2, ""), (None, "all alone here"), (5, "one"),
            (5, "two")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    kept = simhash.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(str((r.doc_id, r.text)) for r in kept.collect()) == sorted(
        map(str, [(3, text), (1, None), (None, "all alone here"), (5, "one"), (5, "two")]))
