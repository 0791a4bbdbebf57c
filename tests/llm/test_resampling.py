from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from dimflow.llm import resampling


def runs(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(found[k:k + n]) for n in (1, 2, 3) for k in range(len(found) - n + 1)]


def bucket(run: str) -> int:
    return zlib.crc32(run.encode()) % 10_000


def plain_ranks(docs: list[tuple], target: list[str | None]) -> dict:
    own = Counter(bucket(r) for _, text in docs for r in runs(text))
    wanted = Counter(bucket(r) for text in target for r in runs(text))
    s, t = own.total() + 10_000, wanted.total() + 10_000
    out, eligible = {}, []
    for doc, text in docs:
        found = runs(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in map(bucket, found))
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(found), weight, score, None]
        if len([r for r in found if " " not in r]) >= 20:
            eligible.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(eligible)[:5 * len(eligible) // 100], 1):
        out[doc][3] = rank
    return out


def made_up_texts(n: int, seed: int) -> list[str]:
    """Invented texts of frequent short words, rare ones, long ones and other scripts."""
    rng = random.Random(seed)
    often = ["The", "of", "IN", "über", "12345678", "don't", "日本"]
    return [" ".join(rng.choice(often) if rng.random() < 0.7 else "x" * rng.randrange(1, 70) + str(rng.randrange(300))
                     for _ in range(rng.randrange(60))) for _ in range(n)]


def test_ranks_equal_a_plain_computation(spark):
    docs = list(enumerate([*made_up_texts(400, 1), None, "", " . ", "a", "Z-z " * 50_000, "y" * 100_000]))
    target = [*made_up_texts(40, 2), None, ""]
    rows = spark.createDataFrame([(*d, 1, "b") for d in docs], "doc_id long, text string, score int, eligible string")
    head = resampling.frequent_runs(rows)
    assert len(head.words) > 5 and len(head.pairs) > 20
    got = resampling.rank_documents(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == plain_ranks(docs, target)


def test_odd_rows(spark):
    text = "one two three four five " * 5
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    target = spark.createDataFrame([(text,)], "text string")
    got = resampling.rank_documents(docs, target, percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 4
    assert resampling.resample(docs, target, percent=100).count() == 3
    assert resampling.rank_documents(docs.limit(0), target.limit(0)).count() == 0


def test_job_ranks_the_given_tables(spark, tmp_path):
    docs, target = list(enumerate(made_up_texts(100, 3))), made_up_texts(5, 4)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(t,) for t in target], "text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = resampling.document_importance(spark, str(tmp_path)).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == plain_ranks(docs, target)
