from __future__ import annotations

import random
import re

from dimflow.llm import quality_outliers


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(found[k:k + 5]) for k in range(len(found) - 4)]
    covered = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_a_plain_count(spark):
    rng = random.Random(6)
    parts = ["a", "b", "é ", " ", "\n", "\n", "#", "word ", "😀", "\r", "x y z u v ", "line\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(500)] + [None, "", "\n", "a\n", "\na"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in quality_outliers.text_counts(docs, ["doc_id"]).collect()}
    assert got == {k: plain_counts(t) for k, t in enumerate(texts)}


def test_outliers_of_a_group_go(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    rows = [(k, prose(rng.randrange(12, 300)), "en", "a") for k in range(300)]
    rows += [(1000 + k, prose(80).replace(" ", " ### "), "en", "a") for k in range(20)]
    rows += [(2000, None, None, None), (2001, "", "en", "a"), (2002, "one two", "en", "a"), (None, prose(50), None, "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, n_words int")
    got = {r.doc_id: r for r in quality_outliers.judge(docs).collect()}
    assert len(got) == len(rows)
    assert all(got[k].kept for k in range(300)) and got[None].kept
    assert not any(got[k].kept for k in got if k and k >= 1000)
    assert [got[k].base_failed for k in (0, 1000, 2000, 2001, 2002)] == [False, False, True, True, True]
    assert quality_outliers.judge(docs.limit(0)).count() == 0
