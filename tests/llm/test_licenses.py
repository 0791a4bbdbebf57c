from __future__ import annotations

import random
import re

import numpy as np

from dimflow.llm import licenses
from dimflow.llm.license_texts import PASSAGES

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def split(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_phrases(text: str | None) -> tuple:
    found = split(text)
    at = [(k, label) for phrase, label in PHRASES.items() for k in range(len(found))
          if found[k:k + len(phrase.split())] == phrase.split()]
    return (len(found), len(at), min((k for k, _ in at), default=None), max((k for k, _ in at), default=None),
            ",".join(sorted({label for _, label in at})))


def report(spark, tmp_path, texts) -> dict:
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    return {r.doc_id: r for r in licenses.document_licenses(spark, str(tmp_path)).collect()}


def test_automaton_finds_the_longest_run():
    rng = random.Random(5)
    known = [rng.randrange(3) for _ in range(60)]
    automaton = licenses.SuffixAutomaton(known)
    text = [rng.randrange(4) for _ in range(400)]
    runs = {tuple(known[a:b]) for a in range(60) for b in range(a, 61)}
    for place, (length, state) in enumerate(automaton.matches(text), 1):
        assert length == max(n for n in range(place + 1) if tuple(text[place - n:place]) in runs)
        if length:
            assert automaton.ends[state] == {
                e for e in range(60) if e + 1 >= length and known[e + 1 - length:e + 1] == text[place - length:place]}


def test_phrases_equal_a_plain_count(spark, tmp_path):
    rng = random.Random(6)
    pool = ["MIT", "mit", "License", "license", "General", "public", "apache", "xyz", "é", "."]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randrange(120))) for _ in range(300)]
    texts += [None, "", "MIT", "licence", "general-PUBLIC\nlicense", "mit license " * 60_000]
    got = report(spark, tmp_path, texts)
    assert {k: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for k, r in got.items()} == {
        k: plain_phrases(text) for k, text in enumerate(texts)}


def test_statements_and_quotes_are_found(spark, tmp_path):
    mit = PASSAGES[0][1]
    broken = " ".join(w + " *" * (k % 9 == 0) + " 2024" * (k == 20) for k, w in enumerate(mit.split()))
    cases = {
        "Some prose. Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Some prose. Licensed under CC BY 4.0.": "cc-by",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "Released under the MIT License.": "mit",
        "It is distributed under the GNU Lesser General Public License, version 3": "gpl,lgpl",
        f"# {broken}": "mit",
        f"Licensed under CC BY 4.0. {mit}": "cc-by,mit",
        "The court ruled under the general terms of the contract, with or without a licence.": "",
        "any person obtaining a copy of this software": "",
        "": "",
    }
    got = report(spark, tmp_path, list(cases))
    assert {text: got[k].labels for k, text in enumerate(cases)} == cases
    assert got[0].score == got[5].score + 1 - got[5].score == 1 and got[7].score < 0.8 and got[9].score == 0


def test_spans_and_odd_rows(spark):
    text = "x y Licensed under CC BY-SA 4.0, z. " * 300
    docs = spark.createDataFrame([(None, text, 1, "a"), (2, None, 1, "a")], "id long, text string, n_words int, licenses string")
    got = licenses.scan(docs, ["id", "licenses"]).toDF(*"id own n phrases first last labels licenses share".split())
    spans = {r.id: r.licenses for r in got.collect()}
    assert [(s.label, s.first, s.last) for s in spans[None]] == [("cc-by-sa", 10 * k + 2, 10 * k + 6) for k in range(300)]
    assert spans[2] == [] and licenses.scan(docs.limit(0), ["id"]).count() == 0


def test_no_long_match_outside_the_stretches():
    scanner = licenses.LicenseScanner([("a", "one two three four five six"), ("b", "four five six seven one two three")])
    rng = np.random.default_rng(7)
    tokens = rng.integers(-1, 7, 20_000)
    starts, ends = scanner.stretches(tokens, np.array([0, 9_000, 20_000]))
    inside = np.zeros(len(tokens), bool)
    for a, b in zip(starts, ends, strict=True):
        inside[a:b] = True
    for a, b in ((0, 9_000), (9_000, 20_000)):
        for place, (length, _) in enumerate(scanner.automaton.matches(tokens[a:b].tolist()), a):
            assert length < licenses.LONG or inside[place - length + 1:place + 1].all()
