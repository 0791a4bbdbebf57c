from __future__ import annotations

import random
import re

from dimflow.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str | None, kind: str) -> list[tuple[int, int]]:
    out = []
    for m in re.finditer(PLAIN[kind], text or ""):
        digits = re.sub("[^0-9]", "", m[0])
        ok = {"email": lambda: True, "ip": lambda m=m: all(int(x) < 256 for x in m[0].split(".")),
              "card": lambda d=digits: 14 <= len(d) <= 19 and luhn(d), "phone": lambda d=digits: 10 <= len(d) <= 15}
        if ok[kind]():
            out.append(m.span())
    return out


def made_up_texts() -> list[str | None]:
    """Invented strings of the characters that the patterns are about, and odd cases."""
    rng = random.Random(11)
    parts = ["a", "b@", "@", ".", "c.d", "1", "25", "256", "+", "-", " ", "(", ")", "\n", "é", "😀", "_", "4111111111111111",
             "4111 1111 1111 1111", "+1 (415) 555-0100", "10.0.0.1", "x@y.zz", "007"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(400)]
    return [*texts, None, "", " ", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8.9", "7" * 60_000, "x" * 200_000, "1 " * 40_000]


def test_fixed_patterns_match_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    for r in personal_data.detect(docs, None).collect():
        for kind in PLAIN:
            got = [(s.start, s.end) for s in r[f"_{kind}"]]
            assert got == plain_spans(texts[r.doc_id], kind), (kind, texts[r.doc_id][:200])
        assert r["_other"] == []


def test_credentials_are_learned_without_labels(spark):
    rng = random.Random(4)
    # Made-up keys and serial numbers for the test.
    rows = [(k, f'the token = "{rng.randbytes(20).hex()}" ends') for k in range(60)]
    rows += [(100 + k, f"part {rng.randrange(10**6, 10**7)} was sold") for k in range(60)] + [(500, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = personal_data.train_classifier(docs)
    found = {r.doc_id: [s.found for s in r["_other"]] for r in personal_data.detect(docs, model).collect()}
    assert all(len(found[k]) == 1 and len(found[k][0]) == 40 for k in range(60))
    assert not any(found[k] for k in found if k >= 100)
    assert personal_data.train_classifier(docs.limit(0)) is None


def test_masking_keeps_everything_else(spark):
    rows = [(1, "write to é.x@mail.example.com or +1 (415) 555-0100, 😀 10.0.0.1", "x"), (2, None, None), (3, "", "y"),
            (None, "nothing here", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_email string")
    got = personal_data.mask(docs, None).collect()
    assert got[0].text == "write to é[email] or [phone], 😀 [ip]"
    assert [tuple(r) for r in got[1:]] == rows[1:]
