"""Personal data in texts: exact patterns, plus spans found by weak supervision.

Four kinds follow fixed patterns: e-mail and IP addresses, payment cards and phone
numbers. Other candidates, long codes and digit groups, have no sure pattern. Labelers
(regular expressions, a gazetteer of telling words, and the context of the span) vote on
each; expectation-maximisation estimates from all votes how reliable every labeler is;
the resulting probabilities train a logistic regression on votes and shape together,
and that classifier decides which candidates count.

All of it runs on Spark's own functions. Only counts of vote and shape patterns, at most
``2 ** 10`` rows, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A match can only start where a run of its characters starts, or right after the match
# before (\G). That finds the same matches as trying every character, in linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATE = r"(?<![0-9A-Za-z])(?:[0-9](?:[\x20.-]?[0-9]){6,}+|(?=[0-9]*+[A-Za-z])[0-9A-Za-z]{20,}+)(?![0-9A-Za-z])"
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Words that announce an identifier or a credential, in English, German, French and Spanish.
GAZETTEER = (
    "account", "card", "code", "id", "iban", "key", "license", "number", "passport", "password", "phone", "pin",
    "secret", "ssn", "tel", "token", "ausweis", "karte", "konto", "kennwort", "nummer", "passwort", "schlüssel",
    "carte", "clé", "compte", "numéro", "passeport", "clave", "contraseña", "cuenta", "número", "pasaporte", "tarjeta",
)
LABELERS = ("code_shape", "card_shape", "checksum", "gazetteer", "assignment", "quoted")
SHAPES = ("letters", "long", "separators", "digits_16")

SPAN = "struct<start: int, end: int, found: string, before: string, after: string>"


def located(text: Column, pattern: str) -> Column:
    """All matches with their place in code points and up to 24 characters on either side."""
    p = F.lit(pattern)
    found = F.regexp_extract_all(text, p, F.lit(0))
    pieces = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(f"array<{SPAN}>").alias("spans"))

    def step(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["piece"])
        end = begin + F.length(x["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["found"].alias("found"),
                        F.right(x["piece"], F.lit(24)).alias("before"), F.left(x["next"], F.lit(24)).alias("after"))
        return F.struct(end.alias("at"), F.concat(F.coalesce(acc["spans"], F.array().cast(f"array<{SPAN}>")),
                                                  F.array(span)).alias("spans"))

    # The lambda parameter holds the pieces once, so the text is split once.
    def spans(arrays: Column) -> Column:
        zipped = F.arrays_zip(F.slice(arrays["pieces"], F.lit(1), F.size(arrays["found"])).alias("piece"),
                              arrays["found"].alias("found"),
                              F.slice(arrays["pieces"], F.lit(2), F.size(arrays["found"])).alias("next"))
        return F.aggregate(zipped, start, step, lambda acc: acc["spans"])

    once = F.transform(F.array(F.struct(pieces.alias("pieces"), found.alias("found"))), spans)[0]
    return F.when(F.regexp_like(text, p), once).otherwise(F.array().cast(f"array<{SPAN}>"))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The checksum of payment cards: every second digit from the right counts twice.

    Digits after the 20th are not read; no card has as many.
    """
    digits = F.left(digits, F.lit(20))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int")
        twice = F.when(place % 2 == 0, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
        return total + twice

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(digits), F.lit(1))), F.lit(0), add) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    found = span["found"]
    if kind == "ip":
        return found.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")
    if kind == "card":
        digits = _digits(found)
        return F.length(digits).between(14, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    return F.lit(True)


def base_spans(text: Column, kind: str) -> Column:
    """The matches of one fixed pattern that pass its check, in order."""
    return F.filter(located(text, PATTERNS[kind]), lambda s: _valid(kind, s))


def _votes(s: Column) -> dict[str, Column]:
    found, digits = s["found"], _digits(s["found"])
    words = "|".join(GAZETTEER)
    yes = {
        "code_shape": found.rlike("^(?:[0-9a-f]{24,}|[0-9A-F]{24,})$"),
        "card_shape": found.rlike("^[0-9 .-]+$") & F.length(digits).between(13, 19),
        "checksum": F.length(digits).between(13, 19) & (F.length(digits) * 2 > F.length(found)) & passes_luhn(digits),
        "gazetteer": s["before"].rlike(rf"(?i)(?:^|[^\p{{L}}])(?:{words})[^\p{{L}}0-9]{{1,6}}$"),
        "assignment": s["before"].rlike("[=:#][\\s\"']*$"),
        "quoted": s["before"].rlike("[\"'(]$") & s["after"].rlike("^[\"')]"),
        "letters": found.rlike("[A-Za-z]"),
        "long": F.length(found) >= 28,
        "separators": found.rlike("[ .-]"),
        "digits_16": F.length(digits) == 16,
    }
    return {k: F.coalesce(v, F.lit(False)).cast("int") for k, v in yes.items()}


def _reliabilities(rows: Sequence[tuple[tuple[int, ...], float]], rounds: int = 50) -> list[float]:
    """Probability of being personal data for each vote pattern, by EM over (votes, count) rows.

    Every labeler has a rate of voting yes on personal data and one on the rest, both
    smoothed by one made-up case. All start as better than chance.
    """
    n = len(rows[0][0])
    share, hit, miss = 0.5, [0.6] * n, [0.2] * n
    posterior: list[float] = []
    for _ in range(rounds):
        posterior = []
        for votes, _count in rows:
            yes, no = math.log(share), math.log(1 - share)
            for k, v in enumerate(votes):
                yes += math.log(hit[k] if v else 1 - hit[k])
                no += math.log(miss[k] if v else 1 - miss[k])
            posterior.append(1 / (1 + math.exp(min(no - yes, 700))))
        good = sum(p * c for p, (_, c) in zip(posterior, rows, strict=True))
        bad = sum((1 - p) * c for p, (_, c) in zip(posterior, rows, strict=True))
        share = (good + 1) / (good + bad + 2)
        for k in range(n):
            hit[k] = (0.6 + sum(p * c * v[k] for p, (v, c) in zip(posterior, rows, strict=True))) / (good + 1)
            miss[k] = (0.2 + sum((1 - p) * c * v[k] for p, (v, c) in zip(posterior, rows, strict=True))) / (bad + 1)
    return posterior


def _logistic(rows: Sequence[tuple[tuple[int, ...], float, float]], rounds: int = 400) -> list[float]:
    """Weights, the bias last, of a logistic regression on (features, probability, count) rows."""
    total = sum(c for _, _, c in rows)
    w = [0.0] * (len(rows[0][0]) + 1)
    for _ in range(rounds):
        step = [0.001 * x for x in w]
        for x, target, c in rows:
            z = w[-1] + sum(a * b for a, b in zip(w, x, strict=False))
            error = (1 / (1 + math.exp(-max(-30.0, min(30.0, z)))) - target) * c / total
            for k, v in enumerate((*x, 1)):
                step[k] += error * v
        w = [a - 2.0 * b for a, b in zip(w, step, strict=True)]
    return w


def train_classifier(docs: DataFrame) -> list[float] | None:
    """Weights of the span classifier, learned from the candidates of all texts without labels.

    None if the texts hold no candidate.
    """
    span = docs.select(F.explode(located(F.col("text"), CANDIDATE)).alias("s"))
    patterns = span.select(*(v.alias(k) for k, v in _votes(F.col("s")).items())).groupBy(
        *LABELERS, *SHAPES).count().collect()
    if not patterns:
        return None
    votes: dict[tuple[int, ...], float] = {}
    for row in patterns:
        votes[tuple(row[:len(LABELERS)])] = votes.get(tuple(row[:len(LABELERS)]), 0) + row["count"]
    ordered = sorted(votes.items())
    posterior = dict(zip((v for v, _ in ordered), _reliabilities(ordered), strict=True))
    return _logistic(sorted((tuple(r[:-1]), posterior[tuple(r[:len(LABELERS)])], r["count"]) for r in patterns))


def detect(docs: DataFrame, classifier: list[float] | None) -> DataFrame:
    """``docs`` with array columns email, ip, card, phone and other of located spans.

    Spans are code points with an exclusive end. ``other`` has the candidates that the
    classifier accepts and that overlap none of the four kinds. A null text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    out = docs.withColumns({f"_{kind}": base_spans(text, kind) for kind in PATTERNS}
                           | {"_candidates": located(text, CANDIDATE)})

    def accepted(s: Column) -> Column:
        if classifier is None:
            return F.lit(False)
        score = F.lit(classifier[-1])
        for weight, value in zip(classifier, _votes(s).values(), strict=False):
            score = score + weight * value
        free = ~F.exists(F.concat(*(F.col(f"_{k}") for k in PATTERNS)),
                         lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return (score > 0) & free

    return out.withColumn("_other", F.filter("_candidates", accepted)).drop("_candidates")


def _named(kind: str, name: Callable[[Column], Column], *fields: Column) -> Column:
    """The spans of one kind as (start, ..., name) structs that sort by start."""
    return F.transform(f"_{kind}", lambda s: F.struct(
        s["start"].alias("start"), *fields, s["end"].alias("end"), name(s).alias("name")))


def _listed(kinds: Sequence[str]) -> Column:
    """kind:start:end of all spans by start, then by kind as listed, joined by commas."""
    marked = [_named(kind, partial(_span_name, kind), F.lit(k).alias("place")) for k, kind in enumerate(kinds)]
    return F.array_join(F.transform(F.array_sort(F.concat(*marked)), lambda s: s["name"]), ",")


def _span_name(kind: str, s: Column) -> Column:
    return F.concat_ws(":", F.lit(kind), s["start"], s["end"])


def _placeholder(kind: str, _: Column) -> Column:
    return F.lit(f"[{kind}]")


def mask(docs: DataFrame, classifier: list[float] | None) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets.

    Overlapping spans are replaced together, under the kind of the first. Texts without
    personal data, nulls included, stay as they are.
    """
    kinds = (*PATTERNS, "other")
    marked = [_named(kind, partial(_placeholder, kind)) for kind in kinds]
    text = F.col("text")

    def step(acc: Column, s: Column) -> Column:
        fresh = s["start"] >= acc["at"]
        piece = F.concat(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), s["name"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(acc["out"], piece)).otherwise(acc["out"]).alias("out"))

    masked = F.aggregate(F.array_sort("_spans"), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                         lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    # The caller's columns stay apart in one, so none can clash with those added here.
    whole = docs.select("text", F.struct("*").alias("row"))
    found = detect(whole, classifier).withColumn("_spans", F.concat(*marked))
    new_text = F.when(F.size("_spans") > 0, masked).otherwise(text).alias("text")
    return found.select(*(new_text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document.

    Returns doc_id, the number of spans of each fixed kind, the SHA-256 of their list,
    and the list of all spans (kind:start:end, joined by commas).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = detect(docs, train_classifier(docs))
    return found.select(
        "doc_id", *(F.size(f"_{kind}").cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_listed(list(PATTERNS)), 256).alias("base_sha256"), _listed([*PATTERNS, "other"]).alias("spans"))
