"""Mixing documents so that the expected tokens of every domain meet target weights.

A document belongs to each domain with a probability, not to one domain by name. Tables
of labelled documents, one per text statistic, give the posterior (naive Bayes with
smoothed counts). Projected gradient descent then finds nonnegative document rates, the
expected number of copies, that bring the expected token total of every domain as near
to its target as least squares can.

A gradient step depends on a document only through its posterior, so rates are a plain
expression of the posterior, and documents with equal posteriors are summed before the
descent. Everything runs on Spark's own functions; the driver sees one row of K domain
totals per step.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Upper bounds of the classes of each text statistic; a value above the last has a class of its own.
STATISTICS = {
    "symbols_per_word": (0.0, 0.02, 0.1, 0.5),
    "fresh_lines": (0.2, 0.4, 0.6, 0.8, 0.95),
    "chars_per_word": (3.0, 4.5, 6.0, 7.5, 9.0, 12.0, 20.0),
    "words": (0, 4, 16, 64, 256, 1024),
}
#: Statistics that tell little about a document of few words, and the last class of ``words`` that is few.
LENGTHS, FEW = ("chars_per_word", "words"), 3
#: Shares of the corpus's tokens that well-formed and low-quality prose should have.
QUALITY_TARGETS = {"good": 0.96, "poor": 0.04}


@dataclass(frozen=True)
class Mix:
    """Posterior tables and the residuals of every gradient step, enough to rate any document."""

    domains: tuple[str, ...]
    prior: tuple[float, ...]
    table: Mapping[str, Sequence[Sequence[float]]]
    steps: tuple[tuple[float, ...], ...]
    keep_from: float | None
    repeat: bool
    spare_short: bool = False


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` and ``_words``, its word count, and ``_<statistic>``, the class of each statistic."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.transform(F.array(F.split(text, "\n", -1)), lambda x: F.size(F.array_distinct(x)) / F.size(x))[0]
    out = docs.withColumns({"_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
                            "_symbols": F.regexp_count(text, F.lit(SYMBOL)), "_lines": lines,
                            "_length": F.length(text)})
    n = F.greatest(F.col("_words"), F.lit(1))
    values = {"symbols_per_word": F.col("_symbols") / n, "fresh_lines": F.col("_lines"),
              "chars_per_word": F.col("_length") / n, "words": F.col("_words")}
    classes = {f"_{k}_class": functools.reduce(operator.add, ((values[k] > b).cast("int") for b in bounds))
               for k, bounds in STATISTICS.items()}
    return out.withColumns(classes).drop("_symbols", "_lines", "_length")


def _class_columns() -> list[str]:
    return [f"_{k}_class" for k in STATISTICS]


def posterior(domains: Sequence[str], prior: Sequence[float], table: Mapping[str, Sequence[Sequence[float]]],
              spare_short: bool = False) -> Column:
    """Array of the domains' probabilities given the statistic classes of a row.

    With ``spare_short``, neither their length nor that of their words counts in documents of few words.
    """
    weights = []
    for k in range(len(domains)):
        factors = [F.element_at(F.array(*(F.lit(float(row[k])) for row in table[name])), F.col(f"_{name}_class") + 1)
                   for name in STATISTICS]
        if spare_short:
            factors = [F.when(F.col("_words_class") <= FEW, 1.0).otherwise(f) if name in LENGTHS else f
                       for name, f in zip(STATISTICS, factors, strict=True)]
        weights.append(functools.reduce(operator.mul, factors, F.lit(float(prior[k]))))
    total = functools.reduce(operator.add, weights)
    return F.array(*(w / total for w in weights))


def _tables(stats: DataFrame, labels: DataFrame, domains: Sequence[str]):
    """Prior and P(class | domain) / P(class) of every statistic, from labelled rows."""
    known = (labels.where(F.col("domain").isin(*domains)).groupBy("doc_id").agg(F.min("domain").alias("domain")))
    counted = (stats.join(known, "doc_id").groupBy("domain", *_class_columns()).count().collect())
    total = {d: 1 + sum(r["count"] for r in counted if r["domain"] == d) for d in domains}
    everything = sum(total.values())
    table = {}
    for name, bounds in STATISTICS.items():
        size = len(bounds) + 1
        seen = [[1 / size + sum(r["count"] for r in counted if r["domain"] == d and r[f"_{name}_class"] == c)
                 for d in domains] for c in range(size)]
        table[name] = [[n / total[d] / (sum(row) / everything) for n, d in zip(row, domains, strict=True)]
                       for row in seen]
    return tuple(total[d] / everything for d in domains), table


def rate(p: Column, mix: Mix) -> Column:
    """Expected copies of a document with posterior ``p``: all gradient steps, each projected."""
    if not mix.steps:
        return F.lit(1.0)
    steps = F.array(*(F.array(*(F.lit(c) for c in step)) for step in mix.steps))

    def descended(least: float) -> Column:
        def moved(r: Column, step: Column) -> Column:
            down = functools.reduce(operator.add, (p[k] * step[k] for k in range(len(mix.domains))))
            return F.greatest(r - down, F.lit(least)) if mix.repeat else F.least(
                F.greatest(r - down, F.lit(least)), F.lit(1.0))

        return F.aggregate(steps, F.lit(1.0), moved)

    if mix.keep_from is None:
        return descended(0.0)
    return F.when(p[0] < mix.keep_from, descended(0.0)).otherwise(descended(1.0) if mix.repeat else F.lit(1.0))


def fit_mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], keep_from: float | None = None,
            repeat: bool = True, rounds: int = 30, tolerance: float = 1e-3, spare_short: bool = False) -> Mix:
    """Find rates for ``docs`` (doc_id, text) that meet ``targets``, shares by domain that sum to one.

    ``labels`` has doc_id and domain; other domains and nulls are left out, and an id in
    several domains counts in the first by name. The mix is as large as it gets while the
    first domain of ``targets`` keeps its tokens. With ``keep_from``, documents at least
    that likely to belong to the first domain have a rate of 1 or more; without
    ``repeat`` no rate exceeds 1. The descent ends when all totals are within ``tolerance``
    of their targets or come no nearer. Without any word in ``docs`` all rates are 1.
    ``spare_short`` is explained at ``posterior``.
    """
    domains = tuple(targets)
    stats = materialize(with_statistics(docs.select("doc_id", "text")).drop("text"))
    prior, table = _tables(stats, labels, domains)
    cells = materialize(stats.groupBy(*_class_columns()).agg(F.sum("_words").alias("tokens"))
                        .select(posterior(domains, prior, table, spare_short).alias("p"), "tokens"))
    mix = Mix(domains, prior, table, (), keep_from, repeat, spare_short)
    want: list[float] = []
    before = [float("inf")] * len(domains)
    for _ in range(rounds):
        totals = cells.select(*(F.sum(F.col("tokens") * F.col("p")[k] * rate(F.col("p"), mix))
                                for k in range(len(domains)))).first()
        if not totals[0]:
            break
        if not want:
            # The tokens of each domain at rate 1 bound the curvature, so full steps converge.
            start, want = totals, [totals[0] / targets[domains[0]] * targets[d] for d in domains]
        off = [total / w - 1 for total, w in zip(totals, want, strict=True)]
        if max(map(abs, off)) < tolerance or max(abs(a - b) for a, b in zip(off, before, strict=True)) < tolerance / 5:
            break
        before = off
        step = tuple((total - w) / max(s, 1) for total, w, s in zip(totals, want, start, strict=True))
        mix = Mix(domains, prior, table, (*mix.steps, step), keep_from, repeat, spare_short)
    return mix


def with_rates(docs: DataFrame, mix: Mix) -> DataFrame:
    """``docs`` and the columns ``tokens``, ``posterior`` and ``rate`` (replaced if there)."""
    kept = [c for c in docs.columns if c not in ("tokens", "posterior", "rate")]
    found = with_statistics(docs).withColumn("_p", posterior(mix.domains, mix.prior, mix.table, mix.spare_short))
    return found.select(*kept, F.col("_words").alias("tokens"), F.col("_p").alias("posterior"),
                        rate(F.col("_p"), mix).alias("rate"))


def draw(docs: DataFrame, mix: Mix) -> DataFrame:
    """The mixed corpus: every row as often as its rate says.

    A rate's fraction is met by a hash of id and text, so a repeated run draws the same rows.
    """
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("_rate") + share).cast("int")
    # The caller's columns stay apart in one, so none can clash with those added here.
    whole = docs.select("doc_id", "text", F.struct("*").alias("row"))
    rated = with_statistics(whole).withColumn("_p", posterior(mix.domains, mix.prior, mix.table, mix.spare_short)).withColumn(
        "_rate", rate(F.col("_p"), mix)).withColumn("_copies", copies)
    # A filter on the count itself would be pushed to the scan and compute the rate there again.
    return (rated.withColumn("_copy", F.explode_outer(F.array_repeat(F.lit(True), F.col("_copies"))))
            .where("_copy is not null").select("row.*"))


def quality_domains(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
                         .alias("domain"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that give well-formed prose 96% of the corpus's expected tokens.

    Returns for every document its id, source, tokens, the probability of good quality,
    and its rate: the expected number of copies in the mix.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix = fit_mix(docs, quality_domains(spark.read.parquet(f"{folder}/labels.parquet")), QUALITY_TARGETS)
    return with_rates(docs.select("doc_id", "source", "text"), mix).select(
        "doc_id", "source", "tokens", F.col("posterior")[0].alias("p_good"), "rate")
