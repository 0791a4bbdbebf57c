"""Quality rules: fixed limits, and outliers among the documents of one language and source.

Each document has a vector of transformed text statistics. The centre and spread of
every (language, source) group come from its minimum covariance determinant: the three
quarters of its documents that lie closest together. They are found by concentration
steps, each of which keeps the documents nearest to the last estimate. A document too
far from its group, by Mahalanobis distance, is rejected.

Every step sums over all documents with map-side aggregation, so a group of any size is
never in one task; matrices are inverted per group from its sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import words
from dimflow.session import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Transformed statistics, and the spread that each group has at least.
VECTOR = {"word_length": 0.06, "symbols": 0.25, "dup_lines": 0.12, "repeats": 0.08}
HALF = 0.75
#: Makes the covariance of the nearest three quarters fit all of a four-dimensional normal distribution.
CONSISTENCY = 1.49
#: Squared distance of rejection; a normal vector exceeds it once in ten million.
LIMIT = 38.0
#: Statistics of short texts scatter more: a distance counts by words / (words + this).
STEADY_WORDS = 60
#: Estimates of this many groups, of some 200 bytes each, are sent to every task.
MANY_GROUPS = 1 << 16
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _again(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier one, and which equal any other."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, some = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    some[order[:-1][same]] = True
    return later, some | later


def _counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The five counts of every document of a slice."""
    n = len(offsets) - 1
    starts, ends, first = words.find_words(data, offsets)
    doc = np.repeat(np.arange(n), np.diff(first))
    leads = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    out = np.zeros((5, n), np.int64)
    out[0] = np.diff(first)
    out[1] = np.bincount(doc, leads[ends] - leads[starts], n)
    out[2] = np.diff(np.append(0, np.cumsum(SYMBOLS[data]))[offsets])

    line_end = np.zeros(len(data) + 1, bool)
    line_end[np.flatnonzero(data == 0x0A)] = True
    line_end[offsets[1:]] = True
    end = np.flatnonzero(line_end)
    begin = np.append(0, end[:-1] + (data[np.minimum(end[:-1], len(data) - 1)] == 0x0A)) if len(data) else end
    # A line end that closes a document is not skipped for the next one.
    begin = np.maximum(begin, 0)
    of = np.searchsorted(offsets, begin, "right") - 1
    filled = np.searchsorted(starts, end) > np.searchsorted(starts, begin)
    begin, end, of = begin[filled], end[filled], of[filled]
    h = words.hash_words(data, begin, end)
    out[3] = np.bincount(of[_again(h ^ words.mix(of.astype(np.uint64) + np.uint64(1)))[0]], minlength=n)

    if len(starts) >= 5:
        at = np.flatnonzero(doc[:-4] == doc[4:])
        sums = words.prefix_sums(words.hash_words(data, starts, ends))
        h = words.span_hash(sums, at, at + 5) ^ words.mix(doc[at].astype(np.uint64) + np.uint64(1))
        at = at[_again(h)[1]]
        cover = np.zeros(len(starts) + 1, np.int32)
        np.add.at(cover, at, 1)
        np.subtract.at(cover, at + 5, 1)
        out[4] = np.bincount(doc[np.cumsum(cover[:-1]) > 0], minlength=n)
    return out


def text_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the counts that the rules use.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word
    that equal an earlier one) and n_repeat_words (words in five-word windows that the text
    has twice or more). Null texts have none of anything.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros((5, 0), np.int64), *(_counts(d, o) for _, d, o in words.slices(batch.column(0)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, np.concatenate(parts, 1))],
                                             names=[f"c{k}" for k in range(len(keep) + 5)])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"c{k} {kinds[c]}" for k, c in enumerate(keep)), *(f"c{len(keep) + k} long" for k in range(5))])
    kept = [F.col(c).alias(f"c{k}") for k, c in enumerate(keep)]
    return docs.select(words.text_bytes(), *kept).mapInArrow(counted, schema).toDF(*keep, *COUNTS)


def _vector() -> dict[str, Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {"word_length": F.log((F.col("word_chars") + 5) / (n + 1)), "symbols": F.log1p(20 * F.col("n_symbols") / n),
            "dup_lines": F.sqrt(F.col("n_dup_lines") / n), "repeats": F.sqrt(F.col("n_repeat_words") / n)}


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from the ``centre`` and ``inverse`` of its group."""
    off = [F.col(name) - F.col("centre")[k] for k, name in enumerate(VECTOR)]
    total = F.lit(0.0)
    for i, a in enumerate(off):
        for j, b in enumerate(off):
            total = total + a * b * F.col("inverse")[i * len(off) + j]
    return total


def _estimates(moments: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its sums."""
    size = len(VECTOR)
    floor = np.diag(np.square(list(VECTOR.values())))
    for rows in moments:
        centres, inverses = [], []
        for n, first, second in zip(rows["n"], rows["first"], rows["second"], strict=True):
            centre = np.asarray(first) / n
            spread = np.asarray(second).reshape(size, size) / n - np.outer(centre, centre)
            centres.append(centre)
            inverses.append(np.linalg.inv(CONSISTENCY * spread + floor).ravel())
        yield pd.DataFrame({"group": rows["group"], "centre": centres, "inverse": inverses})


def _moments(rows: DataFrame) -> DataFrame:
    names = list(VECTOR)
    return (rows.groupBy("group").agg(
        F.count("*").alias("n"), F.array(*(F.sum(a) for a in names)).alias("first"),
        F.array(*(F.sum(F.col(a) * F.col(b)) for a in names for b in names)).alias("second"),
    ).mapInPandas(_estimates, "group string, centre array<double>, inverse array<double>"))


def _of_group(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the one row that ``groups`` has for their group.

    Up to ``MANY_GROUPS`` groups are sent to every task, so the rows stay where they are and
    a group of any size is judged in all tasks. More are joined by shuffle.
    """
    groups = materialize(groups)
    return rows.join(F.broadcast(groups) if groups.count() <= MANY_GROUPS else groups, "group", how)


def judge(docs: DataFrame, steps: int = 4) -> DataFrame:
    """(doc_id, counts, base_failed, distance, kept) of every row of ``docs`` (doc_id, text, lang, source).

    ``base_failed`` marks texts of under ten words or with over a fifth of their words in
    repeated windows; they are rejected and stay out of the estimates. Rows without a
    language or source form groups of their own.
    """
    group = F.to_json(F.struct("lang", "source"))
    counted = text_counts(docs.select("doc_id", "text", group.alias("group")), ["doc_id", "group"])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = materialize(counted.withColumns({**_vector(), "base_failed": failed}))
    usual = rows.where(~F.col("base_failed"))
    middle = usual.groupBy("group").agg(F.array(*(F.percentile_approx(c, 0.5) for c in VECTOR)).alias("centre"))
    spread = F.array(*(F.lit(1 / v**2 if i == j else 0.0) for i, v in enumerate(VECTOR.values())
                       for j in range(len(VECTOR))))
    estimate = middle.withColumn("inverse", spread)
    for _ in range(steps):
        near = _of_group(usual, estimate).select("group", *VECTOR, _distance().alias("distance"))
        cut = near.groupBy("group").agg(F.percentile_approx("distance", HALF).alias("cut"))
        estimate = _moments(_of_group(near, cut).where("distance <= cut"))
    steady = F.col("n_words") / (F.col("n_words") + STEADY_WORDS)
    return _of_group(rows, estimate, "left").select(
        "doc_id", *COUNTS, "base_failed", (_distance() * steady).alias("distance"),
        (~F.col("base_failed") & (_distance() * steady <= LIMIT)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document: rejected by a fixed limit, or as an outlier of its group."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
