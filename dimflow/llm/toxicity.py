"""Toxicity scores from a logistic regression trained by FTRL-proximal.

Features are hashed word 1-grams, 2-grams and skip-grams (a word and the one after
next), each counted once a text. Learning rates are kept per coordinate, and the L1
term leaves most weights at exactly zero, so the model is a short list of (feature,
weight) pairs that every task can hold.

The classifier is fitted in one task on at most ``max_rows`` labelled texts, taken in
the order of a hash of their ids; scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import words

FEATURE_BITS = 22
MAX_ROWS = 20_000


@dataclass(frozen=True)
class FtrlSettings:
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    passes: int = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by hashed feature. ``trained`` is false if there was nothing to learn from."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    trained: bool = True


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(document, hashed feature) for every occurrence in a slice."""
    data = words.LOWER[data]
    starts, ends, first = words.find_words(data, offsets, words.PUNCTUATION)
    h = words.hash_words(data, starts, ends)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    docs, found = [doc], [h]
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        if len(h) > gap:
            same = doc[gap:] == doc[:-gap]
            docs.append(doc[gap:][same])
            found.append(words.mix(h[:-gap] * words.U64(factor) + h[gap:])[same])
    return np.concatenate(docs), (np.concatenate(found) >> words.U64(64 - FEATURE_BITS)).astype(np.int64)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in words.slices(batch.column("text")):
            doc, feature = _features(data, offsets)
            keys = words.distinct((doc << FEATURE_BITS) | feature)
            ends = np.searchsorted(keys >> FEATURE_BITS, np.arange(len(offsets)))
            values = pa.array((keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
            n = len(offsets) - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("place").slice(row, n), batch.column("label").slice(row, n),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)],
                ["place", "label", "features"])


def _fit(rows: pd.DataFrame, settings: FtrlSettings) -> pd.DataFrame:
    """FTRL-proximal over the rows in the order of ``place``; bias in feature -1."""
    rows = rows.sort_values("place", kind="stable")
    size = 1 << FEATURE_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    texts = [np.append(f, size) for f in rows["features"]]
    labels = rows["label"].to_numpy(float)

    def weights(at):
        zs = z[at]
        step = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        shrunk = np.sign(zs) * np.maximum(np.abs(zs) - settings.l1, 0)
        shrunk[-1] = zs[-1]  # the bias is not shrunk
        return -shrunk / step

    for _ in range(settings.passes):
        for at, y in zip(texts, labels, strict=True):
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / settings.alpha
            z[at] += g - sigma * w
            n[at] += g * g
    at = np.append(np.flatnonzero(np.abs(z[:size]) > settings.l1), size)
    return pd.DataFrame({"feature": np.where(at == size, -1, at), "weight": weights(at)})


def train(docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings(),
          max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit on ``labels`` (doc_id, label 0/1) joined with ``docs`` (doc_id, text).

    Null ids and labels are left out; an id labelled more than once counts with its
    largest label. With no usable row the model is untrained and scores every text 0.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
             .groupBy("doc_id").agg(F.max("label").alias("label"))
             .withColumn("place", F.xxhash64("doc_id"))
             .orderBy("place", "doc_id").limit(max_rows))
    texts = docs.select("doc_id", words.text_bytes()).join(F.broadcast(known), "doc_id")
    rows = texts.select("text", "place", F.col("label").cast("double").alias("label")).mapInArrow(
        _feature_rows, "place long, label double, features array<int>")
    fitted = rows.groupBy().applyInPandas(
        lambda pdf: _fit(pdf, settings), "feature long, weight double").toPandas()
    own = fitted["feature"] >= 0
    return ToxicityModel(fitted["feature"][own].to_numpy(np.int64), fitted["weight"][own].to_numpy(float),
                         float(fitted["weight"][~own].sum()), bool(len(fitted)))


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], name: str = "toxicity") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the probability, 0 to 1, that the text is toxic.

    Null and empty texts get the model's score of no features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[m.features] = m.weights
        for batch in batches:
            out = np.zeros(batch.num_rows)
            for row, data, offsets in words.slices(batch.column(0)):
                doc, feature = _features(data, offsets)
                used = table[feature] != 0
                keys = words.distinct((doc[used] << FEATURE_BITS) | feature[used])
                total = np.bincount(keys >> FEATURE_BITS, table[keys & ((1 << FEATURE_BITS) - 1)],
                                    len(offsets) - 1)
                out[row:row + len(total)] = 1 / (1 + np.exp(-np.clip(total + m.bias, -35, 35)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(out if m.trained else np.zeros(len(out)))],
                names=[f"c{k}" for k in range(batch.num_columns)])

    kept = [F.col(c).alias(f"c{k}") for k, c in enumerate(keep)]
    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"c{k} {kinds[c]}" for k, c in enumerate(keep)), f"c{len(keep)} double"])
    return docs.select(words.text_bytes(), *kept).mapInArrow(scored, schema).toDF(*keep, name)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, falls into one of ``folds`` folds."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    """The toxicity labels outside the held-out third of ids."""
    return (labels.where(~in_fold(F.col("doc_id"), 3, 1))
            .select("doc_id", F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7).
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs, training_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    return score(docs, model, ["doc_id"], "score").select(
        "doc_id", in_fold(F.col("doc_id"), 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
