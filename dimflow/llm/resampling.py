"""Drawing the documents that look most like a target collection.

A text's features are its runs of one to three words, hashed by CRC-32 into buckets. A
bucket's gain is the logarithm of how much more often the target has it; a document's
weight is the sum of its features' gains. Gumbel noise, a function of the id alone, turns
the highest scores into a draw without replacement.

The vocabulary has a head and a tail. Head: the CRC states of frequent short words and
word pairs go to every task, keyed by the words' own bytes, so a look-up is exact. Tail:
every other run's CRC is continued over its bytes. Both give the CRC of the run itself,
so the size of the head changes no result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import words
from dimflow.operators.ids import assign_dense_ids
from dimflow.session import materialize

BUCKETS = 10_000
MIN_WORDS = 20
HEAD_WORDS, HEAD_PAIRS = 1 << 14, 1 << 17
#: A word or pair must occur this often in a slice of text to be counted for the head.
OFTEN = 16
#: Longest word in the head, so that its bytes fit one number.
SHORT = 8
#: Bytes of a run that are hashed for all runs at once; longer words go on one by one.
TOGETHER = 32
SPACE = 0x20


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


CRC_TABLE = _crc_table()


@dataclass(frozen=True)
class Head:
    """Frequent words in the order of their keys, frequent pairs by (first, second) place, and their CRCs."""

    words: np.ndarray
    word_crc: np.ndarray
    pairs: np.ndarray
    pair_crc: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Lower-cased bytes of a slice of documents and the words in them."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    documents: int

    @staticmethod
    def read(data: np.ndarray, offsets: np.ndarray) -> Texts:
        data = words.LOWER[data]
        starts, ends, first = words.find_words(data, offsets, words.PUNCTUATION)
        return Texts(data, starts, ends, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), len(offsets) - 1)

    def keys(self) -> np.ndarray:
        """The bytes of each short word as one number, 0 for longer words."""
        length = self.ends - self.starts
        key = np.zeros(len(length), np.uint64)
        for k in range(SHORT):
            at = np.flatnonzero((length > k) & (length <= SHORT))
            key[at] |= self.data[self.starts[at] + k].astype(np.uint64) << np.uint64(8 * k)
        return key


def continue_crc(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of whatever gave each ``crc`` followed by the bytes of its span."""
    length = ends - starts
    order = np.argsort(-np.minimum(length, TOGETHER + 1).astype(np.int8), kind="stable")
    state, at = ~crc[order], starts[order]
    longer = len(length) - np.cumsum(np.bincount(np.minimum(length, TOGETHER + 1), minlength=TOGETHER + 2))
    for k in range(TOGETHER):
        m = longer[k]
        if not m:
            break
        state[:m] = CRC_TABLE[(state[:m] ^ data[at[:m] + k]) & np.uint32(255)] ^ (state[:m] >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = ~state
    for k in order[:longer[TOGETHER]].tolist():
        out[k] = zlib.crc32(data[starts[k] + TOGETHER:ends[k]], int(out[k]))
    return out


def _after_space(crc: np.ndarray) -> np.ndarray:
    state = ~crc
    return ~(CRC_TABLE[(state ^ np.uint32(SPACE)) & np.uint32(255)] ^ (state >> np.uint32(8)))


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, -1 if it isn't there."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


def run_crcs(texts: Texts, head: Head) -> list[tuple[np.ndarray, np.ndarray]]:
    """(document, CRC-32) of every run of one, two and three words."""
    n = len(texts.starts)
    place = _find(head.words, texts.keys())
    crc = head.word_crc[place] if len(head.words) else np.zeros(n, np.uint32)
    tail = np.flatnonzero(place < 0)
    crc[tail] = continue_crc(np.zeros(len(tail), np.uint32), texts.data, texts.starts[tail], texts.ends[tail])
    out = [(texts.doc, crc)]

    first = np.flatnonzero(texts.doc[:-1] == texts.doc[1:])
    known = (place[first] >= 0) & (place[first + 1] >= 0)
    pair = np.where(known, _find(head.pairs, place[first] * HEAD_WORDS + place[first + 1]), -1)
    pair_crc = head.pair_crc[pair] if len(head.pairs) else np.zeros(len(first), np.uint32)
    tail = np.flatnonzero(pair < 0)
    second = first[tail] + 1
    pair_crc[tail] = continue_crc(_after_space(crc[first[tail]]), texts.data, texts.starts[second], texts.ends[second])
    out.append((texts.doc[first], pair_crc))

    going_on = np.flatnonzero(first + 2 < n)
    going_on = going_on[texts.doc[first[going_on]] == texts.doc[first[going_on] + 2]]
    third = first[going_on] + 2
    out.append((texts.doc[third], continue_crc(
        _after_space(pair_crc[going_on]), texts.data, texts.starts[third], texts.ends[third])))
    return out


def _often(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(keys, return_counts=True)
    return found[counts >= OFTEN], counts[counts >= OFTEN]


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short words and pairs of them that are frequent in a slice; a word alone has 0 as its second."""
    for batch in batches:
        for _, data, offsets in words.slices(batch.column(0)):
            texts = Texts.read(data, offsets)
            keys = texts.keys()
            own, n = _often(keys[keys > 0])
            place = _find(own, keys)
            both = np.flatnonzero((texts.doc[:-1] == texts.doc[1:]) & (place[:-1] >= 0) & (place[1:] >= 0))
            pairs, pair_n = _often(place[both] * max(1, len(own)) + place[both + 1])
            a, b = np.divmod(pairs, max(1, len(own)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([own, own[a]]).view(np.int64)),
                 pa.array(np.concatenate([np.zeros(len(own), np.uint64), own[b]]).view(np.int64)),
                 pa.array(np.concatenate([n, pair_n]))], ["first", "second", "n"])


def frequent_runs(docs: DataFrame, head_words: int = HEAD_WORDS, head_pairs: int = HEAD_PAIRS) -> Head:
    """The head of the vocabulary, counted over all documents; at most ``HEAD_WORDS`` words."""
    counts = materialize(docs.select(words.text_bytes()).mapInArrow(_frequent, "first long, second long, n long")
                         .groupBy("first", "second").agg(F.sum("n").alias("n")))
    ranked = counts.orderBy(F.desc("n"), "first", "second")
    alone = ranked.where("second = 0").limit(min(head_words, HEAD_WORDS)).toPandas()
    both = ranked.where("second != 0").limit(head_pairs).toPandas()

    key = np.sort(alone["first"].to_numpy(np.int64).view(np.uint64))
    data = key.astype("<u8").view(np.uint8)
    starts = np.arange(len(key)) * SHORT
    ends = starts + np.count_nonzero(data.reshape(-1, SHORT), axis=1)
    crc = continue_crc(np.zeros(len(key), np.uint32), data, starts, ends)
    a, b = (_find(key, both[c].to_numpy(np.int64).view(np.uint64)) for c in ("first", "second"))
    a, b = a[(a >= 0) & (b >= 0)], b[(a >= 0) & (b >= 0)]
    order = np.argsort(a * HEAD_WORDS + b)
    a, b = a[order], b[order]
    return Head(key, crc, a * HEAD_WORDS + b, continue_crc(_after_space(crc[a]), data, starts[b], ends[b]))


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for one in batch.column(0):
            total += np.frombuffer(one.as_py(), np.int64)
    yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["totals"])


def bucket_totals(docs: DataFrame, head: Head, sums: int = 16) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks add up their own, ``sums`` others add those."""
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in words.slices(batch.column(0)):
                for _, crc in run_crcs(Texts.read(data, offsets), shared.value):
                    total += np.bincount(crc % BUCKETS, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["totals"])

    parts = (docs.select(words.text_bytes()).mapInArrow(counted, "totals binary")
             .repartition(sums).mapInArrow(_added, "totals binary").collect())
    return sum((np.frombuffer(r.totals, np.int64) for r in parts), np.zeros(BUCKETS, np.int64))


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of smoothed target and corpus frequencies, rounded down."""
    s, t = float(own.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t)))
                     for a, b in zip(own.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, target: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, then n_words, n_features and weight of each text.

    ``target`` has a column text. Null and empty texts have no features and weight 0.
    """
    head = frequent_runs(docs)
    gains = bucket_gains(bucket_totals(docs, head), bucket_totals(target, head))
    shared = docs.sparkSession.sparkContext.broadcast((head, gains))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gains = shared.value
        for batch in batches:
            out = np.zeros((3, batch.num_rows), np.int64)
            for row, data, offsets in words.slices(batch.column(0)):
                texts = Texts.read(data, offsets)
                here = out[:, row:row + texts.documents]
                here[0] = np.bincount(texts.doc, minlength=texts.documents)
                for doc, crc in run_crcs(texts, head):
                    here[1] += np.bincount(doc, minlength=texts.documents)
                    here[2] += np.bincount(doc, gains[crc % BUCKETS], texts.documents).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, out)],
                                             names=[f"c{k}" for k in range(batch.num_columns + 2)])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"c{k} {kinds[c]}" for k, c in enumerate(keep)),
                        *(f"c{len(keep) + k} long" for k in range(3))])
    kept = [F.col(c).alias(f"c{k}") for k, c in enumerate(keep)]
    return docs.select(words.text_bytes(), *kept).mapInArrow(weighed, schema).toDF(
        *keep, "n_words", "n_features", "weight")


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42,
                   min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every row of ``docs``.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded
    down: the highest scores, ties to the smaller id, null ids last. The others have no
    rank. A null id gets the noise of an empty one; repeated rows are drawn one by one.
    """
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                                     .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    rows = materialize(weigh(docs, target, ["doc_id"]).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
        (F.col("n_words") >= min_words).alias("eligible")))
    drawn = rows.where("eligible").count() * percent // 100
    placed = assign_dense_ids(rows, [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")], "place")
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; rows that repeat a drawn id stay together."""
    drawn = rank_documents(docs, target, percent, seed).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["doc_id"]), "left_semi")


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Draws 5 % of the documents by their likeness to the benchmark texts.

    Returns doc_id, n_features, weight, score and rank of every document.
    """
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
