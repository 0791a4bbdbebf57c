"""Removal of passages that an earlier document, or the same one earlier on, already has.

A passage is a window of consecutive words. Windows that can recur are found through
their anchors (see ``anchors``), compared by hash across the corpus, and every
occurrence but the first is cut out.

The windows of an anchor are compared in one task. Those of a crowded anchor are spread
by their own hashes, and a task sends on only the first place it has seen of each: the
others repeat that one, wherever else it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import anchors, words
from dimflow.session import materialize

WINDOW = 20
ANCHOR = 6
#: Places from which on an anchor is crowded.
CROWDED = 1 << 10
#: Windows of crowded anchors that a task remembers to have sent; it starts afresh beyond that.
REMEMBERED = 1 << 17


def _window_hashes(data: np.ndarray, offsets: np.ndarray, window: int):
    """Document, first word in it, hash, anchor's place and anchor hash of every window of a slice."""
    starts, ends, first = words.find_words(data, offsets)
    if len(starts) < window:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.int64, np.uint64))
    size = min(ANCHOR, window)
    sums = words.prefix_sums(words.hash_words(data, starts, ends))
    at = np.arange(len(starts) - size + 1)
    gram = words.span_hash(sums, at, at + size)
    place = anchors.window_anchors(gram, window - size + 1)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    at = np.flatnonzero(doc[:len(starts) - window + 1] == doc[window - 1:])
    return doc[at], at - first[doc[at]], words.span_hash(sums, at, at + window), place[at], gram[place[at]]


def _slice_anchors(window: int):
    def found(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        # Windows with one anchor follow each other, so one of each run counts. Where a short phrase
        # repeats back to back, the next anchor has the same hash at another place.
        *_, place, anchor = _window_hashes(data, offsets, window)
        return anchor[np.append(True, place[1:] != place[:-1])[:len(anchor)]]

    return found


def steps(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def row_key() -> list[Column]:
    """Order and identity of a row: its id, nulls last, and a hash of its text."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
            F.xxhash64("text").alias("text_hash")]


def _first_places(h: np.ndarray, ident: np.ndarray, text: np.ndarray, start: np.ndarray,
                  sent: dict[int, tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Which windows to send on, as the first of their hash so far, and which repeat an earlier one."""
    if len(sent) > REMEMBERED:
        sent.clear()
    order = np.lexsort((start, text, ident, h))
    fresh = np.append(True, h[order][1:] != h[order][:-1])[:len(h)]
    one = order[fresh]
    first = one[np.cumsum(fresh) - 1]
    leads, again = np.zeros(len(h), bool), np.zeros(len(h), bool)
    again[order] = (ident[order] != ident[first]) | (text[order] != text[first]) | (start[order] != start[first])
    places = zip(ident[one].tolist(), text[one].tolist(), start[one].tolist(), strict=True)
    for at, key, place in zip(one.tolist(), h[one].tolist(), places, strict=True):
        known = sent.get(key)
        if known is None or place < known:
            sent[key] = place
            leads[at] = True
        else:
            again[at] = place != known
    return leads, again


def compared_windows(docs: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """Runs of windows that can recur: group, id, text_hash, first word, hashes of the windows, and ``again``.

    Equal windows are in one group. A run without hashes has ``again`` windows that are
    known to repeat earlier ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(anchors.recurring_filter(docs, _slice_anchors(window), crowded))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[int, tuple[int, int, int]] = {}
        for batch in batches:
            ident, text = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for row, data, offsets in words.slices(batch.column(0)):
                doc, start, h, _, anchor = _window_hashes(data, offsets, window)
                used = np.flatnonzero(anchors.is_in(shared.value[0], anchor))
                doc, start, h, group = doc[used] + row, start[used], h[used], anchor[used]
                crowd = np.flatnonzero(anchors.is_in(shared.value[1], group))
                sends, again = np.ones(len(used), bool), np.zeros(len(used), bool)
                sends[crowd], again[crowd] = _first_places(
                    h[crowd], ident[doc[crowd]], text[doc[crowd]], start[crowd], sent)
                group[crowd] = h[crowd]
                group[again] = 0
                at = np.flatnonzero(sends | again)
                used, doc, start, h, group, again = (x[at] for x in (used, doc, start, h, group, again))
                # Windows in a row with one group share a row.
                fresh = np.append(True, (group[1:] != group[:-1]) | (again[1:] != again[:-1])
                                  | (np.diff(used) > 1) | (np.diff(doc) > 0))
                at = np.flatnonzero(fresh[:len(used)])
                count = np.diff(np.append(at, len(used)))
                # Nothing is left to compare for windows known to repeat, so any task can have them.
                spread = words.mix(ident[doc[at]].view(np.uint64) + words.mix(used[at].astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.where(again[at], spread, group[at]).view(np.int64)), pa.array(ident[doc[at]]),
                     pa.array(text[doc[at]]), pa.array(start[at].astype(np.int32)),
                     pa.ListArray.from_arrays(
                         pa.array(np.append(0, np.cumsum(np.where(again[at], 0, count))).astype(np.int32)),
                         pa.array(h[~again].view(np.int64))),
                     pa.array(np.where(again[at], count, 0).astype(np.int32))],
                    ["group", "id", "text_hash", "first", "windows", "again"])

    return docs.select(words.text_bytes(), *row_key()).mapInArrow(
        candidates, "group long, id long, text_hash long, first int, windows array<long>, again int")


def repeated_windows(docs: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """(id, text_hash, starts): first words of the windows whose words start earlier elsewhere."""

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in anchors.whole_groups(batches, "group"):
            windows = table["windows"].combine_chunks()
            windows = windows.chunk(0) if isinstance(windows, pa.ChunkedArray) else windows
            n = windows.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(n)), n)
            h = windows.flatten().to_numpy()
            # Rows come in the order of documents, so the first of equal windows is the one that stays.
            _, one, which = np.unique(h, return_index=True, return_inverse=True)
            ident, text, begin = (table[c].to_numpy() for c in ("id", "text_hash", "first"))
            start = begin[row] + steps(n)
            first = one[which]
            gone = (ident[row] != ident[row[first]]) | (text[row] != text[row[first]]) | (start != start[first])
            n = table["again"].to_numpy()
            again = np.repeat(np.arange(len(n)), n)
            row, start = np.append(row[gone], again), np.append(start[gone], begin[again] + steps(n))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ident[row]), pa.array(text[row]), pa.array(start.astype(np.int32))],
                ["id", "text_hash", "start"])

    return (compared_windows(docs, window, crowded)
            .repartition("group").sortWithinPartitions("group", "id", "text_hash", "first")
            .mapInArrow(later, "id long, text_hash long, start int")
            .groupBy("id", "text_hash").agg(F.collect_set("start").alias("starts")))


def remove_repeats(docs: DataFrame, window: int = WINDOW, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): the words left in each row, joined by single spaces.

    Documents are ordered by id, nulls last, and by text among equal ids; rows that repeat
    both id and text share one result. Null and blank texts have no words.
    """
    cut = materialize(repeated_windows(docs, window, crowded))
    keyed = docs.select("doc_id", "text", *row_key())
    joined = keyed.join(cut, ["id", "text_hash"], "left").select(words.text_bytes(), "doc_id", "starts")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, starts in zip(batch.column(0), batch.column(2), strict=True):
                found = text.as_py().split()
                counts.append(len(found))
                gone = np.zeros(len(found) + 1, np.int32)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    gone[at] += 1
                    np.subtract.at(gone, at + window, 1)
                    stays = np.cumsum(gone[:-1]) == 0
                    found = [w for w, stay in zip(found, stays.tolist(), strict=True) if stay]
                removed.append(counts[-1] - len(found))
                texts.append(b" ".join(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary())], ["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(kept, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept binary")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those removed as repeated passages, and the SHA-256 of the rest."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
