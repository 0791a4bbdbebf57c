"""Removal of byte strings that occur more than once anywhere in the corpus.

Texts are parsed at content-defined places, the anchors of their windows, so equal
strings are parsed alike. Only anchors that recur are looked at again: each goes, with
the bytes around it, to the group of its hash. There the windows around all its
occurrences are sorted, which puts equal strings side by side as a suffix array does,
and every string with an equal neighbour is repeated.

Equal surroundings of an anchor are one phrase. A task sends a phrase on twice at most,
however often it meets it, so a passage that very many texts share is a few rows in its
group; what is found for a phrase then goes back to all its places by a join.

An anchor can also be crowded with very many different surroundings. Each window around
such an anchor is a phrase of its own, with a group of its own, so no task has them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import anchors, words
from dimflow.llm.passages import row_key, steps
from dimflow.session import materialize

LENGTH = 200
ANCHOR = 16
#: Places from which on an anchor is crowded.
CROWDED = 1 << 16
#: Windows compared at a time.
BLOCK = 1 << 20
#: Phrases that a task remembers to have sent; it starts afresh beyond that.
REMEMBERED = 1 << 19


def _anchored_windows(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of windows with one anchor: document, first window, windows, anchor's place and hash."""
    size = min(ANCHOR, length)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    sums = words.byte_sums(data)
    at = np.arange(len(data) - size + 1)
    gram = words.span_hash(sums, at, at + size)
    place = anchors.window_anchors(gram, length - size + 1)
    sizes = np.diff(offsets)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    at = np.flatnonzero(doc[:len(data) - length + 1] == doc[length - 1:])
    fresh = np.flatnonzero(np.append(True, (place[at][1:] != place[at][:-1]) | (np.diff(at) > 1))[:len(at)])
    first, count = at[fresh], np.diff(np.append(fresh, len(at)))
    return doc[first], first, count, place[first], gram[place[first]]


def _slice_anchors(length: int):
    return lambda data, offsets: _anchored_windows(data, offsets, length)[4]


def _recurring_phrases(data: np.ndarray, offsets: np.ndarray, length: int, bloom: np.ndarray):
    """Runs of windows whose anchor may recur: document, first window, windows, lead to the anchor, group, phrase.

    The lead of a window on its own is -1.
    """
    found = _anchored_windows(data, offsets, length)
    used = np.flatnonzero(anchors.is_in(bloom[0], found[4]))
    crowd = anchors.is_in(bloom[1], found[4][used])
    parts = np.where(crowd, found[2][used], 1)
    doc, first, count, place, anchor = (np.repeat(x[used], parts) for x in found)
    first, alone = first + steps(parts), np.repeat(crowd, parts)
    count = np.where(alone, 1, count)
    lead = np.where(alone, -1, place - first)
    content = words.span_hash(words.byte_sums(data), first, first + count + length - 1)
    phrase = words.mix(content ^ words.mix(anchor + lead.astype(np.uint64)))
    return doc, first, count, lead, np.where(alone, phrase, anchor), phrase


def _unsent(phrase: np.ndarray, sent: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows to send on so that each phrase goes out for two occurrences at most, and the occurrences each stands for."""
    if len(sent) > REMEMBERED:
        sent.clear()
    keys, one, copies = np.unique(phrase, return_index=True, return_counts=True)
    before = np.array([sent.get(k, 0) for k in keys.tolist()], np.int64)
    times = np.minimum(copies, 2 - before)
    sent.update(zip(keys.tolist(), (before + times).tolist(), strict=True))
    return one[times > 0], times[times > 0]


def _repeated_in_groups(key: np.ndarray, contexts: pa.Array, lead: np.ndarray, phrase: np.ndarray, times: np.ndarray,
                        length: int):
    """Windows of the contexts that occur again among contexts with the same key.

    Returns for all windows, context by context, whether they do, and where each context's
    windows start. Only windows at the same distance to the anchor can be equal, so the
    distances are taken a few at a time. Of contexts with equal phrases only one is marked.
    A window on its own has no context, only its phrase.
    """
    ends = np.frombuffer(contexts.buffers()[1], np.int32, len(contexts) + 1, contexts.offset * 4).astype(np.int64)
    data = np.frombuffer(contexts.buffers()[2], np.uint8)
    n = np.where(lead < 0, 1, np.diff(ends) - length + 1)
    base = np.append(0, np.cumsum(n))
    _, one, which = np.unique(phrase, return_index=True, return_inverse=True)
    again = np.zeros(base[-1], bool)
    around = one[lead[one] >= 0]
    width = max(1, BLOCK // max(1, len(around)))
    for near in range(0, length if len(around) else 0, width):
        distance = np.arange(near, near + width)
        hashes, places = [], []
        for at in range(0, len(around), 2048):
            some = around[at:at + 2048]
            sizes = ends[some + 1] - ends[some]
            to = np.cumsum(sizes)
            sums = words.byte_sums(data[np.repeat(ends[some] - to + sizes, sizes) + np.arange(to[-1])])
            step = lead[some][:, None] - distance[None, :]
            row, which_distance = np.nonzero((step >= 0) & (step < n[some][:, None]))
            step = step[row, which_distance]
            begin = (to - sizes)[row] + step
            told = words.mix(key[some][row] + distance[which_distance].astype(np.uint64))
            hashes.append(words.mix(words.span_hash(sums, begin, begin + length) ^ told))
            places.append(base[some[row]] + step)
        h, place = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(h)
        same = np.flatnonzero(h[order][1:] == h[order][:-1])
        again[place[order[same]]] = True
        again[place[order[same + 1]]] = True
    whole = np.zeros(len(n), bool)
    whole[one] = np.bincount(which, times) > 1
    return again | np.repeat(whole, n), base


def _shared_filters(docs: DataFrame, length: int, crowded: int) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast(anchors.recurring_filter(docs, _slice_anchors(length), crowded))


def compared_phrases(docs: DataFrame, shared: Broadcast, length: int = LENGTH) -> DataFrame:
    """Phrases that can recur, by group: their bytes, lead to the anchor, hash, and the occurrences a row stands for."""
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[int, int] = {}
        for batch in batches:
            for _, data, offsets in words.slices(batch.column(0)):
                _, first, count, lead, group, phrase = _recurring_phrases(data, offsets, length, shared.value)
                at, times = _unsent(phrase, sent)
                text = data.tobytes()
                ends = np.where(lead < 0, first, first + count + length - 1)
                parts = [text[a:b] for a, b in zip(first[at].tolist(), ends[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group[at].view(np.int64)), pa.array(parts, pa.binary()), pa.array(lead[at].astype(np.int32)),
                     pa.array(phrase[at].view(np.int64)), pa.array(times.astype(np.int32))],
                    ["group", "context", "lead", "phrase", "times"])

    return docs.select(words.text_bytes()).mapInArrow(
        contexts, "group long, context binary, lead int, phrase long, times int")


def repeated_runs(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """(id, text_hash, runs): first byte and number of consecutive windows that occur elsewhere too."""
    shared = _shared_filters(docs, length, crowded)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.slices(batch.column(0)):
                doc, first, _, _, _, phrase = _recurring_phrases(data, offsets, length, shared.value)
                rows = pa.array(doc + row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(phrase.view(np.int64)), batch.column(1).take(rows), batch.column(2).take(rows),
                     pa.array((first - offsets[doc]).astype(np.int32))], ["phrase", "id", "text_hash", "first"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in anchors.whole_groups(batches, "group"):
            phrase = table["phrase"].to_numpy()
            again, base = _repeated_in_groups(
                table["group"].to_numpy().view(np.uint64), table["context"].combine_chunks(),
                table["lead"].to_numpy().astype(np.int64), phrase, table["times"].to_numpy(), length)
            edge = np.zeros(len(again) + 1, bool)
            edge[base] = True
            begin = np.flatnonzero(again & (edge[:-1] | np.append(True, ~again[:-1])))
            end = np.flatnonzero(again & (edge[1:] | np.append(~again[1:], True))) + 1
            row = np.searchsorted(base, begin, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(phrase[row]), pa.array((begin - base[row]).astype(np.int32)),
                 pa.array((end - begin).astype(np.int32))], ["phrase", "skip", "count"])

    texts = docs.select(words.text_bytes(), *row_key())
    repeated = (compared_phrases(docs, shared, length).repartition("group").sortWithinPartitions("group")
                .mapInArrow(runs, "phrase long, skip int, count int"))
    return (texts.mapInArrow(places, "phrase long, id long, text_hash long, first int").join(repeated, "phrase")
            .groupBy("id", "text_hash")
            .agg(F.collect_set(F.struct((F.col("first") + F.col("skip")).alias("first"), "count")).alias("runs")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): the bytes of each row that no repeated string covers.

    A string of ``length`` bytes is repeated if it starts at any other place of any row;
    rows with the same text repeat each other. Null texts count as empty.
    """
    cut = materialize(repeated_runs(docs, length, crowded))
    joined = docs.select("doc_id", "text", *row_key()).join(cut, ["id", "text_hash"], "left").select(
        words.text_bytes(), "doc_id", "runs.first", "runs.count")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, spans = [], [], []
            for text, first, count in zip(batch.column(0), batch.column(2), batch.column(3), strict=True):
                text = text.as_py()
                sizes.append(len(text))
                spans.append(0)
                if first.is_valid:
                    begin = first.values.to_numpy().astype(np.int64)
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, begin, 1)
                    np.subtract.at(change, begin + count.values.to_numpy() + length - 1, 1)
                    gone = np.cumsum(change[:-1]) > 0
                    spans[-1] = int((gone & ~np.append(False, gone[:-1])).sum())
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                texts.append(text)
            left = np.array([len(t) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(sizes, pa.int64()), pa.array(np.array(sizes, np.int64) - left),
                 pa.array(spans, pa.int64()), pa.array(texts, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined.mapInArrow(kept, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, "
                                   "n_spans long, kept binary")


def document_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document, those removed as repeated strings, and the SHA-256 of the rest."""
    found = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
