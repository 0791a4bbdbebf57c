"""Byte-level BPE encoding and decoding with the merge ranks of a public tokenizer.

Encoding has two tiers. A minimal perfect hash finds every pre-token that is itself in
the vocabulary, for a whole slice of text at once. The others are merged one by one: a
heap holds the adjacent pairs by rank over a linked list of bytes, so a piece of n bytes
takes n log n steps. Each worker keeps the pieces it has merged, up to ``KEPT_PIECES``.

Pre-tokens follow the pattern of the rank files: a contraction; letters, digits or other
signs, each with at most one space before them; or white space, whose last character
goes with what follows. The split is computed from character classes, not by a regular
expression per text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import words

KEPT_PIECES = 1_000_000
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, DIGIT, SPACE = range(4)


@dataclass(frozen=True)
class Tokenizer:
    """A vocabulary as bytes by id, and the minimal perfect hash over it."""

    pieces: dict[bytes, int]
    by_id: list[bytes]
    shift: np.ndarray
    slot_hash: np.ndarray
    slot_id: np.ndarray
    merged: dict[int, bytes] = field(default_factory=dict)


def _slots(h: np.ndarray, shift: np.ndarray, size: int) -> np.ndarray:
    placed = words.mix(h ^ (shift.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) % np.uint64(size)
    return np.where(shift < 0, -shift - 1, placed.astype(np.int64))


def _perfect_hash(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shift of each bucket and slot of each key, so that n keys fill n slots.

    Buckets are placed from the fullest on, each with the first shift that sends its
    keys to free slots; buckets of one key then name a free slot as a negative shift.
    """
    size, buckets = len(h), max(1, len(h) // 4)
    bucket = (h % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    free = np.ones(size, bool)
    shift, slot = np.zeros(buckets, np.int64), np.zeros(size, np.int64)
    counts = np.diff(bounds)
    for b in np.argsort(-counts, kind="stable"):
        keys = order[bounds[b]:bounds[b + 1]]
        if len(keys) < 2:
            break
        start, width = 0, 64
        while True:
            tries = np.arange(start, start + width)
            at = np.sort(_slots(h[keys][None, :], tries[:, None], size), axis=1)
            fits = free[at].all(1) & (at[:, 1:] != at[:, :-1]).all(1)
            if fits.any():
                shift[b] = tries[np.argmax(fits)]
                break
            start, width = start + width, min(width * 2, 1 << 14)
        slot[keys] = _slots(h[keys], np.full(len(keys), shift[b]), size)
        free[slot[keys]] = False
    single = np.flatnonzero(counts == 1)
    keys, open_slots = order[bounds[single]], np.flatnonzero(free)
    shift[single], slot[keys] = -open_slots - 1, open_slots
    return shift, slot


@functools.cache
def _tokenizer(ranks: bytes) -> Tokenizer:
    pairs = [line.split() for line in ranks.splitlines() if line]
    pieces = {base64.b64decode(a): int(b) for a, b in pairs}
    lengths = np.array([len(p) for p in pieces])
    ends = np.cumsum(lengths)
    h = words.hash_words(np.frombuffer(b"".join(pieces), np.uint8), ends - lengths, ends)
    shift, slot = _perfect_hash(h)
    slot_hash, slot_id = np.zeros(len(h), np.uint64), np.zeros(len(h), np.int32)
    slot_hash[slot], slot_id[slot] = h, np.array(list(pieces.values()), np.int32)
    by_id = [b""] * (max(pieces.values(), default=0) + 1)
    for piece, k in pieces.items():
        by_id[k] = piece
    return Tokenizer(pieces, by_id, shift, slot_hash, slot_id)


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: the adjacent pair of the lowest rank merges first, leftmost on ties."""
    after = [*range(1, len(piece) + 1), 0]
    before = list(range(-1, len(piece)))
    heap = [(ranks[pair], k, k + 2) for k in range(len(piece) - 1) if (pair := piece[k:k + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = after[start]
        if middle <= 0 or middle >= end or after[middle] != end:
            continue  # one of the two has merged with another neighbour
        after[start], after[middle], before[end] = end, -1, start
        if end < len(piece) and (rank := ranks.get(piece[start:after[end]])) is not None:
            heapq.heappush(heap, (rank, start, after[end]))
        left = before[start]
        if left >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heapq.heappush(heap, (rank, left, end))
    ids, at = [], 0
    while at < len(piece):
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


@functools.cache
def _classes() -> np.ndarray:
    """Class of every code point, by the properties that the split pattern names."""
    out = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for name, kind in (("L", LETTER), ("N", DIGIT), ("White_Space", SPACE)):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            a, b = (k if k < 0xD800 else k + 0x800 for k in run.span())
            out[a:b] = kind
    out[0xD800:0xE000] = OTHER
    return out


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every pre-token of a slice of documents in valid UTF-8."""
    leads = (data & 0xC0) != 0x80
    at_byte = np.flatnonzero(leads)
    code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    n = len(code)
    if not n:
        return np.zeros(0, np.int64)
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(at_byte, offsets)] = True
    kind = _classes()[code]
    last = np.append(first[1:-1], True)  # the last character of a document
    start = first[:-1] | np.append(True, kind[1:] != kind[:-1])
    # A white space that something follows stands apart from those before it; a plain
    # space starts the token that follows it.
    closing = (kind == SPACE) & ~last & np.append(kind[1:] != SPACE, False)
    start |= closing
    led = np.append(False, (closing & (code == 0x20))[:-1])
    start &= ~led
    # An apostrophe that starts a token takes the letters of a contraction with it.
    quote = np.flatnonzero((code == 0x27) & start & ~last)
    quote = quote[kind[quote + 1] == LETTER]
    padded = np.append(code, [0, 0])
    inner = np.append(last, True)
    for letters in CONTRACTIONS:
        fits = padded[quote + 1] == ord(letters[0])
        if len(letters) == 2:
            fits &= (padded[quote + 2] == ord(letters[1])) & ~inner[quote + 1]
        found, quote = quote[fits], quote[~fits]
        start[found + 1] = False
        end = found + 1 + len(letters)
        start[end[end < n]] = True
    return at_byte[start]


def _merged(tokenizer: Tokenizer, data: np.ndarray, h: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Ids of pre-tokens outside the vocabulary: all ids in a row, and where each one's ids end."""
    if len(tokenizer.merged) > KEPT_PIECES:
        tokenizer.merged.clear()
    known, out = tokenizer.merged, []
    for key, a, b in zip(h.tolist(), starts.tolist(), ends.tolist(), strict=True):
        ids = known.get(key)
        if ids is None:
            ids = np.array(merge_piece(data[a:b].tobytes(), tokenizer.pieces), np.int32).tobytes()
            known[key] = ids
        out.append(ids)
    return np.frombuffer(b"".join(out), np.int32), np.cumsum([len(x) // 4 for x in out])


def encode_slice(tokenizer: Tokenizer, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a slice of documents, and the offsets of each document's ids."""
    try:
        data.tobytes().decode()
    except UnicodeDecodeError:
        texts = [data[a:b].tobytes().decode(errors="replace").encode()
                 for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.append(0, np.cumsum([len(t) for t in texts]))
    starts = pre_tokens(data, offsets)
    ends = np.append(starts[1:], len(data))
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    h = words.hash_words(data, starts, ends)
    slot = _slots(h, tokenizer.shift[(h % np.uint64(len(tokenizer.shift))).astype(np.int64)], len(tokenizer.slot_id))
    hit = tokenizer.slot_hash[slot] == h
    counts = np.ones(len(h), np.int64)
    missed = np.flatnonzero(~hit)
    if len(missed):
        _, one, which = np.unique(h[missed], return_index=True, return_inverse=True)
        pool, pool_ends = _merged(tokenizer, data, h[missed][one], starts[missed][one], ends[missed][one])
        sizes = np.diff(pool_ends, prepend=0)
        counts[missed] = sizes[which]
    to = np.cumsum(counts)
    ids = np.empty(to[-1], np.int32)
    ids[to[hit] - 1] = tokenizer.slot_id[slot[hit]]
    if len(missed):
        n = counts[missed]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        ids[np.repeat(to[missed] - n, n) + step] = pool[np.repeat(pool_ends[which] - n, n) + step]
    return ids, np.append(0, to)[np.searchsorted(starts, offsets)]


def read_ranks(path: str) -> bytes:
    """The rank file's content, a few hundred kilobytes, for use in every task."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, keep: list[str], name: str = "ids") -> DataFrame:
    """The columns ``keep`` of ``docs`` and the token ids of the whole text.

    No special tokens are used. Null and empty texts have no ids; bytes that are not
    UTF-8 count as replacement characters.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for row, data, offsets in words.slices(batch.column(0)):
                ids, ends = encode_slice(tokenizer, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(offsets) - 1) for c in batch.columns[1:]),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))],
                    names=[f"c{k}" for k in range(batch.num_columns)])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"c{k} {kinds[c]}" for k, c in enumerate(keep)), f"c{len(keep)} array<int>"])
    kept = [F.col(c).alias(f"c{k}") for k, c in enumerate(keep)]
    return docs.select(words.text_bytes(), *kept).mapInArrow(encoded, schema).toDF(*keep, name)


def decode_ids(tokenizer: Tokenizer, ids: np.ndarray) -> bytes:
    return b"".join([tokenizer.by_id[k] for k in ids.tolist()])


def digests(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """From (doc_id, ids): n_tokens and the SHA-256 of the ids, as 32-bit little-endian numbers, and of the decoded bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            column = batch.column("ids")
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            rows = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in rows], pa.int64()),
                 pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in rows], pa.string()),
                 pa.array([hashlib.sha256(decode_ids(tokenizer, x)).hexdigest() for x in rows], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(
        digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_ranks() -> bytes:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = default_ranks()
    return digests(encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks, ["doc_id"]), ranks)
