"""Near-duplicate documents by SimHash fingerprints, linked through covering-code anchors.

A fingerprint is the majority of the XXH64 hashes of a text's word shingles, bit by
bit. To find all pairs within a few bits of each other, the codewords of a covering
code serve as anchors: every fingerprint lies within the code's covering radius of an
anchor, its home, and everything within the threshold of that fingerprint lies within
radius plus threshold of the same anchor. So each fingerprint is sent to all anchors
within radius plus threshold, and pairs are compared anchor by anchor.

The code works on either half of a fingerprint, because two fingerprints that differ in
k bits differ in at most k/2 of them in one half. It joins a [23,12] Golay code and a
[7,4] Hamming code, both perfect, and leaves two bits as they are: 2**18 anchors a half.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import words
from dimflow.llm.columns import free_name
from dimflow.llm.components import connected_components
from dimflow.session import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints compared in one piece; an anchor with more is dealt out in pairs of chunks.
CHUNK = 16_384

# (bits, check polynomial, covering radius) of the perfect cyclic codes in a half.
GOLAY = (23, 0b101011100011, 3)
HAMMING = (7, 0b1011, 1)
PLAIN_BITS = 2


def _fingerprints(data: np.ndarray, offsets: np.ndarray, shingle: int) -> np.ndarray:
    data = words.LOWER[data]
    starts, ends, first = words.find_words(data, offsets)
    out = np.zeros(len(offsets) - 1, np.uint64)
    if not len(starts):
        return out
    # The words of the slice with one space after each, so that a shingle is one span.
    to = np.cumsum(ends - starts + 1)
    begin = np.append(0, to[:-1])
    joined = np.full(to[-1], 0x20, np.uint8)
    inside = np.ones(to[-1], bool)
    inside[to - 1] = False
    spread = np.zeros(len(data) + 1, np.int32)
    spread[starts] += 1
    spread[ends] -= 1
    joined[inside] = data[np.cumsum(spread[:-1]) > 0]
    text = joined.tobytes()

    n_words = np.diff(first)
    counts = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    ends_at = np.cumsum(counts)
    doc = np.repeat(np.arange(len(counts)), counts)
    at = first[:-1][doc] + np.arange(ends_at[-1]) - (ends_at - counts)[doc]
    last = np.minimum(at + shingle, first[1:][doc]) - 1
    hashed = xxhash.xxh64_intdigest
    h = np.fromiter((hashed(text[a:b], SEED) for a, b in
                     zip(begin[at].tolist(), (to[last] - 1).tolist(), strict=True)), np.uint64, len(at))
    filled = np.flatnonzero(counts)
    begins = (ends_at - counts)[filled]
    for bit in range(64):
        ones = np.add.reduceat((h >> np.uint64(bit)) & np.uint64(1), begins)
        out[filled] |= (2 * ones > counts[filled]).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, keep: list[str], shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` and ``fingerprint``, 64 bits as a long.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles count
    again. A text with fewer words than a shingle is one shingle; null, empty and blank
    texts have fingerprint zero.
    """
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_fingerprints(data, offsets, shingle) for _, data, offsets in words.slices(batch.column(0))]
            values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(values.view(np.int64))],
                                             names=[f"c{k}" for k in range(batch.num_columns)])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"c{k} {kinds[c]}" for k, c in enumerate(keep)), f"c{len(keep)} long"])
    kept = [F.col(c).alias(f"c{k}") for k, c in enumerate(keep)]
    return docs.select(words.text_bytes(), *kept).mapInArrow(computed, schema).toDF(*keep, "fingerprint")


@functools.cache
def _near_codewords(bits: int, polynomial: int, radius: int, beyond: int):
    """For each syndrome, the bit patterns that lead to a codeword, and how far beyond the radius each is.

    Returns the syndromes of single bits, the first pattern of each syndrome, the
    patterns and their excess.
    """
    check = polynomial.bit_length() - 1
    single = []
    for k in range(bits):
        rest = 1 << k
        while rest.bit_length() > check:
            rest ^= polynomial << (rest.bit_length() - polynomial.bit_length())
        single.append(rest)
    found = []
    for weight in range(radius + beyond + 1):
        for at in combinations(range(bits), weight):
            found.append((functools.reduce(lambda s, k: s ^ single[k], at, 0), max(0, weight - radius),
                          sum(1 << k for k in at)))
    found = np.array(sorted(found), np.int64)
    return (np.array(single, np.int64), np.searchsorted(found[:, 0], np.arange((1 << check) + 1)),
            found[:, 2], found[:, 1])


def _anchors_of(half: np.ndarray, beyond: int):
    """(index, anchor, bits used beyond the covering radius) of each 32-bit value's anchors."""
    index, anchor, used = np.arange(len(half)), np.zeros(len(half), np.int64), np.zeros(len(half), np.int64)
    shift = 0
    for bits, polynomial, radius in (GOLAY, HAMMING):
        single, begins, patterns, excess = _near_codewords(bits, polynomial, radius, beyond)
        part = (half >> shift) & ((1 << bits) - 1)
        syndrome = np.zeros(len(half), np.int64)
        for k in range(bits):
            syndrome ^= np.where((part >> k) & 1, single[k], 0)
        s = syndrome[index]
        counts = begins[s + 1] - begins[s]
        ends = np.cumsum(counts)
        again = np.repeat(np.arange(len(index)), counts)
        at = begins[s][again] + np.arange(len(again)) - (ends - counts)[again]
        index, anchor, used = index[again], anchor[again], used[again] + excess[at]
        anchor = anchor | ((part[index] ^ patterns[at]) << shift)
        fits = used <= beyond
        index, anchor, used = index[fits], anchor[fits], used[fits]
        shift += bits
    plain = half >> shift
    out = [(index, anchor | (plain[index] << shift), used)]
    for weight in range(1, min(beyond, PLAIN_BITS) + 1):
        for at in combinations(range(PLAIN_BITS), weight):
            fits = used + weight <= beyond
            flipped = plain[index[fits]] ^ sum(1 << k for k in at)
            out.append((index[fits], anchor[fits] | (flipped << shift), used[fits] + weight))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def anchor_rows(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (anchor, fingerprint, home) for every anchor near a fingerprint's halves."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                fp = batch.column(0).slice(at, 4096).to_numpy(zero_copy_only=False)
                for side in (0, 1):
                    half = (fp >> (32 * side)) & 0xFFFFFFFF
                    index, anchor, used = _anchors_of(half, max_bits // 2)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor | (side << 32)), pa.array(fp[index]), pa.array(used == 0)],
                        ["anchor", "fingerprint", "home"])

    return prints.select("fingerprint").mapInArrow(rows, "anchor long, fingerprint long, home boolean")


def _spanning_links(fp: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one large group as all their near pairs would."""
    rest, links = np.unique(fp), []
    while len(rest):
        seed, rest = rest[0], rest[1:]
        frontier = [seed]
        while frontier and len(rest):
            near = np.bitwise_count(rest ^ frontier.pop()) <= max_bits
            found = rest[near].tolist()
            links += [(seed, x) for x in found]
            frontier += found
            rest = rest[~near]
    return links


def _group_links(bounds: np.ndarray, fp: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """Links within the groups that ``bounds`` delimits; a group's homes come first."""
    sizes = np.diff(bounds)
    large = sizes > 256
    links = [np.zeros((0, 2), np.uint64)]
    for a, b in zip(bounds[:-1][large], bounds[1:][large], strict=True):
        links.append(np.array(_spanning_links(fp[a:b], max_bits), np.uint64).reshape(-1, 2))
    end = np.repeat(np.where(large, 0, bounds[1:]), sizes)
    left = np.flatnonzero(home & (np.arange(len(fp)) + 1 < end))
    step = 1
    while len(left):
        near = left[(np.bitwise_count(fp[left] ^ fp[left + step]) <= max_bits) & (fp[left] != fp[left + step])]
        links.append(np.stack([fp[near], fp[near + step]], 1))
        step += 1
        left = left[left + step < end[left]]
    return np.concatenate(links)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within ``max_bits`` of each other.

    Every pair within the distance is connected by links, directly or through others as
    near. An anchor with more than ``chunk`` fingerprints is split into pairs of chunks,
    each compared in its own group, so no group grows with the data.
    """
    rows = anchor_rows(prints, max_bits)
    crowded = (rows.groupBy("anchor").count().where(F.col("count") > chunk)
               .select("anchor", F.ceil(F.col("count") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    dealt = (rows.join(crowded, "anchor", "left").withColumn("own", F.coalesce(own, F.lit(0)))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("chunks") - 1, F.lit(0)))))
             .select("anchor", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "fingerprint", "home"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table, key: np.ndarray) -> pa.RecordBatch:
            bounds = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(1)))
            # Unsigned, because numpy counts the bits of a signed number's absolute value.
            links = _group_links(np.append(bounds, len(key)), table["fingerprint"].to_numpy().view(np.uint64),
                                 table["home"].to_numpy(), max_bits).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(links.min(1)), pa.array(links.max(1))], ["a", "b"])

        held = None  # rows of the group that may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            key = np.stack([table[c].to_numpy() for c in ("anchor", "low", "high")], 1)
            whole = len(key) and int(np.flatnonzero((key != key[-1]).any(1)).max(initial=-1)) + 1
            if whole:
                yield found(table.slice(0, whole), key[:whole])
            held = table.slice(whole)
        if held is not None and len(held):
            yield found(held, np.stack([held[c].to_numpy() for c in ("anchor", "low", "high")], 1))

    return (dealt.repartition("anchor", "low", "high")
            .sortWithinPartitions("anchor", "low", "high", F.desc("home"))
            .mapInArrow(linked, "a long, b long").distinct())


def fingerprint_classes(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, class, component_id) of the different fingerprints in ``rows``.

    ``class`` is the smallest fingerprint reachable over links, ``component_id`` the
    smallest ``doc_id`` there, null if no row of the class has one. Written out, so that a
    join with a fingerprint that very many rows share can still be split.
    """
    own = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(fingerprint_links(own, max_bits)).withColumnRenamed("node", "fingerprint")
    own = own.join(groups, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("class"), "first_id")
    least = own.groupBy("class").agg(F.min("first_id").alias("component_id"))
    return materialize(own.join(least, "class").select("fingerprint", "class", "component_id"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits. Rows with a null id get the component of their text; it is null if
    no row there has an id. Equal fingerprints are compared once, however many rows have them.
    """
    rows = materialize(fingerprints(docs, ["doc_id"], shingle))
    return rows.join(fingerprint_classes(rows, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_class(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: the smallest id of each class stays.

    Of rows that repeat that id one stays; a class without ids keeps one row too.
    """
    told = free_name(docs, "_text_hash")
    keyed = docs.withColumn(told, F.xxhash64("text"))
    rows = materialize(fingerprints(keyed, ["doc_id", told], shingle))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", told)).alias("first")
    # Per fingerprint first: the join below then meets one row for each, however many texts share it.
    chosen = (rows.groupBy("fingerprint").agg(first).select("fingerprint", F.col("first").alias("own"))
              .join(fingerprint_classes(rows, max_bits), "fingerprint")
              .groupBy("class").agg(F.min("own").alias("first")).select("first.doc_id", f"first.{told}"))
    same = keyed["doc_id"].eqNullSafe(chosen["doc_id"]) & (keyed[told] == chosen[told])
    return keyed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", told]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id, fingerprint (16 hex digits), component_id."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
