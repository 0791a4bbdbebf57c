"""Content-defined anchors: where to look for windows that occur more than once.

The anchor of a window is its unit sequence (of ``ANCHOR`` of the window's units) with
the smallest hash. Equal windows have equal anchors at equal places, so only windows
whose anchor recurs in the corpus can recur themselves. A Bloom filter carries the
recurring anchors to every task; a false positive costs a comparison later on and changes
no result. The filter grows with the number of recurring anchors up to a fixed size.

An anchor can be crowded: so common that its windows are too many for one task. A second
filter tells those, and their windows are compared by their own hashes instead. Equal
windows have one anchor, so they always go the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm import words
from dimflow.session import stage

#: Bits of a filter, as powers of two: the fewest, and the most that is sent to every task (64 MiB).
FEWEST_BITS, MOST_BITS = 20, 29
#: Bits for each recurring anchor: with two of them set, under 3 in 100 other anchors pass.
SPACE = 12
#: A filter is put together in this many pieces, so that all tasks have some.
PIECES = 128
_PLACE = np.uint64((1 << 28) - 1)


def window_anchors(gram: np.ndarray, reach: int) -> np.ndarray:
    """For every window of ``reach`` sequence hashes, the place of the smallest, the first on ties."""
    if len(gram) < reach:
        return np.zeros(0, np.int64)
    if len(gram) > int(_PLACE):
        raise ValueError("a text is too long for one slice")
    low = (gram & ~_PLACE) | np.arange(len(gram), dtype=np.uint64)
    span = 1
    while span * 2 <= reach:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = reach - span
    if rest:
        low = np.minimum(low[:-rest], low[rest:])
    return (low & _PLACE).astype(np.int64)


def recurring_filter(docs: DataFrame, slice_anchors: Callable[[np.ndarray, np.ndarray], np.ndarray],
                     crowded: int) -> np.ndarray:
    """Two Bloom filters: of the anchors at two places or more in ``docs``, and of those at over ``crowded``.

    ``slice_anchors`` gives the hashes of a slice's anchors. A filter has ``SPACE`` bits or
    more for each anchor, but ``2 ** MOST_BITS`` at most: beyond that more windows pass.
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in words.slices(batch.column(0)):
                # An anchor is the smallest hash of its window; unmixed, most would fall into one end of the filter.
                yield pa.RecordBatch.from_arrays([pa.array(words.mix(slice_anchors(data, offsets)).view(np.int64))], ["anchor"])

    found = docs.select(words.text_bytes()).mapInArrow(hashes, "anchor long")
    often = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    often = stage(often.select("anchor", (F.col("n") > crowded).alias("crowded")), "recurring_anchors")
    size = min(MOST_BITS, max(FEWEST_BITS, (often.count() * SPACE).bit_length()))
    bits = [F.shiftrightunsigned("anchor", 64 - size), F.col("anchor").bitwiseAND((1 << size) - 1)]
    bits = F.when(F.col("crowded"), F.array(*bits, *(b + (1 << size) for b in bits))).otherwise(F.array(*bits))
    piece = size - PIECES.bit_length() + 1

    def block(table: pa.Table) -> pa.Table:
        flags = np.zeros(1 << piece, np.uint8)
        flags[table["bit"].to_numpy() & ((1 << piece) - 1)] = 1
        packed = np.packbits(flags, bitorder="little").tobytes()
        return pa.table({"block": table["block"].slice(0, 1), "bits": pa.array([packed], pa.binary())})

    blocks = (often.select(F.explode(bits).alias("bit")).distinct()
              .withColumn("block", F.shiftright("bit", piece).cast("int"))
              .groupBy("block").applyInArrow(block, "block int, bits binary"))
    out = np.zeros(2 << (size - 3), np.uint8)
    for row in blocks.collect():
        at = row["block"] << (piece - 3)
        out[at:at + (1 << (piece - 3))] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(2, -1)


def is_in(bloom: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether each anchor hash is in one of the filters."""
    out, mixed, size = np.ones(len(anchor), bool), words.mix(anchor), len(bloom) * 8
    for bit in (mixed >> np.uint64(65 - size.bit_length()), mixed & np.uint64(size - 1)):
        out &= (bloom[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
    return out


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 4096) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows from batches sorted by ``key``, never with a part of a group."""
    held = None  # rows of the group that may go on in the next batch
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        keys = table[key].to_numpy()
        whole = int(np.flatnonzero(keys != keys[-1]).max(initial=-1)) + 1 if len(keys) else 0
        at = 0
        while at < whole:
            stop = min(at + rows, whole)
            stop = whole if stop == whole else int(np.searchsorted(keys[:whole], keys[stop - 1], "right"))
            yield table.slice(at, stop - at).combine_chunks()
            at = stop
        held = table.slice(whole)
    if held is not None and len(held):
        yield held.combine_chunks()
