"""Near-duplicate vectors by cosine, compared in tiles along the principal axes.

Vectors are scaled to length one and turned to their principal axes, so the first
coordinates carry most of each product. Within a label they are dealt into bands of the
first coordinate; similar vectors lie in the same band or in adjacent ones. In a tile the
products of the leading coordinates come first. What the rest can add is at most the
product of the two suffix norms, and pairs that cannot reach the threshold end there. The
others get their exact cosine from the vectors as given.

Equal vectors are compared once, however many rows have them. Tiles report sums and
spanning links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.components import connected_components
from dimflow.session import materialize

THRESHOLD = 0.93
#: Vectors of a band compared in one piece; a larger band is dealt out in pairs of chunks.
CHUNK = 8192
#: Groups in which the sums of all tasks are added up before the driver adds the groups.
SUMMED = 32
LEADING = 16


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, no component null or not finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Axes by falling variance for each vector length, from sums over all vectors."""
    def packed(part: int, total: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([part] * len(total), pa.int32()), pa.array(list(total), pa.int32()),
             pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "size", "sums"])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                x = _scaled(_matrix(batch.column("vector").filter(pa.array(sizes == size))))
                total[size] = total.get(size, 0) + x.T @ x
        yield packed(TaskContext.get().partitionId() % SUMMED, total)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in zip(batch.column("size").to_pylist(), batch.column("sums").to_pylist(), strict=True):
                total[size] = total.get(size, 0) + np.frombuffer(part).reshape(size, size)
        yield packed(0, total)

    kind = "part int, size int, sums binary"
    found = (vectors.select("vector", "size").mapInArrow(sums, kind)
             .repartition(SUMMED, "part").mapInArrow(added, kind))
    axes: dict[int, np.ndarray] = {}
    for row in found.collect():
        part = np.frombuffer(row["sums"]).reshape(row["size"], row["size"])
        axes[row["size"]] = axes.get(row["size"], 0) + part
    return {size: np.linalg.eigh(x)[1][:, ::-1] for size, x in axes.items()}


def _near_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float):
    """Rows of ``a`` and ``b``, unit vectors, with a cosine of at least ``threshold``."""
    ra, rb = a @ axes, b @ axes
    lead = min(LEADING, a.shape[1])
    product = ra[:, :lead] @ rb[:, :lead].T
    rest_a, rest_b = (np.sqrt((x[:, lead:] ** 2).sum(1)) for x in (ra, rb))
    i, j = np.nonzero(product + np.outer(rest_a, rest_b) >= threshold - 1e-9)
    out = []
    for at in range(0, len(i), 65_536):
        x, y = i[at:at + 65_536], j[at:at + 65_536]
        near = np.einsum("ij,ij->i", a[x], b[y]) >= threshold
        out.append(np.stack([x[near], y[near]], 1))
    return np.concatenate(out) if out else np.zeros((0, 2), np.int64)


def _spanning(pairs: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the pairs connect it with."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        new = root.copy()
        for side in (0, 1):
            np.minimum.at(new, root[pairs[:, side]], low)
            np.minimum.at(new, pairs[:, side], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_vectors(vectors: DataFrame, threshold: float = THRESHOLD, chunk: int = CHUNK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Vectors link if their labels are equal, they have equal length, and their cosine is at
    least ``threshold``. ``n_links`` counts the other rows linked directly; ``component_id``
    is the smallest id reachable. Rows without a label or a usable vector link with nothing.
    """
    vector = F.col("embedding")
    valid = F.when(F.col("label").isNotNull() & usable(vector), F.xxhash64("label", "embedding"))
    rows = vectors.select("vec_id", "embedding", "label", valid.alias("node"))
    own = materialize(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("label").alias("label"),
        F.first("embedding").alias("vector")).withColumn("size", F.size("vector")))
    axes = principal_axes(own)
    shared = vectors.sparkSession.sparkContext.broadcast(axes)
    # Unit vectors with that cosine differ by at most this much in any coordinate.
    width = math.sqrt(2 - 2 * threshold) + 1e-9

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            band, sizes = np.zeros(batch.num_rows, np.int32), batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                x = _scaled(_matrix(batch.column("vector").filter(pa.array(sizes == size))))
                band[sizes == size] = np.floor(x @ shared.value[size][:, 0] / width)
            yield batch.append_column("band", pa.array(band))

    kind = dict(vectors.dtypes)
    banded = materialize(own.select("node", "copies", "label", "size", "vector").mapInArrow(
        bands, f"node long, copies long, label {kind['label']}, size int, vector {kind['embedding']}, band int"))
    visits = banded.withColumn("home", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "band", F.col("band") - (~F.col("home")).cast("int"))
    key = ["label", "size", "band"]
    chunks = visits.groupBy(*key).agg(F.ceil(F.count("*") / chunk).cast("int").alias("chunks"))
    part = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    dealt = (visits.join(chunks, key).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
             .drop("chunks", "other"))

    def compared(table: pa.Table) -> pa.Table:
        x, home = _scaled(_matrix(table["vector"])), table["home"].to_numpy()
        node, copies, part = (table[c].to_numpy() for c in ("node", "copies", "part"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        pairs = [np.zeros((0, 2), np.int64)]
        for at in range(0, len(left), 512):
            found = _near_pairs(x[left[at:at + 512]], x[right], shared.value[x.shape[1]], threshold)
            pairs.append(np.stack([left[at:at + 512][found[:, 0]], right[found[:, 1]]], 1))
        pairs = np.concatenate(pairs)
        pairs = pairs[home[pairs].any(1)]
        pairs = pairs[pairs[:, 0] < pairs[:, 1]] if low == high else pairs
        links = np.bincount(pairs[:, 0], copies[pairs[:, 1]], len(x)) + np.bincount(pairs[:, 1], copies[pairs[:, 0]], len(x))
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "links": links[linked].astype(np.int64),
                         "near": node[_spanning(pairs, len(x))[linked]]})

    tiles = materialize(dealt.groupBy(*key, "low", "high").applyInArrow(
        compared, "node long, links long, near long"))
    links = tiles.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(tiles.select("node", "near"))
    info = own.select("node", "copies", "first_id").join(links, "node", "left").join(classes, "node", "left").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "first_id",
        F.coalesce("component", "node").alias("class"))
    least = info.groupBy("class").agg(F.min("first_id").alias("least_id"))
    info = materialize(info.join(least, "class").select("node", "links", "least_id"))
    out = rows.select("vec_id", "node").join(info, "node", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("least_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every vector: vec_id, n_links, component_id and kept."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
