"""Ranked search: the documents that share most words with each item of a query table.

A score adds, over an item's terms, the term's rarity times how much of the document it
makes up, which levels off with repeats and falls with the document's length. Scores are
whole numbers, so they are the same on every cluster.

Items and documents both form binary trees of alike texts. A node holds the largest value
of every term below it, so the product of two nodes bounds every score between their
members. A pair of nodes whose bound doesn't reach the weakest document already found for
its items is dropped with all its members; nothing is lost by that. Every task searches its
own documents, and the best of all tasks are ranked per item.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.llm import words
from dimflow.session import materialize

TOP = 10
#: Items are searched in blocks, each with at most this many items times terms.
BLOCK_CELLS = 1 << 23
#: Documents of a task are searched in groups of at most this many documents times terms.
GROUP_CELLS = 1 << 22
ITEM_LEAF, DOCUMENT_LEAF = 8, 32
#: Longer items could exceed the whole numbers that a double holds exactly.
EXACT_TERMS = 1 << 18
NO_ID = np.iinfo(np.int64).max


def _hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term of the texts, and the place of each text's first (one more at the end)."""
    data = words.LOWER[data]
    starts, ends, first = words.find_words(data, offsets, words.PUNCTUATION)
    return words.hash_words(data, starts, ends), first


@dataclass(frozen=True)
class Items:
    """A block of items: their ids, the different terms of all in order, and each one's term counts."""

    ids: list
    terms: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(ids: list, found: list[np.ndarray]) -> Items:
        terms = words.distinct(np.concatenate(found))
        counts = np.zeros((len(ids), len(terms)), np.int64)
        for row, hashes in enumerate(found):
            np.add.at(counts[row], np.searchsorted(terms, hashes), 1)
        return Items(ids, terms, counts)


def item_blocks(items: DataFrame, id_column: str) -> Iterator[Items]:
    """The items with at least one term, in blocks of bounded size."""
    ids, found, terms = [], [], 0
    for item, text in items.select(id_column, words.text_bytes()).toLocalIterator():
        data = np.frombuffer(text, np.uint8)
        hashes, _ = _hashes(data, np.array([0, len(data)]))
        if not len(hashes):
            continue
        here = len(words.distinct(hashes))
        if ids and (len(ids) + 1) * (terms + here) > BLOCK_CELLS:
            yield Items.of(ids, found)
            ids, found, terms = [], [], 0
        ids.append(item)
        found.append(hashes)
        terms += here
    if ids:
        yield Items.of(ids, found)


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, n_terms, and how often each of ``terms`` (by its place) occurs, for every document."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        for batch in batches:
            for row, data, offsets in words.slices(batch.column(0)):
                hashes, first = _hashes(data, offsets)
                texts = len(offsets) - 1
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = np.flatnonzero(terms[at] == hashes)
                doc = np.searchsorted(first, known, "right") - 1
                pairs, n = np.unique(doc * len(terms) + at[known], return_counts=True)
                doc, term = np.divmod(pairs, len(terms))
                ends = pa.array(np.searchsorted(doc, np.arange(texts + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).slice(row, texts), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                     pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int32)))],
                    ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(words.text_bytes(), F.col("doc_id").cast("long")).mapInArrow(
        counted, "doc_id long, n_terms long, terms array<int>, counts array<int>")


@dataclass(frozen=True)
class Tree:
    """Rows in leaf order under a binary tree; level k has 2^k nodes of neighbouring rows.

    ``edges[k]`` has the first row of every node of level k (one more at the end),
    ``highest[k]`` the largest value of every term below it.
    """

    rows: np.ndarray
    edges: list[np.ndarray]
    highest: list[np.ndarray]

    @staticmethod
    def over(rows: np.ndarray, edges: list[np.ndarray]) -> Tree:
        return Tree(rows, edges, [np.maximum.reduceat(rows, e[:-1]) for e in edges])

    @property
    def depth(self) -> int:
        return len(self.edges) - 1


def _edges(n: int, leaf: int) -> list[np.ndarray]:
    depth = max(0, math.ceil(math.log2(n / leaf)))
    return [np.arange(2**k + 1) * n // 2**k for k in range(depth + 1)]


def _main_direction(rows: np.ndarray) -> np.ndarray:
    """The direction in which the rows differ most, near enough to split them by it."""
    centred = rows - rows.mean(axis=0)
    direction = centred[np.argmax(np.square(centred).sum(axis=1))]
    for _ in range(8):
        direction = centred.T @ (centred @ direction)
        direction = direction / max(np.linalg.norm(direction), 1e-300)
    return direction


def alike_items(rows: np.ndarray) -> np.ndarray:
    """An order of the items in which every node of their tree holds alike ones."""
    edges, order = _edges(len(rows), ITEM_LEAF), np.arange(len(rows))
    for level in edges[:-1]:
        for start, end in zip(level[:-1], level[1:], strict=True):
            here = rows[order[start:end]].astype(float)
            order[start:end] = order[start:end][np.argsort(here @ _main_direction(here), kind="stable")]
    return order


class Best:
    """The best documents found so far for each item: higher scores first, then smaller ids."""

    def __init__(self, items: int, top: int):
        self.scores = np.zeros((items, top), np.int64)
        self.docs = np.full((items, top), NO_ID)

    def weakest(self) -> np.ndarray:
        """The least score that can still enter; a document without any of the terms never does."""
        return np.maximum(self.scores[:, -1], 1)

    def offer(self, items: np.ndarray, scores: np.ndarray, docs: np.ndarray) -> None:
        better = (scores >= self.weakest()[items, None]).any(axis=1)
        items, scores = items[better], scores[better]
        scores = np.concatenate([self.scores[items], scores], axis=1)
        docs = np.concatenate([self.docs[items], np.broadcast_to(docs, (len(items), len(docs)))], axis=1)
        order = np.lexsort((docs, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[items] = np.take_along_axis(scores, order, 1)
        self.docs[items] = np.take_along_axis(docs, order, 1)


def search_trees(items: Tree, docs: Tree, ids: np.ndarray, best: Best) -> None:
    """Offer ``best`` every document whose score with an item can reach the item's weakest."""

    def visit(level: int, node: int, alive: np.ndarray) -> None:
        at = min(level, items.depth)
        bound = items.highest[at][alive] @ docs.highest[min(level, docs.depth)][node]
        alive = alive[bound >= np.minimum.reduceat(best.weakest(), items.edges[at][:-1])[alive]]
        if not len(alive):
            return
        if level < max(items.depth, docs.depth):
            if level < items.depth:
                alive = np.concatenate([2 * alive, 2 * alive + 1])
            for child in (2 * node, 2 * node + 1) if level < docs.depth else (node,):
                visit(level + 1, child, alive)
            return
        rows = np.concatenate([np.arange(*items.edges[-1][k:k + 2]) for k in alive])
        found = slice(*docs.edges[-1][node:node + 2])
        best.offer(rows, (items.rows[rows] @ docs.rows[found].T).astype(np.int64), ids[found])

    visit(0, 0, np.zeros(1, np.int64))


def _gains(counts: np.ndarray, doc: np.ndarray, lengths: list[int], documents: int, terms: int) -> np.ndarray:
    """What each term adds to a document's score, before the term's weight."""
    # Python's numbers, as documents times terms may exceed 64 bits.
    m = np.array([25 + 75 * n * documents // terms for n in lengths], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 8 * m[doc])


def _search_block(docs: DataFrame, block: Items, top: int) -> DataFrame:
    counted = materialize(term_counts(docs, block.terms))
    documents, terms = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(block.terms), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
    kind = np.float64 if block.counts.sum(axis=1).max() <= EXACT_TERMS else np.int64
    weighted = (block.counts * weights).astype(kind)
    order = alike_items(weighted)
    tree = Tree.over(weighted[order], _edges(len(order), ITEM_LEAF))
    shared = docs.sparkSession.sparkContext.broadcast((tree, [block.ids[k] for k in order]))
    group = max(1, GROUP_CELLS // len(block.terms))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, item_ids = shared.value
        typical = np.add.reduceat(items.rows, items.edges[-1][:-1]) / np.diff(items.edges[-1])[:, None]
        best = Best(len(item_ids), top)
        for batch in batches:
            for row in range(0, batch.num_rows, group):
                part = batch.slice(row, group)
                ids = part.column(0).fill_null(NO_ID).to_numpy()
                places, counts = (part.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
                doc = np.repeat(np.arange(len(ids)), part.column(2).value_lengths().to_numpy())
                rows = np.zeros((len(ids), items.rows.shape[1]), items.rows.dtype)
                rows[doc, places] = _gains(counts, doc, part.column(1).to_pylist(), documents, terms)
                alike = np.argsort((rows @ typical.T).argmax(axis=1), kind="stable")
                search_trees(items, Tree.over(rows[alike], _edges(len(ids), DOCUMENT_LEAF)), ids[alike], best)
        item, place = np.nonzero(best.scores)
        found = best.docs[item, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array([item_ids[k] for k in item], pa.int64()),
             pa.array(found, mask=found == NO_ID), pa.array(best.scores[item, place])],
            ["item", "item_id", "doc_id", "score"])

    found = counted.where(F.size("terms") > 0).mapInArrow(searched, "item long, item_id long, doc_id long, score long")
    by_item = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (found.withColumn("rank", F.row_number().over(by_item)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def search(docs: DataFrame, items: DataFrame, top: int = TOP, id_column: str = "item_id") -> DataFrame:
    """The ``top`` documents for each row of ``items``: item_id, rank, doc_id and score.

    ``docs`` has doc_id and text, ``items`` the id column and text; other columns are not read.
    A rank is unique within an item: equal scores by the smaller doc_id, null ids last.
    Documents that share no term with the item are never found, so items may have fewer
    rows, and null, empty or unknown texts none. Repeated documents are ranked one by one,
    and repeated items each get their rows.
    """
    items = items.select(F.col(id_column).cast("long").alias(id_column), "text")
    found = [_search_block(docs, block, top) for block in item_blocks(items, id_column)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found, empty)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every benchmark item, to find what a corpus gives away of it."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"),
                  spark.read.parquet(f"{folder}/benchmark.parquet"))
