"""Log-probabilities of texts under a log-bilinear language model.

The model scores a class of words after the class before it by the product of a context
vector and a target vector plus a bias. Frequent words are classes of their own, the more
of them the more text there is. Rarer words share a class with others of the same ending,
so context tells of them too; within it they are told apart by smoothed counts.

Training is noise-contrastive: observed pairs against classes drawn by frequency. Counts of
pairs are summed over the whole corpus and dealt out to tasks. In each round every task
trains on its pairs, for as long as their number asks, and what the tasks learned is
averaged, each class by how often a task met it. Matrix products of all context with all
target vectors then give the totals that normalise every probability.

The counts of the most frequent ``HEAD`` words go to every task; rarer words get theirs by
a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import words
from dimflow.llm.toxicity import in_fold
from dimflow.session import materialize

HEAD = 1 << 17
ENDINGS = 256
DIMENSIONS = 32
ROUNDS = 3
#: Pairs drawn in training: some for any corpus, and one for every so many tokens.
DRAWS, TOKENS_PER_DRAW = 2_000_000, 16
#: Tokens whose pairs one task trains on.
SHARE = 1 << 24
END = np.uint64(0x5851F42D4C957F2D)


def named_words(tokens: int) -> int:
    """Words with a class of their own: 2,048 for a million tokens, twice as many for sixteen times the text."""
    return min(HEAD, int(2048 * max(1.0, tokens / 1e6) ** 0.25))


@dataclass(frozen=True)
class LanguageModel:
    """Counts of the corpus, and the vectors of every class.

    ``head`` has the hashes of the frequent words in order, ``count`` and ``word_class`` what
    belongs to each; words outside it, and those of class -1, belong to the class of their
    ending, which comes first. ``total`` is the logarithm that normalises a context.
    """

    head: np.ndarray
    count: np.ndarray
    word_class: np.ndarray
    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    total: np.ndarray
    tokens: int
    different: int
    rest_log: np.ndarray


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a slice with an end after each document, their endings, and the documents' offsets."""
    data = words.LOWER[data]
    starts, ends, first = words.find_words(data, offsets)
    n = len(offsets) - 1
    to = first + np.arange(n + 1)
    at = np.arange(len(starts)) + np.repeat(np.arange(n), np.diff(first))
    hashes, endings = np.full(to[-1], END, np.uint64), np.zeros(to[-1], np.int64)
    hashes[at] = words.hash_words(data, starts, ends)
    last, before = data[ends - 1].astype(np.int64), data[np.maximum(ends - 2, starts)].astype(np.int64)
    endings[at] = (5 * last + before) % ENDINGS
    return hashes, endings, to


def _before(classes: np.ndarray, to: np.ndarray, end_class: int) -> np.ndarray:
    """The class before each token; a document starts after an end."""
    before = np.append(end_class, classes[:-1])[:len(classes)]
    before[to[:-1]] = end_class
    return before


def _summed(keys: np.ndarray) -> list[pa.Array]:
    keys = np.sort(keys)
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return [pa.array(keys[at].view(np.int64)), pa.array(np.diff(np.append(at, len(keys))))]


def _places(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in ``sorted_keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


def _classes(head: np.ndarray, word_class: np.ndarray, found: np.ndarray, endings: np.ndarray) -> np.ndarray:
    at, known = _places(head, found)
    own = np.where(known, word_class[at], -1)
    return np.where(own >= 0, own, endings)


class Learner:
    """The vectors and biases of all classes while they are trained.

    ``state`` has a row per class: context vector, target vector, bias, and the sums of
    squared gradients of the three.
    """

    def __init__(self, state: np.ndarray, unigram: np.ndarray, seed: int):
        self.state, self.unigram = state, unigram
        self.draws = np.cumsum(unigram)
        self.rng = np.random.default_rng(seed)
        self.met = np.full((2, len(state)), 1e-3)

    @staticmethod
    def start(unigram: np.ndarray) -> np.ndarray:
        vectors = 0.05 * np.random.default_rng(12).standard_normal((len(unigram), 2 * DIMENSIONS))
        return np.concatenate([vectors, np.log(unigram)[:, None], np.full((len(unigram), 3), 1e-2)], 1)

    def _learn(self, part: int, classes: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        rows, of = np.unique(classes, return_inverse=True)
        total = np.zeros((len(rows), gradient.shape[1]))
        np.add.at(total, of, gradient)
        square = 2 * DIMENSIONS + 1 + part
        self.state[rows, square] += np.square(total).mean(1)
        columns = slice(part * DIMENSIONS, part * DIMENSIONS + gradient.shape[1])
        self.state[rows, columns] -= rate * total / np.sqrt(self.state[rows, square])[:, None]

    def train(self, context: np.ndarray, target: np.ndarray, n: np.ndarray, draws: int,
              batch: int = 2048, noise: int = 128) -> None:
        """Tell pairs, drawn by their counts ``n``, from pairs with a target drawn by frequency."""
        share, d = np.cumsum(n.astype(float)), DIMENSIONS
        for _ in range(-(-draws // batch)):
            drawn = np.searchsorted(share, self.rng.random(batch) * share[-1], "right")
            c, w = context[drawn], target[drawn]
            x = np.minimum(np.searchsorted(self.draws, self.rng.random(noise), "right"), len(self.draws) - 1)
            q, r, rx = self.state[c, :d], self.state[w, d:2 * d], self.state[x, d:2 * d]
            bias, expected = self.state[:, 2 * d], np.log(noise * self.unigram)
            good = (1 / (1 + np.exp(-((q * r).sum(1) + bias[w] - expected[w]))) - 1) / batch
            false = 1 / (1 + np.exp(-(q @ rx.T + bias[x] - expected[x]))) / batch
            self._learn(2, np.append(w, x), np.append(good, false.sum(0))[:, None], 0.05)
            self._learn(1, np.append(w, x), np.concatenate([good[:, None] * q, false.T @ q]), 0.1)
            self._learn(0, c, good[:, None] * r + false @ rx, 0.1)
            self.met += [np.bincount(k, minlength=len(self.state)) for k in (c, np.append(w, x))]

    def weighted(self) -> np.ndarray:
        """The state times how often each class was met, then those numbers, to be added up over tasks."""
        d = DIMENSIONS
        of = np.array([0] * d + [1] * (d + 1) + [0, 1, 1])
        return np.concatenate([self.state * self.met[of].T, self.met.T], 1).astype(np.float32)

    @staticmethod
    def averaged(weighted: np.ndarray) -> np.ndarray:
        d = DIMENSIONS
        of = np.array([0] * d + [1] * (d + 1) + [0, 1, 1])
        return weighted[:, :-2] / weighted[:, -2:][:, of]


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for one in batch.column(0):
            state = np.frombuffer(one.as_py(), np.float32)
            total = state if total is None else total + state
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["state"])


def _fit(pairs: DataFrame, unigram: np.ndarray, tokens: int, sums: int = 4) -> np.ndarray:
    """Train all classes on the counted pairs, in rounds of tasks side by side."""
    state, size = Learner.start(unigram), len(unigram)
    draws = (DRAWS + tokens // TOKENS_PER_DRAW) / ROUNDS / max(1, tokens)
    shares = materialize(pairs.repartition(-(-tokens // SHARE) or 1))
    for step in range(ROUNDS):
        shared = pairs.sparkSession.sparkContext.broadcast((state, unigram))

        def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            read = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
            if not read:
                return
            pair, n = (np.concatenate(x) for x in zip(*read, strict=True))
            order = np.argsort(pair)
            context, target = np.divmod(pair[order], size)
            learner = Learner(shared.value[0].copy(), shared.value[1], 7919 * step + int(pair.min()) % 7919)
            learner.train(context, target, n[order], int(draws * n.sum()) + 1)
            yield pa.RecordBatch.from_arrays([pa.array([learner.weighted().tobytes()])], ["state"])

        parts = shares.mapInArrow(trained, "state binary").repartition(sums).mapInArrow(_added, "state binary").collect()
        if parts:
            state = Learner.averaged(sum(np.frombuffer(r.state, np.float32).astype(float).reshape(size, -1) for r in parts))
    return state


def _totals(context: np.ndarray, target: np.ndarray, bias: np.ndarray, block: int = 512) -> np.ndarray:
    """The logarithm of the sum over all targets, for every context."""
    out = []
    for row in range(0, len(context), block):
        scores = context[row:row + block] @ target.T + bias
        highest = scores.max(1)
        out.append(highest + np.log(np.exp(scores - highest[:, None]).sum(1)))
    return np.concatenate(out)


def train(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """The model of all texts in ``docs``, and their word counts (word hash, n).

    Without any text the model tells words apart by nothing.
    """
    texts = docs.select(words.text_bytes())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in words.slices(batch.column(0)):
                found, endings, _ = _tokens(data, offsets)
                word, at, n = np.unique(found, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), pa.array(endings[at].astype(np.int16)), pa.array(n)],
                    ["word", "ending", "n"])

    counts = materialize(texts.mapInArrow(counted, "word long, ending short, n long")
                         .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))
    tokens, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD).toArrow().to_pandas()
    named = min(named_words(tokens), len(head))
    rest = np.zeros((2, ENDINGS), np.int64)
    for ending, n, kinds in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        rest[:, ending] = n, kinds
    np.subtract.at(rest[0], head["ending"][:named], head["n"][:named])
    np.subtract.at(rest[1], head["ending"][:named], 1)

    word = head["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(word)
    own = np.where(np.arange(len(head)) < named, np.arange(len(head)) + ENDINGS, -1)
    if not len(head):
        word, order, own, head = np.array([END]), np.zeros(1, int), np.array([-1]), head.reindex([0], fill_value=0)
    word, own, count = word[order], own[order], head["n"].to_numpy(np.int64)[order]
    size = ENDINGS + named
    end_class = int(_classes(word, own, np.array([END]), np.zeros(1, np.int64))[0])
    classes = texts.sparkSession.sparkContext.broadcast((word[own >= 0], own[own >= 0]) if named else (word, own))

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in words.slices(batch.column(0)):
                found, endings, to = _tokens(data, offsets)
                c = _classes(*classes.value, found, endings)
                yield pa.RecordBatch.from_arrays(
                    _summed((_before(c, to, end_class) * size + c).astype(np.uint64)), ["pair", "n"])

    seen = np.concatenate([rest[0], head["n"].to_numpy(np.int64)[:named]]) + 1.0
    pairs = texts.mapInArrow(paired, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    state = _fit(pairs, seen / seen.sum(), tokens)
    context, target, bias = state[:, :DIMENSIONS], state[:, DIMENSIONS:2 * DIMENSIONS], state[:, 2 * DIMENSIONS]
    return LanguageModel(word, count, own, context.astype(np.float32), target.astype(np.float32), bias,
                         _totals(context, target, bias), tokens, different, np.log10(rest.sum(0) + 1)), counts


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and n_tokens, n_known, base_score and score of every text.

    Tokens are lower-cased words and one end a text; null texts have the end only.
    ``base_score`` is the log10-probability under add-one smoothed word counts, ``score``
    under the model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        end_class = int(_classes(m.head, m.word_class, np.array([END]), np.zeros(1, np.int64))[0])
        base_log = np.log10(m.tokens + m.different + 1)
        for batch in batches:
            for row, data, offsets in words.slices(batch.column(0)):
                found, endings, to = _tokens(data, offsets)
                at, known = _places(m.head, found)
                log_count = np.log10(np.where(known, m.count[at], 0) + 1.0)
                c = _classes(m.head, m.word_class, found, endings)
                before = _before(c, to, end_class)
                own = np.einsum("ij,ij->i", m.context[before], m.target[c]) + m.bias[c] - m.total[before]
                own = own / np.log(10) + np.where(c < ENDINGS, log_count - m.rest_log[np.minimum(c, ENDINGS - 1)], 0)
                seen = (log_count > 0).astype(np.int64)
                sums = [np.add.reduceat(x, to[:-1]) for x in (seen, log_count - base_log, own)]
                rare = np.flatnonzero(~known)
                n = len(to) - 1
                yield pa.RecordBatch.from_arrays(
                    [*(x.slice(row, n) for x in batch.columns[1:]), pa.array(np.diff(to)), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, to).astype(np.int32)),
                                              pa.array(found[rare].view(np.int64)))],
                    names=[f"c{k}" for k in range(len(keep) + 5)])

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"c{k} {kinds[c]}" for k, c in enumerate(keep)),
                        *(f"c{len(keep) + k} {t}" for k, t in enumerate(["long", "long", "double", "double", "array<long>"]))])
    kept = [F.col(c).alias(f"c{k}") for k, c in enumerate(keep)]
    names = [*(f"kept{k}" for k in range(len(keep))), "n_tokens", "n_known", "base_score", "score", "rare"]
    rows = materialize(docs.select(words.text_bytes(), *kept).mapInArrow(scored, schema).toDF(*names)
                       .withColumn("row", F.monotonically_increasing_id()))
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return rows.join(rare, "row", "left").select(
        *(F.col(f"kept{k}").alias(c) for k, c in enumerate(keep)), "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, by a model of six sevenths of them.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score and score.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    model, counts = train(docs.where(~held_out))
    return score(docs, model, counts, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
