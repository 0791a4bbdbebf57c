"""Licence scan: which licences a text states or quotes, and where.

The words of all licence templates form one suffix automaton, which knows every run of
words in any template. Texts stream through it: after each word it tells the longest run
that ends there. Long matches are chained, in the order of their template, across small
gaps such as a name or a version. A chain that covers most of its template is a licence.

Only stretches where each pair of neighbouring words is in some template go through the
automaton; no long match can lie elsewhere.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import words
from dimflow.llm.license_texts import templates

#: Phrases that name a licence by themselves.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
#: Shortest match in words, widest gap between two of a chain, and the share of a template that makes a licence.
LONG, GAP, SHARE = 4, 8, 0.8

SPANS = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                            ("share", pa.float64())]))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and the place of each text's first (one more at the end)."""
    data = words.LOWER[data]
    starts, ends, first = words.find_words(data, offsets, words.PUNCTUATION)
    return words.hash_words(data, starts, ends), first


def _text_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


class SuffixAutomaton:
    """Every run of tokens in a sequence. A state stands for the runs that end at the same places.

    ``length`` is that of a state's longest run; its ``link`` has the longest ending of
    them that also ends elsewhere.
    """

    def __init__(self, tokens: Sequence[int]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.ends = [-1], [0], [set()]
        last = 0
        for place, token in enumerate(tokens):
            last = self._append(last, token, place)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _state(self, following: dict[int, int], link: int, length: int, ends: set[int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(ends)
        return len(self.link) - 1

    def _append(self, last: int, token: int, place: int) -> int:
        new = self._state({}, 0, self.length[last] + 1, {place})
        state = last
        while state >= 0 and token not in self.next[state]:
            self.next[state][token] = new
            state = self.link[state]
        if state < 0:
            return new
        known = self.next[state][token]
        if self.length[known] > self.length[state] + 1:
            # Only its shorter runs end here too: they get a state of their own.
            whole = known
            known = self._state(dict(self.next[whole]), self.link[whole], self.length[state] + 1, set())
            self.link[whole] = known
            while state >= 0 and self.next[state].get(token) == whole:
                self.next[state][token] = known
                state = self.link[state]
        self.link[new] = known
        return new

    def matches(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """After each token, the length of the longest run that ends there, and its state."""
        state = length = 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state, length = self.next[state][token], length + 1
            yield length, state


class LicenseScanner:
    """Finds licence templates in texts given as word hashes."""

    def __init__(self, texts: Sequence[tuple[str, str]]):
        found = [_text_hashes(text) for _, text in texts]
        phrases = [_text_hashes(phrase) for phrase, _ in PHRASES]
        self.labels = [label for label, _ in texts]
        self.vocabulary = words.distinct(np.concatenate([*found, *phrases]))
        self.phrases = [np.searchsorted(self.vocabulary, phrase) for phrase in phrases]
        self.sizes = [len(hashes) for hashes in found]
        self.starts, tokens, pairs = [], [], []
        for number, hashes in enumerate(found):
            places = np.searchsorted(self.vocabulary, hashes)
            pairs.append(places[:-1] * len(self.vocabulary) + places[1:])
            self.starts.append(len(tokens))
            tokens += [*places.tolist(), -2 - number]
        self.pairs = words.distinct(np.concatenate(pairs))
        self.automaton = SuffixAutomaton(tokens)
        self.places = [self._places(state) for state in range(len(self.automaton.link))]

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the vocabulary, -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, -1)

    def stretches(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every stretch within one text that may hold a long match."""
        pair = tokens[:-1] * len(self.vocabulary) + tokens[1:]
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = np.zeros(len(tokens) + 1, bool)
        known[1:-1] = (self.pairs[at] == pair) & (tokens[:-1] >= 0) & (tokens[1:] >= 0)
        known[first] = False
        edge = np.flatnonzero(known[1:] != known[:-1])
        starts, ends = edge[::2], edge[1::2] + 1
        long = ends - starts >= LONG
        return starts[long], ends[long]

    def _places(self, state: int) -> list[tuple[int, int, int]]:
        """(template, place in it, longest length) wherever a long ending of the state's runs ends."""
        out, seen = [], set()
        while self.automaton.length[state] >= LONG:
            for end in self.automaton.ends[state] - seen:
                number = bisect_right(self.starts, end) - 1
                out.append((number, end - self.starts[number], self.automaton.length[state]))
            seen |= self.automaton.ends[state]
            state = self.automaton.link[state]
        return out

    def _blocks(self, tokens: np.ndarray, stretches: list[tuple[int, int]]) -> dict[int, list[list[int]]]:
        """Per template, its matches as [first word, last word, first place, last place], by last word."""
        blocks: dict[int, list[list[int]]] = defaultdict(list)
        growing: dict[tuple[int, int], list[int]] = {}
        for start, end in stretches:
            for word, (length, state) in enumerate(self.automaton.matches(tokens[start:end].tolist()), start):
                if length < LONG:
                    continue
                for number, place, longest in self.places[state]:
                    block = growing.get((number, word - place))
                    if block is None or block[1] != word - 1:
                        size = min(length, longest)
                        block = [word - size + 1, word, place - size + 1, place]
                        growing[number, word - place] = block
                        blocks[number].append(block)
                    block[1], block[3] = word, place
        return blocks

    def chains(self, tokens: np.ndarray, stretches: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
        """(words covered, template, first word, last word) of the best chain that ends with each match."""
        out = []
        for number, blocks in self._blocks(tokens, stretches).items():
            blocks.sort()
            done: list[tuple[list[int], int, int]] = []
            for block in blocks:
                size = covered = block[1] - block[0] + 1
                first = block[0]
                done = [d for d in done if block[0] - d[0][1] <= GAP]
                for before, had, began in done:
                    shared = max(0, before[1] + 1 - block[0], before[3] + 1 - block[2])
                    if shared < size and before[2] < block[2] and had + size - shared > covered:
                        covered, first = had + size - shared, began
                done.append((block, covered, first))
                out.append((covered, number, first, block[1]))
        return out

    def licenses(self, tokens: np.ndarray, stretches: list[tuple[int, int]]) -> tuple[list[dict], float]:
        """The licences in one text, none overlapping, and the largest share of any template found."""
        found = sorted((-covered, -covered / self.sizes[number], first, last, self.labels[number])
                       for covered, number, first, last in self.chains(tokens, stretches))
        taken, out = np.zeros(len(tokens), bool), []
        for _, share, first, last, label in found:
            if -share >= SHARE and not taken[first:last + 1].any():
                taken[first:last + 1] = True
                out.append({"label": label, "first": first, "last": last, "share": -share})
        return sorted(out, key=lambda s: s["first"]), max((-f[1] for f in found), default=0.0)


def _phrase_places(tokens: np.ndarray, first: np.ndarray, phrase: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, word in it) wherever the phrase's words stand one after the other."""
    at = np.flatnonzero(tokens == phrase[0])
    for k, word in enumerate(phrase[1:], 1):
        at = at[at + k < len(tokens)]
        at = at[tokens[at + k] == word]
    doc = np.searchsorted(first, at, "right") - 1
    inside = at + len(phrase) <= first[doc + 1]
    return doc[inside], (at - first[doc])[inside]


def scan(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, then what its text says about licences.

    n_words: words in the text. n_phrases: places of a phrase that names a licence;
    first_word and last_word: the first and last of them, else null; phrase_labels: their
    licences. licenses: the licences stated or quoted, as (label, first, last, share of
    the template covered), words counted from 0. best_share: the largest share of any
    template, also of those that fall short. Null and empty texts have no words.
    """
    scanner = LicenseScanner(templates())

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in words.slices(batch.column(0)):
                hashes, first = word_hashes(data, offsets)
                texts, tokens = len(offsets) - 1, scanner.tokens(hashes)
                n, low, high = (np.full(texts, v) for v in (0, len(tokens), -1))
                labels, spans, best = [[] for _ in range(texts)], [[] for _ in range(texts)], np.zeros(texts)
                for phrase, (_, label) in zip(scanner.phrases, PHRASES, strict=True):
                    doc, word = _phrase_places(tokens, first, phrase)
                    np.add.at(n, doc, 1)
                    np.minimum.at(low, doc, word)
                    np.maximum.at(high, doc, word)
                    for k in words.distinct(doc).tolist():
                        labels[k].append(label)
                by_text = defaultdict(list)
                for start, end in zip(*map(np.ndarray.tolist, scanner.stretches(tokens, first)), strict=True):
                    doc = bisect_right(first, start) - 1
                    by_text[doc].append((start - first[doc], end - first[doc]))
                for doc, stretches in by_text.items():
                    spans[doc], best[doc] = scanner.licenses(tokens[first[doc]:first[doc + 1]], stretches)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, texts) for c in batch.columns[1:]), pa.array(np.diff(first)), pa.array(n),
                     pa.array(low, mask=n == 0), pa.array(high, mask=n == 0), pa.array(labels, pa.list_(pa.string())),
                     pa.array(spans, SPANS), pa.array(best)],
                    names=[f"c{k}" for k in range(batch.num_columns + 6)])

    kinds = dict(docs.dtypes)
    types = [*(kinds[c] for c in keep), "long", "long", "long", "long", "array<string>",
             "array<struct<label: string, first: long, last: long, share: double>>", "double"]
    kept = [F.col(c).alias(f"c{k}") for k, c in enumerate(keep)]
    return docs.select(words.text_bytes(), *kept).mapInArrow(
        scanned, ", ".join(f"c{k} {t}" for k, t in enumerate(types))).toDF(
        *keep, "n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "licenses", "best_share")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names, states or quotes.

    labels joins those named by a phrase (base_labels) and those found by their templates;
    score is the largest share of a template that the document has.
    """
    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    found = scan(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        joined(F.col("phrase_labels")).alias("base_labels"),
        joined(F.concat("phrase_labels", "licenses.label")).alias("labels"), F.col("best_share").alias("score"))
