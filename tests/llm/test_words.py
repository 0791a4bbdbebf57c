from __future__ import annotations

import numpy as np

from dimflow.llm import byte_bpe, quality_outliers, words


def thue_morse(length: int, swapped: bool) -> str:
    return "".join("ab"[k.bit_count() % 2 ^ swapped] for k in range(length))


def test_regular_long_words_differ():
    found = [thue_morse(n, s) for n in (64, 128, 1024, 4096, 1 << 16) for s in (False, True)]
    data = np.frombuffer("".join(found).encode(), np.uint8)
    ends = np.cumsum([len(w) for w in found])
    starts = ends - [len(w) for w in found]
    assert len(set(words.hash_words(data, starts, ends).tolist())) == len(found)


def test_jobs_tell_regular_long_words_apart(spark):
    pair = [thue_morse(4096, s) for s in (False, True)]
    docs = spark.createDataFrame([(k, w) for k, w in enumerate(pair)] + [(2, "\n".join(pair))], "doc_id long, text string")
    ranks = byte_bpe.default_ranks()
    tokenizer = byte_bpe._tokenizer(ranks)
    got = {r.doc_id: r.ids for r in byte_bpe.encode(docs, ranks, ["doc_id"]).collect()}
    assert [byte_bpe.decode_ids(tokenizer, np.array(got[k])).decode() for k in (0, 1)] == pair
    assert {r.n_dup_lines for r in quality_outliers.text_counts(docs, ["doc_id"]).collect()} == {0}
