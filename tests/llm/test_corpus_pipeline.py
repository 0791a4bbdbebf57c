from __future__ import annotations

import random

import corpus_pipeline


def test_clean_short_documents_stay(spark, tmp_dir):
    # Invented texts: long ones of short words are good, short ones of long words with symbols are poor.
    good = {k: "some words in a row " * 20 for k in range(100)}
    poor = {1000 + k: "extraordinary## considerations$$ " * 2 for k in range(200)}
    short = {2000 + k: f"Extraordinary considerations notwithstanding{k}" for k in range(100)}
    docs = spark.createDataFrame([*good.items(), *poor.items(), *short.items()], "doc_id long, text string")
    spark.createDataFrame([(k, int(k in good)) for k in [*good, *poor]], "doc_id long, quality int").write.parquet(
        f"{tmp_dir}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.mix_domains(spark, docs, tmp_dir).collect()}
    assert {*good, *short} <= kept


def test_stages_take_effect_and_keep_clean_documents(spark, tmp_dir):
    rng = random.Random(2)
    vocabulary = [f"term{k}" for k in range(300)]

    def prose() -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(60))

    # Invented texts: clean ones, ones with a word marked as toxic, copies, and odd rows.
    clean = {k: prose() for k in range(400)}
    toxic = {1000 + k: f"{prose()} vile {prose()}" for k in range(200)}
    copies = {2000 + k: clean[k] for k in range(50)}
    rows = [(k, t, "en", "src", len(t)) for part in (clean, toxic, copies) for k, t in part.items()]
    rows += [(3000, "mail a.b@example.com now", None, None, None), (3001, None, "en", "src", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_dir}/documents.parquet")
    labels = [(k, 1, int(k >= 1000)) for k in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tmp_dir)
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_dir}/{name}")
        docs = spark.read.parquet(f"{tmp_dir}/{name}")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert set(clean) <= set(texts) and not set(copies) & set(texts)
    assert len(set(toxic) & set(texts)) < 10
    assert texts[3000] == "mail [email] now"
    got = corpus_pipeline.run(spark, tmp_dir)
    assert {r.doc_id for r in got.collect()} == set(texts)


def test_columns_of_any_name_pass_the_stages(spark, tmp_dir):
    names = ["_lines", "_words", "_p", "_rate", "_copies", "_copy", "_candidates", "_email", "_spans", "_text_hash",
             "_toxicity", "row", "tokens"]
    # Invented texts and labels.
    rows = [(k, f"some words{k} in a row " * 12, *range(k, k + len(names))) for k in range(60)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    spark.createDataFrame([(k, 1, k % 2) for k in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_dir}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tmp_dir)
        assert out.columns == docs.columns
        assert {tuple(r)[2:] for r in out.collect()} <= {r[2:] for r in rows}
