"""A training corpus from raw documents: each stage reads what the stage before it kept.

``run(spark, folder)`` applies the stages to the table ``documents`` in ``folder``.
Every stage's documents are written as Parquet under the session's shared folder and
read again by the next, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import byte_bpe, mixing, personal_data, simhash, toxicity
from dimflow.llm.columns import free_name
from dimflow.session import work_dir

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity is under the threshold, learned from the table ``labels``."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.train(docs, toxicity.training_labels(labels))
    found = free_name(docs, "_toxicity")
    return toxicity.score(docs, model, docs.columns, found).where(F.col(found) < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.keep_one_per_class(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of each piece of personal data in its place."""
    return personal_data.mask(docs, personal_data.train_classifier(docs))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of likely good quality, and as many of the others as the target weights allow."""
    labels = mixing.quality_domains(spark.read.parquet(f"{folder}/labels.parquet"))
    mix = mixing.fit_mix(docs, labels, mixing.QUALITY_TARGETS, keep_from=0.5, repeat=False, spare_short=True)
    return mixing.draw(docs, mix)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and their number for every document."""
    encoded = byte_bpe.encode(docs, byte_bpe.default_ranks(), ["doc_id", "lang", "source"])
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_domains),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded training corpus made from the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{base}/{name}")
        docs = spark.read.parquet(f"{base}/{name}")
    return docs
