"""The book dimension maintained from the delivered lines, one type 2 load per delivery.

Each delivery (distinct ``loaded_at`` of the kept lines) is a load at run time
``loaded_at``. Its snapshot takes, per book, the delivery's kept line with the
latest ``published_at`` (ties: larger file name, then line number), joined to the
lookups and priced as the wide table, fan-out ties as the batch snapshot.

A micro-batch may hold several deliveries. They are applied in time order in one
pass: per book, the open version followed by the batch's snapshots ordered by
run time; a snapshot whose hash differs from the element before it becomes a new
version, and each version is closed when the next one starts. This equals
merging the deliveries one by one when every book has at most one open version,
which holds for histories this stream builds. The whole batch commits as one
load labelled with the batch, so a repeated batch is applied once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimflow import schemas
from dimflow.functions.money import unit_price
from dimflow.operators import feed as fd
from dimflow.operators import scd2
from dimflow.operators.ids import assign_dense_ids
from dimflow.operators.star import join_star
from dimflow.session import materialize
from dimflow.sources.committed import HistoryStore
from dimflow.streaming.feed_stream import LineRegistry, refuse_new_checkpoint


def delivery_snapshots(kept: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per delivery and book: the snapshot row of that load, hashed."""
    line = F.max(F.struct("published_at", "file_name", "line_no", *schemas.ID_COLUMNS[1:],
                          "units_sold", "sales_amount"))
    picked = (kept.groupBy("loaded_at", "book_id").agg(line.alias("__l"))
              .select("loaded_at", "book_id", "__l.*"))
    joined = join_star(picked, lookups).withColumn("unit_price", unit_price())
    keyed = joined.withColumn("__key", F.struct("loaded_at", "book_id"))
    snap = scd2.latest_per_key(keyed, "__key", "published_at", ("title", "author"),
                               ("title", "author", "genre", "language", "unit_price"))
    out = snap.select(F.col("__key.loaded_at").alias("run_ts"), F.col("__key.book_id").alias("book_id"),
                      "title", "author", "genre", "language", "unit_price")
    return scd2.add_record_hash(out)


def apply_loads(current: DataFrame, snapshots: DataFrame, max_id) -> DataFrame:
    """Open versions plus the batch's loads -> the stored part of one committed load."""
    anchors = current.select(*schemas.HISTORY_COLUMNS, F.col("effective_from").alias("__t"),
                             F.lit(True).alias("__anchor"))
    candidates = snapshots.select(
        F.lit(None).cast("bigint").alias("scd_id"), "book_id", "title", "author", "genre", "language",
        "unit_price", "record_hash", F.col("run_ts").alias("effective_from"),
        F.lit(None).cast("timestamp_ntz").alias("effective_to"), F.lit(True).alias("is_current"),
        F.col("run_ts").alias("__t"), F.lit(False).alias("__anchor"))
    by_book = Window.partitionBy("book_id").orderBy("__t", F.desc("__anchor"))
    seq = anchors.unionByName(candidates).withColumn("__prev", F.lag("record_hash").over(by_book))
    kept = seq.where(F.col("__anchor") | F.col("__prev").isNull() | (F.col("__prev") != F.col("record_hash")))
    next_t = F.lead("__t").over(Window.partitionBy("book_id").orderBy("__t", F.desc("__anchor")))
    closed = materialize(
        kept.withColumn("__next", next_t)
        .withColumn("effective_to", F.when(F.col("__next").isNotNull(), F.col("__next"))
                    .otherwise(F.col("effective_to")))
        .withColumn("is_current", F.col("effective_to").isNull()))
    old = closed.where(F.col("__anchor")).select(*schemas.HISTORY_COLUMNS)
    new = assign_dense_ids(closed.where(~F.col("__anchor")).drop("scd_id"),
                           [F.col("effective_from"), F.col("book_id")], "scd_id", start=max_id)
    return old.unionByName(new.select(*schemas.HISTORY_COLUMNS))


class Scd2StreamSink:
    """``foreachBatch`` sink merging each delivery of the batch into the history store."""

    def __init__(self, spark: SparkSession, root: str, lookups: dict[str, DataFrame],
                 redelivery_horizon: dt.timedelta = dt.timedelta(days=2)):
        self.spark = spark
        self.lookups = lookups
        self.registry = LineRegistry(spark, f"{root}/line_keys", redelivery_horizon)
        self.store = HistoryStore(spark, f"{root}/book_history")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(self.registry.fresh_lines(batch, batch_id))
        label = f"batch{batch_id}"
        if self.store.loads.is_labelled_committed(label):
            self.registry.record(fresh, batch_id)
            return
        kept = materialize(fd.kept_lines(fd.with_feed_reasons(fd.type_lines(fresh))))
        snapshots = delivery_snapshots(kept, self.lookups)
        tail = self.store.read_tail()
        stored = apply_loads(tail.where(F.col("is_current")), snapshots, scd2.max_scd_id(tail))
        # History and stream progress commit together. The batch is told by its label, not by
        # the load's number, because compactions and other loads take numbers too.
        self.store.commit_load(stored, label=label)
        self.registry.record(fresh, batch_id)

    def result(self) -> DataFrame:
        return self.store.read()


def start_scd2_stream(feed_stream: DataFrame, sink: Scd2StreamSink, checkpoint: str) -> StreamingQuery:
    """Run the sink over the feed stream until the files present are processed.

    A new checkpoint counts batches from 0 again, so it is refused over existing output.
    """
    refuse_new_checkpoint(sink.spark, checkpoint, sink.store.loads.is_labelled_committed("batch0"))
    return (feed_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
