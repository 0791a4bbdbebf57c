"""Continuous ingest of delivered feed files with the batch ingest's cleaning and quarantine.

Deliveries land as Parquet files; the stream reads them with the explicit feed
schema. Each micro-batch may hold several deliveries. A file line emitted before
is dropped when it arrives again within the re-delivery horizon: the batch's
lines are anti-joined with the keys recorded by earlier batches, limited to
deliveries inside the horizon, and within the batch the earliest copy of a line
wins. Progress lives in the stream checkpoint; outputs are batch-keyed tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dimflow import schemas
from dimflow.operators import feed as fd
from dimflow.session import materialize
from dimflow.sources import fs
from dimflow.sources.committed import VersionedTable
from dimflow.streaming.state import BatchTable

LINE_KEYS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

REJECTED = T.StructType(list(schemas.TYPED_FEED.fields) + [
    T.StructField("reasons", T.ArrayType(T.StringType()))])


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered feed files as a stream with the explicit all-text schema."""
    reader = spark.readStream.schema(schemas.FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class LineRegistry:
    """Keys of the file lines emitted within the re-delivery horizon, to drop re-deliveries.

    The registry is a compacted versioned table: batch n commits version n + 1
    holding the earlier keys still inside the horizon plus its own lines. Keys
    older than the horizon can no longer match a re-delivery and are left out, so
    the state stays bounded by the horizon however long the stream runs.
    """

    def __init__(self, spark: SparkSession, root: str, horizon: dt.timedelta):
        self.table = VersionedTable(spark, root, LINE_KEYS)
        self.horizon = horizon

    def _before(self, batch_id: int) -> DataFrame:
        return self.table.read(upto=batch_id)

    def _since(self, moment: dt.datetime) -> F.Column:
        return F.lit((moment - self.horizon).isoformat(sep=" ")).cast("timestamp_ntz")

    def fresh_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's lines not emitted by an earlier batch, each once (earliest copy)."""
        earliest = fd.earliest_delivery(batch)
        low = batch.agg(F.min("loaded_at")).first()[0]
        if low is None:
            return earliest.limit(0)
        seen = (self._before(batch_id).where(F.col("loaded_at") >= self._since(low))
                .select(*fd.LINE_KEY))
        return earliest.join(seen, list(fd.LINE_KEY), "left_anti")

    def record(self, lines: DataFrame, batch_id: int) -> None:
        keys = lines.select(*LINE_KEYS.fieldNames())
        state = self._before(batch_id).unionByName(keys)
        high = state.agg(F.max("loaded_at")).first()[0]
        if high is not None:
            state = state.where(F.col("loaded_at") >= self._since(high))
        self.table.commit(state, version=batch_id + 1)


class FeedIngestSink:
    """``foreachBatch`` sink: typed sales and quarantined lines, each file line once."""

    def __init__(self, spark: SparkSession, root: str, horizon: dt.timedelta = dt.timedelta(days=2)):
        self.spark = spark
        self.registry = LineRegistry(spark, f"{root}/line_keys", horizon)
        self.sales = BatchTable(spark, f"{root}/sales", schemas.TYPED_FEED)
        self.quarantine = BatchTable(spark, f"{root}/quarantine", REJECTED)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(self.registry.fresh_lines(batch, batch_id))
        cleaned = fd.with_feed_reasons(fd.type_lines(fresh))
        self.sales.write(fd.kept_lines(cleaned), batch_id)
        self.quarantine.write(fd.rejected_lines(cleaned).select(*REJECTED.fieldNames()), batch_id)
        self.registry.record(fresh, batch_id)

    def kept(self) -> DataFrame:
        return self.sales.read().select(*schemas.TYPED_FEED.fieldNames())


def refuse_new_checkpoint(spark: SparkSession, checkpoint: str, has_output: bool) -> None:
    """Raise if a stream would count its batches from 0 again over output that it already has."""
    if has_output and not fs.exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{checkpoint} is new, but the output holds batches of another checkpoint")


def start_feed_ingest(feed_stream: DataFrame, sink: FeedIngestSink, checkpoint: str) -> StreamingQuery:
    """Run the sink over the feed stream until the files present are processed."""
    refuse_new_checkpoint(sink.spark, checkpoint, sink.registry.table.exists())
    return (feed_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
