"""The run log kept up to date from the audit events as a stream.

A streaming aggregation folds each run's events (earliest START, deciding END,
END count) in Spark's state store; in update mode every micro-batch emits the
runs whose fold changed, and only those are written. A run's latest row is its
row in the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimflow import schemas
from dimflow.operators import audit
from dimflow.session import materialize
from dimflow.streaming.feed_stream import refuse_new_checkpoint
from dimflow.streaming.state import BatchTable


def read_events_stream(spark: SparkSession, path: str) -> DataFrame:
    """Audit event files as a stream with the explicit event schema."""
    return spark.readStream.schema(schemas.RUN_EVENTS).parquet(path)


class RunLogSink:
    """``foreachBatch`` sink: the rows of the runs that each batch changed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.changes = BatchTable(spark, root, schemas.RUN_LOG)

    def __call__(self, changed_folds: DataFrame, batch_id: int) -> None:
        # Read in full even if the batch is already written: the state store commits only what was read.
        self.changes.write(materialize(audit.run_log(changed_folds)), batch_id)

    def result(self) -> DataFrame:
        """The run log: every run as the last batch that changed it left it."""
        row = F.struct(*schemas.RUN_LOG.fieldNames())
        return self.changes.read().groupBy("run_id").agg(F.max_by(row, "batch_id").alias("row")).select("row.*")


def start_run_status(events_stream: DataFrame, sink: RunLogSink, checkpoint: str) -> StreamingQuery:
    """Fold events in Spark's state store and hand each batch's changed runs to the sink.

    A new checkpoint knows nothing of earlier events, so it is refused over existing output.
    """
    refuse_new_checkpoint(sink.spark, checkpoint, bool(sink.changes.batches()))
    return (audit.fold_events(events_stream).writeStream.outputMode("update")
            .foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
