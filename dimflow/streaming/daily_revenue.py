"""Daily revenue from the delivered lines with a seven-day allowance for late lines.

Event time is ``published_at``; windows are calendar days. The watermark W is
the latest ``published_at`` among kept lines of earlier deliveries, and a line
counts when its day ends after W minus the allowance. W advances per delivery,
also between deliveries inside one micro-batch, so the result does not depend on
how deliveries are grouped into batches.

State is bounded: only days that can still receive lines (ending after W minus
the allowance) are kept; a day that can no longer change is appended to the
output once and leaves the state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dimflow import schemas
from dimflow.operators import feed as fd
from dimflow.session import materialize
from dimflow.sources.committed import VersionedTable
from dimflow.streaming.feed_stream import LINE_KEYS, LineRegistry, refuse_new_checkpoint
from dimflow.streaming.state import BatchTable

DAY_TOTALS = T.StructType([
    T.StructField("sale_date", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", schemas.TOTAL),
])

WATERMARK = T.StructType([T.StructField("watermark", T.TimestampNTZType())])


def _day_end(published_at: F.Column) -> F.Column:
    return F.date_add(F.to_date(published_at), 1).cast("timestamp_ntz")


def _ts(value: dt.datetime | None) -> F.Column:
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class DailyRevenueSink:
    """``foreachBatch`` sink maintaining daily totals, final days and the watermark."""

    def __init__(self, spark: SparkSession, root: str, allowance: dt.timedelta = dt.timedelta(days=7),
                 redelivery_horizon: dt.timedelta = dt.timedelta(days=2)):
        self.spark = spark
        self.allowance = allowance
        self.registry = LineRegistry(spark, f"{root}/line_keys", redelivery_horizon)
        # Open days and the watermark are small state tables: batch n commits version n + 1.
        self.watermarks = VersionedTable(spark, f"{root}/watermark", WATERMARK)
        self.open_days = VersionedTable(spark, f"{root}/open_days", DAY_TOTALS)
        self.final_days = BatchTable(spark, f"{root}/final_days", DAY_TOTALS)

    def _previous(self, batch_id: int) -> tuple[dt.datetime | None, DataFrame]:
        row = self.watermarks.read(upto=batch_id).first()
        return (row["watermark"] if row else None), self.open_days.read(upto=batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Lines are typed and judged once; the days, the watermark and the registry read the result.
        cleaned = fd.with_feed_reasons(fd.type_lines(self.registry.fresh_lines(batch, batch_id)))
        lines = materialize(cleaned.select(*LINE_KEYS.fieldNames(), "published_at", "units_sold", "sales_amount",
                                           (F.size("reasons") == 0).alias("__kept")))
        kept = lines.where("__kept")
        w_prev, open_prev = self._previous(batch_id)
        allowance = F.make_dt_interval(F.lit(self.allowance.days))

        # Watermark each delivery sees: the latest sale of all earlier deliveries.
        per_delivery = kept.groupBy("loaded_at").agg(F.max("published_at").alias("__max"))
        earlier = Window.orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
        seen_by = per_delivery.select(
            "loaded_at", F.greatest(_ts(w_prev), F.max("__max").over(earlier)).alias("__w"))
        counted = (kept.join(seen_by, "loaded_at")
                   .where(F.col("__w").isNull() | (_day_end(F.col("published_at")) > F.col("__w") - allowance)))
        fresh_totals = counted.groupBy(F.to_date("published_at").alias("sale_date")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("units_sold").cast("bigint").alias("units"),
            F.sum("sales_amount").cast(schemas.TOTAL).alias("revenue"))
        totals = materialize(
            open_prev.unionByName(fresh_totals).groupBy("sale_date")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").cast(schemas.TOTAL).alias("revenue")))

        batch_max = kept.agg(F.max("published_at")).first()[0]
        w_new = max([v for v in (w_prev, batch_max) if v is not None], default=None)
        if w_new is None:
            final, still_open = totals.limit(0), totals
        else:
            is_final = F.date_add(F.col("sale_date"), 1).cast("timestamp_ntz") <= _ts(w_new) - allowance
            final, still_open = totals.where(is_final), totals.where(~is_final)
        self.final_days.write(final, batch_id)
        self.open_days.commit(still_open, version=batch_id + 1)
        self.watermarks.commit(self.spark.createDataFrame([(w_new,)], WATERMARK), version=batch_id + 1)
        self.registry.record(lines, batch_id)

    def result(self) -> DataFrame:
        """Days appended as final plus the days still open after the last batch."""
        return self.final_days.read().drop("batch_id").unionByName(self.open_days.read())


def start_daily_revenue(feed_stream: DataFrame, sink: DailyRevenueSink, checkpoint: str) -> StreamingQuery:
    """Run the sink over the feed stream until the files present are processed.

    A new checkpoint counts batches from 0 again, so it is refused over existing output.
    """
    refuse_new_checkpoint(sink.spark, checkpoint, sink.watermarks.exists())
    return (feed_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
