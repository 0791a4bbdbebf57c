"""State and output tables of ``foreachBatch`` sinks, keyed by micro-batch id.

Structured Streaming may run a micro-batch again after a failure. Each batch
writes its rows into its own folder ``batch_id=<n>/attempt=<id>``, committed by
Spark's ``_SUCCESS`` marker; a batch that already committed is not written again,
and a retry after a stopped write goes to a fresh attempt folder. Readers take one
committed attempt per batch, and reads of earlier state take batches below the
current one, so a repeated batch recomputes from the same inputs. Nothing is
overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.sources import fs

BATCH_PREFIX = "batch_id="


class BatchTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _committed(self) -> dict[int, str]:
        """Batch id -> folder of its first committed attempt."""
        chosen: dict[int, str] = {}
        for name in fs.child_dirs(self.spark, self.root):
            number = name[len(BATCH_PREFIX):] if name.startswith(BATCH_PREFIX) else ""
            if not number.lstrip("-").isdigit():
                continue
            for attempt in fs.child_dirs(self.spark, f"{self.root}/{name}"):
                path = f"{self.root}/{name}/{attempt}"
                if fs.is_committed(self.spark, path):
                    chosen[int(number)] = path
                    break
        return chosen

    def batches(self, before: int | None = None) -> list[int]:
        return sorted(b for b in self._committed() if before is None or b < before)

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of every committed batch (before ``before``), with their ``batch_id``.

        All chosen attempt folders are read by one scan; ``batch_id`` comes from
        the folder names.
        """
        paths = [p for b, p in sorted(self._committed().items()) if before is None or b < before]
        return self._scan(paths)

    def read_batch(self, batch_id: int) -> DataFrame:
        path = self._committed().get(batch_id)
        return self._scan([path] if path else [])

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            fields = list(self.schema.fields) + [T.StructField("batch_id", T.LongType())]
            return self.spark.createDataFrame([], T.StructType(fields))
        scanned = self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths)
        return scanned.select(*self.schema.fieldNames(), F.col("batch_id").cast("long"))

    def is_committed(self, batch_id: int) -> bool:
        folder = f"{self.root}/{BATCH_PREFIX}{batch_id}"
        return any(fs.is_committed(self.spark, f"{folder}/{a}") for a in fs.child_dirs(self.spark, folder))

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.is_committed(batch_id):
            return
        path = f"{self.root}/{BATCH_PREFIX}{batch_id}/attempt={uuid.uuid4().hex[:12]}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)

    def latest_batch(self, before: int) -> int | None:
        batches = self.batches(before)
        return batches[-1] if batches else None
