"""Writing results as committed tables, one by one or several as one release, and reading them back."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow import schemas
from dimflow.operators import star
from dimflow.session import work_dir
from dimflow.sources.committed import VersionedTable

log = logging.getLogger(__name__)


def publish(spark: SparkSession, name: str, df: DataFrame,
            partition_by: list[str] | None = None) -> DataFrame:
    """Commit ``df`` as table ``name`` under the shared work folder; return the table."""
    table = VersionedTable(spark, f"{work_dir(spark, name)}/{name}", df.schema)
    table.commit(df, partition_by)
    return table.read()


RELEASED = T.StructType([T.StructField("name", T.StringType()), T.StructField("folder", T.StringType())])


def _releases(spark: SparkSession, place: str) -> VersionedTable:
    return VersionedTable(spark, f"{place}/releases", RELEASED)


def release(spark: SparkSession, place: str, tables: dict[str, DataFrame],
            added: dict[str, DataFrame] | None = None) -> int:
    """Publish tables together under ``place``; they replace the earlier release as a whole.

    With ``added`` the other tables of the earlier release stay, and these rows are added to
    theirs without writing them again: rows can so move from one table to another in one step.

    All rows are written to a new folder first. Readers go by the newest list of tables,
    which is written last, so until then, and if any write fails, they see the earlier
    release. Returns the number of the release.
    """
    folder = f"tables/{uuid.uuid4().hex[:12]}"
    listed = []
    if added is not None:
        listed = [tuple(r) for r in _releases(spark, place).read().collect() if r.name not in tables]
    for name, df in {**tables, **(added or {})}.items():
        df.write.parquet(f"{place}/{folder}/{name}")
        listed.append((name, f"{folder}/{name}"))
    return _releases(spark, place).commit(spark.createDataFrame(listed, RELEASED).coalesce(1))


def released(spark: SparkSession, place: str) -> bool:
    """Whether anything was released under ``place``."""
    return _releases(spark, place).exists()


def read_release(spark: SparkSession, place: str) -> dict[str, DataFrame]:
    """The tables of the newest release under ``place`` by name; an error if there is none."""
    releases = _releases(spark, place)
    if not releases.exists():
        raise FileNotFoundError(f"nothing was released under {place}")
    folders: dict[str, list[str]] = {}
    for name, folder in releases.read().collect():
        folders.setdefault(name, []).append(f"{place}/{folder}")
    return {name: spark.read.parquet(*paths) for name, paths in folders.items()}


@dataclass
class LoadReport:
    rows_read: int
    rows_written: int
    version: int


def load_wide_table(bundle: dict[str, DataFrame], table: VersionedTable) -> LoadReport:
    """Build the wide table, commit it, and report sales rows read and wide rows written.

    The written rows are counted by an observation on the write itself, so the
    report costs no extra pass over the output.
    """
    written = Observation("wide_rows_written")
    wide = star.build_wide(bundle).observe(written, F.count(F.lit(1)).alias("rows"))
    version = table.commit(wide)
    rows_read = bundle[schemas.SALES_TABLE].count()
    report = LoadReport(rows_read, int(written.get["rows"]), version)
    log.info("wide table: %d sales rows read, %d wide rows written (version %d)",
             report.rows_read, report.rows_written, report.version)
    return report
