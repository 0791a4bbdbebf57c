"""Tables whose writes become visible all at once.

Parquet folders have no transactions and Spark's overwrite deletes the old files
before the new ones exist. These layouts therefore never overwrite: each write
goes to a new numbered folder, and Spark writes the folder's ``_SUCCESS`` marker
only after every file is in place. Readers take committed folders only, so a
stopped or failed write is never seen and the last committed state stays readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow import schemas
from dimflow.sources import fs

VERSION_PREFIX = "v="
COMPACTED_SUFFIX = "-compacted"
DICTIONARY_BYTES = 8 << 20


def _parse_version(name: str) -> int | None:
    """``v=7`` or, for a retried attempt of version 7, ``v=7-<attempt>``."""
    if not name.startswith(VERSION_PREFIX):
        return None
    number = name[len(VERSION_PREFIX):].split("-", 1)[0]
    return int(number) if number.isdigit() else None


class VersionedTable:
    """A folder of numbered versions ``v=1``, ``v=2``, ...; the newest committed one is the table.

    Nothing is ever overwritten or deleted. A retry of a numbered version that
    never committed writes a fresh attempt folder ``v=<n>-<attempt>``; readers take
    one committed folder per version.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version}"

    def _folders(self) -> list[tuple[int, str]]:
        found = [(_parse_version(n), n) for n in fs.child_dirs(self.spark, self.root)]
        return sorted((v, n) for v, n in found if v is not None)

    def _committed(self) -> dict[int, str]:
        chosen: dict[int, str] = {}
        for version, name in self._folders():
            if version not in chosen and fs.is_committed(self.spark, f"{self.root}/{name}"):
                chosen[version] = name
        return chosen

    def committed_versions(self) -> list[int]:
        return sorted(self._committed())

    def latest_committed(self, upto: int | None = None) -> int | None:
        """The newest committed version (at most ``upto``), checking folders newest first."""
        for version, name in reversed(self._folders()):
            if upto is not None and version > upto:
                continue
            if fs.is_committed(self.spark, f"{self.root}/{name}"):
                return version
        return None

    def is_version_committed(self, version: int) -> bool:
        prefix = f"{VERSION_PREFIX}{version}"
        return any(fs.is_committed(self.spark, f"{self.root}/{name}")
                   for v, name in self._folders() if v == version and name.split("-", 1)[0] == prefix)

    def is_labelled_committed(self, label: str) -> bool:
        """Whether a version committed under ``label`` exists, whatever its number."""
        return any(name.endswith(f"-{label}") and fs.is_committed(self.spark, f"{self.root}/{name}")
                   for _, name in self._folders())

    def exists(self) -> bool:
        return bool(self._committed())

    def next_version(self) -> int:
        """One above every version folder, committed or not, so a retry never reuses a stopped write."""
        folders = self._folders()
        return (folders[-1][0] + 1) if folders else 1

    def _reader(self):
        reader = self.spark.read
        return reader.schema(self.schema) if self.schema is not None else reader

    def read_version(self, version: int) -> DataFrame:
        for v, name in self._folders():
            if v == version and fs.is_committed(self.spark, f"{self.root}/{name}"):
                return self._reader().parquet(f"{self.root}/{name}")
        raise FileNotFoundError(f"version {version} under {self.root} is not committed")

    def read(self, upto: int | None = None) -> DataFrame:
        """The newest committed version (at most ``upto``); empty when there is none."""
        version = self.latest_committed(upto)
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            return self.spark.createDataFrame([], self.schema)
        return self.read_version(version)

    def committed_names(self) -> dict[int, str]:
        """Version -> folder name of its committed attempt."""
        return dict(self._committed())

    def commit(self, df: DataFrame, partition_by: list[str] | None = None,
               version: int | None = None, suffix: str | None = None) -> int:
        """Write ``df`` as a new version in one Spark write; returns its number.

        With an explicit ``version`` (a stream's batch number) the commit is
        idempotent: an already committed version is left alone, and a version whose
        earlier attempt stopped is written to a fresh attempt folder.
        """
        if version is None:
            version = self.next_version()
            path = self.path(version) + (f"-{suffix}" if suffix else "")
        elif self.is_version_committed(version):
            return version
        else:
            path = f"{self.path(version)}-{uuid.uuid4().hex[:12]}"
        # Names repeat within a file but not in a row: with room for all of them they are stored once.
        writer = df.write.mode("errorifexists").option("parquet.dictionary.page.size", DICTIONARY_BYTES)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return version


class HistoryStore:
    """The type 2 history kept as committed loads.

    Each load writes, partitioned by ``is_current``, every open version after the
    load and the versions the load closed. The history is then: the closed rows
    of the base table and of every committed load, plus the open rows of the
    newest committed load. Closed versions are written once and never rewritten.
    An optional base table (an existing history) is read but never written.
    """

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None):
        self.spark = spark
        self.loads = VersionedTable(spark, root, schemas.HISTORY)
        self.base_path = base_path

    def _base(self) -> DataFrame | None:
        if self.base_path is None:
            return None
        return (self.spark.read.parquet(self.base_path)
                .select(*[F.col(f.name).cast(f.dataType) for f in schemas.HISTORY.fields]))

    def read(self) -> DataFrame:
        names = self.loads.committed_names()
        committed = sorted(names)
        base = self._base()
        if not committed:
            return base if base is not None else self.spark.createDataFrame([], schemas.HISTORY)
        # A compacted load holds the whole history; earlier folders are not needed.
        full = [v for v in committed if names[v].endswith(COMPACTED_SUFFIX)]
        if full:
            committed = [v for v in committed if v >= full[-1]]
            base = None
        parts = [self.loads.read_version(v).where(~F.col("is_current")) for v in committed]
        parts.append(self.loads.read_version(committed[-1]).where(F.col("is_current")))
        if base is not None:
            parts.insert(0, base.where(~F.col("is_current")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*schemas.HISTORY_COLUMNS)

    def read_tail(self) -> DataFrame:
        """The newest committed load (or the base before any load).

        Loads only ever add later versions with larger ids, so this one folder holds
        every open version, the largest ``scd_id`` and the latest ``effective_from``.
        """
        newest = self.loads.latest_committed()
        if newest is not None:
            return self.loads.read_version(newest).select(*schemas.HISTORY_COLUMNS)
        base = self._base()
        return base if base is not None else self.spark.createDataFrame([], schemas.HISTORY)

    def read_current(self) -> DataFrame:
        """The open versions only, from the newest committed load."""
        return self.read_tail().where(F.col("is_current"))

    def compact(self) -> int:
        """Commit the whole history as one load, so later reads start from it.

        The folder is named as compacted before it is written, so it becomes a
        compacted load exactly when its commit marker appears; a stopped compaction
        is ignored like any other stopped write. Older folders are left in place.
        """
        return self.loads.commit(self.read(), partition_by=["is_current"],
                                 suffix=COMPACTED_SUFFIX.lstrip("-"))

    def commit_load(self, stored_part: DataFrame, version: int | None = None, label: str | None = None) -> int:
        """Commit one load; ``label`` marks it as the work of one stream batch."""
        return self.loads.commit(stored_part.select(*schemas.HISTORY_COLUMNS),
                                 partition_by=["is_current"], version=version, suffix=label)


class AuditLog:
    """Append-only audit events; each append is one small committed Spark write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self) -> DataFrame:
        if not fs.exists(self.spark, self.root):
            return self.spark.createDataFrame([], schemas.RUN_EVENTS)
        return self.spark.read.schema(schemas.RUN_EVENTS).parquet(self.root)

    def append(self, events: list[dict]) -> None:
        rows = [{f.name: e.get(f.name) for f in schemas.RUN_EVENTS.fields} for e in events]
        self.spark.createDataFrame(rows, schemas.RUN_EVENTS).coalesce(1).write.mode(
            "append").parquet(self.root)
