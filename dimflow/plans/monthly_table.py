"""Sales tables stored by month of publication, kept up to date a few months at a time.

A month is a folder of files. The table is a list of such folders, written after the
files it names, so readers see a change as a whole and a stopped one not at all. Months
that keep their rows keep their files.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow import schemas
from dimflow.operators import star
from dimflow.plans.exports import write_partitioned_by_month
from dimflow.session import materialize, stage
from dimflow.sources import fs
from dimflow.sources.committed import VersionedTable

log = logging.getLogger(__name__)

MONTHS = T.StructType([T.StructField("month", T.IntegerType()), T.StructField("folder", T.StringType())])


def _month(year: Column, month: Column) -> Column:
    return (year * 100 + month).cast("int")


def _months_of(pairs: DataFrame) -> list[int]:
    """The months in which ``pairs`` lie, as yyyyMM."""
    month = _month(F.year("published_at"), F.month("published_at"))
    return [r[0] for r in pairs.select(month).distinct().collect()]


def _listed(spark: SparkSession, place: str) -> VersionedTable:
    return VersionedTable(spark, f"{place}/months", MONTHS)


def month_folders(spark: SparkSession, place: str) -> dict[int, str]:
    """The stored months, as yyyyMM, with their folders."""
    return dict(map(tuple, _listed(spark, place).read().collect()))


def read_months(spark: SparkSession, place: str, schema: T.StructType = schemas.WIDE,
                months: list[int] | None = None) -> DataFrame:
    """The table under ``place``, or only some of its months."""
    folders = [f"{place}/{folder}" for month, folder in month_folders(spark, place).items()
               if months is None or month in months]
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{place}/files").parquet(*folders)
            .select(*schema.fieldNames()))


def _write_months(spark: SparkSession, place: str, rows: DataFrame, others: dict[int, str]) -> None:
    """Write the months of ``rows`` and list them together with ``others``."""
    written = f"files/write=w{uuid.uuid4().hex[:12]}"
    write_partitioned_by_month(rows, f"{place}/{written}")
    found = dict(others)
    for year in fs.child_dirs(spark, f"{place}/{written}"):
        for month in fs.child_dirs(spark, f"{place}/{written}/{year}"):
            found[int(year.split("=")[1]) * 100 + int(month.split("=")[1])] = f"{written}/{year}/{month}"
    _listed(spark, place).commit(spark.createDataFrame(sorted(found.items()), MONTHS).coalesce(1))


def build_months(spark: SparkSession, place: str, bundle: dict[str, DataFrame]) -> None:
    """Store the whole wide table under ``place``."""
    _write_months(spark, place, star.build_wide(bundle), {})


def replace_sales(spark: SparkSession, place: str, pairs: DataFrame, rows: DataFrame) -> list[int]:
    """Replace all stored rows of the (book_id, published_at) ``pairs`` by ``rows``; returns the months that changed.

    Only months that gain or lose a row are written again. If none does, nothing is written,
    so a repeated call changes nothing.
    """
    keys = list(schemas.GRAIN)
    listed = _months_of(pairs)
    stored = read_months(spark, place, rows.schema, listed)
    # Most pairs of a delivery are new. The few that have stored rows tell which rows to compare and which to drop.
    known = stage(stored.select(*keys).join(pairs, keys, "left_semi").distinct(), "known_pairs")
    changes = (rows.join(known, keys, "left_semi").withColumn("n", F.lit(1))
               .unionByName(stored.join(known, keys, "left_semi").withColumn("n", F.lit(-1)))
               .groupBy(*rows.columns).agg(F.sum("n").alias("n")).where("n != 0"))
    month = _month(F.col("pub_year"), F.col("pub_month"))
    added = rows.join(known, keys, "left_anti")
    changed = sorted(r[0] for r in added.select(month).unionAll(changes.select(month)).distinct().collect())
    if changed:
        stays = read_months(spark, place, rows.schema, changed).join(known, keys, "left_anti")
        others = {m: f for m, f in month_folders(spark, place).items() if m not in changed}
        _write_months(spark, place, stays.unionByName(rows.where(month.isin(changed))), others)
    log.info("%d of %d months looked at under %s were written again", len(changed), len(listed), place)
    return changed


def touched_pairs(bundle: dict[str, DataFrame], arrived: dict[str, DataFrame]) -> DataFrame:
    """(book_id, published_at) of the sales that arrived, and of those whose lookup rows did."""
    sales = bundle[schemas.SALES_TABLE]
    parts = [arrived[schemas.SALES_TABLE]] if schemas.SALES_TABLE in arrived else []
    parts += [sales.join(arrived[table].select(id_col), id_col, "left_semi")
              for table, id_col, _ in schemas.LOOKUPS if table in arrived]
    pairs = sales.select(*schemas.GRAIN).limit(0)
    for part in parts:
        pairs = pairs.unionByName(part.select(*schemas.GRAIN))
    return pairs.dropna().distinct()


def refresh_months(spark: SparkSession, place: str, bundle: dict[str, DataFrame],
                   arrived: dict[str, DataFrame]) -> list[int]:
    """Bring the wide table under ``place`` up to date with a delivery; returns the months that changed.

    ``bundle`` holds the complete inputs and ``arrived``, by table, the rows among them that
    are new. A sale can enter the table, or leave it because its pair is now repeated; older
    sales enter it when a name they lacked arrives.
    """
    pairs = materialize(touched_pairs(bundle, arrived))
    near = _month(F.year("published_at"), F.month("published_at")).isin(_months_of(pairs))
    sales = bundle[schemas.SALES_TABLE].where(near).join(pairs, list(schemas.GRAIN), "left_semi")
    rebuilt = stage(star.build_wide({**bundle, schemas.SALES_TABLE: sales}), "rebuilt_sales")
    return replace_sales(spark, place, pairs, rebuilt)
