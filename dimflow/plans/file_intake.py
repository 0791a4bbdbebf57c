"""The load from files: the exported tables are typed, checked and joined into the wide table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow import schemas
from dimflow.operators import quality, star
from dimflow.sources.committed import VersionedTable
from dimflow.sources.tables import read_csv_bundle

log = logging.getLogger(__name__)

JUDGED = T.StructType([*schemas.SALES.fields, T.StructField("reasons", T.ArrayType(T.StringType()))])


@dataclass
class IntakeTables:
    """Where a load from files leaves its tables: the typed extract with reasons, the rejected rows and the wide table."""

    sales: VersionedTable
    quarantine: VersionedTable
    wide: VersionedTable

    @staticmethod
    def under(spark: SparkSession, place: str) -> IntakeTables:
        return IntakeTables(VersionedTable(spark, f"{place}/book_sales", JUDGED),
                            VersionedTable(spark, f"{place}/sales_quarantine"),
                            VersionedTable(spark, f"{place}/wide", schemas.WIDE))


def load_files(spark: SparkSession, exports: str, place: str) -> IntakeTables:
    """Load the five exported files in ``exports`` into tables under ``place``.

    The sales text is parsed and judged once and kept as a typed table; a malformed file stops the load
    there, before anything else is written. Rows that break a rule go to quarantine with
    their reasons, the others are joined with the lookups.
    """
    tables = IntakeTables.under(spark, place)
    bundle = read_csv_bundle(spark, exports)
    tables.sales.commit(quality.with_reasons_in_one_pass(bundle[schemas.SALES_TABLE]))
    judged = tables.sales.read()
    tables.quarantine.commit(judged.where(F.size("reasons") > 0))
    valid = judged.where(F.size("reasons") == 0).drop("reasons")
    version = tables.wide.commit(star.build_wide(star.unsorted_titles(bundle), valid))
    log.info("files in %s loaded into %s (version %d of the wide table)", exports, place, version)
    return tables
