"""Semicolon CSV: UTF-8 with a byte-order mark, a header line, ``;`` separators and CRLF line ends.

Lookups are exchanged without quoting. Exports of other systems quote fields that hold a
separator, a quote or a line end; ``read_exported_csv`` reads those.

Spark writes one file per partition, each a complete file in the dialect. Spark's
writer ends every line, the last one included, with the separator; readers of the
dialect accept that final CRLF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOM = "\ufeff"
SEPARATOR = ";"
LINE_END = "\r\n"


def write_lookup_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` in the dialect; text is written exactly as stored (no trimming, no quoting)."""
    first = df.columns[0]
    marked = df.withColumnRenamed(first, BOM + first)
    (marked.write.mode("errorifexists")
     .option("sep", SEPARATOR).option("header", True).option("lineSep", LINE_END)
     .option("encoding", "UTF-8").option("quote", "\u0000").option("escapeQuotes", False)
     .option("quoteAll", False).option("emptyValue", "").option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read dialect files with a declared schema; a malformed line fails the read.

    The header line (with its byte-order mark) is skipped; empty fields read as null.
    """
    return (spark.read.schema(schema)
            .option("sep", SEPARATOR).option("header", True).option("encoding", "UTF-8")
            .option("quote", "\u0000").option("mode", "FAILFAST").option("nullValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool) -> DataFrame:
    """Read exported files whose fields may be quoted, a quote in them doubled.

    The header must name the schema's columns in order, and every line must have a field
    for each; otherwise the read fails. Empty fields are null, spaces are kept. Line ends
    in quoted text need ``multi_line``, which reads a file in one task; they come back as
    line feeds. Without it large files are split.
    """
    return (spark.read.schema(schema).options(
        sep=SEPARATOR, header=True, enforceSchema=False, mode="FAILFAST", quote='"', escape='"',
        nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        # All fields are parsed even if a query needs few, so no malformed line passes unseen.
        columnPruning=False, multiLine=multi_line).csv(path))
