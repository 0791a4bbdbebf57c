"""Table outputs round-trip exactly; JDBC split predicates cover every row once."""

from __future__ import annotations

import os

import pytest
from helpers import duck, sf_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow import schemas
from dimflow.plans import warehouse
from dimflow.sources.csv_dialect import read_lookup_csv, write_lookup_csv
from dimflow.sources.jdbc import range_predicates


def test_csv_dialect_bytes(spark, tmp_dir):
    # Made-up names for the test, with Turkish letters and padding.
    df = spark.createDataFrame([(1, "Türkçe "), (2, "İspanyolca"), (3, None), (4, "")],
                               "language_id bigint, language string").coalesce(1)
    out = os.path.join(tmp_dir, "languages")
    write_lookup_csv(df, out)
    part = [f for f in os.listdir(out) if f.endswith(".csv")][0]
    raw = open(os.path.join(out, part), "rb").read()
    assert raw.startswith("\ufefflanguage_id;language\r\n".encode("utf-8"))
    assert "1;Türkçe \r\n".encode("utf-8") in raw and b'"' not in raw
    schema = T.StructType([T.StructField("language_id", T.LongType()),
                           T.StructField("language", T.StringType())])
    back = sorted(tuple(r) for r in read_lookup_csv(spark, out, schema).collect())
    assert back == [(1, "Türkçe "), (2, "İspanyolca"), (3, None), (4, None)]


def test_csv_dialect_fails_on_bad_id(spark, tmp_dir):
    bad = os.path.join(tmp_dir, "bad")
    os.makedirs(bad)
    # A deliberately malformed file made up for the test: its last id is not a number.
    with open(os.path.join(bad, "part.csv"), "wb") as fh:
        fh.write("\ufeffgenre_id;genre\r\n1;Roman\r\nx;Şiir".encode("utf-8"))
    schema = T.StructType([T.StructField("genre_id", T.LongType()),
                           T.StructField("genre", T.StringType())])
    with pytest.raises(Exception):
        read_lookup_csv(spark, bad, schema).collect()


@pytest.mark.parametrize("low,high,n", [(1, 100, 4), (5, 5, 3), (-10, 7, 5), (0, 3, 10)])
def test_range_predicates_cover_every_row_once(spark, low, high, n):
    values = [None, None] + list(range(low - 3, high + 4))
    df = spark.createDataFrame([(v,) for v in values], "book_id bigint")
    preds = range_predicates("book_id", low, high, n)
    total = 0
    for p in preds:
        total += df.where(p).count()
    assert total == len(values)
    hits = [sum(1 for p in preds if df.where(f"({p})").where(
        F.col("book_id").eqNullSafe(F.lit(v))).count()) for v in (None, low, high, low - 3, high + 3)]
    assert hits == [1, 1, 1, 1, 1]


def test_wide_load_reports_rows(spark, tmp_dir):
    from dimflow.plans.publish import load_wide_table
    from dimflow.sources.committed import VersionedTable
    from dimflow.sources.tables import read_bundle

    folder = sf_dir("odd")
    table = VersionedTable(spark, os.path.join(tmp_dir, "wide"), schemas.WIDE)
    report = load_wide_table(read_bundle(spark, folder), table)
    con = duck(folder)
    assert report.rows_read == con.execute("SELECT count(*) FROM book_sales").fetchone()[0]
    assert report.rows_written == con.execute(
        f"SELECT count(*) FROM ({warehouse.BUILD_WIDE_SALES_SQL})").fetchone()[0]
    assert table.read().count() == report.rows_written
