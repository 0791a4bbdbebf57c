"""A delivery changes the months that it touches; sales of other months stay where they are."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.plans.monthly_table import build_months, read_months, refresh_months


def _sales(spark, *rows):
    """Made-up sales of one book by day and units."""
    return spark.createDataFrame([(1, 1, 1, 1, 100, day, units) for day, units in rows],
                                 "book_id long, author_id long, genre_id long, language_id long, page_count int, "
                                 "published_at timestamp_ntz, units_sold long").withColumn(
        "sales_amount", F.lit("9.50").cast(schemas.MONEY)).select(*schemas.SALES.fieldNames())


@pytest.fixture
def names(spark):
    return {t: spark.createDataFrame([(1, "a")], f"{i} bigint, {n} string") for t, i, n in schemas.LOOKUPS}


def test_refresh_moves_only_sales_of_the_months_it_touches(spark, tmp_dir, names):
    january, february, other = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5), dt.datetime(2024, 2, 6)
    first, new = _sales(spark, (january, 1), (february, 2), (other, 3)), _sales(spark, (february, 4))
    build_months(spark, tmp_dir, {**names, schemas.SALES_TABLE: first})
    # Measures of January must not be needed any more.
    guarded = first.unionAll(new).withColumn("units_sold", F.when(
        F.month("published_at") == 1, F.raise_error(F.lit("read a month without changes")).cast("long"))
        .otherwise(F.col("units_sold")))
    arrived = {schemas.SALES_TABLE: new}
    bundle = {**names, schemas.SALES_TABLE: guarded}
    assert refresh_months(spark, tmp_dir, bundle, arrived) == [202402]
    left = read_months(spark, tmp_dir).orderBy("published_at").select("published_at", "units_sold").collect()
    assert [tuple(r) for r in left] == [(january, 1), (other, 3)]
    assert refresh_months(spark, tmp_dir, bundle, arrived) == []
