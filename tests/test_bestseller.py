"""One book may hold a tenth of all sales; no task may have to hold them all."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.operators import history, quality, star

# As for tables too large to broadcast, with partitions left as they are dealt.
LARGE_TABLES = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.shuffle.partitions": "16"}


@contextmanager
def settings(spark, values):
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture
def bundle(spark):
    """One book with 2,000 sales at as many instants, and a title recorded twice."""
    sales = spark.range(2000).select(
        *[(F.shiftright("id", 20) + 1).alias(c) for c in schemas.ID_COLUMNS], F.lit(100).alias("page_count"),
        F.timestamp_seconds(F.col("id") * 3600).cast("timestamp_ntz").alias("published_at"),
        F.lit(2).cast("bigint").alias("units_sold"), F.lit("9.50").cast(schemas.MONEY).alias("sales_amount"))
    names = {t: spark.createDataFrame([(1, "a")], f"{i} bigint, {n} string") for t, i, n in schemas.LOOKUPS}
    return {**names, "book_titles": names["book_titles"].union(names["book_titles"]), schemas.SALES_TABLE: sales}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_matches_of_a_bestseller_are_found_in_many_tasks(spark, bundle):
    with settings(spark, LARGE_TABLES):
        matched = quality.sale_matches(bundle[schemas.SALES_TABLE], bundle).withColumn("task", F.spark_partition_id())
        tasks = matched.groupBy("task").agg(F.count("*").alias("n"), F.min("matches").alias("lo"),
                                            F.max("matches").alias("hi")).collect()
    assert sum(t.n for t in tasks) == 2000 and {(t.lo, t.hi) for t in tasks} == {(2, 2)}
    assert len(tasks) >= 8 and max(t.n for t in tasks) < 1000


def test_gates_group_sales_by_pair_without_their_measures(spark, bundle):
    with settings(spark, LARGE_TABLES):
        counts = quality.gate_counts(bundle)
        grouped = [line for line in _plan(counts).splitlines() if "Aggregate(keys=[book_id" in line and "published_at" in line]
        found = counts.first()
    assert grouped and not [line for line in grouped if "units_sold" in line or "sales_amount" in line]
    assert (found["rows"], found.pairs, found.unique_key, found.output_grain, found.joined_rows) == (2000, 2000, 0, 2000, 4000)


def test_valid_sales_are_not_grouped_where_they_are_read(spark, bundle):
    sales = bundle[schemas.SALES_TABLE]
    with settings(spark, LARGE_TABLES):
        valid = quality.valid_sales(sales.union(sales.limit(1)))
        assert "Aggregate" not in _plan(valid)
        assert valid.count() == 1999


def test_wide_table_reads_sales_past_the_titles(spark, bundle):
    with settings(spark, LARGE_TABLES):
        wide = star.build_wide(bundle)
        assert "ShuffledHashJoin" in _plan(wide)
        assert wide.count() == 4000


def test_latest_sales_within_a_period(spark, bundle):
    by_month = bundle[schemas.SALES_TABLE].withColumn("month", F.month("published_at"))
    latest = star.latest_sales(by_month, within=("month",))
    assert latest.columns == by_month.columns
    assert {(r.month, r.published_at) for r in latest.collect()} == {
        (r.month, r.t) for r in by_month.groupBy("month").agg(F.max("published_at").alias("t")).collect()}


def test_sales_of_a_book_are_dealt_out_side_by_side(spark, bundle):
    hot = bundle[schemas.SALES_TABLE]
    others = hot.withColumn("book_id", F.pmod(F.hash("published_at"), F.lit(100)) + 2)
    with settings(spark, LARGE_TABLES):
        valid = quality.valid_sales_by_book(hot.union(others).union(hot.limit(1)))
        tasks = valid.groupBy("book_id", F.spark_partition_id().alias("task")).count().collect()
    assert sum(t["count"] for t in tasks) == 3999
    assert len([t for t in tasks if t.book_id == 1]) >= 4
    assert len([t for t in tasks if t.book_id != 1]) < 100 + 16


def test_base_sales_are_dealt_out_once(spark, bundle):
    """Titles are too many for a broadcast, unlike the sold books without one."""
    small = {t: bundle[t].hint("broadcast") for t in schemas.LOOKUP_TABLES[1:]}
    titles = spark.range(1, 100_000).select(F.col("id").alias("book_id"), F.lit("a").alias("title"))
    sales = bundle[schemas.SALES_TABLE]
    untitled = sales.limit(5).withColumn("book_id", F.lit(-1).cast("bigint"))
    with settings(spark, {**LARGE_TABLES, "spark.sql.autoBroadcastJoinThreshold": "100000"}):
        base = star.base_sales({**small, "book_titles": titles, schemas.SALES_TABLE: sales.union(untitled)})
        assert len(re.findall(r"(?<!Broadcast)Exchange (?:hash|range)partitioning", _plan(base))) == 1
        assert base.count() == 2000


def test_current_books_are_joined_where_they_were_grouped(spark, bundle):
    given = {"book_id": F.col("id"), "is_current": F.col("id") > 0}
    versions = spark.range(3).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
                                       for f in schemas.HISTORY.fields])
    with settings(spark, LARGE_TABLES):
        joined = history.current_book_dimension(versions).join(bundle["book_titles"].select("book_id"), "book_id")
        assert _plan(joined).count("Exchange hashpartitioning(book_id") == 2
