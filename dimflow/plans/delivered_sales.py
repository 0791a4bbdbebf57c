"""Delivered point-of-sale lines taken all the way into an analytics table by book and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow import schemas
from dimflow.functions.money import unit_price
from dimflow.operators import feed as fd
from dimflow.operators.star import join_star
from dimflow.plans.feed_jobs import KEPT_FEED_CTE
from dimflow.plans.monthly_table import read_months, replace_sales
from dimflow.plans.publish import read_release, release, released
from dimflow.plans.sql_fragments import unit_price_sql
from dimflow.session import materialize, stage, work_dir
from dimflow.sources.tables import read_feed, read_table

DAILY_WIDE = T.StructType([T.StructField(f.name, schemas.TOTAL if f.name == "sales_amount" else f.dataType)
                           for f in schemas.WIDE.fields])


def daily_sales(lines: DataFrame) -> DataFrame:
    """Units and revenue per combination of ids and calendar date, dated to its midnight."""
    day = F.to_date("published_at").cast("timestamp_ntz")
    return (lines.groupBy(*schemas.ID_COLUMNS, day.alias("published_at"))
            .agg(F.sum("units_sold").alias("units_sold"), F.sum("sales_amount").cast(schemas.TOTAL).alias("sales_amount")))


def named_days(days: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Daily sales with the names of their ids and the average price of the day."""
    return join_star(days, lookups).select(
        "book_id", "title", "author", "genre", "language", "published_at",
        F.year("published_at").alias("pub_year"), F.month("published_at").alias("pub_month"),
        "units_sold", "sales_amount", unit_price().alias("unit_price"))


def take_in(spark: SparkSession, place: str, delivered: DataFrame, lookups: dict[str, DataFrame]) -> list[int]:
    """Take in delivered lines; returns the months of the analytics table that changed.

    Lines that an earlier delivery brought are left out. The others are stored under
    ``place`` as sales or, with reasons, as quarantine, in one release. Then the days that
    the delivery has lines of are summed again from all stored sales. A stop in between is
    mended by taking the same delivery in again; otherwise that changes nothing.
    """
    cleaned = stage(fd.clean_feed(delivered), "delivered_lines")
    stored = read_release(spark, place) if released(spark, place) else {}
    new = cleaned
    for table in stored.values():
        new = new.join(table.select(*fd.LINE_KEY), list(fd.LINE_KEY), "left_anti")
    new = stage(new, "new_lines")
    if not new.isEmpty():
        release(spark, place, {}, added={"sales": fd.kept_lines(new), "quarantine": fd.rejected_lines(new)})
    date = F.to_date("published_at")
    days = materialize(fd.kept_lines(cleaned).select("book_id", date.alias("day")).distinct())
    sales = read_release(spark, place)["sales"].withColumn("day", date).join(days, ["book_id", "day"], "left_semi")
    rows = stage(named_days(daily_sales(sales), lookups), "changed_days")
    pairs = days.select("book_id", F.col("day").cast("timestamp_ntz").alias("published_at"))
    return replace_sales(spark, f"{place}/analytics", pairs, rows)


def load_delivered_sales(spark: SparkSession, folder: str, period: str = "year") -> DataFrame:
    """Take in the feed's deliveries by time, those of one ``period`` together, and read the analytics table back.

    The result is the same for any period, down to single deliveries.
    """
    place = work_dir(spark, "delivered_sales")
    lookups = {table: read_table(spark, folder, table) for table in schemas.LOOKUP_TABLES}
    feed = read_feed(spark, folder)
    start = F.date_trunc(period, "loaded_at").cast("timestamp_ntz")
    for row in sorted(feed.select(start.alias("start")).distinct().collect()):
        take_in(spark, place, feed.where(start == F.lit(row.start).cast("timestamp_ntz")), lookups)
    return read_months(spark, f"{place}/analytics", DAILY_WIDE)


LOAD_DELIVERED_SALES_SQL = "WITH " + KEPT_FEED_CTE + f""",
days AS (
  SELECT book_id, author_id, genre_id, language_id, date_trunc('day', published_at)::TIMESTAMP AS published_at,
         sum(units_sold)::BIGINT AS units_sold, sum(sales_amount)::DECIMAL(28,2) AS sales_amount
  FROM kept GROUP BY ALL
)
SELECT d.book_id, title, author, genre, language, published_at, year(published_at)::INTEGER AS pub_year,
       month(published_at)::INTEGER AS pub_month, units_sold, sales_amount,
       {unit_price_sql()} AS unit_price
FROM days d JOIN book_titles USING (book_id) JOIN author_names USING (author_id)
JOIN genre_names USING (genre_id) JOIN language_names USING (language_id)"""
