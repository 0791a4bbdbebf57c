"""The star: the wide analysis table, the sales fact and the date dimension.

Joins are plain equi-joins; the planner broadcasts a lookup only when its measured
size is under the broadcast threshold and otherwise shuffles, and adaptive
execution splits the partition of a hot book or author. Only the build of the whole
wide table always deals its sales out by book, also for few titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.functions.money import unit_price
from dimflow.operators.quality import valid_sales, valid_sales_by_book
from dimflow.session import stage


def _lookup(lookups: dict[str, DataFrame], table: str, id_col: str, name_col: str) -> DataFrame:
    return lookups[table].select(id_col, name_col)


def join_star(sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Inner joins to the four lookups; unmatched rows drop out, repeated ids fan out.

    Titles, the largest lookup, are joined first: the sales that are dealt out for it
    carry ids and no names yet.
    """
    out = sales
    for table, id_col, name_col in schemas.LOOKUPS:
        out = out.join(_lookup(lookups, table, id_col, name_col), id_col, "inner")
    return out


def date_id(ts: str | Column) -> Column:
    """yyyyMMdd of a timestamp as an integer."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def project_wide(joined: DataFrame) -> DataFrame:
    """The 11 wide columns in order, with calendar parts and the unit price derived."""
    return joined.select(
        F.col("book_id").cast("bigint"),
        "title", "author", "genre", "language", "published_at",
        F.year("published_at").cast("int").alias("pub_year"),
        F.month("published_at").cast("int").alias("pub_month"),
        F.col("units_sold").cast("bigint"),
        F.col("sales_amount").cast(schemas.MONEY),
        unit_price().alias("unit_price"),
    )


def unsorted_titles(bundle: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """``bundle`` for joins of all sales: a bestseller's meet its title in one place, read past it and not sorted."""
    return {**bundle, "book_titles": bundle["book_titles"].hint("shuffle_hash")}


def build_wide(bundle: dict[str, DataFrame], valid: DataFrame | None = None) -> DataFrame:
    """Valid sales joined to their lookups: one row per valid sale and lookup match.

    ``valid`` may carry the already validated sales rows, so a caller that flagged
    the rows once does not repeat the uniqueness shuffle.
    """
    if valid is None:
        valid = valid_sales(bundle[schemas.SALES_TABLE].select(*schemas.SALES.fieldNames()))
        bundle = unsorted_titles(bundle)
    return project_wide(join_star(valid, bundle))


def latest_sales(sales: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The latest of the sales that share all ids, and the columns ``within``.

    Such sales match the same lookup rows, so a book's latest wide row comes from one of
    these. Taken before the lookup joins, they keep a bestseller's sales out of one task.
    """
    keys = (*schemas.ID_COLUMNS, *within)
    others = [c for c in sales.columns if c not in (*keys, "published_at")]
    return (sales.groupBy(*keys)
            .agg(F.max("published_at").alias("published_at"), *[F.max_by(c, "published_at").alias(c) for c in others])
            .select(*sales.columns))


def untitled_books(bundle: dict[str, DataFrame]) -> DataFrame:
    """Sold books without a title, written out so that joins know how few they are."""
    sold = bundle[schemas.SALES_TABLE].select("book_id").where(F.col("book_id").isNotNull()).distinct()
    return stage(sold.join(bundle["book_titles"].select("book_id"), "book_id", "left_anti"), "untitled_books")


def base_sales(bundle: dict[str, DataFrame]) -> DataFrame:
    """Valid sales with at least one row in every lookup, each sale once (no fan-out).

    Titles are too many to send to every task, but the sold books without one are few:
    leaving those out spares dealing out all sales by book.
    """
    out = valid_sales_by_book(bundle[schemas.SALES_TABLE].select(*schemas.SALES.fieldNames()))
    for table, id_col, _ in reversed(schemas.LOOKUPS):
        if table != "book_titles":
            out = out.join(bundle[table].select(id_col), id_col, "left_semi")
    return out.join(untitled_books(bundle), "book_id", "left_anti").select(*schemas.SALES.fieldNames())


def fact_rows(sales: DataFrame) -> DataFrame:
    """Each sale with its date key, amount and quantity."""
    return sales.select("book_id", date_id("published_at").alias("date_id"), "sales_amount",
                        F.col("units_sold").alias("quantity"))


def build_fact_sales(bundle: dict[str, DataFrame]) -> DataFrame:
    """The sales fact: one row per base sale."""
    return fact_rows(base_sales(bundle))


def build_dim_date(sales: DataFrame) -> DataFrame:
    """One row per calendar date of ``published_at`` in the wide table or in base sales."""
    day = F.to_date("published_at")
    return (sales.select(day.alias("d")).distinct()
            .select(date_id(F.col("d")).alias("date_id"),
                    F.year("d").cast("int").alias("year"),
                    F.month("d").cast("int").alias("month"),
                    F.dayofmonth("d").cast("int").alias("day")))


def derive_unit_price(sales: DataFrame) -> DataFrame:
    """Unit price of every sales row with both measures present."""
    return (sales.where(F.col("units_sold").isNotNull() & F.col("sales_amount").isNotNull())
            .select("book_id", "published_at", "units_sold", "sales_amount",
                    unit_price().alias("unit_price")))
