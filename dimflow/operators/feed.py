"""The delivered point-of-sale feed: duplicate removal, typing, validity and quarantine.

A file line (file_name, line_no) can arrive several times: exact copies within one
delivery and re-deliveries later. The earliest delivery wins. Reducing the copies
is a grouped ``min`` over a struct led by ``loaded_at``, combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.functions.cleaning import (
    clean_text, parse_day_first_timestamp, parse_integer, parse_turkish_decimal,
)
from dimflow.functions.timestamps import micros_between, whole_days_between

LINE_KEY = ("file_name", "line_no")

FEED_REASONS = (
    "bad_book_id", "bad_author_id", "bad_genre_id", "bad_language_id",
    "bad_published_at", "bad_units", "bad_amount", "negative_units", "negative_amount",
)


def earliest_delivery(feed: DataFrame) -> DataFrame:
    """One row per file line: its earliest delivery."""
    texts = [c for c in feed.columns if c not in LINE_KEY + ("loaded_at",)]
    best = F.min(F.struct("loaded_at", *texts))
    return (feed.groupBy(*LINE_KEY).agg(best.alias("__b"))
            .select(*LINE_KEY, "__b.loaded_at", *[F.col(f"__b.{c}").alias(c) for c in texts]))


def type_lines(lines: DataFrame, parse_amount: Callable[[Column], Column] = parse_turkish_decimal) -> DataFrame:
    """Typed sales columns from the delivered text; unparseable values become null.

    The text itself stays with the line as ``delivered``, so a rejected line can be judged again.
    """
    return lines.select(
        *LINE_KEY, "loaded_at",
        *[parse_integer(clean_text(c)).alias(c) for c in schemas.ID_COLUMNS],
        parse_integer(clean_text("page_count"), "int").alias("page_count"),
        parse_day_first_timestamp(clean_text("published_text")).alias("published_at"),
        parse_integer(clean_text("units_text")).alias("units_sold"),
        parse_amount(clean_text("amount_text")).alias("sales_amount"),
        F.struct(*schemas.FEED_TEXT_COLUMNS).alias("delivered"),
    )


def with_feed_reasons(typed: DataFrame) -> DataFrame:
    """Adds ``reasons``: why a typed line cannot be kept (empty when it can)."""
    conds = {f"bad_{c}": F.col(c).isNull() for c in schemas.ID_COLUMNS}
    conds.update({
        "bad_published_at": F.col("published_at").isNull(),
        "bad_units": F.col("units_sold").isNull(),
        "bad_amount": F.col("sales_amount").isNull(),
        "negative_units": F.coalesce(F.col("units_sold") < 0, F.lit(False)),
        "negative_amount": F.coalesce(F.col("sales_amount") < 0, F.lit(False)),
    })
    reasons = F.array_compact(F.array(*[F.when(conds[r], F.lit(r)) for r in FEED_REASONS]))
    return typed.withColumn("reasons", reasons)


def clean_feed(feed: DataFrame) -> DataFrame:
    """Every file line once (earliest delivery), typed, with its rejection reasons."""
    return with_feed_reasons(type_lines(earliest_delivery(feed)))


def judge_again(rejected: DataFrame, parse_amount: Callable[[Column], Column]) -> DataFrame:
    """Rejected lines typed from their delivered text once more, with new reasons."""
    return with_feed_reasons(type_lines(rejected.select(*LINE_KEY, "loaded_at", "delivered.*"), parse_amount))


def kept_lines(cleaned: DataFrame) -> DataFrame:
    """Typed lines without a rejection reason, in the typed sales layout."""
    return cleaned.where(F.size("reasons") == 0).select(*schemas.TYPED_FEED.fieldNames())


def rejected_lines(cleaned: DataFrame) -> DataFrame:
    """Typed lines with at least one rejection reason, reasons included."""
    return cleaned.where(F.size("reasons") > 0)


def clean_dates(feed: DataFrame) -> DataFrame:
    """Each distinct delivered date text with its parsed timestamp (null when not a date)."""
    texts = feed.where(F.col("published_text").isNotNull()).select("published_text").distinct()
    return texts.withColumn("published_at",
                            parse_day_first_timestamp(clean_text("published_text")))


def clean_amounts(feed: DataFrame) -> DataFrame:
    """Each distinct delivered amount text with its parsed decimal (null when it does not fit)."""
    texts = feed.where(F.col("amount_text").isNotNull()).select("amount_text").distinct()
    return texts.withColumn("sales_amount", parse_turkish_decimal(clean_text("amount_text")))


def file_summary(feed: DataFrame, kept: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct lines, lines kept and rejected, delivery times."""
    per_file = feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("line_no").alias("lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    kept_per_file = kept.groupBy("file_name").agg(F.count(F.lit(1)).alias("kept"))
    joined = per_file.join(kept_per_file, "file_name", "left")
    kept_col = F.coalesce(F.col("kept"), F.lit(0)).cast("bigint")
    return joined.select("file_name", "n_rows", "lines", kept_col.alias("kept"),
                         (F.col("lines") - kept_col).alias("rejected"),
                         "first_loaded_at", "last_loaded_at")


def late_lines(kept: DataFrame, max_delay_seconds: int = 7 * 86400) -> DataFrame:
    """Kept lines delivered more than ``max_delay_seconds`` after their sale, with whole days late."""
    delay = micros_between("published_at", "loaded_at")
    return (kept.where(delay > F.lit(max_delay_seconds * 1_000_000))
            .select(*LINE_KEY, "published_at", "loaded_at",
                    whole_days_between("published_at", "loaded_at").cast("int").alias("delay_days")))


def repeated_lines(feed: DataFrame) -> DataFrame:
    """File lines received more than once; ``same_text`` when every copy agrees (nulls equal)."""
    texts = [F.col(c) for c in schemas.FEED_TEXT_COLUMNS]
    return (feed.groupBy(*LINE_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("loaded_at").alias("deliveries"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.count_distinct(F.struct(*texts)).alias("__variants"))
            .where(F.col("copies") >= 2)
            .select(*LINE_KEY, "copies", "deliveries", "first_loaded_at",
                    (F.col("__variants") == 1).alias("same_text")))

