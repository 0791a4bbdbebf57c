"""Typed schemas of every table the warehouse load reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(12, 2)
TOTAL = T.DecimalType(28, 2)

# Column roles of the sales fact.
SALES_TABLE = "book_sales"
LOOKUP_TABLES = ("book_titles", "author_names", "genre_names", "language_names")
BUNDLE_TABLES = (SALES_TABLE,) + LOOKUP_TABLES
ID_COLUMNS = ("book_id", "author_id", "genre_id", "language_id")
GRAIN = ("book_id", "published_at")
MEASURES = ("units_sold", "sales_amount")

# (lookup table, its id column, its name column) in join order of the star.
LOOKUPS = (
    ("book_titles", "book_id", "title"),
    ("author_names", "author_id", "author"),
    ("genre_names", "genre_id", "genre"),
    ("language_names", "language_id", "language"),
)

REQUIRED_COLUMNS = {
    "book_titles": ("book_id", "title"),
    "book_sales": (
        "book_id", "author_id", "genre_id", "language_id",
        "page_count", "published_at", "units_sold", "sales_amount",
    ),
}

# The four descriptive columns and the price tracked by the book dimension.
TRACKED = ("title", "author", "genre", "language", "unit_price")

SALES = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("genre_id", T.LongType()),
    T.StructField("language_id", T.LongType()),
    T.StructField("page_count", T.IntegerType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("sales_amount", MONEY),
])

WIDE = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("pub_year", T.IntegerType()),
    T.StructField("pub_month", T.IntegerType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("sales_amount", MONEY),
    T.StructField("unit_price", PRICE),
])

HISTORY = T.StructType([
    T.StructField("scd_id", T.LongType()),
    T.StructField("book_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("unit_price", PRICE),
    T.StructField("record_hash", T.StringType()),
    T.StructField("effective_from", T.TimestampNTZType()),
    T.StructField("effective_to", T.TimestampNTZType()),
    T.StructField("is_current", T.BooleanType()),
])
HISTORY_COLUMNS = tuple(HISTORY.fieldNames())

SNAPSHOT = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("unit_price", PRICE),
    T.StructField("record_hash", T.StringType()),
])

RUN_COUNTS = (
    "extract_rows", "transform_rows", "scd_new_count", "scd_changed_count", "scd_inserted_count",
)

RUN_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("fail_stage", T.StringType()),
    T.StructField("error_message", T.StringType()),
] + [T.StructField(c, T.LongType()) for c in RUN_COUNTS])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("duration_sec", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("fail_stage", T.StringType()),
    T.StructField("error_message", T.StringType()),
] + [T.StructField(c, T.LongType()) for c in RUN_COUNTS])

FEED_TEXT_COLUMNS = (
    "book_id", "author_id", "genre_id", "language_id", "page_count",
    "published_text", "units_text", "amount_text",
)

# The delivered point-of-sale lines, every data field as received text.
FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
] + [T.StructField(c, T.StringType()) for c in FEED_TEXT_COLUMNS])

TYPED_FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
] + list(SALES.fields))

DIM_DATE = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

FACT_SALES = T.StructType([
    T.StructField("book_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("sales_amount", MONEY),
    T.StructField("quantity", T.LongType()),
])
