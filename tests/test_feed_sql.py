"""Feed jobs equal the SQL statements of their results; the parsers follow the documented examples."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from helpers import assert_same_rows, duck, sf_dir
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.functions.cleaning import clean_text, parse_day_first_timestamp, parse_turkish_decimal
from dimflow.plans import feed_jobs as f
from dimflow.plans.publish import read_release

CASES = [
    (f.ingest_sales_feed, f.INGEST_SALES_FEED_SQL),
    (f.reprocess_feed_quarantine, f.REPROCESS_FEED_QUARANTINE_SQL),
    (f.clean_feed_dates, f.CLEAN_FEED_DATES_SQL),
    (f.clean_feed_amounts, f.CLEAN_FEED_AMOUNTS_SQL),
    (f.feed_file_summary, f.FEED_FILE_SUMMARY_SQL),
    (f.late_feed_rows, f.LATE_FEED_ROWS_SQL),
    (f.dedupe_feed_rows, f.DEDUPE_FEED_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = sf_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


DATES = [
    ("15.08.2019", dt.datetime(2019, 8, 15)),
    ("5.8.2019", dt.datetime(2019, 8, 5)),
    ("05.08.2024", dt.datetime(2024, 8, 5)),
    (" 27.06.2024 01:36 ", dt.datetime(2024, 6, 27, 1, 36)),
    ("2024-02-29", dt.datetime(2024, 2, 29)),
    ("31.02.2019", None),
    ("15.08.2019 x", None),
    ("2024-2-29", None),
    ("", None),
]

AMOUNTS = [
    ("2.207,50", Decimal("2207.50")),
    ("2207,5", Decimal("2207.50")),
    ("2.207", Decimal("2207.00")),
    ("-1.000,00", Decimal("-1000.00")),
    ("1.234.567,89", Decimal("1234567.89")),
    (" 350 ", Decimal("350.00")),
    ("0,005", Decimal("0.01")),
    ("-0,005", Decimal("-0.01")),
    ("1,004999", Decimal("1.00")),
    ("2,207.50", None),
    ("22.07", None),
    ("1234.50", None),
    ("abc", None),
    ("", None),
]


def test_day_first_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = dict(df.select("t", parse_day_first_timestamp(clean_text("t")).alias("v")).collect())
    assert got == dict(DATES)


def test_turkish_amounts(spark):
    df = spark.createDataFrame([(t,) for t, _ in AMOUNTS], "t string")
    got = dict(df.select("t", parse_turkish_decimal(clean_text("t")).alias("v")).collect())
    assert got == dict(AMOUNTS)


def test_parsers_match_a_text_twice_at_most(spark):
    typed = spark.range(1).select(F.col("id").cast("string").alias("t"))
    for parse in (parse_day_first_timestamp, parse_turkish_decimal):
        plan = typed.select(parse("t").alias("v"))._jdf.queryExecution().optimizedPlan().toString().lower()
        assert plan.count("rlike(") + plan.count("regexp_") + plan.count(" rlike ") in (1, 2)


def test_quarantined_lines_are_recovered_once(spark, tmp_dir):
    # Made-up lines: amounts as text, the last with an impossible date too.
    amounts = ["1.234,50", "1,234.50", "1234.505", "-1.50", "abc", None, "7.5"]
    lines = [("f", k, dt.datetime(2024, 5, 2), "1", "1", "1", "1", "9", "31.02.2024" if k == 6 else "01.05.2024", "2", a)
             for k, a in enumerate(amounts)]
    f.ingest_feed(spark, spark.createDataFrame(lines, schemas.FEED), tmp_dir)
    assert [r.line_no for r in f.recover_quarantined(spark, tmp_dir).orderBy("line_no").collect()] == [1, 2]
    assert f.recover_quarantined(spark, tmp_dir).count() == 0
    tables = read_release(spark, tmp_dir)
    assert sorted((r.line_no, str(r.sales_amount)) for r in tables["sales"].collect()) == [
        (0, "1234.50"), (1, "1234.50"), (2, "1234.51")]
    assert {r.line_no: r.reasons for r in tables["quarantine"].collect()} == {
        3: ["negative_amount"], 4: ["bad_amount"], 5: ["bad_amount"], 6: ["bad_published_at"]}
