"""Column functions: price rounding, zone-free durations, digests and name keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from dimflow.functions import cleaning
from dimflow.functions.hashing import record_hash
from dimflow.functions.money import unit_price
from dimflow.functions.text import clean_name, match_key
from dimflow.functions.timestamps import whole_days_between, whole_seconds_between


def test_unit_price_rounds_half_away_from_zero(spark):
    rows = [
        (Decimal("100.00"), 4, Decimal("25.00")),
        (Decimal("10.00"), 3, Decimal("3.33")),
        (Decimal("20.00"), 3, Decimal("6.67")),
        (Decimal("0.05"), 2, Decimal("0.03")),
        (Decimal("-0.05"), 2, Decimal("-0.03")),
        (Decimal("0.05"), -2, Decimal("-0.03")),
        (Decimal("333.00"), 100, Decimal("3.33")),
        (Decimal("0.00"), 0, None),
        (Decimal("5.00"), 0, None),
        (None, 3, None),
        (Decimal("1.00"), 4_000_000_000_000_000_001, Decimal("0.00")),
    ]
    df = spark.createDataFrame([(a, u) for a, u, _ in rows], "a decimal(18,2), u bigint")
    got = [r.p for r in df.select(unit_price("a", "u").alias("p")).collect()]
    assert got == [p for _, _, p in rows]


def test_durations_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # Wall-clock values around the spring-forward night in Berlin.
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 3, 31, 3, 30)),
             (dt.datetime(2024, 3, 30, 2, 30), dt.datetime(2024, 3, 31, 2, 29, 59, 900000)),
             (dt.datetime(2024, 1, 1, 0, 0, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 500000))],
            "a timestamp_ntz, b timestamp_ntz")
        got = [(r.s, r.d) for r in df.select(whole_seconds_between("a", "b").alias("s"),
                                             whole_days_between("a", "b").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(7200, 0), (86399, 0), (0, 0)]


def test_record_hash_vectors(spark):
    # Made-up catalogue values for the test.
    df = spark.createDataFrame(
        [("Öykü", "Ada Işık", "Roman", "Türkçe", Decimal("25.00")),
         ("Öykü", None, "Roman", "Türkçe", None)],
        "title string, author string, genre string, language string, unit_price decimal(12,2)")
    cols = ("title", "author", "genre", "language", "unit_price")
    got = df.select(record_hash(*cols).alias("m"), record_hash(*cols, algorithm="sha256").alias("s")).collect()
    assert got[0].m == "0828d90b6267a9befc72ba04dc8d5c82"
    assert got[0].s == "fd4fdef749e87bded920a4c43c936cc27c1c604ea1733fac05f1c6fd7135f5e6"
    assert got[1].m == "d2f0a96e6eeb1f8423d7f1d15e8f50df"


def test_name_keys(spark):
    # Made-up names: padding, Turkish capitals, and a decomposed capital I with dot above.
    names = ["  Ada  Işık ", "ADA IŞIK", "I\u0307stanbul", "\u0130stanbul", "", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(clean_name("n").alias("c"), match_key("n").alias("k")).collect()
    assert got[0].c == "Ada Işık"
    assert got[0].k == got[1].k == "ada ışık"
    assert got[2].c == "\u0130stanbul"
    assert got[2].k == got[3].k == "istanbul"
    assert got[4].c is None and got[5].c is None
    assert df.select(clean_name(clean_name("n")).alias("c")).collect() == \
        df.select(clean_name("n").alias("c")).collect()


def test_line_ends_and_rounding_of_delivered_numbers(spark):
    rows = [("1.234,50", "1.2349999999", "12"), ("1.234,50\r", "1.235", "1.0000001"), ("1.234,50\n", "x", "7\n")]
    got = spark.createDataFrame(rows, "a string, b string, c string").select(
        cleaning.parse_turkish_decimal("a"), cleaning.coerce_money("b"), cleaning.coerce_whole_number("c"),
        cleaning.parse_integer("c")).collect()
    assert [r[0] for r in got] == [Decimal("1234.50"), None, None]
    assert [r[1] for r in got] == [Decimal("1.23"), Decimal("1.24"), None]
    assert [r[2] for r in got][:2] == [12, None]
    assert [r[3] for r in got] == [12, None, None]
