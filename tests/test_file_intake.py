"""The load from exported files, over small files written here byte by byte."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from dimflow.operators import quality
from dimflow.plans.file_intake import load_files

HEADER = "book_id;author_id;genre_id;language_id;page_count;published_at;units_sold;sales_amount"
# Made-up exports for the test: names with separators, quotes and line ends; sales with values of other forms.
FILES = {
    "book_titles": 'book_id;title\r\n1;"Kürk; ""Mantolu""\nMadonna"\r\n2; Çalıkuşu \r\n3;\r\n',
    "author_names": "author_id;author\r\n1;Sabahattin Ali\r\n",
    "genre_names": "genre_id;genre\r\n1;Roman\r\n",
    "language_names": "language_id;language\r\n1;Türkçe",
    "book_sales": HEADER + "\r\n" + "\r\n".join([
        "1;1;1;1;160;15.08.2019 09:30:00;4;2.207,50",
        "2;1;1;1;;05.01.2020 00:00:00.25;3;10",
        "3;1;1;1;90;29.02.2020 10:00:00;1;0,5",
        "1;1;1;1;160;31.02.2020 10:00:00;1;5,00",
        "1;1;1;1;160;2020-03-01 10:00:00;1;5,00",
        "2;1;1;1;160;01.03.2020 10:00:00;1;1,234.50",
        "2;1;1;1;160;02.03.2020 10:00:00;1,5;5,00",
        "2;1;1;1;160;03.03.2020 10:00:00;-1;-1.000,00",
        ";;;;;;;",
    ]) + "\r\n",
}


def write_files(folder: str, **changed: str) -> str:
    for name, text in {**FILES, **changed}.items():
        os.makedirs(f"{folder}/{name}.csv")
        with open(f"{folder}/{name}.csv/part-0.csv", "wb") as out:
            out.write(("﻿" + text).encode())
    return folder


def test_files_become_the_wide_table(spark, tmp_dir):
    tables = load_files(spark, write_files(f"{tmp_dir}/in"), f"{tmp_dir}/out")
    wide = {r.book_id: r for r in tables.wide.read().collect()}
    assert {k: r.title for k, r in wide.items()} == {1: 'Kürk; "Mantolu"\nMadonna', 2: " Çalıkuşu ", 3: None}
    assert wide[1].published_at == dt.datetime(2019, 8, 15, 9, 30)
    assert wide[2].published_at == dt.datetime(2020, 1, 5, 0, 0, 0, 250_000)
    assert [wide[k].sales_amount for k in (1, 2, 3)] == [Decimal("2207.50"), Decimal("10.00"), Decimal("0.50")]
    reasons = sorted(tuple(r.reasons) for r in tables.quarantine.read().collect())
    assert reasons == [("negative_units", "negative_amount"), ("null_amount",),
                       ("null_key", "null_published_at", "null_units", "null_amount"),
                       ("null_published_at", "duplicate_key"), ("null_published_at", "duplicate_key"), ("null_units",)]


def test_sales_are_judged_once_and_stored_with_their_reasons(spark, tmp_dir):
    repeated = FILES["book_sales"] + "1;1;1;1;160;15.08.2019 09:30:00;4;2.207,50\r\n"
    tables = load_files(spark, write_files(f"{tmp_dir}/in", book_sales=repeated), f"{tmp_dir}/out")
    stored = tables.sales.read()
    expected = quality.with_reasons(stored.drop("reasons"))
    assert "reasons" in stored.columns and stored.count() == 10
    assert stored.exceptAll(expected.select(*stored.columns)).isEmpty()
    assert tables.quarantine.read().count() == 8
    assert sorted(r.book_id for r in tables.wide.read().collect()) == [2, 3]


@pytest.mark.parametrize("name,text", [
    ("book_sales", FILES["book_sales"] + "1;1;1;1;160;15.08.2019 09:30:00;4\r\n"),
    ("book_sales", FILES["book_sales"] + "1;1;1;1;160;15.08.2019 09:30:00;4;5,00;6\r\n"),
    ("book_sales", FILES["book_sales"].replace("units_sold", "quantity")),
    ("author_names", "author;author_id\r\nSabahattin Ali;1\r\n"),
    ("genre_names", "genre_id;genre\r\nRoman;1\r\n"),
])
def test_a_malformed_file_fails_the_load(spark, tmp_dir, name, text):
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED|CSV header"):
        load_files(spark, write_files(f"{tmp_dir}/in", **{name: text}), f"{tmp_dir}/out")
