"""Deliveries of point-of-sale lines end in one analytics row per book, day and set of ids."""

from __future__ import annotations

import datetime as dt

import pytest
from helpers import assert_same_rows, duck, sf_dir

from dimflow import schemas
from dimflow.plans.delivered_sales import DAILY_WIDE, LOAD_DELIVERED_SALES_SQL, load_delivered_sales, take_in
from dimflow.plans.monthly_table import month_folders, read_months
from dimflow.plans.publish import read_release


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_table_after_all_deliveries(spark, name):
    folder = sf_dir(name)
    assert assert_same_rows(load_delivered_sales(spark, folder), duck(folder), LOAD_DELIVERED_SALES_SQL) > 50


def _line(number, loaded, day, units, amount):
    texts = {"book_id": "1", "author_id": "1", "genre_id": "1", "language_id": "1", "page_count": "9",
             "published_text": day, "units_text": units, "amount_text": amount}
    row = {"file_name": "made-up.csv", "line_no": number, "loaded_at": dt.datetime(2024, 3, loaded), **texts}
    return tuple(row[c] for c in schemas.FEED.fieldNames())


def test_late_lines_change_their_day_and_repeats_change_nothing(spark, tmp_dir):
    lookups = {table: spark.createDataFrame([(1, name)], f"{id_col} long, {name} string")
               for table, id_col, name in schemas.LOOKUPS}

    def deliver(*lines):
        return take_in(spark, tmp_dir, spark.createDataFrame(lines, schemas.FEED), lookups)

    def days():
        rows = read_months(spark, f"{tmp_dir}/analytics", DAILY_WIDE).orderBy("published_at").collect()
        return [(r.published_at.isoformat()[:10], r.units_sold, str(r.sales_amount), str(r.unit_price)) for r in rows]

    first = _line(1, 1, "05.01.2024", "2", "10,00"), _line(2, 1, "01.02.2024 10:30", "1", "4,00")
    assert deliver(*first, _line(3, 1, "31.02.2024", "1", "4,00")) == [202401, 202402]
    february = month_folders(spark, f"{tmp_dir}/analytics")[202402]
    late = _line(4, 9, "05.01.2024 23:59", "1", "5,01"), _line(1, 9, "05.01.2024", "2", "10,00")
    assert deliver(*late) == [202401]
    want = [("2024-01-05", 3, "15.01", "5.00"), ("2024-02-01", 1, "4.00", "4.00")]
    assert days() == want
    assert month_folders(spark, f"{tmp_dir}/analytics")[202402] == february
    assert deliver(*late) == [] and deliver(*first) == []
    assert days() == want
    assert read_release(spark, tmp_dir)["quarantine"].select("line_no", "reasons").collect() == [(3, ["bad_published_at"])]
