"""Sales reports equal the SQL statements of their results; approximate reports stay within their bounds."""

from __future__ import annotations

import math

import pytest
from helpers import assert_same_rows, duck, sf_dir

from dimflow.plans import sales_reports as s

CASES = [
    (s.monthly_sales_by_genre, s.MONTHLY_SALES_BY_GENRE_SQL),
    (s.top_books_by_revenue, s.TOP_BOOKS_BY_REVENUE_SQL),
    (s.author_revenue_rank, s.AUTHOR_REVENUE_RANK_SQL),
    (s.language_share_by_year, s.LANGUAGE_SHARE_BY_YEAR_SQL),
    (s.genre_yoy_growth, s.GENRE_YOY_GROWTH_SQL),
    (s.rolling_12m_book_revenue, s.ROLLING_12M_BOOK_REVENUE_SQL),
    (s.cumulative_author_units, s.CUMULATIVE_AUTHOR_UNITS_SQL),
    (s.sales_rollup_year_month, s.SALES_ROLLUP_YEAR_MONTH_SQL),
    (s.sales_cube_language_genre, s.SALES_CUBE_LANGUAGE_GENRE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    path = sf_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


def test_distinct_books_within_five_percent(spark):
    path = sf_dir("sf0.01")
    exact = dict(duck(path).execute(s.EXACT_BOOKS_PER_GENRE_SQL).fetchall())
    got = {r.genre_id: r.books_estimate for r in s.approx_distinct_books_per_genre(spark, path).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n


def test_price_quantiles_within_one_percent_of_rank(spark):
    path = sf_dir("sf0.01")
    prices: dict[int, list] = {}
    for g, p in duck(path).execute(s.PRICES_PER_GENRE_SQL).fetchall():
        prices.setdefault(g, []).append(p)
    got = {r.genre_id: r for r in s.approx_price_quantiles(spark, path).collect()}
    assert set(got) == set(prices)
    for g, values in prices.items():
        ordered = sorted(values, key=lambda v: (v is not None, v))
        n = len(ordered)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = max(1, math.floor((q - 0.01) * n))
            hi = min(n, math.ceil((q + 0.01) * n))
            assert getattr(got[g], name) in ordered[lo - 1:hi], (g, name)


def test_heavy_hitters_match_brute_force(spark):
    path = sf_dir("odd")
    con = duck(path)
    total = con.execute("SELECT count(*) FROM book_sales").fetchone()[0]
    counts = dict(con.execute(
        "SELECT book_id, count(*) FROM book_sales WHERE book_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.book_id: r for r in s.heavy_hitter_books(spark, path).collect()}
    for b, n in counts.items():
        if n >= 0.01 * total:
            assert b in got
        if n < 0.005 * total:
            assert b not in got
    for b, r in got.items():
        assert abs(r.est_rows - counts[b]) <= 0.001 * total
        assert abs(r.share - r.est_rows / total) < 1e-12


def test_stratified_sample_is_repeatable_and_within_bounds(spark):
    path = sf_dir("sf0.1")
    first = s.stratified_sales_sample(spark, path, seed=7)
    again = s.stratified_sales_sample(spark, path, seed=7)
    rows = sorted(map(tuple, first.collect()), key=repr)
    assert rows == sorted(map(tuple, again.collect()), key=repr)
    assert len(rows) == len(set(rows))
    base = {r.genre_id: r.n for r in duck(path).execute(
        "WITH " + s.BASE_SALES_CTE + " SELECT genre_id, count(*) AS n FROM base GROUP BY 1").df()
        .itertuples()}
    kept: dict[int, int] = {}
    for r in rows:
        kept[r[2]] = kept.get(r[2], 0) + 1
    for g, n in base.items():
        assert abs(kept.get(g, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
