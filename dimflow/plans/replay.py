"""Rebuild the book dimension by replaying monthly loads from an empty history.

Load k runs at T_k (02:00 on the first of each month) and merges, per book, the
latest wide row published before T_k. A book whose latest sale did not move since
the previous load yields the same snapshot row, which the merge leaves alone; so
load k only needs the books with a sale in [T_(k-1), T_k). Those per-load
snapshots come from one aggregate over the wide table.

Two ways to apply the loads, with equal results:

* ``replay_loads`` commits each load to a history store before the next one, the
  way the monthly job runs. Each load is a few small Spark jobs, so a long replay
  is dominated by per-job latency.
* ``rebuild_history`` applies all loads at once: per book, the snapshots ordered
  by load number, a new version wherever the hash differs from the one before,
  closed at the next version's load time. Windows are partitioned by book and
  hold at most one row per load, and the whole rebuild is one pass over the data.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow import schemas
from dimflow.operators import scd2, star
from dimflow.operators.ids import assign_dense_ids
from dimflow.operators.quality import valid_sales_by_book
from dimflow.plans.loads import load_snapshot
from dimflow.plans.sql_fragments import WIDE_CTE, md5_sql
from dimflow.session import materialize, work_dir
from dimflow.sources.committed import HistoryStore
from dimflow.sources.tables import read_bundle

log = logging.getLogger(__name__)

FIRST_LOAD = "2015-02-01 02:00:00"
LAST_LOAD = "2026-01-01 02:00:00"


def monthly_run_times(first: str = FIRST_LOAD, last: str = LAST_LOAD) -> list[dt.datetime]:
    """Run times on the same day and time of every month from ``first`` to ``last``."""
    start, end = dt.datetime.fromisoformat(first), dt.datetime.fromisoformat(last)
    times, t = [], start
    while t <= end:
        times.append(t)
        t = (t.replace(day=28) + dt.timedelta(days=4)).replace(day=t.day)
    return times


def load_number(published_at: F.Column, first: dt.datetime, loads: int) -> F.Column:
    """Index of the first monthly load strictly after ``published_at`` (1 for earlier sales)."""
    month_start = F.date_trunc("month", published_at).cast("timestamp_ntz")
    offset = F.make_dt_interval(F.lit(0), F.lit(first.hour), F.lit(first.minute), F.lit(first.second))
    same_month_load = month_start + offset
    load_ts = F.when(published_at < same_month_load, same_month_load).otherwise(
        F.add_months(month_start, 1).cast("timestamp_ntz") + offset)
    first_ts = F.lit(first.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    months = (F.year(load_ts) - F.year(first_ts)) * 12 + F.month(load_ts) - F.month(first_ts)
    k = F.greatest(months + 1, F.lit(1))
    return F.when(k <= loads, k)


def _with_load(sales: DataFrame, run_times: list[dt.datetime]) -> DataFrame:
    """Adds ``load_no``, the load that first sees each row; rows after the last load drop out."""
    return (sales.withColumn("load_no", load_number(F.col("published_at"), run_times[0], len(run_times)))
            .where(F.col("load_no").isNotNull()))


def per_load_snapshots(wide: DataFrame, run_times: list[dt.datetime]) -> DataFrame:
    """For each load, the snapshot rows of books with a sale since the previous load."""
    latest = scd2.latest_per_key(_with_load(wide, run_times), ("book_id", "load_no"), "published_at",
                                 ("title", "author"), ("title", "author", "genre", "language", "unit_price"))
    return scd2.add_record_hash(latest).select("load_no", *schemas.SNAPSHOT.fieldNames())


def replay_loads(spark: SparkSession, wide: DataFrame, store: HistoryStore,
                 run_times: list[dt.datetime]) -> list[dict]:
    """Apply the monthly loads in order; each is committed before the next begins."""
    snapshots = materialize(per_load_snapshots(wide, run_times))
    busy = {r.load_no for r in snapshots.select("load_no").distinct().collect()}
    outcomes = []
    for k, run_ts in enumerate(run_times, start=1):
        if k not in busy:
            continue
        snap = snapshots.where(F.col("load_no") == k).drop("load_no")
        outcome = load_snapshot(store, snap, run_ts)
        outcomes.append({"load_no": k, "run_ts": run_ts, **outcome.counts})
        log.info("load %d at %s: %s", k, run_ts, outcome.counts)
    return outcomes


def rebuild_history(wide: DataFrame, run_times: list[dt.datetime]) -> DataFrame:
    """The history all monthly loads produce from an empty start, computed in one pass."""
    snaps = per_load_snapshots(wide, run_times)
    by_book = Window.partitionBy("book_id").orderBy("load_no")
    first = F.lit(run_times[0].strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    # Run times are monthly, so load k runs k - 1 months after the first one.
    run_ts = F.add_months(first, F.col("load_no") - 1).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(run_times[0].hour), F.lit(run_times[0].minute), F.lit(run_times[0].second))
    changed = (snaps.withColumn("__prev", F.lag("record_hash").over(by_book))
               .where(F.col("__prev").isNull() | (F.col("__prev") != F.col("record_hash")))
               .withColumn("effective_from", run_ts))
    versions = (changed.withColumn("effective_to", F.lead("effective_from").over(by_book))
                .withColumn("is_current", F.col("effective_to").isNull()))
    with_ids = assign_dense_ids(versions, [F.col("effective_from"), F.col("book_id")], "scd_id")
    return with_ids.select(*schemas.HISTORY_COLUMNS)


def replay_history_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The book dimension rebuilt from an empty history by 132 monthly loads, committed once."""
    store = HistoryStore(spark, f"{work_dir(spark, 'replay')}/book_history")
    bundle, run_times = read_bundle(spark, folder), monthly_run_times()
    valid = valid_sales_by_book(bundle[schemas.SALES_TABLE].select(*schemas.SALES.fieldNames()))
    latest = star.latest_sales(_with_load(valid, run_times), within=("load_no",)).drop("load_no")
    store.commit_load(rebuild_history(star.build_wide(bundle, latest), run_times))
    return store.read()


# The same history stated directly: one version wherever a book's monthly snapshot
# hash differs from the one before.
REPLAY_HISTORY_LOADS_SQL = "WITH " + WIDE_CTE + f""",
runs AS (
  SELECT range AS k, TIMESTAMP '{FIRST_LOAD}' + to_months(CAST(range - 1 AS INTEGER)) AS run_ts
  FROM range(1, 133)
),
ranked AS (
  SELECT r.k, r.run_ts, w.*,
         row_number() OVER (PARTITION BY r.k, w.book_id
                            ORDER BY w.published_at DESC, w.title ASC NULLS FIRST, w.author ASC NULLS FIRST) AS rn
  FROM wide w JOIN runs r ON w.published_at < r.run_ts
),
snapshots AS (
  SELECT k, run_ts, book_id, title, author, genre, language, unit_price, {md5_sql()} AS record_hash
  FROM ranked WHERE rn = 1
),
compared AS (
  SELECT *, lag(record_hash) OVER (PARTITION BY book_id ORDER BY k) AS prev_hash FROM snapshots
),
versions AS (SELECT * FROM compared WHERE prev_hash IS NULL OR prev_hash <> record_hash)
SELECT CAST(row_number() OVER (ORDER BY k, book_id) AS BIGINT) AS scd_id, book_id, title, author, genre,
       language, unit_price, record_hash, run_ts AS effective_from,
       lead(run_ts) OVER (PARTITION BY book_id ORDER BY k) AS effective_to,
       lead(run_ts) OVER (PARTITION BY book_id ORDER BY k) IS NULL AS is_current
FROM versions"""
