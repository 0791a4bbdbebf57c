"""The one-pass rebuild equals committing the same monthly loads one after another."""

from __future__ import annotations

import os

from helpers import assert_same_rows, duck, sf_dir

from dimflow.operators import star
from dimflow.plans import replay
from dimflow.sources.committed import HistoryStore
from dimflow.sources.tables import read_bundle


def _normalised(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_rebuild_equals_sequential_loads(spark, tmp_dir):
    folder = sf_dir("sf0.001")
    run_times = replay.monthly_run_times("2017-01-01 02:00:00", "2017-06-01 02:00:00")
    wide = star.build_wide(read_bundle(spark, folder)).checkpoint(eager=True)
    store = HistoryStore(spark, os.path.join(tmp_dir, "history"))
    outcomes = replay.replay_loads(spark, wide, store, run_times)
    assert [o["load_no"] for o in outcomes] == sorted(o["load_no"] for o in outcomes)
    assert len(store.loads.committed_versions()) >= 2
    assert _normalised(store.read()) == _normalised(replay.rebuild_history(wide, run_times))


def test_replay_matches_sql(spark):
    folder = sf_dir("odd")
    assert_same_rows(replay.replay_history_loads(spark, folder), duck(folder),
                     replay.REPLAY_HISTORY_LOADS_SQL)
