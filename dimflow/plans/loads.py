"""One committed dimension load: merge a snapshot into a history store in one write."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators import scd2
from dimflow.sources.committed import HistoryStore


class RunTimeError(ValueError):
    """A load that changes rows must run later than every version already stored."""


@dataclass
class LoadOutcome:
    new_count: int
    changed_count: int
    inserted_count: int
    version: int | None

    @property
    def counts(self) -> dict:
        return {"new_count": self.new_count, "changed_count": self.changed_count,
                "inserted_count": self.inserted_count}


def _as_datetime(run_ts) -> dt.datetime:
    return run_ts if isinstance(run_ts, dt.datetime) else dt.datetime.fromisoformat(str(run_ts))


def load_snapshot(store: HistoryStore, snapshot: DataFrame, run_ts) -> LoadOutcome:
    """Merge ``snapshot`` at ``run_ts`` and commit the result as one new load.

    A load that inserts nothing writes nothing, so repeating a load is free and
    leaves the history as it was. Only the newest committed load is read: it holds
    the open versions, the largest id and the latest load time. The committed load
    holds every open version and the versions this load closed; a write that stops
    before its commit marker is ignored by readers, so a restarted load commits once.
    """
    tail = store.read_tail()
    result = scd2.merge(store.read(), snapshot, run_ts, current=tail.where(F.col("is_current")),
                        id_source=tail)
    c = result.counts.first()
    if not c.inserted_count:
        return LoadOutcome(c.new_count, c.changed_count, 0, None)
    newest = tail.agg(F.max("effective_from")).first()[0]
    if newest is not None and _as_datetime(run_ts) <= newest:
        raise RunTimeError(f"run time {run_ts} is not later than the newest version ({newest})")
    version = store.commit_load(result.stored_part)
    return LoadOutcome(c.new_count, c.changed_count, c.inserted_count, version)
