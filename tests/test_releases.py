"""Several tables are released together: readers see one release or the other."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck, sf_dir
from pyspark.sql import functions as F
from dimflow.plans.publish import read_release, release
from dimflow.plans.star_release import READ_STAR_SQL, read_star, release_star
from dimflow.sources.tables import read_bundle, read_history


def contents(spark, place):
    return {name: sorted(map(tuple, df.collect())) for name, df in read_release(spark, place).items()}


def test_a_release_replaces_the_earlier_one_as_a_whole(spark, tmp_dir):
    with pytest.raises(FileNotFoundError):
        read_release(spark, tmp_dir)
    release(spark, tmp_dir, {"a": spark.range(2), "b": spark.range(1)})
    held = read_release(spark, tmp_dir)
    broken = spark.range(3).select(F.raise_error(F.lit("made-up failure of the test")).alias("id"))
    with pytest.raises(Exception, match="made-up failure"):
        release(spark, tmp_dir, {"a": spark.range(5), "b": broken})
    assert contents(spark, tmp_dir) == {"a": [(0,), (1,)], "b": [(0,)]}
    release(spark, tmp_dir, {"a": spark.range(3).select(F.lit("x").alias("name")), "c": spark.range(1)})
    assert contents(spark, tmp_dir) == {"a": [("x",)] * 3, "c": [(0,)]}
    assert held["a"].count() == 2


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_star_is_complete(spark, tmp_dir, name):
    folder = sf_dir(name)
    release_star(spark, read_bundle(spark, folder), read_history(spark, folder), tmp_dir)
    assert assert_same_rows(read_star(spark, tmp_dir), duck(folder), READ_STAR_SQL) > 100
